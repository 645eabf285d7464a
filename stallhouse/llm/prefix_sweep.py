"""A sort-merge range join that matches keys to their prefixes.

In byte order, keys with prefix ``p`` fall in the interval from ``p`` to ``p + 0xFF``, and any two
such intervals are nested or disjoint. A sweep over sorted endpoints and keys therefore needs only a
stack: an interval is pushed at its start and popped at its end, and a key matches exactly those on
the stack. The key space is partitioned into balanced ranges that are swept independently; each
interval is replicated to every range that it overlaps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.llm.frames import get_shuffle_partitions, uniform

# Neither byte occurs in UTF-8. The first terminates a key; the second sorts after any suffix.
_KEY_END = b"\xfe"
_PREFIX_END = b"\xff"

_SAMPLES_PER_RANGE = 40
_BOUNDARY_BYTES = 200


def _sample_range_boundaries(positions: DataFrame, num_ranges: int) -> list[bytes]:
    """Sample boundaries for about ``num_ranges`` balanced ranges. They do not affect results."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample = positions.filter(uniform(0, "position") * positions.count() < sample_size)
    sampled_rows = sample.select(F.substring("position", 1, _BOUNDARY_BYTES)).take(
        2 * sample_size
    )
    sorted_positions = sorted(bytes(row[0]) for row in sampled_rows)
    return sorted(set(sorted_positions[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _range_index(position: Column, boundaries: list[bytes]) -> Column:
    """Count the boundaries at or before ``position`` using binary search."""
    boundary_array = F.array(*map(F.lit, boundaries)).cast("array<binary>")
    steps = F.lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, index + step - 1) <= position
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _build_sweep_events(prefixes: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Emit a push and a pop event for each prefix in every range that its interval overlaps."""
    low = F.col("prefix").cast("binary")
    high = F.concat(low, F.lit(_PREFIX_END))
    range_id = F.explode(
        F.sequence(_range_index(low, boundaries), _range_index(high, boundaries))
    ).alias("range")
    events = [
        F.struct(position.alias("position"), F.lit(step).alias("step"))
        for position, step in ((low, 1), (high, -1))
    ]
    return prefixes.select("*", range_id).select(
        "range", "entry", F.inline(F.array(*events))
    )


def with_prefix_stack(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each key's ``item`` and a ``stack`` of its matching entries, shortest prefix first.

    ``keys`` has a string ``key`` and an ``item`` of any type. ``prefixes`` has a unique string
    ``prefix`` and an ``entry``. None of these may be null, and both tables may be of any size.
    Keys are salted with a hash of their item to spread duplicates over several ranges.
    """
    salt = F.hex(F.xxhash64("item")).cast("binary")
    position = F.concat(F.col("key").cast("binary"), F.lit(_KEY_END), salt)
    key_events = keys.select("item", position.alias("position"), F.lit(0).alias("step"))
    boundaries = _sample_range_boundaries(
        key_events.select("position").union(
            prefixes.select(F.col("prefix").cast("binary"))
        ),
        get_shuffle_partitions(keys),
    )
    prefix_events = _build_sweep_events(prefixes, boundaries)

    running_window = Window.partitionBy("range").orderBy("position")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    height = F.sum("step").over(running_window)
    max_height = (
        prefix_events.select(height.alias("height")).agg(F.max("height")).first()[0]
        or 1
    )

    def get_last_pushed_entry(level: int) -> Column:
        is_push_at_level = (F.col("step") == 1) & (F.col("height") == level)
        return F.last(F.when(is_push_at_level, F.col("entry")), ignorenulls=True).over(
            running_window
        )

    return (
        key_events.withColumn("range", _range_index(F.col("position"), boundaries))
        .unionByName(prefix_events, allowMissingColumns=True)
        .withColumn("height", height.cast("int"))
        .withColumn(
            "levels", F.array(*map(get_last_pushed_entry, range(1, max_height + 1)))
        )
        .filter(F.col("step") == 0)
        .select("item", F.slice("levels", 1, F.col("height")).alias("stack"))
    )
