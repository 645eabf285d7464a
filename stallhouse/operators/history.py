"""Slowly changing dimension (SCD) Type 2 history for products, sellers and customers.

A *snapshot* holds a key's values at one ``valid_from``. A *version* is a snapshot that differs from
the previous one; it is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.logic import all_of
from stallhouse.functions.numbers import zero_if_null
from stallhouse.functions.text import fold
from stallhouse.functions.times import date_of, end_of_day
from stallhouse.operators import cleaning
from stallhouse.operators.rows import evaluate_once, latest_row_per_key
from stallhouse.vocabulary import PERSONAL_COLUMNS


@dataclass(frozen=True)
class DimensionSpec:
    """Validation and versioning configuration for a dimension.

    ``tracked`` lists the columns whose changes create a new version, in tiebreaker order for rows
    loaded together. Columns in ``descriptive`` are compared ignoring case and trailing spaces.
    """

    key: str
    rules: cleaning.TableRules
    tracked: tuple[str, ...]
    descriptive: tuple[str, ...]

    @cached_property
    def compared_values(self) -> Column:
        """A struct of the tracked columns, normalised for change detection."""
        return F.struct(
            *(
                fold(name).alias(name) if name in self.descriptive else name
                for name in self.tracked
            )
        )

    @cached_property
    def is_erased(self) -> Column:
        """Whether all tracked columns are null, which marks an erased row."""
        return all_of(F.isnull(name) for name in self.tracked)


PRODUCTS = DimensionSpec(
    "product_id",
    cleaning.PRODUCT_RULES,
    tracked=("name", "category", "unit_price", "stock", "seller_id"),
    descriptive=("name", "category"),
)
SELLERS = DimensionSpec(
    "seller_id",
    cleaning.SELLER_RULES,
    tracked=("name", "category", "status"),
    descriptive=("name", "category", "status"),
)
CUSTOMERS = DimensionSpec(
    "customer_id",
    cleaning.CUSTOMER_RULES,
    tracked=PERSONAL_COLUMNS,
    descriptive=PERSONAL_COLUMNS,
)


def get_latest_records(bronze: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return the most recently loaded valid row for each key, after cleaning."""
    valid = cleaning.get_valid_rows(bronze, dimension.rules)
    return latest_row_per_key(
        valid, [dimension.key], "load_datetime", dimension.tracked
    )


def get_daily_snapshots(
    bronze: DataFrame, dimension: DimensionSpec, tiebreakers: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest valid row per key and load date, effective from the following midnight."""
    valid = cleaning.get_valid_rows(bronze, dimension.rules)
    with_valid_from = valid.withColumn("valid_from", end_of_day("load_datetime"))
    key = [dimension.key, "valid_from"]
    latest = latest_row_per_key(
        with_valid_from, key, "load_datetime", [*tiebreakers, *dimension.tracked]
    )
    return latest.select(*dimension.rules, "valid_from")


def get_customer_snapshots(bronze: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return daily snapshots of bronze customers and customer candidates from order messages.

    Timestamp ties go to the later message, and messages take precedence over bronze. A customer
    erased in bronze gets a single snapshot with null attributes, regardless of any messages.
    """
    combined = bronze.unionByName(candidates, allowMissingColumns=True)
    later_message_first = [F.isnull("message_id"), F.bitwise_not("message_id")]
    snapshots = get_daily_snapshots(combined, CUSTOMERS, later_message_first)
    erased = bronze.filter(CUSTOMERS.is_erased).select(
        *CUSTOMERS.rules, end_of_day("load_datetime").alias("valid_from")
    )
    return snapshots.join(erased, CUSTOMERS.key, "left_anti").unionByName(erased)


def build_scd2_history(snapshots: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Build the SCD2 history equivalent to merging the snapshots in chronological order.

    There is at most one snapshot per key and load, so window size does not grow with data volume.
    ``tech_id`` is a hashed surrogate key: unlike a sequence, it is deterministic and needs no
    global ordering.
    """
    version_window = Window.partitionBy(dimension.key).orderBy("valid_from")
    values = dimension.compared_values
    tech_id = F.md5(F.concat_ws("|", dimension.key, F.col("valid_from").cast("string")))
    return (
        snapshots.withColumn(
            "_repeated", F.lag(values).over(version_window).eqNullSafe(values)
        )
        .filter(~F.col("_repeated"))
        .drop("_repeated")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .withColumns({"is_current": F.isnull("valid_to"), "tech_id": tech_id})
    )


def compute_scd2_changes(
    history: DataFrame, snapshots: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return the current versions, closed where superseded, and the new versions (``is_new``).

    Snapshots older than a key's current version are ignored, so the merge is idempotent. A snapshot
    with the same ``valid_from`` but different values replaces that version, as when an interrupted
    run is retried after new data arrives. Snapshots of erased keys are ignored so that erased data
    is never restored. Keys without a snapshot stay current.
    """
    columns = [*dimension.rules, "valid_from"]
    values = dimension.compared_values
    is_new = F.col("is_new")
    valid_from = F.col("valid_from")
    key_window = Window.partitionBy(dimension.key)
    current = history.filter("is_current").select(
        *columns, F.lit(False).alias("is_new")
    )
    state = F.struct(
        "valid_from", dimension.is_erased.alias("erased"), values.alias("values")
    )
    stored = F.col("_stored")
    is_correction = (valid_from == stored["valid_from"]) & (values != stored["values"])
    supersedes = ((valid_from > stored["valid_from"]) | is_correction) & ~stored[
        "erased"
    ]
    merged = (
        current.unionByName(snapshots.select(*columns, F.lit(True).alias("is_new")))
        .withColumn("_stored", F.max(F.when(~is_new, state)).over(key_window))
        .filter(~is_new | stored.isNull() | supersedes)
        .withColumn(
            "_next", F.lead(valid_from).over(key_window.orderBy(valid_from, is_new))
        )
        .filter(~valid_from.eqNullSafe(F.col("_next")))
        .drop("_stored", "_next")
    )
    return build_scd2_history(merged, dimension)


def get_current_versions(changes: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return each key's current version, filtering out closed versions before the shuffle."""
    open_versions = changes.filter("is_current")
    return latest_row_per_key(
        open_versions, [dimension.key], "valid_from", [-zero_if_null("load_number")]
    )


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version is valid at the given timestamp."""
    return (F.col("valid_from") <= timestamp) & (
        F.isnull("valid_to") | (timestamp < F.col("valid_to"))
    )


def merge_consecutive_versions(
    history: DataFrame, key: str, state: Column
) -> DataFrame:
    """Merge consecutive versions that have the same ``state``.

    Returns the first version of each run, with ``state``, ``previous_state`` and ``valid_to``
    extended to the end of the run.
    """
    version_window = Window.partitionBy(key).orderBy("valid_from")
    return (
        history.withColumn("state", state)
        .withColumn("previous_state", F.lag("state").over(version_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous_state")))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
    )


def join_as_of(
    facts: DataFrame, history: DataFrame, key: str, time_col: str, slices: int = 16
) -> DataFrame:
    """Left join each fact to the version of its key valid at ``time_col`` (point-in-time join).

    Joining on the key alone would compare each fact with every version of its key. Dates are
    therefore split into ``slices`` buckets with roughly equal numbers of version starts, and the
    bucket is added to the join key. ``history`` is read twice, so it should be stored or
    checkpointed.
    """
    quantiles = [i / slices for i in range(1, slices)]
    start_day_quantiles = F.percentile_approx(
        F.unix_date(date_of("valid_from")), quantiles
    )
    bounds = sorted(set(history.agg(start_day_quantiles).first()[0] or []))

    def get_bucket(column: str) -> Column:
        return F.expr(
            " + ".join(f"int(unix_date(date({column})) >= {bound})" for bound in bounds)
            or "0"
        )

    buckets = F.sequence(
        get_bucket("valid_from"), F.coalesce(get_bucket("valid_to"), F.lit(len(bounds)))
    )
    bucketed_history = history.withColumnRenamed(key, "_key").withColumn(
        "_slice", F.explode(buckets)
    )
    bucketed_facts = evaluate_once(facts, _own_slice=get_bucket(time_col))
    keys_match = (F.col(key) == F.col("_key")) & (
        F.col("_own_slice") == F.col("_slice")
    )
    joined = bucketed_facts.join(
        bucketed_history, keys_match & is_valid_at(F.col(time_col)), "left"
    )
    return joined.drop("_key", "_slice", "_own_slice")
