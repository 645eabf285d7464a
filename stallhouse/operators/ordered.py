"""Order-dependent computations over groups that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize


def _preceding_rows_window(
    group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col`` with the sum, min or max of ``value`` over the group's preceding rows.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    by (group, order), so a large group spans many evenly sized ranges. Each range is processed
    independently, seeded with an extra row that aggregates the preceding ranges. ``order`` must be
    a total ordering within each group. Range boundaries are sampled, so the partitioned data is
    checkpointed before being read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_value", value)
    prefix_aggregates = (
        partitioned.groupBy(*group, "_range")
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value", agg_func("_value").over(_preceding_rows_window(group, ["_range"]))
        )
        .filter(F.col("_value").isNotNull())
    )
    range_window = _preceding_rows_window([*group, "_range"], ["_own", *order])
    return (
        partitioned.withColumn("_own", F.lit(True))
        .unionByName(
            prefix_aggregates.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(output_col, agg_func("_value").over(range_window))
        .filter("_own")
        .select(*df.columns, output_col)
    )


def exact_quantiles(
    histogram: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank quantiles per group, at ascending rank ``ceil(n * quantile)``.

    ``histogram`` has one row per group and value, with its ``count``; group columns must be
    non-null. ``extra_aggs`` are additional aggregates over the histogram. No single task has to
    hold all of a group's values.
    """
    ranked = with_preceding_aggregate(
        histogram, "_below", F.sum, F.col("count"), group=group, order=[value_col]
    )
    group_sizes = ranked.groupBy(*group).agg(F.sum("count").alias("_size"))
    cumulative_count = zero_if_null("_below") + F.col("count")

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_rank = (
            cumulative_count * quantile.denominator
            >= F.col("_size") * quantile.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    quantile_aggs = [
        compute_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        join_dimension(ranked, group_sizes, group)
        .groupBy(*group)
        .agg(*extra_aggs, *quantile_aggs)
    )


def merge_intervals(
    intervals: DataFrame,
    group: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    *aggs: Column,
) -> DataFrame:
    """Merge each group's intervals that overlap or are within ``max_gap``, applying ``aggs``.

    Each group is sorted in a single task, so callers should pre-aggregate to one row per group and
    time bucket. Group size is then bounded by the time range rather than the data volume.
    """
    preceding_window = _preceding_rows_window(group, [start_col, end_col])
    running_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_within_gap = F.col(start_col) <= F.max(end_col).over(preceding_window) + F.lit(
        max_gap
    )
    return (
        intervals.withColumn(
            "_opens", F.when(is_within_gap, None).otherwise(F.col(start_col))
        )
        .withColumn("_run", F.max("_opens").over(running_window))
        .groupBy(*group, F.col("_run").alias(start_col))
        .agg(F.max(end_col).alias(end_col), *aggs)
    )
