"""Capacity reports based on per-minute database metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.times import floor_time, instant
from stallhouse.operators.ordered import merge_intervals

_MINUTE = timedelta(minutes=1)

# Storage growth at or below this slope, in percentage points per day, is treated as flat.
_FLAT_SLOPE = 0.000001


def _filter_metric_samples(metrics: DataFrame, metric_name: str) -> DataFrame:
    has_value = F.isnotnull("average") & ~F.isnan("average")
    return metrics.filter((F.col("metric_name") == metric_name) & has_value)


def sustained_cpu_episodes(
    metrics: DataFrame, threshold: float = 90, min_minutes: int = 5
) -> DataFrame:
    """Find each database's periods of consecutive minutes with CPU above ``threshold``."""
    high_cpu_minutes = (
        _filter_metric_samples(metrics, "cpu_percent")
        .filter(F.col("average") > threshold)
        .groupBy(
            "resource",
            floor_time(F.col("time_generated"), _MINUTE).alias("first_minute"),
        )
        .agg(F.max("average").alias("peak"))
        .withColumn("last_minute", F.col("first_minute"))
    )
    agg_exprs = [F.count("*").alias("high_minutes"), F.max("peak").alias("max_cpu")]
    episodes = merge_intervals(
        high_cpu_minutes,
        ["resource"],
        "first_minute",
        "last_minute",
        _MINUTE,
        *agg_exprs
    )
    return episodes.filter(F.col("high_minutes") >= min_minutes)


def storage_forecast(
    metrics: DataFrame, as_of: datetime, limit: float = 95
) -> DataFrame:
    """Forecast each database's days from ``as_of`` to the storage limit by linear regression."""
    offset_days = (F.col("time_generated") - instant(as_of)).cast("decimal(20,6)").cast(
        "double"
    ) / 86400
    trends = (
        _filter_metric_samples(metrics, "storage_percent")
        .filter(F.abs("average") < float("inf"))
        .groupBy("resource")
        .agg(
            F.count("*").alias("samples"),
            F.regr_slope("average", offset_days).alias("slope_per_day"),
            F.regr_intercept("average", offset_days).alias("fitted_percent"),
            (F.min("time_generated") < F.max("time_generated")).alias("has_trend"),
        )
    )
    slope = F.col("slope_per_day")
    headroom = limit - F.col("fitted_percent")
    days_to_limit = F.when(headroom <= 0, 0.0).when(
        slope > _FLAT_SLOPE, headroom / slope
    )
    return (
        trends.filter("has_trend")
        .drop("has_trend")
        .withColumn("days_to_limit", days_to_limit)
    )
