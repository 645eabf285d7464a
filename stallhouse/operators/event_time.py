"""Policies for late and out-of-order events. They move timestamps forward and never drop rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.ordered import with_preceding_aggregate
from stallhouse.session import cached

# Maximum event-time lag behind arrival time and the partition's latest event time, respectively.
LATE_TOLERANCE = timedelta(seconds=60)
ORDER_TOLERANCE = timedelta(seconds=50)

ARRIVAL_ORDER = ("enqueued_at", "message_id")


def _clamp_event_time(events: DataFrame, time: str, lower_bound: Column) -> DataFrame:
    adjusted = events.withColumn("adjusted_time", F.greatest(time, lower_bound))
    return adjusted.withColumn("was_adjusted", F.col("adjusted_time") != F.col(time))


def adjust_late_events(
    events: DataFrame, time: str = "event_time", tolerance: timedelta = LATE_TOLERANCE
) -> DataFrame:
    """Add ``adjusted_time``, at most ``tolerance`` before arrival time, and ``was_adjusted``."""
    return _clamp_event_time(events, time, F.col("enqueued_at") - F.lit(tolerance))


def adjust_out_of_order(
    events: DataFrame, time: str = "event_time", tolerance: timedelta = ORDER_TOLERANCE
) -> DataFrame:
    """Add ``adjusted_time``, at most ``tolerance`` before the partition's running max event time.

    Broker partitions are few and can be heavily skewed, so the running maximum is computed in
    parallel over ranges of each partition. Sampling the range boundaries takes an extra pass, so
    the events are cached to avoid decoding them twice.
    """
    with cached(events):
        with_running_max = with_preceding_aggregate(
            events,
            "_newest",
            F.max,
            F.col(time),
            group=["partition_id"],
            order=ARRIVAL_ORDER,
        )
    return _clamp_event_time(
        with_running_max, time, F.col("_newest") - F.lit(tolerance)
    ).drop("_newest")
