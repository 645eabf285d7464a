"""Apply the late-arrival and out-of-order policies to a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.operators.event_time import (
    ORDER_TOLERANCE,
    adjust_late_events,
    adjust_out_of_order,
)
from stallhouse.operators.joins import join_dimension
from stallhouse.sources.messages import read_event_times
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.runner import run_stream
from stallhouse.tables import TIMESTAMP_TYPE, Table


def _max_time_per_partition(times: DataFrame) -> DataFrame:
    return times.groupBy("partition_id").agg(F.max("newest_time").alias("newest_time"))


ADJUSTED_EVENTS = Table(
    "live.adjusted_events",
    {
        "message_id": "bigint",
        "partition_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
        "late_time": TIMESTAMP_TYPE,
        "adjusted_time": TIMESTAMP_TYPE,
    },
    key=("message_id",),
    period_of="late_time",
    appended=True,
)
PARTITION_PROGRESS = Table(
    "live.partition_progress",
    {"partition_id": "bigint", "newest_time": TIMESTAMP_TYPE},
    key=("partition_id",),
    appended=True,
    fold=_max_time_per_partition,
)


def stream_adjust_event_times(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each event's time after the late policy (``late_time``) and after both policies.

    Each partition's high-water mark is stored in a table, because keyed streaming state would route
    an entire broker partition through one task. The mark advances only after the batch's events are
    written, and both steps are idempotent.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        late_adjusted = adjust_late_events(read_event_times(batch_df))
        ordered = adjust_out_of_order(
            late_adjusted.withColumnRenamed("adjusted_time", "late_time"), "late_time"
        )
        progress = warehouse.read(PARTITION_PROGRESS)
        adjusted = join_dimension(ordered, progress, "partition_id").withColumn(
            "adjusted_time",
            F.greatest("adjusted_time", F.col("newest_time") - F.lit(ORDER_TOLERANCE)),
        )
        warehouse.append(ADJUSTED_EVENTS, adjusted, load_id)
        max_times = _max_time_per_partition(
            ordered.withColumnRenamed("late_time", "newest_time")
        )
        warehouse.append(PARTITION_PROGRESS, max_times, load_id)

    return run_stream(warehouse, "adjust_event_times", messages, write_batch, every)
