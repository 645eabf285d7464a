"""Live click counts in sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.functions.text import fold, is_present
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.arrivals import CLICKS, watermarked_clicks
from stallhouse.streaming.runner import run_stateful_stream
from stallhouse.tables import TIMESTAMP_TYPE, Table

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("events", "anonymous_events")]
    return counts.groupBy("window_start", "event_type").agg(*sum_exprs)


TRAFFIC_WINDOWS = Table(
    "live.traffic_windows",
    {
        "window_start": TIMESTAMP_TYPE,
        "event_type": "string",
        "events": "bigint",
        "anonymous_events": "bigint",
    },
    key=("window_start", "event_type"),
    period_of="window_start",
    appended=True,
    fold=_sum_window_counts,
)


def count_events_by_window(clicks_df: DataFrame) -> DataFrame:
    """Count total and anonymous events per sliding window and event type."""
    return (
        clicks_df.groupBy(
            F.window("event_timestamp", WINDOW_LENGTH, WINDOW_SLIDE),
            fold("event_type").alias("event_type"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(~is_present("user_id")).alias("anonymous_events"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )


def stream_traffic_windows(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each event's first valid delivery in its event-time windows, including late events."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(
            TRAFFIC_WINDOWS, count_events_by_window(CLICKS.first(batch_df)), load_id
        )

    return run_stateful_stream(
        warehouse, "traffic_windows", watermarked_clicks(messages), write_batch, every
    )
