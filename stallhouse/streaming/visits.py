"""Sessionize identified users' clicks into live visits, with a 30-minute inactivity gap.

Spark's session windows require a watermark to emit results, which drops late clicks. Instead, each
micro-batch appends partial visits, and the table's ``fold`` merges those within the gap on read.
A micro-batch never reads stored visits, even for late clicks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.functions.text import fold, is_present
from stallhouse.functions.times import floor_time
from stallhouse.operators.ordered import merge_intervals
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.arrivals import CLICKS, watermarked_clicks
from stallhouse.streaming.runner import run_stateful_stream
from stallhouse.tables import TIMESTAMP_TYPE, Table

VISIT_GAP = timedelta(minutes=30)


def _merge_partial_visits(pieces: DataFrame) -> DataFrame:
    """Merge each user's partial visits that are at most ``VISIT_GAP`` apart.

    Those starting in the same half-hour slot always belong to one visit, so they are
    pre-aggregated before the sort.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("events", "checkouts")]
    slot = floor_time(F.col("visit_start"), VISIT_GAP).alias("slot")
    slots_df = pieces.groupBy("user_id", slot).agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *sum_exprs
    )
    return merge_intervals(
        slots_df, ["user_id"], "visit_start", "visit_end", VISIT_GAP, *sum_exprs
    )


VISITS = Table(
    "live.user_visits",
    {
        "user_id": "string",
        "visit_start": TIMESTAMP_TYPE,
        "visit_end": TIMESTAMP_TYPE,
        "events": "bigint",
        "checkouts": "bigint",
    },
    key=("user_id", "visit_start"),
    period_of="visit_start",
    appended=True,
    fold=_merge_partial_visits,
)


def stream_user_visits(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the visits table incrementally. A late click may extend a visit or merge two."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        clicks_df = CLICKS.first(batch_df).filter(is_present("user_id"))
        is_checkout = (fold("event_type") == "checkout_start").cast("bigint")
        partial_visits_df = clicks_df.select(
            "user_id", *["event_timestamp"] * 2, F.lit(1), is_checkout
        )
        warehouse.append(
            VISITS,
            _merge_partial_visits(partial_visits_df.toDF(*VISITS.columns)),
            load_id,
        )

    return run_stateful_stream(
        warehouse, "user_visits", watermarked_clicks(messages), write_batch, every
    )
