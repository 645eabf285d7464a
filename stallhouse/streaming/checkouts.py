"""Match checkouts in the click stream to subsequent orders in the order stream.

An outer stream-stream join requires watermarks, which drop late rows, and pairs every checkout of a
high-volume customer with every one of their orders. Both sides are stored in time-partitioned
tables instead. Each micro-batch reads only its own users from the partitions it can affect, and
appends the checkouts whose match has changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.functions.text import fold, is_present
from stallhouse.operators.joins import filter_by_keys
from stallhouse.operators.ordered import with_preceding_aggregate
from stallhouse.operators.rows import make_latest_load_deduplicator
from stallhouse.session import cached
from stallhouse.sources.messages import valid_order_lines
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.arrivals import CLICKS, watermarked_clicks
from stallhouse.streaming.runner import run_stateful_stream
from stallhouse.tables import TIMESTAMP_TYPE, Table, text

MATCH_WINDOW = timedelta(minutes=30)

CHECKOUTS = Table(
    "live.checkouts",
    {
        **text("event_id", "user_id"),
        "checkout_time": TIMESTAMP_TYPE,
        "order_id": "string",
        "order_time": TIMESTAMP_TYPE,
    },
    key=("event_id",),
    period_of="checkout_time",
    appended=True,
    fold=make_latest_load_deduplicator("event_id"),
)
ORDER_TIMES = Table(
    "live.order_times",
    {**text("user_id", "order_id"), "order_time": TIMESTAMP_TYPE},
    period_of="order_time",
    appended=True,
)
_CHECKOUT_COLUMNS = ("event_id", "user_id", "checkout_time")


def match_checkouts(checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each checkout to its user's earliest order within the window, or nulls if abandoned.

    The inputs are unioned and scanned per user in reverse time order to avoid a many-to-many join.
    """
    events = checkouts.unionByName(orders, allowMissingColumns=True)
    is_checkout = F.isnotnull("event_id")
    sort_keys = [
        F.coalesce("order_time", "checkout_time").desc(),
        is_checkout,
        "event_id",
    ]
    order = F.when(~is_checkout, F.struct("order_time", "order_id"))
    with_next = with_preceding_aggregate(
        events, "next", F.min, order, group=["user_id"], order=sort_keys
    )
    in_window = F.col("next.order_time") <= F.col("checkout_time") + F.lit(MATCH_WINDOW)
    matched = with_next.filter(is_checkout).withColumn(
        "next", F.when(in_window, F.col("next"))
    )
    return matched.select(*_CHECKOUT_COLUMNS, "next.order_id", "next.order_time")


def _read_match_candidates(
    warehouse: Warehouse, table: Table, df: DataFrame, start: Column
) -> DataFrame:
    """Read rows for the users in the cached ``df`` from periods overlapping their match windows."""
    bounds = F.array(
        *map(warehouse.settings.period_of, (start, start + F.lit(MATCH_WINDOW)))
    )
    periods = [row[0] for row in df.select(F.explode(bounds)).distinct().collect()]
    return filter_by_keys(warehouse.stored_rows(table, periods), df.select("user_id"))


def stream_checkout_to_order(
    warehouse: Warehouse, clicks: DataFrame, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of matched and abandoned checkouts, whichever side arrives first."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        new_orders = batch_df.filter(F.isnotnull("order_id"))
        order_times = new_orders.groupBy("user_id", "order_time").agg(
            F.min("order_id").alias("order_id")
        )
        warehouse.append(ORDER_TIMES, order_times, load_id)

        new_checkouts = (
            CLICKS.first(batch_df.filter(F.isnull("order_id")))
            .filter((fold("event_type") == "checkout_start") & is_present("user_id"))
            .select(
                "event_id", "user_id", F.col("event_timestamp").alias("checkout_time")
            )
        )
        window_start = F.col("order_time") - F.lit(MATCH_WINDOW)
        existing = CHECKOUTS.fold(
            _read_match_candidates(warehouse, CHECKOUTS, new_orders, window_start)
        )
        with cached(
            new_checkouts.union(existing.select(*_CHECKOUT_COLUMNS)).distinct()
        ) as checkouts:
            candidates = _read_match_candidates(
                warehouse, ORDER_TIMES, checkouts, F.col("checkout_time")
            )
            matched = match_checkouts(checkouts, candidates)
            changed = matched.subtract(existing.select(*CHECKOUTS.columns))
            warehouse.append(CHECKOUTS, changed, load_id)

    order_events = valid_order_lines(orders).select(
        F.col("customer_id").alias("user_id"),
        "order_id",
        F.col("order_timestamp").alias("order_time"),
    )
    events = watermarked_clicks(clicks).unionByName(
        order_events, allowMissingColumns=True
    )
    return run_stateful_stream(warehouse, "checkouts", events, write_batch, every)
