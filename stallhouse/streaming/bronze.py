"""Ingest orders and clicks into bronze. Rejects are dead-lettered without failing the stream."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.operators.constraints import violates_any, drop_unwritable_rows
from stallhouse.operators.rows import first_row_per_key
from stallhouse.session import cached, run_in_parallel
from stallhouse.sources import messages as decoding
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.runner import run_stream
from stallhouse.tables import BRONZE_CLICKSTREAM, BRONZE_CUSTOMER, BRONZE_ORDERS, Table

# Message bodies are omitted: they may contain personal data that erasure would not cover.
DEAD_LETTERS = Table(
    "dead_letters.messages",
    {
        "stream_name": "string",
        "message_id": "bigint",
        "target": "string",
        "item_number": "int",
        "reason": "string",
    },
    appended=True,
)


def _to_dead_letters(
    df: DataFrame, stream_name: str, target: str, reason: Column
) -> DataFrame:
    item_number = F.col("item_number") if "item_number" in df.columns else F.lit(0)
    dead_letters = df.select(
        F.lit(stream_name), "message_id", F.lit(target), item_number, reason
    )
    return dead_letters.toDF(*DEAD_LETTERS.columns)


def _unreadable_dead_letters(events: DataFrame, stream_name: str) -> DataFrame:
    unreadable_df = events.filter(~F.col("readable"))
    return _to_dead_letters(unreadable_df, stream_name, "message", F.lit("unreadable"))


def _rejected_dead_letters(df: DataFrame, stream_name: str, table: Table) -> DataFrame:
    reason = F.lit("too_long")
    if table.key:
        reason = F.when(F.isnull(*table.key), "null_key").otherwise(reason)
    rejected_df = df.filter(violates_any(table.constraints))
    return _to_dead_letters(rejected_df, stream_name, table.entity, reason)


def _append_writable(
    warehouse: Warehouse, table: Table, df: DataFrame, load_id: str
) -> None:
    warehouse.append(table, drop_unwritable_rows(df, table.constraints), load_id)


def deduplicate_customer_candidates(candidates: DataFrame) -> DataFrame:
    """Return the earliest record per customer id among those that meet the bronze constraints."""
    valid_df = drop_unwritable_rows(candidates, BRONZE_CUSTOMER.constraints)
    return first_row_per_key(
        valid_df, BRONZE_CUSTOMER.key, ["load_datetime", "message_id"]
    )


def insert_new_customers(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert the first valid row per new id from the cached ``df``. Erased ids are not re-added."""
    warehouse.insert_unseen(
        BRONZE_CUSTOMER, deduplicate_customer_candidates(df), keys=df
    )


def store_orders(warehouse: Warehouse, messages: DataFrame, load_id: str) -> None:
    """Write the order lines, new customers and dead letters from a batch of order messages."""
    with cached(decoding.read_order_events(messages), at_once=True) as events:
        order_lines = decoding.flatten_order_items(events)
        customers = decoding.extract_customers(events)
        dead_letters = (
            _unreadable_dead_letters(events, "orders")
            .union(_rejected_dead_letters(order_lines, "orders", BRONZE_ORDERS))
            .union(_rejected_dead_letters(customers, "orders", BRONZE_CUSTOMER))
        )
        writes = [
            lambda: _append_writable(warehouse, BRONZE_ORDERS, order_lines, load_id),
            lambda: insert_new_customers(warehouse, customers),
            lambda: warehouse.append(DEAD_LETTERS, dead_letters, load_id),
        ]
        run_in_parallel(warehouse.spark, writes)


def store_clicks(warehouse: Warehouse, messages: DataFrame, load_id: str) -> None:
    """Write the clicks and dead letters from a batch of click messages."""
    with cached(decoding.read_click_events(messages), at_once=True) as events:
        clicks = decoding.project_clicks(events)
        dead_letters = _unreadable_dead_letters(events, "clickstream").union(
            _rejected_dead_letters(clicks, "clickstream", BRONZE_CLICKSTREAM)
        )
        writes = [
            lambda: _append_writable(warehouse, BRONZE_CLICKSTREAM, clicks, load_id),
            lambda: warehouse.append(DEAD_LETTERS, dead_letters, load_id),
        ]
        run_in_parallel(warehouse.spark, writes)


def stream_orders_to_bronze(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Decode each order message once and write bronze orders, bronze customers and dead letters."""
    write_batch = partial(store_orders, warehouse)
    return run_stream(warehouse, "orders_to_bronze", messages, write_batch, every)


def stream_clicks_to_bronze(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Decode each click message once and write the bronze clickstream and dead letters."""
    write_batch = partial(store_clicks, warehouse)
    return run_stream(warehouse, "clicks_to_bronze", messages, write_batch, every)
