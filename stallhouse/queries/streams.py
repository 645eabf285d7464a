"""Queries that run each streaming job to completion in a scratch warehouse and read its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.operators.star import deduplicate_clicks
from stallhouse.plans.setup import HISTORY_LOAD_ID
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.session import run_in_parallel
from stallhouse.sources.marketplace import Marketplace
from stallhouse.sources.raw import RawTables
from stallhouse.streaming import (
    alerts,
    bronze,
    checkouts,
    event_time,
    sales,
    silver,
    stock,
    traffic,
    visits,
)


def stream_orders_to_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw order lines that the order stream appends to bronze.

    Each message item becomes one row of unvalidated strings. Duplicate and late deliveries are
    retained so they can be deduplicated in silver.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    bronze.stream_orders_to_bronze(warehouse, raw.stream("order_messages"))
    return warehouse.read(tables.BRONZE_ORDERS)


def stream_customers_to_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Return the bronze customer table after the order stream inserts new customers.

    Orders are the only source of customers. The first message for each id is used and existing rows
    are never updated, which also prevents an erased customer from being restored.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw, tables.BRONZE_CUSTOMER)
    bronze.stream_orders_to_bronze(warehouse, raw.stream("order_messages"))
    return warehouse.read(tables.BRONZE_CUSTOMER)


def stream_clicks_to_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw clicks that the click stream appends to bronze.

    The user agent and IP address are personal data with no downstream use, and are never stored.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    bronze.stream_clicks_to_bronze(warehouse, raw.stream("click_messages"))
    return warehouse.read(tables.BRONZE_CLICKSTREAM)


def stream_dead_letters(spark: SparkSession, location: str) -> DataFrame:
    """Return the messages and rows dead-lettered by both bronze streams, with rejection reasons.

    A bad message must neither fail the stream nor be dropped silently.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    stream_jobs = [
        partial(
            bronze.stream_orders_to_bronze, warehouse, raw.stream("order_messages")
        ),
        partial(
            bronze.stream_clicks_to_bronze, warehouse, raw.stream("click_messages")
        ),
    ]
    run_in_parallel(spark, stream_jobs)
    return warehouse.read(bronze.DEAD_LETTERS)


def stream_silver_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Return the events the click stream appends to a silver table seeded with click history.

    This makes clicks available before the daily load. Only an event's first valid arrival is kept.
    """
    market = Marketplace(spark, location)
    warehouse = create_scratch_warehouse(market.raw)
    click_history = deduplicate_clicks(market.valid_clicks())
    click_history = click_history.withColumnRenamed(
        "load_datetime", "silver_load_datetime"
    )
    warehouse.append(tables.SILVER_CLICKSTREAM, click_history, HISTORY_LOAD_ID)
    silver.stream_silver_clicks(warehouse, market.raw.stream("click_messages"))
    return warehouse.read_other_loads(tables.SILVER_CLICKSTREAM, HISTORY_LOAD_ID)


def stream_adjust_event_times(spark: SparkSession, location: str) -> DataFrame:
    """Return streamed click event times after applying the late-arrival and out-of-order policies.

    The latest event time per broker partition is persisted across batches and restarts, so the
    result does not depend on batch boundaries.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    event_time.stream_adjust_event_times(warehouse, raw.stream("click_messages"))
    return warehouse.read(event_time.ADJUSTED_EVENTS)


def stream_sales_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Return running sales totals per seller from the order stream and the current catalogue.

    This makes today's sales available before the daily refresh. Orders are resent on every status
    change, so each product in an order is counted only on its first valid arrival.
    """
    market = Marketplace(spark, location)
    warehouse = create_scratch_warehouse(market.raw)
    warehouse.replace(tables.GOLD_PRODUCT, market.products())
    sales.stream_sales_by_seller(warehouse, market.raw.stream("order_messages"))
    return warehouse.read(sales.SALES_TOTALS)


def stream_traffic_windows(spark: SparkSession, location: str) -> DataFrame:
    """Count streamed clicks by type in one-hour windows that slide every 15 minutes.

    This feeds a traffic dashboard. A late event still counts in all four of its event-time windows.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    traffic.stream_traffic_windows(warehouse, raw.stream("click_messages"))
    return warehouse.read(traffic.TRAFFIC_WINDOWS)


def stream_user_visits(spark: SparkSession, location: str) -> DataFrame:
    """Sessionise each identified user's streamed clicks into visits by a 30-minute inactivity gap.

    Unlike session ids, visits track a user across devices. A late click can merge two visits.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    visits.stream_user_visits(warehouse, raw.stream("click_messages"))
    return warehouse.read(visits.VISITS)


def stream_checkout_to_order(spark: SparkSession, location: str) -> DataFrame:
    """Match each started checkout to the order placed within the next 30 minutes, if any.

    Unmatched checkouts are considered abandoned. Either event may arrive first, so an unmatched
    checkout can still be matched later.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    checkouts.stream_checkout_to_order(
        warehouse, raw.stream("click_messages"), raw.stream("order_messages")
    )
    return warehouse.read(checkouts.CHECKOUTS)


def stream_stock_levels(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's latest price, stock and availability from bronze and streamed feeds.

    This keeps availability current between daily refreshes. An older response never overwrites a
    newer one, and products missing from a feed are not deleted.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    stock.update_stock_levels(warehouse, raw.history(tables.BRONZE_PRODUCT))
    stock.stream_stock_levels(warehouse, raw.stream("catalog_responses"))
    return warehouse.read(stock.STOCK_LEVELS).drop("name", "category")


def stream_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return the alerts fired by the standard rules on the metric and audit streams.

    The result matches ``evaluate_alerts``, since a late row still counts toward its original
    evaluation window.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    alerts.stream_alerts(
        warehouse, raw.stream("metric_samples"), raw.stream("audit_events")
    )
    return warehouse.read(alerts.ALERT_EVENTS)
