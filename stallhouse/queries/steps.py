"""Individual job steps without their writes, for dry runs and row-level debugging.

A dry run against a warehouse starts from its stored data and reads pending messages, responses or
requests from the raw tables in the ``inputs`` folder.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.operators import history, joins, privacy, star
from stallhouse.operators.cleaning import clean_orders
from stallhouse.operators.constraints import violates_any
from stallhouse.queries.calendar import ERASURE_RUN, FIRST_REFRESH
from stallhouse.sources import messages
from stallhouse.sources.feeds import read_feed
from stallhouse.sources.marketplace import Marketplace, open_marketplace
from stallhouse.streaming.bronze import deduplicate_customer_candidates
from stallhouse.vocabulary import ERASED_ON_REQUEST, ORDER_KEYS


def _order_events(spark: SparkSession, location: str) -> DataFrame:
    return messages.read_order_events(
        open_marketplace(spark, location).order_messages()
    )


def _products_after_feeds(market: Marketplace, as_of: datetime) -> DataFrame:
    table = tables.BRONZE_PRODUCT
    feed_products = read_feed(market.input("catalog_responses"), "products").filter(
        "refusal IS NULL"
    )
    feed_products = feed_products.select(*table.columns)
    affected_ids = feed_products.union(market.unloaded(table)).select(
        F.trim("product_id").alias("product_id")
    )
    latest_products = history.get_latest_records(
        market.bronze(table).union(feed_products), history.PRODUCTS
    )
    affected_products = joins.filter_by_keys(latest_products, affected_ids.distinct())
    updates = affected_products.withColumn("valid_from", instant(as_of))
    return history.compute_scd2_changes(
        market.product_history(), updates, history.PRODUCTS
    )


def read_order_events(spark: SparkSession, location: str) -> DataFrame:
    """Return all parsed order messages, including malformed ones."""
    return _order_events(spark, location).select(
        *(*messages.ENVELOPE_COLUMNS, "readable", "order_id", "status", "event_time"),
        F.col("customer.id").alias("customer_id"),
        F.array_size("items").alias("item_count"),
    )


def read_click_events(spark: SparkSession, location: str) -> DataFrame:
    """Return all parsed click messages, including malformed ones."""
    return messages.read_click_events(
        open_marketplace(spark, location).input("click_messages")
    )


def flatten_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Explode order items into raw lines with message metadata, including lines bronze rejects."""
    return messages.flatten_order_items(_order_events(spark, location))


def extract_customers(spark: SparkSession, location: str) -> DataFrame:
    """Extract the customer from each parseable order message, with message metadata."""
    return messages.extract_customers(_order_events(spark, location))


def project_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Return each parseable click as a raw row with message metadata."""
    return messages.project_clicks(read_click_events(spark, location))


def drop_unwritable_rows(
    spark: SparkSession, location: str, inputs: str | None = None
) -> DataFrame:
    """Count the rows in pending messages that each bronze table would accept and reject."""
    market = open_marketplace(spark, location, inputs)
    orders = messages.read_order_events(market.order_messages())
    clicks = messages.read_click_events(market.input("click_messages"))
    incoming_dfs = {
        tables.BRONZE_ORDERS: messages.flatten_order_items(orders),
        tables.BRONZE_CUSTOMER: messages.extract_customers(orders),
        tables.BRONZE_CLICKSTREAM: messages.project_clicks(clicks),
    }
    counts = [
        df.withColumn("refused", violates_any(table.constraints)).agg(
            F.lit(table.entity).alias("table_name"),
            F.count_if(~F.col("refused")).alias("kept_rows"),
            F.count_if("refused").alias("dropped_rows"),
        )
        for table, df in incoming_dfs.items()
    ]
    return reduce(DataFrame.union, counts)


def insert_new_customers(
    spark: SparkSession, location: str, inputs: str | None = None
) -> DataFrame:
    """Return the customers that pending order messages would insert into bronze."""
    market = open_marketplace(spark, location, inputs)
    table = tables.BRONZE_CUSTOMER
    candidates = deduplicate_customer_candidates(
        messages.extract_customer_candidates(market.order_messages())
    ).select(*table.columns)
    return joins.unseen_rows(candidates, market.bronze(table), table.key)


def latest_order_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return deduplicated orders with their load timestamps."""
    return star.deduplicate_orders(open_marketplace(spark, location).valid_orders())


def latest_click_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return deduplicated click events with their load timestamps."""
    return star.deduplicate_clicks(open_marketplace(spark, location).valid_clicks())


def order_measures(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines with total price and date parts, before the seller lookup."""
    return open_marketplace(spark, location).lines()


def unseen_rows(
    spark: SparkSession, location: str, inputs: str | None = None
) -> DataFrame:
    """Return the orders the next silver load would insert once pending messages reach bronze."""
    market = open_marketplace(spark, location, inputs)
    unloaded_lines = clean_orders(market.unloaded(tables.BRONZE_ORDERS))
    pending_lines = messages.valid_order_lines(market.order_messages()).select(
        *unloaded_lines.columns
    )
    latest_orders = star.deduplicate_orders(
        unloaded_lines.union(pending_lines), market.order_grain
    )
    return joins.unseen_rows(
        latest_orders, market.loaded_orders(), ORDER_KEYS[market.order_grain]
    )


def changed_rows(
    spark: SparkSession,
    location: str,
    as_of: datetime = FIRST_REFRESH,
    inputs: str | None = None,
) -> DataFrame:
    """Return the SCD2 product versions that merging the pending feeds would expire."""
    changes = _products_after_feeds(open_marketplace(spark, location, inputs), as_of)
    expired = changes.filter(~F.col("is_current"))
    return expired.select(*tables.PRODUCT_COLUMNS, "valid_from", "valid_to")


def new_or_changed_rows(
    spark: SparkSession,
    location: str,
    as_of: datetime = FIRST_REFRESH,
    inputs: str | None = None,
) -> DataFrame:
    """Return the SCD2 product versions that merging the pending feeds would insert."""
    changes = _products_after_feeds(open_marketplace(spark, location, inputs), as_of)
    return changes.filter("is_new").select(*tables.PRODUCT_COLUMNS, "valid_from")


def inactive_customers(
    spark: SparkSession, location: str, as_of: datetime = ERASURE_RUN
) -> DataFrame:
    """Preview the customers the retention job would erase, since erasure is irreversible."""
    market = open_marketplace(spark, location)
    source_tables = (
        tables.BRONZE_CUSTOMER,
        tables.BRONZE_ORDERS,
        tables.BRONZE_CLICKSTREAM,
    )
    return privacy.find_inactive_customers(*map(market.bronze, source_tables), as_of)


def anonymise_customers(
    spark: SparkSession, location: str, inputs: str | None = None
) -> DataFrame:
    """Preview the bronze customers after pending erasure requests are applied."""
    market = open_marketplace(spark, location, inputs)
    customers = market.bronze(tables.BRONZE_CUSTOMER)
    return privacy.anonymise_customers(customers, market.input("erasure_requests"))


def purge_audit(
    spark: SparkSession,
    location: str,
    as_of: datetime = ERASURE_RUN,
    inputs: str | None = None,
) -> DataFrame:
    """Preview the erasure log after pending erasure requests are applied."""
    market = open_marketplace(spark, location, inputs)
    new_entries = privacy.purge_audit(
        market.input("erasure_requests"), ERASED_ON_REQUEST, as_of
    )
    return market.erasure_log().union(new_entries)
