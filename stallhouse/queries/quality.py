"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.text import is_present
from stallhouse.reports import catalog, drift, quality
from stallhouse.reports.quality import ForeignKeyIds
from stallhouse.sources.marketplace import open_marketplace
from stallhouse.sources.messages import read_order_events
from stallhouse.tables import Table

_FACT_TABLES = (tables.BRONZE_ORDERS, tables.BRONZE_CLICKSTREAM)


def _read_bronze_tables(
    spark: SparkSession, location: str, *wanted: Table
) -> dict[Table, DataFrame]:
    market = open_marketplace(spark, location)
    return {table: market.bronze(table) for table in wanted}


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count the bronze rows that would violate each silver table constraint.

    This shows what validation filters out before silver. Rules with no violations are included.
    """
    bronze_dfs = _read_bronze_tables(
        spark, location, *_FACT_TABLES, tables.BRONZE_PRODUCT, tables.BRONZE_SELLER
    )
    return quality.constraint_violations(bronze_dfs)


def seller_data_quality(spark: SparkSession, location: str) -> DataFrame:
    """Report data quality issues in product rows by seller and snapshot.

    This identifies which sellers need to fix which columns. Rows without a seller are grouped
    together.
    """
    market = open_marketplace(spark, location)
    return quality.seller_data_quality(market.bronze(tables.BRONZE_PRODUCT))


def feed_health(
    spark: SparkSession, location: str, inputs: str | None = None
) -> DataFrame:
    """Summarise each catalogue endpoint's responses and whether it is currently failing.

    Products remain current when their feed fails, so an outage is not visible anywhere else.
    Warehouses do not store responses, so for a warehouse they are read from the ``inputs`` folder.
    """
    return quality.feed_health(
        open_marketplace(spark, location, inputs).input("catalog_responses")
    )


def source_schema_drift(
    spark: SparkSession, location: str, inputs: str | None = None
) -> DataFrame:
    """Report the fields and types in each JSON source per day, and when they were first seen.

    The loads ignore unknown fields, so new fields and type changes are only visible here.
    """
    market = open_marketplace(spark, location, inputs)
    sources = ("order_messages", "click_messages", "catalog_responses")
    return drift.source_schema_drift(*map(market.input, sources))


def load_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count each day's bronze order and click rows as rejected, superseded or kept.

    The three counts always sum to the daily total, explaining why silver is smaller than bronze.
    """
    return quality.load_reconciliation(
        _read_bronze_tables(spark, location, *_FACT_TABLES)
    )


def ingestion_lag(spark: SparkSession, location: str) -> DataFrame:
    """Report the daily bronze ingestion lag for orders and clicks.

    Data freshness is measured using the first delivery of each id. Percentiles are exact, and an
    event counts as late after one minute.
    """
    return quality.ingestion_lag(_read_bronze_tables(spark, location, *_FACT_TABLES))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys in orders, clicks and products that have no matching dimension row.

    The loads do not enforce referential integrity, so these rows silently drop out of reports.
    Each id is labelled 'rejected' (failed validation) or 'unknown' (also missing from bronze).
    """
    market = open_marketplace(spark, location)
    lines = market.lines()
    products = market.products()
    customer_ids = (
        market.complete_customers().select("customer_id"),
        market.bronze(tables.BRONZE_CUSTOMER).select("customer_id"),
    )
    product_ids = (
        products.select("product_id"),
        market.bronze(tables.BRONZE_PRODUCT).select(F.trim("product_id")),
    )
    seller_ids = (
        market.sellers().select("seller_id"),
        market.bronze(tables.BRONZE_SELLER).select(F.trim("seller_id")),
    )
    user_ids = market.clicks().filter(is_present("user_id")).select("user_id")
    foreign_keys = {
        "order_product": ForeignKeyIds(lines.select("product_id"), *product_ids),
        "order_customer": ForeignKeyIds(lines.select("customer_id"), *customer_ids),
        "product_seller": ForeignKeyIds(products.select("seller_id"), *seller_ids),
        "click_user": ForeignKeyIds(user_ids, *customer_ids),
    }
    return quality.orphan_references(foreign_keys)


def order_total_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Find order messages whose stated total does not match the sum of their items.

    Bronze does not store the total, so this check reads the messages. Messages with an invalid
    item are skipped.
    """
    messages = open_marketplace(spark, location).order_messages()
    return quality.order_total_mismatches(read_order_events(messages))


def price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find valid catalogue prices that differ from the product median by a factor of five or more.

    Validation does not catch a misplaced decimal point. The median requires at least three rows.
    """
    return catalog.price_outliers(
        open_marketplace(spark, location).bronze(tables.BRONZE_PRODUCT)
    )
