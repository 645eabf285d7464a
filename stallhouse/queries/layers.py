"""Queries for the cleaned data, the star schema and the sales view."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.operators import cleaning, star
from stallhouse.sources.marketplace import open_marketplace


def clean_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return valid order lines with parsed numbers and timestamps, including duplicates.

    Bronze stores these as strings so that malformed values can be ingested; only valid rows are
    eligible for silver. IDs and status are unchanged and are not checked against any dimension.
    """
    return open_marketplace(spark, location).valid_orders()


def clean_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Return valid clicks with parsed timestamps, including duplicates.

    These rows are eligible for silver. Anonymous clicks are valid; URLs longer than 1000 characters
    are not.
    """
    return open_marketplace(spark, location).valid_clicks()


def clean_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return customers with complete records.

    Values are unchanged. Erased customers are incomplete, which excludes them from later loads.
    """
    return open_marketplace(spark, location).complete_customers()


def clean_products(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct valid product record with its latest load time.

    Feeds send full snapshots, so most rows are duplicates. IDs and names are trimmed and the price
    is parsed before deduplication.
    """
    return cleaning.clean_products(
        open_marketplace(spark, location).bronze(tables.BRONZE_PRODUCT)
    )


def clean_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct valid seller record with its latest load time.

    Feeds send full snapshots, so most rows are duplicates. The ID and name are trimmed and the
    status is lowercased before deduplication.
    """
    return cleaning.clean_sellers(
        open_marketplace(spark, location).bronze(tables.BRONZE_SELLER)
    )


def gold_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's current attributes, or nulls if the customer was erased.

    Includes updates from later order messages. The street address is never published because
    analysts do not need it.
    """
    return open_marketplace(spark, location).customers()


def gold_products(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's latest valid seller, name, category, price and stock.

    Products that are missing or invalid in later feeds are retained so past orders keep a seller.
    """
    return open_marketplace(spark, location).products()


def gold_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Return each seller's latest valid name, category and status.

    Sellers that are pending, suspended or missing from later feeds are retained so their past sales
    can still be reported.
    """
    return open_marketplace(spark, location).sellers()


def gold_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return the order fact table with one row per order.

    Each order is represented by its most recently loaded valid line, with that line's price and the
    product's current seller. The seller is null if the product is unknown.
    """
    return open_marketplace(spark, location).orders("order")


def gold_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the order fact table with one row per order and product.

    Unlike ``gold_orders``, it retains all sales, so most reports use it. A redelivered line
    replaces the earlier record; quantities are not summed.
    """
    return open_marketplace(spark, location).orders("line")


def gold_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Return the click fact table with one row per event.

    Brokers can redeliver events, so deduplication keeps the most recently loaded valid record.
    """
    return open_marketplace(spark, location).clicks()


def sales_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Return total sales, order count and distinct customer count for each seller.

    This is the warehouse's primary report. Orders of every status are attributed to the product's
    current seller. A seller with no orders has null sales and zero counts.
    """
    market = open_marketplace(spark, location)
    return star.sales_by_seller(market.sellers(), market.orders(), market.order_grain)
