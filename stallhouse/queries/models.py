"""ML model queries. Models and tables are saved to the shared scratch directory by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.models import categories, demand, feed_anomalies, lapse, segments
from stallhouse.plans.summaries import store_recommendations
from stallhouse.queries.calendar import FORECAST_QUARTER, MIGRATION_TIME, YEAR_START
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.reports.customers import customer_totals
from stallhouse.session import scratch_path
from stallhouse.sources.marketplace import open_marketplace


def product_category_model(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Predict a category from the product name, for both labelled and unlabelled products.

    Products without a valid category never reach silver, so the predictions help sellers fix them.
    The 'test' rows are held out from training for evaluation.
    """
    market = open_marketplace(spark, location)
    return categories.suggest_categories(
        market.products(),
        market.bronze(tables.BRONZE_PRODUCT),
        model_path or scratch_path(spark, "category-model"),
    )


def customer_lapse_model(
    spark: SparkSession,
    location: str,
    as_of: datetime = YEAR_START,
    model_path: str | None = None,
) -> DataFrame:
    """Return each customer's churn probability (no orders after ``as_of``) and actual outcome.

    Identifies customers for win-back campaigns. Features use only events before ``as_of``, and the
    'test' rows are held out from training.
    """
    market = open_marketplace(spark, location)
    model_path = model_path or scratch_path(spark, "lapse-model")
    return lapse.predict_churn(
        market.valid_orders(), market.valid_clicks(), as_of, model_path
    )


def customer_segments(
    spark: SparkSession, location: str, as_of: datetime = MIGRATION_TIME
) -> DataFrame:
    """Group customers with orders into five RFM (recency, frequency, monetary value) segments.

    Segments are intended for targeting. Segment numbers are labels and do not imply a ranking.
    """
    totals = customer_totals(open_marketplace(spark, location).lines(), as_of.date())
    return segments.segment_customers(totals)


def product_recommendations(
    spark: SparkSession, location: str, as_of: datetime = YEAR_START
) -> DataFrame:
    """Recommend ten catalogue products per customer, based on purchases before ``as_of``.

    Recommendations are ranked best first and exclude products the customer has already bought.
    """
    market = open_marketplace(spark, location)
    return store_recommendations(
        create_scratch_warehouse(market.raw), market.orders("line"), as_of
    )


def seller_demand_forecast(
    spark: SparkSession, location: str, as_of: datetime = FORECAST_QUARTER
) -> DataFrame:
    """Return each seller's forecast and actual orders for the quarter starting at ``as_of``.

    The previous quarter is included as a naive baseline.
    """
    order_lines = open_marketplace(spark, location).orders("line")
    return demand.forecast_seller_demand(order_lines, as_of.date())


def seller_feed_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Score each seller's snapshots by their deviation from that seller's typical feed.

    Detects anomalies that row-level validation cannot, such as a truncated feed or all prices
    given in cents.
    """
    market = open_marketplace(spark, location)
    profiles = feed_anomalies.build_feed_profiles(
        market.bronze(tables.BRONZE_PRODUCT), market.bronze(tables.BRONZE_SELLER)
    )
    return feed_anomalies.detect_feed_anomalies(profiles)
