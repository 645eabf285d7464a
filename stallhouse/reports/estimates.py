"""Approximate aggregates from bounded-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.text import fold, is_present, page_of
from stallhouse.operators.joins import join_dimension

# A theta sketch keeps the 2**13 lowest hashes (at most 64 KiB). It is exact up to that cardinality,
# has a standard error of about 1.1% above it, and is independent of row order.
_SKETCH_LOG_SIZE = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, _SKETCH_LOG_SIZE))


def customer_sketches(seller_lines: DataFrame) -> DataFrame:
    """Build an ``order_lines`` count and a ``customers`` theta sketch per seller and year."""
    return (
        seller_lines.filter(F.isnotnull("seller_id"))
        .groupBy("seller_id", "order_year")
        .agg(
            F.count("*").alias("order_lines"),
            F.theta_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("customers"),
        )
    )


def _merge_sketches(sketches: DataFrame, *group_keys: str) -> DataFrame:
    return sketches.groupBy("seller_id", *group_keys).agg(
        F.sum("order_lines").alias("order_lines"),
        _estimate_distinct_count("customers").alias("approx_customers"),
    )


def customers_in_years(sketches: DataFrame, years: Collection[int]) -> DataFrame:
    """Return each seller's line count and estimated distinct customers across the given years."""
    return _merge_sketches(sketches.filter(F.col("order_year").isin(list(years))))


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Return each seller's line count and estimated distinct customers per year and for 'all' years."""
    periods = F.explode(F.array(F.col("order_year").cast("string"), F.lit("all")))
    return _merge_sketches(sketches.withColumn("sales_period", periods), "sales_period")


def active_users(clicks: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct known users, exploding only the daily sketches."""
    daily_sketches = (
        clicks.filter(is_present("user_id"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg("user_id", _SKETCH_LOG_SIZE).alias("users"),
        )
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", day_offsets)
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            _estimate_distinct_count("users").alias("monthly_users"),
        )
        .filter(F.isnotnull("events"))
    )


def line_value_quantiles(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line value per product category."""
    categories = products.select("product_id", fold("category").alias("category"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    values = F.percentile_approx(
        "total_price", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        join_dimension(lines, categories, "product_id")
        .fillna({"category": "unknown"})
        .groupBy("category")
        .agg(
            F.count("*").alias("order_lines"),
            *(values[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_pages(clicks: DataFrame, share: float = 0.001) -> DataFrame:
    """All pages with at least ``share`` of the clicks, and none with less than half of that.

    The frequent-items sketch is sized so that a count is off by less than a quarter of ``share``.
    Pages are reported from three quarters of it, which leaves that margin on both sides.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    summary = clicks.select(page_of("url").alias("page")).agg(
        F.expr(f"approx_top_k(page, {top_k}, {max_items_tracked})").alias("pages"),
        F.count("*").alias("total_clicks"),
    )
    pages = summary.select(
        F.inline("pages").alias("page", "approx_clicks"), "total_clicks"
    )
    return pages.filter(F.col("approx_clicks") >= 0.75 * share * F.col("total_clicks"))
