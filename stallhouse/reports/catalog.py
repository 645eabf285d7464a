"""Reports on products and sellers over time."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.logic import join_matching_names
from stallhouse.functions.numbers import zero_if_null, safe_divide
from stallhouse.functions.times import date_of, instant
from stallhouse.operators.cleaning import PRODUCT_RULES, get_valid_rows
from stallhouse.operators.history import (
    PRODUCTS,
    get_daily_snapshots,
    is_valid_at,
    join_as_of,
    merge_consecutive_versions,
)
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.ordered import exact_quantiles
from stallhouse.session import materialize
from stallhouse.tables import PRODUCT_COLUMNS


def _next_snapshot_days(bronze: DataFrame) -> DataFrame:
    """Pair each ``load_date`` with its ``next_date`` (null if last). At most one row per day."""
    load_dates = bronze.select(date_of("load_datetime").alias("day")).distinct()
    sorted_dates = load_dates.agg(F.sort_array(F.collect_list("day")).alias("days"))
    next_dates = F.slice("days", 2, F.size("days"))
    date_pairs = sorted_dates.select(F.inline(F.arrays_zip("days", next_dates)))
    return date_pairs.toDF("load_date", "next_date")


def _old_and_new_states(bronze: DataFrame) -> DataFrame:
    """Return each product's previous (``old``) and current (``new``) state per snapshot date."""
    state = F.struct(PRODUCTS.compared_values.alias("values"), "unit_price").alias(
        "state"
    )
    load_date = F.date_sub(date_of("valid_from"), 1).alias("load_date")
    snapshots = get_daily_snapshots(bronze, PRODUCTS).select(
        load_date, "product_id", state
    )

    def get_state(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("state")))

    return (
        join_dimension(snapshots, _next_snapshot_days(bronze), "load_date")
        .unpivot(["product_id", "state"], ["load_date", "next_date"], "role", "day")
        .filter(F.isnotnull("day"))
        .groupBy("product_id", F.col("day").alias("load_date"))
        .agg(get_state("next_date").alias("old"), get_state("load_date").alias("new"))
    )


def catalog_snapshot_changes(bronze: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive daily snapshots."""
    change_conditions = {
        name: F.col(f"old.values.{name}") != F.col(f"new.values.{name}")
        for name in PRODUCT_COLUMNS
        if name in PRODUCTS.tracked
    }
    is_changed = F.col("old.values") != F.col("new.values")
    change_type = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    changes = _old_and_new_states(bronze).select(
        "load_date",
        "product_id",
        change_type.when(is_changed, "changed").alias("change_type"),
        F.when(is_changed, join_matching_names(change_conditions)).alias(
            "changed_columns"
        ),
        F.col("old.unit_price").alias("old_price"),
        F.col("new.unit_price").alias("new_price"),
    )
    return changes.filter(F.isnotnull("change_type"))


def catalog_as_of(
    product_history: DataFrame, seller_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time view of products and their sellers as recorded at ``as_of``."""
    is_effective = is_valid_at(instant(as_of))
    sellers = seller_history.filter(is_effective).select(
        "seller_id",
        F.col("name").alias("seller_name"),
        F.col("status").alias("seller_status"),
    )
    catalog = join_dimension(product_history.filter(is_effective), sellers, "seller_id")
    return catalog.select(
        *PRODUCT_COLUMNS, "valid_from", "seller_name", "seller_status"
    )


def seller_status_periods(seller_history: DataFrame) -> DataFrame:
    """Return each seller's contiguous status periods, each with the previous status."""
    duration = F.col("valid_to") - F.col("valid_from")
    return merge_consecutive_versions(
        seller_history, "seller_id", F.rtrim("status")
    ).select(
        "seller_id",
        F.col("valid_from").alias("spell_start"),
        F.col("valid_to").alias("spell_end"),
        F.col("state").alias("status"),
        F.col("previous_state").alias("previous_status"),
        F.extract(F.lit("DAY"), duration).alias("spell_days"),
    )


def stock_out_periods(product_history: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's out-of-stock periods with totals for the orders placed during them."""
    stock_outs = merge_consecutive_versions(
        product_history, "product_id", F.col("stock") == 0
    ).filter("state")
    stock_outs = materialize(
        stock_outs.select("product_id", "valid_from", "valid_to", "seller_id")
    )
    order_totals = (
        join_as_of(lines, stock_outs, "product_id", "order_timestamp")
        .filter(F.isnotnull("valid_from"))
        .groupBy("product_id", "valid_from")
        .agg(F.count("*").alias("order_lines"), F.sum("quantity").alias("units"))
    )
    return (
        stock_outs.join(order_totals, ["product_id", "valid_from"], "left")
        .fillna(0)
        .withColumnsRenamed({"valid_from": "spell_start", "valid_to": "spell_end"})
    )


def stock_cover(
    products: DataFrame, lines: DataFrame, as_of: datetime, lookback_days: int = 90
) -> DataFrame:
    """Compute each product's stock value and days of cover, using sales over ``lookback_days``."""
    order_time = F.col("order_timestamp")
    is_recent = (order_time >= instant(as_of - timedelta(days=lookback_days))) & (
        order_time < instant(as_of)
    )
    recent_sales = (
        lines.filter(is_recent)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    return products.join(recent_sales, "product_id", "left").select(
        *("product_id", "seller_id", "stock"),
        (F.col("stock") * F.col("unit_price")).alias("stock_value"),
        zero_if_null("units_sold").alias("units_sold"),
        safe_divide(F.col("stock") * lookback_days, "units_sold").alias(
            "days_of_cover"
        ),
    )


def price_outliers(bronze: DataFrame, factor: int = 5, min_rows: int = 3) -> DataFrame:
    """Find valid prices at least ``factor`` times higher or lower than the product's median."""
    price_counts = materialize(
        get_valid_rows(bronze, PRODUCT_RULES)
        .groupBy(
            "product_id", date_of("load_datetime").alias("load_date"), "unit_price"
        )
        .count()
    )
    # Compute medians only for the few products whose price range is wide enough for an outlier.
    has_wide_range = (F.max("unit_price") >= F.min("unit_price") * factor) & (
        F.sum("count") >= min_rows
    )
    candidates = (
        price_counts.groupBy("product_id")
        .agg(has_wide_range.alias("wide"))
        .filter("wide")
    )
    price_counts = join_dimension(price_counts, candidates, "product_id", "semi")
    histogram = price_counts.groupBy("product_id", "unit_price").agg(
        F.sum("count").alias("count")
    )
    medians = exact_quantiles(
        histogram, ["product_id"], "unit_price", {"median_price": Fraction(1, 2)}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    classified_prices = join_dimension(
        price_counts.drop("count"), medians, "product_id"
    ).withColumn("direction", direction)
    return classified_prices.filter(F.isnotnull("direction"))
