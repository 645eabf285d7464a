"""Sales reports. ``lines`` is the order fact table at line grain; all statuses are included."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null, safe_divide
from stallhouse.functions.text import is_one_of
from stallhouse.functions.times import month_of
from stallhouse.operators.baskets import find_frequent_pairs
from stallhouse.operators.history import join_as_of
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.star import deduplicate_orders, with_order_measures
from stallhouse.session import materialize

# Rollup level names by grouping ID (the bit mask of the columns not grouped by).
_ROLLUP_LEVELS = {0b000: "country", 0b001: "category", 0b011: "year", 0b111: "total"}


def _sales_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("total_price"))))


def _total_sales() -> Column:
    return F.sum("total_price").alias("total_sales")


def seller_monthly_sales(seller_lines: DataFrame) -> DataFrame:
    """Return monthly sales per seller, with the previous calendar month's sales and a running total."""
    monthly_sales = (
        seller_lines.filter(F.isnotnull("seller_id"))
        .groupBy("seller_id", month_of("order_timestamp").alias("sales_month"))
        .agg(
            _total_sales(),
            _sales_where(is_one_of("status", ["CANCELLED"])).alias("cancelled_sales"),
            _sales_where(is_one_of("status", ["RETURNED"])).alias("returned_sales"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("sales_month")
    is_consecutive = F.lag("sales_month").over(seller_window) == F.add_months(
        "sales_month", -1
    )
    return monthly_sales.withColumns(
        {
            "previous_sales": F.when(
                is_consecutive, F.lag("total_sales").over(seller_window)
            ),
            "running_sales": F.sum("total_sales").over(seller_window),
        }
    )


def sales_rollup(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up sales by year, category and country. Unmatched IDs are grouped under 'unknown'."""
    for dimension, join_key, attribute in (
        (products, "product_id", "category"),
        (customers, "customer_id", "country"),
    ):
        lookup = dimension.select(join_key, F.lower(F.trim(attribute)).alias(attribute))
        lines = join_dimension(lines, lookup, join_key).fillna({attribute: "unknown"})
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == mask, name)
            for mask, name in _ROLLUP_LEVELS.items()
        )
    )
    totals = lines.rollup("order_year", "category", "country").agg(
        _total_sales(),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("total_orders"),
        level.alias("level_name"),
    )
    return totals.select("level_name", *totals.columns[:-1])


def top_products_per_seller(
    lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each seller's best-selling products and their share of the seller's sales.

    Seller totals are joined after ranking. Computing them in a second window would prevent Spark
    from limiting each task to its top rows before the shuffle.
    """
    sales = lines.groupBy("product_id").agg(
        _total_sales(), F.sum("quantity").alias("units")
    )
    sales = materialize(
        sales.join(products.select("product_id", "seller_id", "name"), "product_id")
    )
    rank_window = Window.partitionBy("seller_id").orderBy(
        F.desc("total_sales"), "product_id"
    )
    ranked = sales.withColumn("sales_rank", F.row_number().over(rank_window))
    seller_totals = sales.groupBy("seller_id").agg(
        F.sum("total_sales").alias("seller_sales")
    )
    return (
        ranked.filter(F.col("sales_rank") <= top_n)
        .join(seller_totals, "seller_id")
        .select(
            *("seller_id", "sales_rank", "product_id", "name", "total_sales", "units"),
            safe_divide("total_sales", "seller_sales").alias("sales_share"),
        )
    )


def order_grain_loss(clean_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Measure the sales per seller that a fact table omits at order grain compared with line grain."""
    lines = deduplicate_orders(clean_orders, "line")
    both_grains = lines.withColumn("is_line", F.lit(True)).union(
        deduplicate_orders(lines, "order").withColumn("is_line", F.lit(False))
    )
    per_product = (
        with_order_measures(both_grains)
        .groupBy("product_id", "is_line")
        .agg(F.count("*").alias("rows"), F.sum("total_price").alias("total_price"))
    )
    is_line = F.col("is_line")
    return (
        join_dimension(
            per_product, products.select("product_id", "seller_id"), "product_id"
        )
        .groupBy("seller_id")
        .agg(
            F.sum(F.when(is_line, F.col("rows"))).alias("line_rows"),
            _sales_where(is_line).alias("line_sales"),
            zero_if_null(F.sum(F.when(~is_line, F.col("rows")))).alias("order_rows"),
            _sales_where(~is_line).alias("order_sales"),
        )
        .withColumn("lost_sales", F.col("line_sales") - F.col("order_sales"))
        .withColumn("lost_share", safe_divide("lost_sales", "line_sales"))
    )


def sales_at_order_time(
    lines: DataFrame, product_history: DataFrame, seller_history: DataFrame
) -> DataFrame:
    """Aggregate sales by the product's seller and that seller's status, both as of the order time."""
    owners = product_history.select(
        "product_id",
        "seller_id",
        F.col("unit_price").alias("list_price"),
        "valid_from",
        "valid_to",
    )
    statuses = seller_history.select(
        "seller_id", F.rtrim("status").alias("seller_status"), "valid_from", "valid_to"
    )
    for history, join_key in ((owners, "product_id"), (statuses, "seller_id")):
        lines = join_as_of(lines, materialize(history), join_key, "order_timestamp")
        lines = lines.drop("valid_from", "valid_to")
    return lines.groupBy("seller_id", "seller_status").agg(
        F.count("*").alias("order_lines"),
        F.count_distinct("order_id").alias("total_orders"),
        _total_sales(),
        F.count_if(F.col("unit_price") != F.col("list_price")).alias("off_price_lines"),
    )


def seller_fulfilment(
    clean_orders: DataFrame,
    products: DataFrame,
    shipping_sla: timedelta = timedelta(days=3),
) -> DataFrame:
    """Count each seller's order lines by status reached, and those shipped within the SLA.

    The fact tables hold one status per line, so this reads every status update. A line's ship time
    is the load time of its first SHIPPED record. A line is open if it was only ever PLACED.
    """
    later_statuses = {
        "shipped": "SHIPPED",
        "cancelled": "CANCELLED",
        "returned": "RETURNED",
    }
    status_times = [
        F.min(F.when(is_one_of("status", [status]), F.col("load_datetime"))).alias(name)
        for name, status in later_statuses.items()
    ]
    lines = clean_orders.groupBy("order_id", "product_id").agg(
        (F.min("order_timestamp") + F.lit(shipping_sla)).alias("due"), *status_times
    )
    counts = {
        "order_lines": F.count("*"),
        "open_lines": F.count_if(F.coalesce(*later_statuses).isNull()),
        **{f"{name}_lines": F.count(name) for name in later_statuses},
        "on_time_lines": F.count_if(F.col("shipped") <= F.col("due")),
    }
    return (
        lines.groupBy("product_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(products.select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("on_time_rate", safe_divide("on_time_lines", "shipped_lines"))
    )


def products_bought_together(clean_orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders and compute their lift."""
    items = materialize(clean_orders.select("order_id", "product_id").distinct())
    basket_count = items.agg(F.count_distinct("order_id")).scalar()
    support = items.groupBy("product_id").count()
    pairs = find_frequent_pairs(items.toDF("basket", "item"), min_orders)
    pairs = pairs.toDF("product_a", "product_b", "orders_both")
    for side in ("a", "b"):
        pairs = join_dimension(
            pairs, support.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    lift = safe_divide("orders_both", "orders_a") * basket_count / F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
