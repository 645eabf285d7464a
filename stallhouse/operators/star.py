"""Star schema fact tables and the sales view built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.functions.times import date_of, time_of_day
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.rows import latest_row_per_key
from stallhouse.vocabulary import ORDER_KEYS

# Ascending tiebreakers for duplicates with the same load time.
_ORDER_TIEBREAKERS = (
    "product_id",
    "quantity",
    "unit_price",
    "customer_id",
    "status",
    "order_timestamp",
)
_CLICK_TIEBREAKERS = ("session_id", "user_id", "url", "event_type", "event_timestamp")


def deduplicate_orders(valid_orders: DataFrame, grain: str = "order") -> DataFrame:
    """Keep the most recently loaded row per order, or per order and product at grain 'line'.

    Grain 'order' drops an order's other products and therefore understates sales.
    """
    key = ORDER_KEYS[grain]
    tiebreakers = [name for name in _ORDER_TIEBREAKERS if name not in key]
    return latest_row_per_key(valid_orders, key, "load_datetime", tiebreakers)


def deduplicate_clicks(valid_clicks: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each click event."""
    return latest_row_per_key(
        valid_clicks, ["event_id"], "load_datetime", _CLICK_TIEBREAKERS
    )


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Add ``total_price``, using the unit price on the order, and the order date parts."""
    order_date = date_of("order_timestamp")
    return orders.withColumns(
        {
            "total_price": F.col("quantity") * F.col("unit_price"),
            "order_year": F.year(order_date),
            "order_month": F.month(order_date),
            "order_day": F.dayofmonth(order_date),
        }
    )


def build_order_fact(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich orders with measures and the product's current seller (null if unknown)."""
    return with_order_measures(
        join_dimension(orders, products.select("product_id", "seller_id"), "product_id")
    )


def build_click_fact(clicks: DataFrame) -> DataFrame:
    """Enrich clicks with the event date and time of day."""
    return clicks.withColumns(
        {
            "event_date": date_of("event_timestamp"),
            "event_time": time_of_day(F.col("event_timestamp")),
        }
    )


def sales_by_seller(
    sellers: DataFrame, orders: DataFrame, grain: str = "order"
) -> DataFrame:
    """Aggregate sales, orders and distinct customers per seller (null, 0, 0 if it has no orders).

    Cancelled and returned orders are included. The fact table is aggregated before the seller join,
    so a skewed seller's rows are distributed across tasks by customer. At grain 'order' each row is
    a distinct order, which avoids a second distinct count.
    """
    total_orders = F.count("*") if grain == "order" else F.count_distinct("order_id")
    totals = orders.groupBy("seller_id").agg(
        F.sum("total_price").alias("total_sales"),
        total_orders.alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return sellers.join(totals, "seller_id", "left").select(
        "seller_id",
        F.col("name").alias("seller_name"),
        "total_sales",
        zero_if_null("total_orders").alias("total_orders"),
        zero_if_null("unique_customers").alias("unique_customers"),
    )
