"""Clickstream reports. A session's or user's events are aggregated, never collected in one task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import safe_divide
from stallhouse.functions.text import fold, is_present, page_of
from stallhouse.functions.times import date_of
from stallhouse.operators.graph import page_rank
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.ordered import with_preceding_aggregate
from stallhouse.session import materialize

PRODUCT_PAGE = "/product/"

_EVENT_ORDER = ("event_timestamp", "event_id")


def is_event_type(event_type: str) -> Column:
    """Check whether a click has the given event type, ignoring case and trailing spaces."""
    return fold("event_type") == event_type


def click_sessions(clicks: DataFrame) -> DataFrame:
    """Return each session's first known user, entry and exit pages, and event counts by type."""
    page_event = F.struct(*_EVENT_ORDER, "url")
    user_event = F.when(is_present("user_id"), F.struct(*_EVENT_ORDER, "user_id"))
    return clicks.groupBy("session_id").agg(
        F.min(user_event)["user_id"].alias("user_id"),
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.min(page_event)["url"].alias("entry_url"),
        F.max(page_event)["url"].alias("exit_url"),
        F.count_if(is_event_type("view_page")).alias("page_views"),
        F.count_if(is_event_type("add_to_cart")).alias("cart_adds"),
        F.count_if(is_event_type("checkout_start")).alias("checkouts"),
    )


def daily_funnel(clicks: DataFrame) -> DataFrame:
    """Count sessions per day that view a page, then add to the cart, then start a checkout.

    A session completes the funnel if and only if one of its cart events falls between its first
    view and its last checkout, so no sort is needed.
    """

    def get_event_time(event_type: str) -> Column:
        return F.when(is_event_type(event_type), F.col("event_timestamp"))

    sessions = clicks.groupBy("session_id").agg(
        F.min(date_of("event_timestamp")).alias("session_date"),
        F.min(get_event_time("view_page")).alias("first_view"),
        F.max(get_event_time("add_to_cart")).alias("last_cart"),
        F.max(get_event_time("checkout_start")).alias("last_checkout"),
    )
    cart_events = clicks.filter(is_event_type("add_to_cart"))
    checkout_counts = (
        join_dimension(
            cart_events,
            sessions.filter("first_view <= last_checkout"),
            "session_id",
            "inner",
        )
        .filter("event_timestamp BETWEEN first_view AND last_checkout")
        .groupBy("session_date")
        .agg(F.count_distinct("session_id").alias("checked_out"))
    )
    daily_counts = sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
    )
    funnel = daily_counts.join(checkout_counts, "session_date", "left").fillna(
        {"checked_out": 0}
    )
    return funnel.withColumn("checkout_rate", safe_divide("checked_out", "viewed"))


def product_views(clicks: DataFrame) -> DataFrame:
    """Return product page views, with ``product_id`` extracted from the URL."""
    views = clicks.filter(
        is_event_type("view_page") & F.col("url").startswith(PRODUCT_PAGE)
    )
    return views.withColumn(
        "product_id", F.substr(page_of("url"), F.lit(len(PRODUCT_PAGE) + 1))
    )


def product_view_conversion(
    clicks: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each product's views, viewers, and viewers who ordered it within 24 hours of a view.

    To avoid joining views to orders, an order counts as a conversion if it is at or after that day's
    first view or, when shifted back 24 hours, at or before the previous day's last view.
    """
    customer_id = F.when(is_present("user_id"), F.col("user_id")).alias("customer_id")
    views = product_views(clicks).select(
        "product_id",
        customer_id,
        F.lit("view").alias("kind"),
        F.col("event_timestamp").alias("time"),
    )
    order_time = F.col("order_timestamp")
    order_events = F.stack(
        F.lit(2),
        F.lit("order"),
        order_time,
        F.lit("moved back"),
        order_time - F.lit(timedelta(days=1)),
    )

    def get_event_time(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("time"))

    bought_same_day = F.max(get_event_time("order")) >= F.min(get_event_time("view"))
    bought_next_day = F.min(get_event_time("moved back")) <= F.max(
        get_event_time("view")
    )
    per_product = (
        views.union(lines.select("product_id", "customer_id", order_events))
        .groupBy("product_id", "customer_id", date_of("time"))
        .agg(
            F.count(get_event_time("view")).alias("views"),
            (bought_same_day | bought_next_day).alias("bought"),
        )
        .filter("views > 0")
        .groupBy("product_id", "customer_id")
        .agg(F.sum("views").alias("views"), F.bool_or("bought").alias("bought"))
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("page_views"),
            F.count("customer_id").alias("viewers"),
            F.count_if("bought").alias("buyers"),
        )
    )
    product_metrics = products.select("product_id", "seller_id").join(
        per_product, "product_id", "left"
    )
    return product_metrics.fillna(0).withColumn(
        "conversion_rate", safe_divide("buyers", "viewers")
    )


def product_transitions(clicks: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Count in-session page transitions (``weight``) between distinct products in ``product_ids``."""
    views = product_views(clicks).select("session_id", *_EVENT_ORDER, "product_id")
    views_with_previous = with_preceding_aggregate(
        join_dimension(views, product_ids, "product_id", "semi"),
        "previous",
        F.max,
        F.struct(*_EVENT_ORDER, "product_id"),
        group=["session_id"],
        order=_EVENT_ORDER,
    )
    transitions = views_with_previous.select("previous.product_id", "product_id").toDF(
        "source", "target"
    )
    return (
        transitions.filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def product_view_rank(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's inbound and outbound transition counts and its PageRank ``score``."""
    product_ids = materialize(products.select("product_id"))
    transitions = materialize(product_transitions(clicks, product_ids))
    ranked = page_rank(product_ids, transitions).withColumnRenamed("node", "product_id")
    for node_col, name in (("target", "moves_in"), ("source", "moves_out")):
        counts = transitions.groupBy(F.col(node_col).alias("product_id")).agg(
            F.sum("weight").alias(name)
        )
        ranked = ranked.join(counts, "product_id", "left").fillna({name: 0})
    return ranked.select("product_id", "moves_in", "moves_out", "score")
