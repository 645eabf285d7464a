"""Reports on sales, the catalogue, customers and traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.plans.summaries import store_customer_sketches
from stallhouse.queries.calendar import PAST_CATALOG, MIGRATION_TIME
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.reports import catalog, customers, estimates, sales, traffic
from stallhouse.sources.marketplace import open_marketplace


def seller_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales, cancellations and returns by seller and month, with a running total.

    The total includes cancelled and returned sales, which are also reported separately so they can
    be subtracted. Months with no order lines are omitted.
    """
    return sales.seller_monthly_sales(open_marketplace(spark, location).orders("line"))


def sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by year, product category and customer country, with subtotals.

    This is the internal view across all sellers. Sales and units are additive across levels; order
    counts are not, because an order can span categories.
    """
    market = open_marketplace(spark, location)
    return sales.sales_rollup(
        market.lines(), market.products(), market.complete_customers()
    )


def top_products_per_seller(spark: SparkSession, location: str) -> DataFrame:
    """Return each seller's five best-selling products.

    Their share of the seller's sales shows how much the seller depends on a few products.
    """
    market = open_marketplace(spark, location)
    return sales.top_products_per_seller(market.lines(), market.products())


def order_grain_loss(spark: SparkSession, location: str) -> DataFrame:
    """Compute each seller's unreported sales when deduplicating to one line per order.

    Use this to decide whether to create the warehouse at line grain.
    """
    market = open_marketplace(spark, location)
    return sales.order_grain_loss(market.valid_orders(), market.products())


def sales_at_order_time(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by the product's seller and that seller's status as of the order time.

    The sales view attributes sales to the current owner. This report attributes them to the seller
    who made the sale, and shows sales made while suspended or at a price other than the list price.
    """
    market = open_marketplace(spark, location)
    return sales.sales_at_order_time(
        market.lines(), market.product_history(), market.seller_history()
    )


def seller_fulfilment(spark: SparkSession, location: str) -> DataFrame:
    """Count each seller's open, shipped, cancelled and returned lines, and on-time shipments.

    This shows which sellers meet the three-day shipping SLA.
    """
    market = open_marketplace(spark, location)
    return sales.seller_fulfilment(market.valid_orders(), market.products())


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders.

    These are candidates for bundles. A lift near 1 means the products co-occur only by chance.
    """
    return sales.products_bought_together(
        open_marketplace(spark, location).valid_orders()
    )


def catalog_snapshot_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the products added, removed or changed between consecutive daily snapshots.

    Unlike the product history, this captures removals. A product that reappears counts as added.
    """
    market = open_marketplace(spark, location)
    return catalog.catalog_snapshot_changes(market.bronze(tables.BRONZE_PRODUCT))


def catalog_as_of(
    spark: SparkSession, location: str, as_of: datetime = PAST_CATALOG
) -> DataFrame:
    """Return a point-in-time view of the catalogue and its sellers as recorded at ``as_of``.

    This shows what was listed on a given day. Later snapshots never change the result.
    """
    market = open_marketplace(spark, location)
    return catalog.catalog_as_of(
        market.product_history(), market.seller_history(), as_of
    )


def seller_status_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return each period in which a seller was pending, active or suspended.

    This shows how long approvals and suspensions last. A name change does not end a period.
    """
    return catalog.seller_status_periods(
        open_marketplace(spark, location).seller_history()
    )


def stock_out_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's out-of-stock periods with totals for the orders placed during them.

    These orders indicate overselling or a stale seller feed.
    """
    market = open_marketplace(spark, location)
    return catalog.stock_out_periods(market.product_history(), market.lines())


def stock_cover(
    spark: SparkSession, location: str, as_of: datetime = MIGRATION_TIME
) -> DataFrame:
    """Compute each product's stock value and days of cover at the recent sales rate.

    This identifies both slow-moving stock and stock about to run out. The sales rate is based on
    the last 90 days.
    """
    market = open_marketplace(spark, location)
    return catalog.stock_cover(market.products(), market.lines(), as_of)


def customer_value(
    spark: SparkSession, location: str, as_of: datetime = MIGRATION_TIME
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for customers with orders.

    Scores are quintiles based on the share of customers ranked strictly lower, so ties score alike.
    """
    return customers.customer_value(
        open_marketplace(spark, location).lines(), as_of.date()
    )


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again in later months.

    This measures customer retention, with cohorts defined by first-order month.
    """
    return customers.customer_cohorts(open_marketplace(spark, location).lines())


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts that likely belong to the same person (identity resolution).

    An erasure request specifies one account, but the person may have others. Accounts are linked
    transitively by matching email address, or by matching name and address.
    """
    market = open_marketplace(spark, location)
    return customers.customer_identity_groups(market.complete_customers())


def click_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each browsing session.

    The summary covers the user, timing, entry and exit pages, and activity within the session.
    """
    return traffic.click_sessions(open_marketplace(spark, location).clicks())


def daily_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count the daily sessions that reach each funnel step: page view, cart and checkout.

    This shows where shoppers drop off. The steps must occur in this order.
    """
    return traffic.daily_funnel(open_marketplace(spark, location).clicks())


def product_view_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Count each product's views and the viewers who order it within a day.

    This shows sellers which pages get views but do not convert. Anonymous views add no viewers.
    """
    market = open_marketplace(spark, location)
    return traffic.product_view_conversion(
        market.clicks(), market.lines(), market.products()
    )


def product_view_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each product's PageRank in the graph of transitions between product pages.

    Scores measure centrality in shoppers' navigation paths and sum to 1 across all products.
    """
    market = open_marketplace(spark, location)
    return traffic.product_view_rank(market.clicks(), market.products())


def approx_seller_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each seller's distinct customers per year and overall from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so any set of years can be queried
    without rescanning the orders.
    """
    market = open_marketplace(spark, location)
    sketches = store_customer_sketches(
        create_scratch_warehouse(market.raw), market.orders("line")
    )
    return estimates.customers_by_period(sketches)


def approx_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct users per day and over a rolling 30-day window.

    An exact rolling count would read every click 30 times.
    """
    return estimates.active_users(open_marketplace(spark, location).clicks())


def approx_line_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of order line value per product category.

    A few very large lines skew the mean; percentiles show both typical values and the tail.
    """
    market = open_marketplace(spark, location)
    return estimates.line_value_quantiles(market.lines(), market.products())


def approx_frequent_urls(spark: SparkSession, location: str) -> DataFrame:
    """Return the pages that receive at least 0.1 percent of all clicks, with estimated counts.

    A page is a URL without its query string and fragment. Infrequent pages are never counted.
    """
    return estimates.frequent_pages(open_marketplace(spark, location).clicks())
