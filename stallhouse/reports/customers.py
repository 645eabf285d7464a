"""Customer reports. None of them exposes personally identifiable information (PII)."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_SUM_TYPE, safe_divide
from stallhouse.functions.times import date_of, month_of
from stallhouse.operators.graph import connected_components
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.ordered import exact_quantiles
from stallhouse.session import materialize

SCORE_LEVELS = 5

# An email address shared by more accounts than this is treated as a placeholder.
MAX_ACCOUNTS_PER_EMAIL = 10


def customer_totals(lines: DataFrame, today: date) -> DataFrame:
    """Return days since the last order, order count and total spend per customer with orders."""
    days_since = F.datediff(F.lit(today), F.max(date_of("order_timestamp")))
    return lines.groupBy("customer_id").agg(
        F.greatest(days_since, F.lit(0)).alias("recency_days"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_price").alias("total_spent"),
    )


def customer_value(lines: DataFrame, today: date) -> DataFrame:
    """Return customer totals with recency, frequency and monetary (RFM) scores from 1 to 5.

    Scores reflect the share of customers who rank strictly lower. That share reaches k/5 if and
    only if the value exceeds the k-th exact quintile, so twelve thresholds replace three global sorts.
    """
    totals = materialize(customer_totals(lines, today))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "money_score": F.col("total_spent"),
    }
    values = totals.select(
        *(metric.cast(MONEY_SUM_TYPE).alias(name) for name, metric in metrics.items())
    )
    histogram = (
        values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    quantiles = {f"cut_{k}": Fraction(k, SCORE_LEVELS) for k in range(1, SCORE_LEVELS)}
    thresholds = {
        row.score: [row[quantile] for quantile in quantiles]
        for row in exact_quantiles(histogram, ["score"], "merit", quantiles).collect()
    }

    def compute_score(name: str) -> Column:
        exceeded = [
            (metrics[name] > threshold).cast("int")
            for threshold in thresholds.get(name, [])
        ]
        return sum(exceeded, F.lit(1))

    return totals.withColumns({name: compute_score(name) for name in metrics})


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first-order month."""
    monthly_sales = lines.groupBy(
        "customer_id", month_of("order_timestamp").alias("month")
    ).agg(F.sum("total_price").alias("sales"))
    cohort_activity = (
        monthly_sales.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        *("cohort_month", "months_since", "active_customers", "cohort_size"),
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "total_sales",
    )


def _link_matching_accounts(customers: DataFrame, *match_keys: str) -> DataFrame:
    """Link each account to the lowest ID with the same match keys, avoiding all-pairs edges."""
    accounts = customers.select(
        "customer_id", *(F.lower(F.trim(c)).alias(c) for c in match_keys)
    )
    match_groups = accounts.groupBy(*match_keys).agg(
        F.min("customer_id").alias("lowest_id"), F.count("*").alias("accounts")
    )
    linked = join_dimension(
        accounts, match_groups.filter("accounts > 1"), match_keys, "inner"
    )
    return linked.select("customer_id", "lowest_id", "accounts")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by email, or by name, address and city."""
    email_edges = _link_matching_accounts(customers, "email").filter(
        F.col("accounts") <= MAX_ACCOUNTS_PER_EMAIL
    )
    edges = email_edges.union(
        _link_matching_accounts(customers, "name", "address", "city")
    ).drop("accounts")
    members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = join_dimension(
        customers.select("customer_id"), members, "customer_id"
    ).withColumn("group_id", F.coalesce("group_id", "customer_id"))
    with_sizes = join_dimension(grouped, group_sizes, "group_id").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("customer_id", "group_id", "group_size")
