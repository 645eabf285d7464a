"""Recommend products by blending co-purchase association rules with popularity.

A product's score for a customer is its weighted popularity plus its association rule strength
averaged over the customer's purchases. Only rule consequents and the most popular unpurchased
products can rank in the top N, so the result is exact without cross joining customers to the full
catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.operators.baskets import find_frequent_pairs
from stallhouse.operators.joins import join_dimension, unseen_rows
from stallhouse.operators.ordered import with_preceding_aggregate
from stallhouse.session import materialize

# Minimum support count, lift and confidence for an association rule. Best-sellers co-occur with
# almost every product by chance, and the lift and confidence thresholds filter out those spurious
# rules.
MIN_SHARED_ORDERS = 2
MIN_LIFT = 4
MIN_CONFIDENCE = 0.02

# Smoothing term in a rule's denominator to penalize small samples, and the popularity weight.
SMOOTHING_ORDERS = 10
POPULARITY_WEIGHT = 3

_PURCHASE_KEYS = ["customer_id", "product_id"]


def mine_association_rules(order_lines: DataFrame) -> DataFrame:
    """Return ``product_id`` -> ``companion`` rules, with smoothed confidence as ``strength``."""
    total_orders = order_lines.agg(F.count_distinct("order_id")).scalar()
    order_counts = order_lines.groupBy("product_id").count()
    items = order_lines.select("order_id", "product_id").toDF("basket", "item")
    pairs = find_frequent_pairs(items, MIN_SHARED_ORDERS)
    for side in ("a", "b"):
        pairs = join_dimension(pairs, order_counts.toDF(side, f"orders_{side}"), side)
    support = F.col("together")
    lift = support / F.col("orders_a") * total_orders / F.col("orders_b")
    directed_pairs = F.stack(F.lit(2), "a", "b", "orders_a", "b", "a", "orders_b")
    return (
        pairs.filter(lift >= MIN_LIFT)
        .select(directed_pairs.alias("product_id", "companion", "orders"), support)
        .filter(support >= MIN_CONFIDENCE * F.col("orders"))
        .withColumn("strength", support / (F.col("orders") + SMOOTHING_ORDERS))
        .select("product_id", "companion", "strength")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's share of all purchases and its rank (``place`` 1 is most popular)."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked_df = with_preceding_aggregate(
        buyer_counts,
        "ahead",
        F.sum,
        F.lit(1),
        group=[],
        order=[F.desc("buyers"), "product_id"],
    )
    return ranked_df.select(
        "product_id",
        (F.col("buyers") / purchases.agg(F.count("*")).scalar()).alias("popularity"),
        (F.coalesce("ahead", F.lit(0)) + 1).alias("place"),
    )


def _get_popular_candidates(
    history: DataFrame, popularity_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of each customer's ``top_n`` most popular unpurchased products.

    Each such product is within ``top_n`` ranks after the start of the ranking or a purchased
    product, and only highly ranked purchases can displace it.
    """
    ranked_purchases = join_dimension(history, popularity_ranks, "product_id")
    top_purchases = ranked_purchases.filter(F.col("place") < F.col("bought") + top_n)
    start_ranks = history.select("customer_id", F.lit(0).alias("place")).distinct()
    next_ranks = F.explode(F.sequence(F.col("place") + 1, F.col("place") + top_n))
    candidate_ranks = start_ranks.union(
        top_purchases.select("customer_id", "place")
    ).withColumn("place", next_ranks)
    return join_dimension(candidate_ranks, popularity_ranks, "place", "inner").select(
        *_PURCHASE_KEYS
    )


def recommend(order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each customer's ``top_n`` highest-scoring unpurchased products in ``order_lines``."""
    order_lines = materialize(order_lines.select("order_id", *_PURCHASE_KEYS))
    purchases = order_lines.select(*_PURCHASE_KEYS).distinct()
    purchase_counts = purchases.groupBy("customer_id").agg(F.count("*").alias("bought"))
    history = materialize(join_dimension(purchases, purchase_counts, "customer_id"))
    popularity_ranks = materialize(_rank_by_popularity(history))

    rule_candidates = join_dimension(
        history, materialize(mine_association_rules(order_lines)), "product_id", "inner"
    ).select(
        "customer_id",
        F.col("companion").alias("product_id"),
        (F.col("strength") / F.col("bought")).alias("pull"),
    )
    popular_candidates = _get_popular_candidates(
        history, popularity_ranks, top_n
    ).withColumn("pull", F.lit(0.0))
    candidates = (
        rule_candidates.union(popular_candidates)
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.sum("pull").alias("pull"))
    )

    score = F.col("pull") + POPULARITY_WEIGHT * F.col("popularity")
    score_window = Window.partitionBy("customer_id").orderBy(score.desc(), "product_id")
    return (
        join_dimension(
            unseen_rows(candidates, history, _PURCHASE_KEYS),
            popularity_ranks,
            "product_id",
        )
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("list_rank"),
            "product_id",
        )
        .filter(F.col("list_rank") <= top_n)
    )
