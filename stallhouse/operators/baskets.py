"""Mine frequent item pairs from baskets, with exact support counts.

Pair generation is quadratic in basket size, so two lossless pruning steps run first. Items below
the minimum support are dropped, since they cannot be in a frequent pair. A pair with support ``s``
is also still found if each item skips its ``s - 1`` largest baskets (prefix filtering, as in set
similarity joins), so a few oversized baskets are never expanded into pairs; they are only probed
for candidate pairs generated from other baskets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.operators.joins import join_dimension, unseen_rows
from stallhouse.session import materialize

# Baskets up to this size are paired directly. Larger ones are split into blocks of about this size.
BLOCK_SIZE = 32


def _count_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs, grouping by block pair so group size is independent of basket size."""
    num_blocks = F.ceil(F.col("size") / block_size)
    replicated_items = items.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    block_pairs = replicated_items.groupBy(
        "basket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ).agg(F.collect_list(F.struct("item", "block")).alias("members"))
    return (
        block_pairs.withColumn("first", F.explode("members"))
        .withColumn("second", F.explode("members"))
        .filter(
            "first.item < second.item AND (low = high OR first.block != second.block)"
        )
        .groupBy(F.col("first.item").alias("a"), F.col("second.item").alias("b"))
        .agg(F.count("*").alias("together"))
    )


def _add_skipped_basket_counts(
    pairs: DataFrame,
    skipped_items: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return partial ``together`` counts summing to the support of each potentially frequent pair.

    A basket skipped by one item can contain the other only if the other also skipped it, or had
    already reached its skip limit on larger baskets. Only the second case requires a lookup.
    """
    sort_key = F.struct((-F.col("size")).alias("negated_size"), "basket")
    skipped_by_item = skipped_items.groupBy("item").agg(
        F.sort_array(F.collect_list(sort_key))
    )
    for side in "ab":
        pairs = join_dimension(
            pairs, skipped_by_item.toDF(side, f"skipped_{side}"), side
        )

    def build_probe_keys(side: str, other_side: str) -> Column:
        cutoff = F.try_element_at(
            f"skipped_{other_side}", F.lit(max(min_support - 1, 1))
        )
        return F.transform(
            F.filter(f"skipped_{side}", lambda basket: basket > cutoff),
            lambda basket: F.struct(
                basket["basket"].alias("basket"), F.col(other_side).alias("item")
            ),
        )

    shared_skip_count = zero_if_null(
        F.array_size(F.array_intersect("skipped_a", "skipped_b"))
    )
    support_bounds = pairs.select(
        "a",
        "b",
        (F.col("together") + shared_skip_count).alias("certain"),
        F.concat(build_probe_keys("a", "b"), build_probe_keys("b", "a")).alias(
            "doubtful"
        ),
    )
    probes = (
        support_bounds.filter(
            F.col("certain") + zero_if_null(F.array_size("doubtful")) >= min_support
        )
        .select(
            "a", "b", "certain", F.posexplode_outer("doubtful").alias("number", "probe")
        )
        .select("a", "b", "certain", "number", "probe.*")
    )
    membership_lookup = large_baskets.select("basket", "item", F.lit(1).alias("found"))
    base_count = F.when(zero_if_null("number") == 0, F.col("certain")).otherwise(0)
    probe_results = join_dimension(probes, membership_lookup, ["basket", "item"])
    return probe_results.select(
        "a", "b", (base_count + zero_if_null("found")).alias("together")
    )


def find_frequent_pairs(
    items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` whose basket count, ``together``, meets ``min_support``.

    ``items`` must hold distinct (``basket``, ``item``) rows. It is scanned several times, so it
    should be persisted or checkpointed. Candidate pairs are never materialized.
    """
    frequent_items = items.groupBy("item").count().filter(F.col("count") >= min_support)
    filtered_items = join_dimension(items, frequent_items, "item", "semi")
    basket_sizes = (
        filtered_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    basket_items = materialize(
        join_dimension(filtered_items, basket_sizes, "basket", "inner")
    )

    large_baskets = basket_items.filter(F.col("size") > block_size)
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = large_baskets.withColumn("rank", F.row_number().over(size_window))
    skipped_items = ranked_df.filter(F.col("rank") < min_support)
    items_to_pair = basket_items.filter(F.col("size") <= block_size).union(
        unseen_rows(large_baskets, skipped_items, ["basket", "item"])
    )

    return (
        _add_skipped_basket_counts(
            _count_pairs(items_to_pair, block_size),
            skipped_items,
            large_baskets,
            min_support,
        )
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= min_support)
    )
