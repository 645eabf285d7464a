"""Iterative graph algorithms. Joins and aggregations avoid collecting large adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize

# Number of PageRank iterations between checkpoints, which truncate the lineage.
_STEPS_PER_CHECKPOINT = 4


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("high", "low"), ("low", "high")]
    directed = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in directions
    ]
    return edges.select(F.inline(F.array(*directed)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_dimension(
        edges, min_neighbours.withColumnRenamed("node", "low"), "low"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_dimension(edges, min_neighbours, "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    not_converged = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (minimum node id).

    ``node_pairs`` has two columns of node ids. The alternating star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) halves path lengths in each iteration and
    never increases the edge count.
    """
    edges = node_pairs.select(
        F.greatest(*node_pairs.columns), F.least(*node_pairs.columns)
    ).toDF("high", "low")
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within ``tolerance`` of its exact value.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Dangling nodes distribute their
    score uniformly. The dangling and teleport terms are the same for every node, so the scores
    solve ``score = base + contributions`` for some ``base``, which cancels out when they are
    normalised to sum to 1. If an iteration changes no score by more than ``e * base``, the relative
    error is at most ``e``, or about ``2 * e`` after normalisation. Both inputs are read repeatedly,
    so they should be checkpointed.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    transitions = materialize(
        join_dimension(edges, out_weights, "source").select(
            F.col("source").alias("node"),
            "target",
            (F.col("weight") * damping / F.col("sent")).alias("share"),
        )
    )
    all_nodes = nodes.toDF("node")

    def compute_contributions(scores: DataFrame) -> DataFrame:
        scored_edges = join_dimension(transitions, scores, "node", "inner")
        return scored_edges.select("target", F.col("score") * F.col("share")).toDF(
            "node", "passed"
        )

    scores, base = all_nodes.withColumn("score", F.lit(1.0)), 1 - damping
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            score_terms = all_nodes.withColumn("score", F.lit(base)).union(
                compute_contributions(scores)
            )
            scores = score_terms.groupBy("node").agg(F.sum("score").alias("score"))
        node_totals = materialize(
            scores.unionByName(compute_contributions(scores), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.sum("score").alias("score"),
                zero_if_null(F.sum("passed")).alias("passed"),
            )
        )
        # At convergence, score minus incoming contributions is the same for every node.
        implied_base = F.col("score") - F.col("passed")
        summary = node_totals.agg(
            F.min(implied_base),
            F.avg(implied_base),
            F.max(implied_base),
            F.sum("score"),
        )
        min_base, base, max_base, total_score = summary.first()
        if base is None or max_base <= min_base * (1 + tolerance / 2):
            return node_totals.select(
                "node", (F.col("score") / total_score).alias("score")
            )
        scores = node_totals.select("node", (base + F.col("passed")).alias("score"))
