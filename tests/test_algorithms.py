"""Tests comparing skew-handling operators with single-machine reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallhouse.operators import event_time, graph, ordered
from stallhouse.operators.baskets import find_frequent_pairs
from stallhouse.queries.reports import product_view_rank
from tests.building import (
    click,
    make_df,
    product,
    seconds_after_start,
    write_raw_tables,
)
from tests.comparing import assert_rows, assert_same_rows


@pytest.fixture(scope="module")
def spread(spark):
    """A session with AQE coalescing disabled, so groups in small data span several range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_running_totals_span_range_partitions_of_skewed_group(spread):
    rng = random.Random(1)
    groups = ["hot"] * 200 + ["small"] * 5 + [None] * 40
    rows = [(group, n, rng.choice([None, 1, 5, -2])) for n, group in enumerate(groups)]
    result = ordered.with_preceding_aggregate(
        make_df(spread, "team string, n int, value int", rows),
        "before",
        F.sum,
        F.col("value"),
        group=["team"],
        order=[F.desc("n")],
    )

    def sum_preceding(team, n):
        values = [
            v for t, other_n, v in rows if t == team and other_n > n and v is not None
        ]
        return sum(values) if values else None

    assert_rows(
        result, "n before", [(n, sum_preceding(team, n)) for team, n, _ in rows]
    )


def test_quantiles_are_exact(spread):
    rng = random.Random(2)
    values_by_team = {
        "many": [rng.randrange(-50, 50) for _ in range(300)],
        "one": [7],
        "two": [1, 2],
    }
    counts = [
        (team, *pair)
        for team, values in values_by_team.items()
        for pair in Counter(values).items()
    ]
    probabilities = {
        "median": Fraction(1, 2),
        "p95": Fraction(95, 100),
        "top": Fraction(1),
    }
    histogram = make_df(spread, "team string, value int, count bigint", counts)
    expected = [
        (
            team,
            *(
                sorted(values)[math.ceil(len(values) * p) - 1]
                for p in probabilities.values()
            ),
        )
        for team, values in values_by_team.items()
    ]
    quantiles = ordered.exact_quantiles(histogram, ["team"], "value", probabilities)
    assert_rows(quantiles, "team median p95 top", expected)


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    spans = [(0, 100), (10, 20), (110, 110), (121, 130), (121, 130)]
    rows = [
        ("u", seconds_after_start(start), seconds_after_start(end))
        for start, end in spans
    ]
    intervals = make_df(
        spark, "user string, start timestamp_ntz, end timestamp_ntz", rows
    )
    merged_df = ordered.merge_intervals(
        intervals,
        ["user"],
        "start",
        "end",
        timedelta(seconds=10),
        F.count("*").alias("pieces"),
    )
    expected = [
        (seconds_after_start(0), seconds_after_start(110), 3),
        (seconds_after_start(121), seconds_after_start(130), 2),
    ]
    assert_rows(merged_df, "start end pieces", expected)


def test_event_times_are_clamped_independently_per_partition(spread):
    arrivals = [(1, 0, 100), (2, 0, 30), (3, 0, 60), (4, 1, 0)]
    rows = [
        (n, partition, seconds_after_start(120), seconds_after_start(time))
        for n, partition, time in arrivals
    ]
    schema = "message_id int, partition_id int, enqueued_at timestamp_ntz, event_time timestamp_ntz"
    events = make_df(spread, schema, rows)
    for policy, expected in (
        (
            event_time.adjust_out_of_order,
            [(100, False), (50, True), (60, False), (0, False)],
        ),
        (
            event_time.adjust_late_events,
            [(100, False), (60, True), (60, False), (60, True)],
        ),
    ):
        expected_rows = [
            (n, seconds_after_start(time), flag)
            for n, (time, flag) in enumerate(expected, 1)
        ]
        assert_rows(
            policy(events), "message_id adjusted_time was_adjusted", expected_rows
        )


def test_candidate_pairs_of_large_baskets_are_not_checkpointed(spark, monkeypatch):
    checkpoint_row_counts = []

    def record_row_count(df):
        checkpoint_row_counts.append(df.count())
        return df

    monkeypatch.setattr("stallhouse.operators.baskets.materialize", record_row_count)
    rng = random.Random(1)
    baskets = [sorted(rng.sample(range(1500), 120)) for _ in range(60)]
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    actual = find_frequent_pairs(
        make_df(spark, "basket int, item int", items), 4
    ).collect()
    assert_same_rows(
        actual, [(*pair, count) for pair, count in pair_counts.items() if count >= 4]
    )
    assert sum(checkpoint_row_counts) <= len(items)


@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_pairs_are_exact_with_baskets_of_any_size(spark, min_support):
    rng = random.Random(3)
    sizes = [1, 2, 3, 4] * 15 + [9, 12, 20, 35, 60, 60]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pairs = find_frequent_pairs(
        make_df(spark, "basket int, item int", items), min_support, block_size=4
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    ]
    assert_rows(pairs, "a b together", expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, spoke) for spoke in range(100, 150)),
        (200, 200),
    ]
    components = graph.connected_components(make_df(spark, "a int, b int", edges * 2))
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 151)
    ]
    assert_rows(components, "node component", expected)


def test_product_view_rank_matches_exact_pagerank(spark, tmp_path):
    rng = random.Random(5)
    products = [f"p{number}" for number in range(12)]
    paths = [rng.choices([*products[:8], "unlisted"], k=4) for _ in range(15)]
    # p8 and p9 form a closed cycle, p10 is a dangling node, and p11 is never viewed.
    paths += [["p0", "p8", "p9", "p8"], ["p1", "p10"]]
    views = [
        click(
            f"{session}-{step}",
            session_id=f"v{session}",
            url=f"/product/{product_id}?x",
        )
        for session, path in enumerate(paths)
        for step, product_id in enumerate(path)
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        bronze_clickstream=views * 2,
        bronze_product=list(map(product, products)),
    )

    size = len(products)
    edge_weights = np.zeros((size, size))
    for path in paths:
        nodes = [
            products.index(product_id) for product_id in path if product_id in products
        ]
        for source, target in zip(nodes, nodes[1:]):
            edge_weights[source, target] += source != target
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(size, 1 / size)
            for row in edge_weights
        ]
    )
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    ranks = {row.product_id: row for row in product_view_rank(spark, raw_dir).collect()}
    assert [ranks[id].moves_in for id in products] == list(edge_weights.sum(axis=0))
    assert [ranks[id].moves_out for id in products] == list(edge_weights.sum(axis=1))
    assert [ranks[id].score for id in products] == pytest.approx(
        expected_scores, rel=1e-3
    )
