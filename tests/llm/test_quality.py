"""Tests for quality metrics against a Python reference, and hand-computed host filtering cases."""

import random
from collections import Counter

import pytest

from stallhouse.llm.quality import (
    METRIC_COLUMNS,
    fit_prior,
    evaluate_quality,
    filter_by_quality,
)
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)


def make_numbered_words(count, start=0):
    return " ".join(f"w{i}" for i in range(start, start + count))


def compute_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "ab", "\r\n", "\n", "| "]
    texts = (
        "".join(rng.choices(fragments, [9, 9, 3, 1, 1, 2, 1], k=n % 60))
        for n in range(400)
    )
    rows = [*enumerate(texts, 10), *EDGE_CASE_DOCUMENTS, (8, "again " * 30_000)]
    quality_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, *rows))
    )
    expected = [(row[0], *compute_quality_metrics(row[1] or "")) for row in rows]
    assert_same_rows(quality_df.select("doc_id", *METRIC_COLUMNS).collect(), expected)


def test_value_exactly_at_threshold_passes(spark):
    cases = {
        make_numbered_words(10): (False, True),
        make_numbered_words(9): (True, False),
        f"{make_numbered_words(45)} {make_numbered_words(5)}": (False, True),
        f"{make_numbered_words(44)} {make_numbered_words(5)}": (True, False),
        make_numbered_words(10) + "#" * 5: (False, True),
        make_numbered_words(10) + "#" * 6: (False, False),
    }
    expected = [(doc_id, *verdict) for doc_id, verdict in enumerate(cases.values())]
    assert_rows(
        evaluate_quality(make_documents_df(spark, *cases)),
        "doc_id base_failed kept",
        expected,
    )


def test_host_filter_drops_low_quality_host_but_keeps_small_sample_host(spark):
    host_stats = {f"good{n}": (40, n % 8) for n in range(30)} | {
        None: (50, 45),
        "small": (3, 2),
    }
    rows = [
        (None, "junk" if n < failures else make_numbered_words(12), None, host)
        for host, (doc_count, failures) in host_stats.items()
        for n in range(doc_count)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, *rows))
    expected = [
        row
        for row in docs_df.collect()
        if row.text != "junk" and row.source is not None
    ]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.collect(), expected)


def test_host_is_not_dropped_for_failures_on_other_hosts(spark):
    rows = [(n, "junk", None, f"host{n}") for n in range(1, 20)] + [
        (0, make_numbered_words(12), None, "own")
    ]
    assert_rows(filter_by_quality(make_documents_df(spark, *rows)), "doc_id", [0])


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng, host_stats = random.Random(2), []
    for doc_count in (3, 10, 100) * 1000:
        failure_rate = rng.betavariate(2, 8)
        host_stats.append(
            (doc_count, sum(rng.random() < failure_rate for _ in range(doc_count)))
        )
    prior = fit_prior(make_df(spark, "documents bigint, failures bigint", host_stats))
    assert prior == pytest.approx((0.2, 10), rel=0.15)
