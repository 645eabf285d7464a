"""Tests for source mixing: hand-computed targets and the sampling that meets them."""

from collections import Counter

import pytest

from stallhouse.llm import queries
from stallhouse.llm.mixing import (
    Mixture,
    cyclic_weights,
    mix_sources,
    named_weights,
    compute_sampling_rates,
)
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
    write_corpus,
)


def make_sized_documents(**sizes):
    return [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, tmp_path
):
    rows = [
        *make_sized_documents(Z=10, a=70, é=200),
        (3, None, None, "\U0001f600"),
        (4, "w " * 120, None, None),
    ]
    # Weights 5, 2, 1, 5 and 2 split a 600-word budget. Z and the empty source are capped first, then
    # a at 140 (allocated 232), then null at 240 (allocated 293); é gets the remaining 200.
    expected = [
        (0, 10, 20.0, 20),
        (1, 70, 140.0, 140),
        (2, 200, 200.0, 200),
        (3, 0, 0.0, 0),
    ]
    mix_df = queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(
        mix_df, "doc_id source_size target taken", [*expected, (4, 120, 240.0, 240)]
    )


def test_sampling_rates_are_capped_when_budget_cannot_be_met(spark):
    docs_df = make_documents_df(spark, *make_sized_documents(a=10, b=20, unwanted=1000))
    rates_df = compute_sampling_rates(
        docs_df, Mixture(named_weights({"a": 1, "b": 1}), max_rate=3)
    )
    assert_rows(rates_df, "source rate", [("a", 3.0), ("b", 3.0), ("unwanted", 0.0)])
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs_df, Mixture(named_weights({"a": -1})))


def test_fractional_sampling_meets_rate_on_average_and_is_deterministic(spark):
    docs_df = make_documents_df(
        spark, *((n, "a b", None, "st"[n % 2]) for n in range(4000))
    )
    mixture = Mixture(cyclic_weights([9, 1]), scale=1.25)
    mixed_rows = mix_sources(docs_df, mixture).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {copy_counts[n] for n in range(0, 4000, 2)} == {2, 3}
    assert {copy_counts[n] for n in range(1, 4000, 2)} == {0, 1}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"s": 4500, "t": 500}, abs=60
    )
    assert_same_rows(mix_sources(docs_df.repartition(5), mixture).collect(), mixed_rows)


def test_upsampling_edge_case_rows_preserves_input_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, *EDGE_CASE_DOCUMENTS))
    mixed_df = mix_sources(docs_df, Mixture(cyclic_weights([1]), scale=2, max_rate=2))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.collect(), docs_df.collect() * 2)
