"""Tests for each step of the latent-space contamination search against exact references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallhouse.llm import latent
from stallhouse.llm.decontamination import (
    DecontaminationConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_lcs_length(item, span):
    row = [0] * (len(item) + 1)
    for term in span:
        prev_row, row = row, [0]
        for i, item_term in enumerate(item):
            row.append(
                prev_row[i] + 1 if item_term == term else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


def extract_13_grams(words):
    return {" ".join(words[i : i + 13]) for i in range(len(words) - 12)}


def is_contaminated(item, words, config):
    """Check the contamination criteria at every document offset by brute force."""
    min_overlap = max(config.paraphrase_overlap * len(item), config.min_terms)
    answer = item[-4:]
    start = 0 if lcs_length(item, words) >= min_overlap else len(words)
    while start < len(words):
        span = words[start : start + 2 * len(item)]
        overlap = lcs_length(item, span)
        is_near_copy = overlap >= config.copy_overlap * len(item)
        if overlap >= min_overlap and (is_near_copy or lcs_length(answer, span) >= 3):
            return True
        # Skipping ahead is safe: shifting by one term increases the LCS length by at most one.
        start += max(int(min_overlap - overlap), 1)
    return False


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        item, span = (rng.choices("abcd", k=rng.randint(0, 90)) for _ in range(2))
        assert lcs_length(item, span) == reference_lcs_length(item, span)


def test_idf_covers_all_passages_and_basis_matches_dense_svd(spark):
    texts = [
        generate_text(n, 20 + n, "abcdefghijkl"[n % 4 * 3 :][:3], vocabulary=40)
        for n in range(80)
    ]
    matrix = latent.Passages.of(pa.array(texts)).matrix()
    idf, passage_count = latent.compute_idf(
        make_documents_df(spark, *texts).repartition(3)
    )
    bucket_counts = Counter(
        bucket
        for row in matrix.tolist()
        for bucket in set(row) - {latent.PADDING_BUCKET}
    )
    assert passage_count == len(matrix)
    frequencies = np.array(list(bucket_counts.values()))
    assert idf[list(bucket_counts)] == pytest.approx(
        1 + np.log((1 + passage_count) / (1 + frequencies))
    )

    columns = np.full(latent.PADDING_BUCKET + 1, len(bucket_counts))
    columns[list(bucket_counts)] = range(len(bucket_counts))
    dense = np.array(
        [
            np.bincount(columns[row], idf[row], len(bucket_counts) + 1)[:-1]
            for row in matrix
        ]
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    passages_df = make_df(
        spark, "buckets array<int>, weight double", [(row, 1.0) for row in matrix]
    )
    basis = latent.latent_basis(
        passages_df.repartition(3), columns, idf, rank=4, seed=0
    )
    singular_values = np.linalg.svd(dense, compute_uv=False)[:4]
    assert np.linalg.norm(dense @ basis, axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )


def assert_fitted_on_every_passage(spark, monkeypatch, operator):
    topics = [f"a{i} b{i} c{i} " for i in range(6)]
    texts = [topic * 20_000 * (i + 1) for i, topic in enumerate(topics)]
    item = "".join(topics)
    recorded_fits = []
    original_fit = latent.latent_basis

    def spy_fit(passages, columns, idf, *args):
        recorded_fits.append(
            (columns, idf, original_fit(passages, columns, idf, *args))
        )
        return recorded_fits[-1][-1]

    monkeypatch.setattr(latent, "latent_basis", spy_fit)
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, item)])
    operator(
        make_documents_df(spark, *texts), benchmark_df, DecontaminationConfig(rank=4)
    )
    ((columns, idf, basis),) = recorded_fits

    def compute_mean_gram_matrix(texts):
        matrix = latent.Passages.of(pa.array(texts)).matrix()
        dense = np.array(
            [np.bincount(columns[row], idf[row], 19)[:-1] for row in matrix]
        )
        dense /= np.linalg.norm(dense, axis=1, keepdims=True)
        return dense.T @ dense / len(dense)

    gram = compute_mean_gram_matrix(texts) + compute_mean_gram_matrix([item])
    eigenvalues = np.linalg.eigvalsh(gram)[::-1][:4]
    assert np.diag(basis.T @ gram @ basis) == pytest.approx(eigenvalues, rel=1e-3)


def test_find_leaks_fits_basis_on_every_passage(spark, monkeypatch):
    assert_fitted_on_every_passage(spark, monkeypatch, find_leaks)


def test_drop_contaminated_fits_basis_on_every_passage(spark, monkeypatch):
    assert_fitted_on_every_passage(spark, monkeypatch, drop_contaminated)


def test_multi_scan_fit_preserves_accuracy(spark, monkeypatch):
    monkeypatch.setattr(latent, "_CELLS_PER_SCAN", 60)
    assert_fitted_on_every_passage(spark, monkeypatch, find_leaks)


def test_recall_against_brute_force_with_more_items_than_dimensions(spark):
    rng = random.Random(2)
    config = DecontaminationConfig(block_bytes=100_000)
    items = [
        generate_text(f"item {n}", rng.choice([12, 25, 50, 120])).split()
        for n in range(500)
    ]
    texts = []
    for i in range(400):
        words, edit_rate = generate_text(i, 300).split(), i % 5 / 10
        if i < 250:
            paraphrase = [
                "other" if rng.random() < edit_rate else word for word in items[i]
            ]
            words[(offset := rng.randint(0, 300)) : offset] = paraphrase
        texts.append(words)
    doc_ngrams = [extract_13_grams(words) for words in texts]
    item_ngrams = [extract_13_grams(item) for item in items]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if doc_ngrams[doc_id] & item_ngrams[item_id]
        or is_contaminated(item, words, config)
    }
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    leaks = find_leaks(
        make_documents_df(spark, *map(" ".join, texts)), benchmark_df, config
    ).collect()
    actual = {(row.doc_id, item_id) for row in leaks for item_id in row.item_ids}
    assert len(expected) > 200 and actual <= expected
    assert len(actual) >= 0.95 * len(expected)
    assert actual >= {(i, i) for i in range(0, 250, 5)}


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(20)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    rows = [(1, " ".join(question), "forty two")]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"] + ", answer string", rows)
    reversed_question = " ".join(question[::-1])
    texts = [
        f"{paraphrase}? Forty-two!",
        paraphrase,
        "forty two",
        f"{reversed_question} forty two",
    ]
    leaks_df = find_leaks(make_documents_df(spark, *texts), benchmark_df).filter(
        "contaminated"
    )
    assert_rows(leaks_df, "doc_id item_ids overlap answer_found", [(0, [1], 0.5, True)])


def test_excerpt_of_long_item_needs_thirteen_terms_to_be_flagged(spark):
    item = [f"q{i}" for i in range(90)]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, " ".join(item))])
    texts = [
        f"{generate_text(n, 100)} {' '.join(item[20 : 20 + n])} {generate_text(n, 100)}"
        for n in (12, 13)
    ]
    leaks_df = find_leaks(make_documents_df(spark, *texts), benchmark_df)
    assert_rows(leaks_df, "doc_id contaminated", [(0, False), (1, True)])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 15)
    null_id_item = generate_text("unnamed", 30)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "1 2 3"),
    ]
    contaminated_rows = [
        (8, f"{generate_text(8, 60_000)} {item.upper()}"),
        (None, null_id_item),
        *[(4, item)] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, *EDGE_CASE_DOCUMENTS, *contaminated_rows)
    )
    benchmark_df = with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))
    expected = [(row[0], False, []) for row in EDGE_CASE_DOCUMENTS]
    expected += [(8, True, [1]), (None, True, []), *[(4, True, [1])] * 2]
    assert_rows(
        find_leaks(docs_df, benchmark_df), "doc_id contaminated item_ids", expected
    )
    clean_df = with_conflicting_columns(make_documents_df(spark, *EDGE_CASE_DOCUMENTS))
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).collect(), clean_df.collect()
    )
