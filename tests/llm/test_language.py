"""Tests for lattice sums against exhaustive segmentation, and held-out language ID accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallhouse.llm import queries
from stallhouse.llm.corpus import read_table
from stallhouse.llm.language import fit_languages, identify_languages
from stallhouse.llm.lattice import Lattice, Vocabulary
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SUBWORD_VOCAB = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"bbbb",
    b"aa",
]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (token_id, len(token))
        for token_id, token in enumerate(SUBWORD_VOCAB)
        if word.startswith(token)
    ]
    return [
        [token_id, *rest]
        for token_id, size in prefixes
        for rest in enumerate_segmentations(word[size:])
    ]


def test_forward_and_backward_sums_cover_every_segmentation():
    words = [b"a", b"ababa", b"bbb", b"aabbbbaab\xff", b"ab"]
    frequencies = np.arange(1.0, 6.0)
    probs = np.random.default_rng(1).random((len(SUBWORD_VOCAB), 2))
    likelihoods = []
    expected_counts = np.zeros(len(SUBWORD_VOCAB))
    for word, frequency in zip(words, frequencies):
        weights = np.array(
            [probs[path].prod(axis=0) for path in enumerate_segmentations(word)]
        )
        likelihoods.append(weights.sum(axis=0))
        for path, weight in zip(enumerate_segmentations(word), weights[:, 0]):
            np.add.at(expected_counts, path, frequency * weight / weights[:, 0].sum())
    lattice = Lattice(words, Vocabulary.of(SUBWORD_VOCAB))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), frequencies) == pytest.approx(
        expected_counts
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice([b"c" * 5000], Vocabulary.of(SUBWORD_VOCAB))
    assert lattice.log_likelihoods(np.full(len(SUBWORD_VOCAB), -9.0)) == pytest.approx(
        [-45_000]
    )


def test_identifies_language_of_held_out_sample_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    predictions_df = queries.document_languages(spark, corpus_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )


def test_scores_full_text_and_handles_ties_and_edge_cases(spark):
    text_a = generate_text(1, 400, "abcdefg")
    text_c = generate_text(2, 400, "rstuvwx")
    training_rows = [
        (1, text_a, "b"),
        (2, text_a, "a"),
        (None, text_c, "c"),
        (3, "12", "d"),
        (4, "zz", None),
    ]
    model = fit_languages(
        with_conflicting_columns(make_documents_df(spark, *training_rows))
    )
    assert model.languages == ["a", "b", "c"]
    unspaced_text = (text_a * 100 + text_c * 400).replace(" ", "")
    languages, scores = model.identify(
        pa.array([text_a, f"{text_a} {text_c} {text_c}", unspaced_text])
    )
    assert languages == ["a", "c", "c"] and scores == pytest.approx([0.5, 1, 1])

    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, *EDGE_CASE_DOCUMENTS)), model
    )
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_DOCUMENTS
    )
    without_letters = [(doc_id, 0.0) for doc_id in (1, 2, 3, None, -(2**63))]
    assert_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id score", without_letters
    )
