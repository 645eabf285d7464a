"""Tests for Stupid Backoff scoring against a recursive brute-force implementation."""

import math
from collections import Counter

import pyarrow as pa
import regex

from stallhouse.llm import backoff
from stallhouse.llm.backoff import StupidBackoff, count_ngrams, score_documents
from stallhouse.llm.frames import dealt_in_turn, stored
from stallhouse.llm.words import Terms, slice_batches
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    assert_shuffle_reused,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def terms(text):
    return regex.findall(r"[\pL\pM\pN]+", (text or "").replace("İ", "i").lower())


def ngrams(words, order):
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(end, order) + 1)
    )


def brute_force_scores(rows, model, corpus=None):
    counts = Counter()
    for row in rows if corpus is None else corpus:
        counts.update(ngrams(terms(row[1]), model.order))
    for doc_id, text, *_ in rows:
        words, matches = terms(text), [0] * (model.order + 1)
        held_out_counts = ngrams(words if corpus is None else [], model.order)

        def score_ngram(ngram):
            if ngram and counts[ngram] == held_out_counts[ngram]:
                return model.penalty * score_ngram(ngram[1:])
            matches[len(ngram)] += 1
            context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            return (
                (counts[ngram] - held_out_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )

        doc_ngrams = (
            words[max(end - model.order, 0) : end] for end in range(1, len(words) + 1)
        )
        log10_score = math.fsum(
            math.log10(score_ngram(tuple(ngram))) for ngram in doc_ngrams
        )
        yield doc_id, len(words), log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        ), matches


def test_tokenizes_into_lowercase_alphanumeric_terms_across_batch_slices():
    texts = [row[1] or "" for row in EDGE_CASE_DOCUMENTS]
    actual = []
    for batch in slice_batches([pa.record_batch({"text": texts})], size=100):
        tokenized = Terms.of(batch["text"])
        tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
        actual += [
            tokens[start:stop]
            for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
        ]
    assert actual == [terms(text) for text in texts]


def test_invalid_utf8_bytes_act_as_term_delimiters():
    # Synthetic text with deliberately invalid UTF-8.
    tokenized = Terms.of(pa.array([b"Caf\xe9 au\xfflait"]).view(pa.string()))
    assert tokenized.vocabulary.take(tokenized.ids).to_pylist() == ["caf", "au", "lait"]


def test_score_matches_hand_computed_example(spark):
    scores_df = score_documents(
        make_documents_df(spark, "A b, c; b z", "a b c", "a d b")
    ).filter("doc_id = 0")
    # The other documents have six terms: a scores 2/6, (a) b 1/2 and (a b) c 1/1; the second b
    # backs off twice, and z is out of vocabulary.
    expected_score = 2 / 6 * 1 / 2 * 1 * (0.4**2 * 2 / 6) * (0.4**3 / 7)
    assert_rows(
        scores_df, "log10_score matches", [(math.log10(expected_score), [1, 2, 1, 1])]
    )


def test_scores_match_brute_force_with_multiple_blocks_and_edge_cases(spark):
    rows = [
        (n, generate_text(n, 60, vocabulary=40) + " the same line" * 9)
        for n in range(10, 300)
    ]
    rows += EDGE_CASE_DOCUMENTS
    model = StupidBackoff(order=4, block_bytes=50_000)
    scores_df = score_documents(
        with_conflicting_columns(make_documents_df(spark, *rows)), model
    )
    assert_same_rows(scores_df.collect(), brute_force_scores(rows, model))
    assert_shuffle_reused(scores_df)


def test_duplicate_rows_are_collapsed_before_repartitioning_but_fully_counted(
    spark, monkeypatch
):
    rows = [(n, generate_text(n, 30, vocabulary=20)) for n in range(40)]
    rows += [(None, generate_text("crowd", 30, vocabulary=20))] * 300 + [
        (7, None)
    ] * 100
    model = StupidBackoff(block_bytes=8000)
    repartition_inputs = []

    def spy_repartition(df, number):
        repartition_inputs.append(df)
        return dealt_in_turn(df, number)

    monkeypatch.setattr(backoff, "dealt_in_turn", spy_repartition)
    scores_df = score_documents(make_documents_df(spark, *rows), model)
    assert_same_rows(scores_df.collect(), brute_force_scores(rows, model))
    assert repartition_inputs[0].count() == len(set(rows))
    assert_shuffle_reused(scores_df)


def test_scores_new_documents_with_precomputed_ngram_counts(spark):
    corpus = [(n, generate_text(n, 50, vocabulary=30)) for n in range(20)]
    rows = [(n, generate_text(n, 50, vocabulary=35)) for n in range(15, 100)]
    model = StupidBackoff(block_bytes=4000)
    for training_rows in (corpus, []):
        counts_df = stored(
            count_ngrams(make_documents_df(spark, *training_rows), model), "counts"
        )
        scores_df = score_documents(make_documents_df(spark, *rows), model, counts_df)
        assert_same_rows(
            scores_df.collect(), brute_force_scores(rows, model, training_rows)
        )
