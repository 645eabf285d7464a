"""Tests for held-out toxicity accuracy and identity-group fairness. All insults are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from stallhouse.llm import queries
from stallhouse.llm.corpus import read_table
from stallhouse.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
    swap_identities,
)
from stallhouse.llm.words import Terms
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

IDENTITY_GROUPS = [("elves", "dwarves", "gnomes")]


def test_swap_changes_only_identity_terms_and_keeps_them_distinct():
    terms = Terms.of(pa.array(["Elves met gnomes and elves", "nobody here"]))
    for seed in range(8):
        swapped = swap_identities(terms, IDENTITY_GROUPS, [seed, seed])
        first, verb, second, _, third, *rest = swapped.vocabulary.take(
            swapped.ids
        ).to_pylist()
        assert first == third != "elves" and second not in ("gnomes", first)
        assert [verb, *rest] == ["met", "nobody", "here"]


def test_counterfactual_penalty_reduces_identity_false_positives_and_preserves_recall(
    spark,
):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 3 == 0
        insult = rng.choice(["vile", "rotten", "foul", ""]) if is_toxic else ""
        identity_term = (
            "elves"
            if rng.random() < (0.7 if is_toxic else 0.02)
            else "dwarves" * (doc_id % 2)
        )
        texts.append(f"{generate_text(doc_id, 8)} {identity_term} {insult}")
        labels.append((doc_id, int(is_toxic)))
    docs_df = make_documents_df(spark, *texts)
    labels = make_df(spark, SCHEMAS["labels"], labels)

    def compute_positive_rate(model, suffix):
        test_texts = pa.array(
            [f"{generate_text(f'new {n}', 8)} {suffix}" for n in range(100)]
        )
        return (model.score(test_texts) >= 0.5).mean()

    baseline_model = fit_toxicity(
        docs_df,
        labels,
        TrainingConfig(identity_terms=IDENTITY_GROUPS, counterfactual_weight=0),
    )
    debiased_model = fit_toxicity(
        docs_df, labels, TrainingConfig(identity_terms=IDENTITY_GROUPS)
    )
    assert (
        compute_positive_rate(baseline_model, "elves") > 0.8
        and compute_positive_rate(debiased_model, "elves") < 0.05
    )
    assert (
        min(
            compute_positive_rate(debiased_model, f"{term} vile")
            for term in IDENTITY_GROUPS[0]
        )
        > 0.95
    )


def test_classifies_held_out_sample_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    joined_df = scores_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    positive_rates = dict(joined_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_scores_use_only_full_text_with_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, n % 9 * 90) + " vile" * (n % 2)) for n in range(10, 210)
    ] + EDGE_CASE_DOCUMENTS
    labels = [(n, n % 2) for n in range(10, 210)]
    labels += [(None, 1), (1, None), (2, 0), (4, 0), (5, 0), (11, 0), (11, 1), (999, 1)]
    docs_df = with_conflicting_columns(make_documents_df(spark, *rows))
    model = fit_toxicity(docs_df, make_df(spark, SCHEMAS["labels"], labels))
    test_df = make_documents_df(
        spark, *EDGE_CASE_DOCUMENTS, (8, generate_text("late", 5000) + " VILE!")
    )
    scores_df = score_toxicity(with_conflicting_columns(test_df), model)
    expected = [*((row[0], False) for row in EDGE_CASE_DOCUMENTS), (8, True)]
    assert_rows(
        scores_df.withColumn("toxic", F.col("score") >= 0.5), "doc_id toxic", expected
    )


def test_flags_nothing_without_toxic_training_examples(spark):
    docs_df = make_documents_df(spark, "vile", None)
    model = fit_toxicity(docs_df, make_df(spark, SCHEMAS["labels"], [(0, 0), (1, 0)]))
    assert_rows(score_toxicity(docs_df, model), "score", [0.2, 0.2])
