"""Language identification with one unigram model per language over a shared, fixed vocabulary.

A tokenizer produces a single segmentation, which favours the languages it was trained on. Here each
language has its own piece probabilities, learned by expectation-maximisation (EM), and a text's
likelihood is marginalised over all segmentations. Pieces never span two terms, so the likelihood
factorises over terms, and a task computes it once for each distinct term.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.frames import select_id_and_text, uniform, text_or_empty
from stallhouse.llm.lattice import Lattice, Vocabulary
from stallhouse.llm.words import SLICE_BYTES, Terms, slice_batches
from stallhouse.session import materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The model is sent to every task and takes four bytes per (piece, language) pair.
MAX_LANGUAGES = 500

# Additive smoothing of expected piece counts, so no text has zero probability in any language.
_SMOOTHING = 0.01

# A lattice takes one step per byte of its longest term, so longer runs are scored as several terms.
_MAX_TERM_LENGTH = 256


def _tokenize(texts: pa.Array) -> Terms:
    return Terms.of(
        pc.replace_substring_regex(texts, rf"\S{{{_MAX_TERM_LENGTH}}}", r"\0 ")
    )


def _has_letter(terms: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(terms, r"\pL").to_numpy(zero_copy_only=False)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for lang_id in batch["language"].unique().to_pylist():
        yield lang_id, batch.filter(pc.equal(batch["language"], lang_id))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang_id, rows in _group_by_language(batch):
            terms = _tokenize(rows["text"])
            counts = np.bincount(terms.ids, minlength=len(terms.vocabulary))
            key_columns = {
                "language": np.full_like(counts, lang_id),
                "term": terms.vocabulary,
            }
            has_letter = pa.array(_has_letter(terms.vocabulary), pa.bool_())
            yield pa.record_batch({**key_columns, "count": counts}).filter(has_letter)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the sorted ``languages``. ``log_probs`` has shape (pieces, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    vocabulary: Vocabulary

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        terms = _tokenize(texts)
        text_ids = terms.owners()
        has_letter = _has_letter(terms.vocabulary)
        term_scores = np.zeros((len(self.languages), len(terms.vocabulary)))
        for chunk, lattice in Lattice.in_parts(terms.vocabulary, self.vocabulary):
            term_scores[:, chunk] = (
                lattice.log_likelihoods(self.log_probs).T * has_letter[chunk]
            )
        log_likelihoods = [
            np.bincount(text_ids, row[terms.ids], len(texts)) for row in term_scores
        ]
        log_joint = np.transpose(log_likelihoods) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        scorable = np.bincount(text_ids, has_letter[terms.ids], len(texts)) > 0
        labels = [*self.languages, UNDETERMINED]
        best = np.where(scorable, log_joint.argmax(axis=1), -1)
        return [labels[lang_id] for lang_id in best], posterior * scorable


def _run_em_step(
    term_counts: DataFrame, log_probs: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Run one EM iteration. The data collected to the driver is no larger than the model."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for lang_id, rows in _group_by_language(batch):
                lang_log_probs = log_probs[:, lang_id].copy()
                frequencies = rows["count"].to_numpy()
                for chunk, lattice in Lattice.in_parts(rows["term"], vocabulary):
                    counts[:, lang_id] += lattice.expected_counts(
                        lang_log_probs, frequencies[chunk]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": counts.ravel()[flat_indices]}
        )

    partial_counts = term_counts.mapInArrow(run_e_step, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.full(log_probs.shape, _SMOOTHING)
    counts.ravel()[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 10_000,
    iterations: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Learn each language's piece probabilities from ``text`` and ``lang``.

    ``vocabulary_path`` is a byte-level rank file that is read only on the driver. It defaults to a
    multilingual vocabulary in ``TOKENIZER_DIR``. A language with more than
    ``documents_per_language`` documents is trained on a hash-based sample of that expected size,
    but its prior uses the full count. Rows with a null ``lang`` are ignored, as are languages whose
    texts contain no letters.
    """
    vocabulary = Vocabulary.from_rank_file(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    lang = F.col("lang").cast("string")
    labelled = docs.select("doc_id", text_or_empty(), lang).filter(lang.isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_id = F.array_position(F.lit(list(doc_counts)).cast("array<string>"), lang) - 1
    doc_count = F.get(
        F.lit(list(doc_counts.values())).cast("array<long>"), lang_id.cast("int")
    )
    sample = labelled.filter(
        uniform(seed, "doc_id", "text") * doc_count < documents_per_language
    )
    term_counts = materialize(
        sample.select(lang_id.alias("language"), "text")
        .mapInArrow(_count_terms, "language long, term string, count long")
        .groupBy("language", "term")
        .agg(F.sum("count").alias("count"))
    )
    log_probs = np.full(
        (vocabulary.size, len(doc_counts)), -np.log(vocabulary.size), np.float32
    )
    for _ in range(iterations):
        log_probs = _run_em_step(term_counts, log_probs, vocabulary)
    fitted_ids = sorted(
        row[0] for row in term_counts.select("language").distinct().collect()
    )
    labels = [list(doc_counts)[i] for i in fitted_ids]
    log_priors = np.log([doc_counts[label] for label in labels])
    return LanguageModel(
        labels, log_priors, np.ascontiguousarray(log_probs[:, fitted_ids]), vocabulary
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each full text.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties go to the language that sorts first. Runs of more than 256
    non-whitespace characters are scored in chunks of that length. Every row is returned with its id
    unchanged. Only ``doc_id`` and ``text`` are read.
    """
    # Scoring allocates a column per language, so use smaller slices when there are more languages.
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            labels, scores = model.identify(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
