"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abusive text often names its targets, so a naive classifier learns to flag the identity terms
themselves. Here each labelled text is paired with a counterfactual in which identity terms are
swapped, and the difference between their logits is penalised (Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019).

The model is a sparse logistic regression on a text's terms, their prefixes and suffixes, and its
length. Counts are log-scaled and not normalised by length, so that a few insults are not diluted in
a long text.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.frames import select_id_and_text, uniform
from stallhouse.llm.identity_terms import IDENTITY_TERMS
from stallhouse.llm.words import Terms, lengths_to_offsets, slice_batches
from stallhouse.session import materialize

# Slices of "<term>" used as features alongside the full term: 3-5 character prefixes and suffixes.
_AFFIX_SLICES = ((0, 4), (0, 5), (0, 6), (-4, None), (-5, None), (-6, None))

# Synthetic feature counted once per _TERMS_PER_LENGTH terms in a text.
LENGTH_FEATURE = "(length)"
_TERMS_PER_LENGTH = 64

# A feature must at least double or halve the odds that a text is toxic.
_MIN_ODDS_RATIO = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses a hash sample of at most ``max_examples`` labelled documents and the
    ``max_features`` most informative features. The product of the two bounds the data collected to
    the driver. ``counterfactual_weight`` scales the penalty on the squared logit difference when
    identity terms are swapped; ``l1`` and ``l2`` are regularisation strengths relative to the
    summed loss.
    """

    max_examples: int = 20_000
    max_features: int = 2_000
    counterfactual_weight: float = 1.0
    l1: float = 2.0
    l2: float = 1.0
    steps: int = 300
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = 0


def _extract_term_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one array per feature type (full term or affix), aligned with the vocabulary."""
    padded = pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    return [
        padded,
        *(
            pc.utf8_slice_codeunits(padded, start, stop)
            for start, stop in _AFFIX_SLICES
        ),
    ]


def _count_pairs(row_ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(
        row_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _encode_features(
    terms: Terms, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text, feature) index pairs, each repeated ``1 + floor(log2(count))`` times."""
    feature_names = pa.array(features, pa.string())
    row_ids = terms.owners()
    row_chunks, feature_chunks = [], []
    for term_features in _extract_term_features(terms.vocabulary):
        feature_ids = (
            pc.index_in(term_features, value_set=feature_names)
            .fill_null(-1)
            .to_numpy()[terms.ids]
        )
        row_chunks.append(row_ids[feature_ids >= 0])
        feature_chunks.append(feature_ids[feature_ids >= 0])
    if LENGTH_FEATURE in features:
        row_chunks.append(
            np.repeat(np.arange(len(terms.lengths)), terms.lengths // _TERMS_PER_LENGTH)
        )
        feature_chunks.append(
            np.full(len(row_chunks[-1]), features.index(LENGTH_FEATURE))
        )
    row_ids, feature_ids, counts = _count_pairs(
        np.concatenate(row_chunks), np.concatenate(feature_chunks)
    )
    log_counts = np.frexp(counts)[1]
    return np.repeat(row_ids, log_counts), np.repeat(feature_ids, log_counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over features such as ``<term>``, ``<prefix`` and ``suffix>``."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_ids, feature_ids = _encode_features(Terms.of(texts), self.features)
        return _sigmoid(
            self.bias + np.bincount(row_ids, self.weights[feature_ids], len(texts))
        )


def swap_identities(
    terms: Terms, groups: Sequence[Sequence[str]], seeds: Sequence[int]
) -> Terms:
    """Replace every identity term with another term from the same group.

    Within a text, all terms in a group are rotated by the same offset, derived from the text's
    seed. The mapping is therefore one-to-one: equal terms stay equal and distinct terms distinct.
    """
    identity_terms = pa.array(
        [term for group in groups for term in group], terms.vocabulary.type
    )
    group_offsets = lengths_to_offsets([len(group) for group in groups])
    identity_ids = (
        pc.index_in(terms.vocabulary, value_set=identity_terms)
        .fill_null(-1)
        .to_numpy()[terms.ids]
    )
    positions = np.flatnonzero(identity_ids >= 0)
    group_ids = np.searchsorted(group_offsets, identity_ids[positions], "right") - 1
    start = group_offsets[group_ids]
    size = np.diff(group_offsets)[group_ids]
    random_values = np.array(
        [random.Random(seed).getrandbits(32) for seed in seeds], np.int64
    )
    shift = 1 + random_values[terms.owners()[positions]] % np.maximum(size - 1, 1)
    ids = terms.ids.copy()
    ids[positions] = (
        len(terms.vocabulary) + start + (identity_ids[positions] - start + shift) % size
    )
    return replace(
        terms, vocabulary=pa.concat_arrays([terms.vocabulary, identity_terms]), ids=ids
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample examples as ``text``, ``toxic`` and ``seed``. Only ids and labels are broadcast."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    example_seed = F.xxhash64(F.lit(config.seed), "doc_id")
    eligible = materialize(
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter, or every partition would send its own top N rows to the task applying the limit.
    approx_rank = uniform(config.seed, "doc_id") * eligible.count()
    candidates = eligible.filter(approx_rank < 1.2 * config.max_examples + 100)
    sampled = candidates.orderBy(approx_rank, "doc_id").limit(config.max_examples)
    joined = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    examples = joined.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return materialize(examples.select("text", "toxic", example_seed.alias("seed")))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = Terms.of(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        row_ids, term_ids, _ = _count_pairs(terms.owners(), terms.ids)
        features = _extract_term_features(terms.vocabulary)
        encoded = pa.concat_arrays(features).dictionary_encode()
        feature_ids = encoded.indices.to_numpy().reshape(
            len(features), len(terms.vocabulary)
        )[:, term_ids]
        row_ids, feature_ids, _ = _count_pairs(
            np.tile(row_ids, len(features)), feature_ids.ravel()
        )
        num_features = len(encoded.dictionary)
        yield pa.record_batch(
            {
                "feature": encoded.dictionary,
                "texts": np.bincount(feature_ids, minlength=num_features),
                "toxic": np.bincount(
                    feature_ids[is_toxic[row_ids]], minlength=num_features
                ),
            }
        )


def _select_features(
    examples: DataFrame, toxic_prior: float, config: TrainingConfig
) -> dict:
    """Select the top features by log-likelihood ratio, and map each to a z-score."""
    feature_counts = (
        examples.mapInArrow(_count_features, "feature string, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter("texts > 1")
    )
    num_toxic = F.col("toxic")
    num_clean = F.col("texts") - F.col("toxic")

    def compute_llr_term(observed: Column, prior: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (F.col("texts") * prior)), F.lit(0.0)
        )

    llr = compute_llr_term(num_toxic, toxic_prior) + compute_llr_term(
        num_clean, 1 - toxic_prior
    )
    # In a large sample even a weak association is significant for a frequent word, and a few long
    # toxic texts create one for all such words. Require a minimum effect size so that these
    # uninformative features do not use up max_features.
    odds_ratio = (num_toxic / toxic_prior + 1) / (num_clean / (1 - toxic_prior) + 1)
    candidates = feature_counts.filter(
        ~odds_ratio.between(1 / _MIN_ODDS_RATIO, _MIN_ODDS_RATIO)
    )
    top_features = candidates.orderBy(llr.desc(), "feature").limit(config.max_features)
    return dict(
        top_features.select("feature", F.sqrt(F.greatest(llr, F.lit(0.0)))).collect()
    )


class _SparseMatrix:
    """A sparse matrix defined by a list of column indices per row and one scale per column."""

    def __init__(self, indices: pa.ChunkedArray, scales: np.ndarray):
        self.height, self.scales = len(indices), scales
        self.rows = np.repeat(
            np.arange(len(indices)), pc.list_value_length(indices).to_numpy()
        )
        self.columns = pc.list_flatten(indices).to_numpy().astype(np.intp)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, (weights * self.scales)[self.columns], self.height
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.columns, values[self.rows], len(self.scales)) * self.scales
        )


def _fit_weights(
    pairs: pa.Table, scales: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by accelerated proximal gradient descent with backtracking.

    Features are scaled by their univariate scores, so that the weakest are regularised most
    heavily (after Wang and Manning, "Baselines and Bigrams", 2012).
    """
    labels = pairs["toxic"].to_numpy().astype(float)
    design_matrix = _SparseMatrix(pairs["original"], scales)
    changed = pairs.filter(pairs["swapped"].is_valid())
    original = _SparseMatrix(changed["original"], scales)
    swapped = _SparseMatrix(changed["swapped"], scales)
    pair_weight = config.counterfactual_weight

    def compute_smooth_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = design_matrix.times(weights) + params[-1]
        logit_diffs = original.times(weights) - swapped.times(weights)
        errors = _sigmoid(logits) - labels
        loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        grad = design_matrix.transposed_times(errors) + 2 * config.l2 * weights
        grad += (
            2
            * pair_weight
            * (
                original.transposed_times(logit_diffs)
                - swapped.transposed_times(logit_diffs)
            )
        )
        penalties = (
            pair_weight * logit_diffs @ logit_diffs + config.l2 * weights @ weights
        )
        return loss + penalties, np.append(grad, errors.sum())

    # Diagonal preconditioning: divide each weight's step by the magnitude of its feature, or
    # frequent features would force a tiny step size on all the others.
    feature_counts = np.bincount(design_matrix.columns, minlength=len(scales))
    precond = 1 / (1 + np.append(feature_counts * np.square(scales), len(labels)))
    shrinkage = np.append(np.full(len(scales), config.l1), 0)
    params = lookahead = np.zeros(len(scales) + 1)
    lr, momentum_steps, loss_history = 1.0, 0, []
    for _ in range(config.steps):
        loss, grad = compute_smooth_loss_and_grad(lookahead)
        while True:
            new_params = lookahead - lr * precond * grad
            new_params = np.sign(new_params) * np.maximum(
                np.abs(new_params) - lr * precond * shrinkage, 0
            )
            step = new_params - lookahead
            new_loss = compute_smooth_loss_and_grad(new_params)[0]
            if (
                new_loss
                <= loss + grad @ step + step @ (step / precond) / (2 * lr) + 1e-9
            ):
                break
            lr /= 2
        momentum_steps = (
            0 if step @ ((new_params - params) / precond) < 0 else momentum_steps + 1
        )
        params, lookahead = new_params, new_params + momentum_steps / (
            momentum_steps + 3
        ) * (new_params - params)
        loss_history.append(new_loss + shrinkage @ np.abs(params))
        if (
            len(loss_history) > 10
            and abs(loss_history[-11] - loss_history[-1]) < 1e-3 * loss_history[-1]
        ):
            break
        lr *= 1.2
    return params[:-1] * scales, float(params[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the full text of documents with a ``toxic`` value in ``labels``.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. If several
    documents share an id, the text that sorts last by code point is used. Unless both classes are
    present, the model gives every text the same low score.
    """
    examples = _sample_training_examples(docs, labels, config)
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if num_toxic in (0, num_examples):
        return ToxicityModel([], np.zeros(0), -float(np.log(num_examples + 2)))
    feature_scores = _select_features(examples, num_toxic / num_examples, config)
    feature_scores[LENGTH_FEATURE] = max(feature_scores.values(), default=0.0)
    features = list(feature_scores)
    groups = config.identity_terms

    def build_feature_lists(terms: Terms, null_mask: np.ndarray) -> pa.Array:
        row_ids, feature_ids = _encode_features(terms, features)
        is_valid = ~null_mask[row_ids]
        offsets = lengths_to_offsets(
            np.bincount(row_ids[is_valid], minlength=len(null_mask))
        ).astype(np.int32)
        values = feature_ids[is_valid].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(null_mask))

    def build_counterfactual_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = Terms.of(batch["text"])
            swapped = swap_identities(terms, groups, batch["seed"].to_pylist())
            unchanged = (
                np.bincount(terms.owners(), terms.ids != swapped.ids, len(batch)) == 0
            )
            yield (
                batch.select(["toxic", "seed"])
                .append_column(
                    "original", build_feature_lists(terms, np.zeros(len(batch), bool))
                )
                .append_column("swapped", build_feature_lists(swapped, unchanged))
            )

    schema = "toxic boolean, seed long, original array<int>, swapped array<int>"
    pairs = (
        examples.mapInArrow(build_counterfactual_pairs, schema)
        .toArrow()
        .sort_by("seed")
    )
    weights, bias = _fit_weights(pairs, np.array(list(feature_scores.values())), config)
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        [features[i] for i in nonzero_indices], weights[nonzero_indices], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for every row.

    Null and empty texts have no features, so they are scored from the bias alone. Duplicate rows
    and null ids are preserved. Only the text column affects the score.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
