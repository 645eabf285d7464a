"""Resample sources so that each contributes a target share of the training tokens.

Token counts are summed per source and converted to a sampling rate. Each document is emitted
``floor(rate)`` times, plus once more with probability equal to the fractional part. Sampling uses a
seeded hash, so it is deterministic and independent per document. Targets are met in expectation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.llm.frames import stored, uniform, with_packed_row
from stallhouse.llm.words import word_count
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.ordered import with_preceding_aggregate
from stallhouse.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [F.col("source").asc_nulls_last()]
        ranked = with_preceding_aggregate(
            sources, "earlier", F.sum, F.lit(1), group=[], order=order
        )
        weight_index = (zero_if_null("earlier") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Settings for splitting a budget of ``scale`` times the corpus's tokens by source weight.

    Sampling rates are capped at ``max_rate``. A capped source's shortfall is redistributed to the
    other sources by weight, or left unfilled once all sources are capped.
    """

    weigher: WeightFunction
    scale: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or self.max_rate <= 0:
            raise ValueError(
                "scale must not be negative, and max_rate must be positive"
            )


def _solve_tokens_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Solve for the ``factor`` at which the targets ``min(cap, factor * weight)`` sum to the budget.

    Each water-filling iteration splits the remaining budget among the uncapped sources. The factor
    never decreases, and is exact once no further source reaches its cap.
    """
    cap = F.col("source_size") * mixture.max_rate
    factor, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= factor * F.col("weight")
        total_size, capped_size, uncapped_weight, num_capped, min_weight = sources.agg(
            F.sum("source_size"),
            zero_if_null(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
            zero_if_null(F.min("weight")),
        ).first()
        if min_weight < 0:
            raise ValueError("weights must not be negative")
        if not uncapped_weight or num_capped == prev_num_capped:
            return factor
        factor = max(
            factor,
            (mixture.scale * total_size - mixture.max_rate * capped_size)
            / uncapped_weight,
        )
        prev_num_capped = num_capped


def compute_sampling_rates(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return ``source``, ``source_size``, ``weight``, ``target`` and sampling ``rate`` per source.

    ``token_count`` defaults to the document's word count, with null text counting as zero. A null
    source is treated like any other. A source without tokens has a target and rate of 0.
    """
    token_count = word_count(F.col("text")) if token_count is None else token_count
    totals = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        zero_if_null(F.sum(token_count)).alias("source_size")
    )
    sources = materialize(mixture.weigher(materialize(totals)))
    uncapped_target = _solve_tokens_per_weight(sources, mixture) * F.col("weight")
    target = F.least(uncapped_target, F.col("source_size") * float(mixture.max_rate))
    rate = F.least(
        zero_if_null(F.try_divide(target, "source_size")),
        F.lit(float(mixture.max_rate)),
    )
    columns = [
        "source",
        "source_size",
        "weight",
        target.alias("target"),
        rate.alias("rate"),
    ]
    return stored(sources.select(*columns), "source-rates")


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row of ``docs`` at its source's ``rate``, preserving all columns.

    The extra copy is sampled by hashing the id and source, using the text when the id is null.
    Duplicate rows get the same number of copies. Sources missing from ``rates`` are dropped.
    """
    join_key = F.struct(F.col("source").cast("string").alias("source"))
    random_value = uniform(
        seed, "doc_id", "source", F.when(F.isnull("doc_id"), F.col("text"))
    )
    docs_with_rates = join_dimension(
        with_packed_row(docs, origin=join_key, draw=random_value),
        rates.select(join_key.alias("origin"), "rate"),
        "origin",
        "inner",
    )
    base_copies = F.floor("rate")
    num_copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast(
        "long"
    )
    repeats = F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    return docs_with_rates.select("row", repeats).select("row.*")


def mix_sources(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Apply :func:`resample_documents` with the rates from :func:`compute_sampling_rates`."""
    return resample_documents(
        docs, compute_sampling_rates(docs, mixture, token_count), mixture.seed
    )
