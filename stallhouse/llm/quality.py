"""Rule-based quality filtering of documents and their hosts.

The rules catch only obviously low-quality documents, but a host that mostly serves those is rarely
worth keeping at all. Each host's failure rate is shrunk towards the mean across hosts using a
fitted beta prior (empirical Bayes), so that a small host is not rejected for a few bad pages. Only
built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.logic import any_of
from stallhouse.llm.frames import stored, text_or_empty
from stallhouse.llm.words import WORD_PATTERN, split_words
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.rows import evaluate_once

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum and maximum prior strength, in documents, regardless of the variance of the host rates.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document's metrics show it is too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether a document's metrics violate any rule."""
        has_too_many_symbols = F.col("n_symbols") > self.max_symbols_per_word * F.col(
            "n_words"
        )
        return self.base_failed() | has_too_many_symbols


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, given sorted (text, start) structs."""

    def is_duplicate(window: Column, i: Column) -> Column:
        neighbours = (F.get(windows, i + offset)["text"] for offset in (-1, 1))
        return any_of(window["text"].eqNullSafe(text) for text in neighbours)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    return _let(
        F.sort_array(F.filter(windows, is_duplicate)["start"]), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows. A hash check skips the exact sort for most texts."""
    num_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), num_windows)

    def get_window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def to_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_window(start)).alias("text"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_window(start)))
    return (
        F.when(num_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_windows, 0)
        .otherwise(
            _let(
                F.sort_array(F.transform(starts, to_window_struct)),
                _count_words_in_duplicate_windows,
            )
        )
    )


def _compute_metrics(
    docs: DataFrame, host: Column | str, passthrough: Column
) -> DataFrame:
    """Return each document's quality metrics, its ``host``, and ``passthrough`` as ``carried``."""
    text = F.col("text")
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    tokenized = evaluate_once(
        docs.select(passthrough.alias("carried"), host.alias("host"), text_or_empty()),
        words=split_words(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metrics = (
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        F.size("lines") - F.size(F.array_distinct("lines")),
        _count_repeated_words(F.col("words")),
    )
    columns = (
        metric.cast("long").alias(name) for name, metric in zip(METRIC_COLUMNS, metrics)
    )
    return tokenized.select("carried", "host", *columns)


def fit_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior on host failure rates.

    ``host_counts`` has ``documents`` and ``failures`` columns. This uses the method of moments,
    weighting hosts equally so that a large host cannot dominate the prior. The true between-host
    variance is the observed variance of the rates less the sampling variance.
    """
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, mean_inverse_size = (value or 0.0 for value in moments.first())
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    bernoulli_variance = mean * (1 - mean)
    if mean_inverse_size >= 1 or variance <= bernoulli_variance * mean_inverse_size:
        return mean, max_strength
    correlation = (variance / bernoulli_variance - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, min(max(1 / correlation - 1, min_strength), max_strength)


def evaluate_hosts(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``documents``, ``failures``, ``host_failure_rate`` and ``host_rejected`` per ``host``.

    ``host_failure_rate`` is smoothed towards the prior. A host is rejected only if both its raw and
    smoothed rates exceed the threshold, so the prior can prevent a rejection but never cause one.
    """
    totals = metrics.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if(rules.failed()).alias("failures")
    )
    host_counts = stored(totals, "host-failures")
    mean, strength = fit_prior(host_counts)
    raw_rate = F.col("failures") / F.col("documents")
    smoothed_rate = F.round(
        (F.col("failures") + mean * strength) / (F.col("documents") + strength), 9
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": F.least(raw_rate, smoothed_rate)
            > rules.max_host_failure_rate,
        }
    )


def _with_quality_verdicts(
    docs: DataFrame, host: Column | str, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics = stored(_compute_metrics(docs, host, passthrough), "quality-measures")
    # A struct makes the join key null-safe, so documents with a null host still match.
    join_key = F.struct("host")
    host_results = (
        evaluate_hosts(metrics, rules).withColumn("origin", join_key).drop("host")
    )
    joined = join_dimension(
        metrics.withColumn("origin", join_key), host_results, "origin", "inner"
    )
    return joined.withColumn("kept", ~rules.failed() & ~F.col("host_rejected"))


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and host-level results.

    ``word_chars`` counts the code points in words, ``n_symbols`` markup characters, ``n_dup_lines``
    lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` the words in
    five-word windows that occur more than once. A document is kept if it violates no rule and its
    host is not rejected; a value exactly at a threshold passes.

    A null or empty text has all-zero metrics and fails as too short. Documents with a null host are
    grouped as one host. Duplicate rows each count towards their host's totals, and all are returned.
    """
    return _with_quality_verdicts(
        docs, host, F.col("doc_id").cast("long"), rules
    ).select(
        F.col("carried").alias("doc_id"),
        *METRIC_COLUMNS,
        rules.base_failed().alias("base_failed"),
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` keeps, preserving all columns."""
    return (
        _with_quality_verdicts(docs, host, F.struct("*"), rules)
        .filter("kept")
        .select("carried.*")
    )
