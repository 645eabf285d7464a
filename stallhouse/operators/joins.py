"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallhouse.operators.rows import drop_partitioning_info


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension so that adaptive query execution (AQE) can handle skewed keys.

    Spark broadcasts the dimension if it is small enough, and otherwise splits skewed fact
    partitions. It skips the split if the dimension is still partitioned by the join key after an
    aggregation, or if a downstream operator relies on the join's output partitioning, so the
    partitioning information is dropped from both.
    """
    join_key = [join_key] if isinstance(join_key, str) else list(join_key)
    joined = facts.join(drop_partitioning_info(dimension, join_key), join_key, how)
    return drop_partitioning_info(joined, join_key).select(*joined.columns)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a semi join on all columns of ``keys``.

    Cache and materialize ``keys`` first so that Spark knows its size. If it is small enough to
    broadcast, the table is filtered during the scan instead of being shuffled.
    """
    return df.join(keys, keys.columns, "left_semi").select(*df.columns)


def unseen_rows(
    df: DataFrame, existing: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    return df.join(existing.select(*join_key), list(join_key), "left_anti").select(
        *df.columns
    )
