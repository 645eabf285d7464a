"""Helpers for deduplicating by key and evaluating expensive expressions only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.functions.times import descending_time_key


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression exactly once per row.

    Predicate pushdown inlines a projected expression into every filter, which would parse the same
    text several times. Catalyst cannot push a filter below the generator that produces its input.
    """
    if not columns:
        return df
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def drop_partitioning_info(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hide partitioning and sort order on ``columns`` from Catalyst without changing the data."""
    return evaluate_once(df, **{name: F.col(name) for name in columns})


def first_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key, ascending by ``order`` then the other columns, nulls first.

    Partial aggregation means each task shuffles only one row per key, regardless of the number of
    duplicates. ``extra_aggs`` are additional aggregates over all rows for the key.
    """
    key_and_order_cols = {*key, *(col for col in order if isinstance(col, str))}
    sort_struct = F.struct(
        *(
            col if isinstance(col, str) else col.alias(f"_{i}")
            for i, col in enumerate(order)
        ),
        *(name for name in df.columns if name not in key_and_order_cols),
    )
    aggregated = df.groupBy(*key).agg(F.min(sort_struct).alias("_first"), *extra_aggs)
    original_cols = [name if name in key else f"_first.{name}" for name in df.columns]
    return aggregated.select(*original_cols, *aggregated.columns[len(key) + 1 :])


def latest_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the latest row per key by ``time_col``, breaking ties by ascending ``tiebreakers``."""
    return first_row_per_key(df, key, [descending_time_key(time_col), *tiebreakers])


def make_latest_load_deduplicator(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge-on-read function that keeps each key's row from its latest load."""
    return lambda df: first_row_per_key(df, key, [-zero_if_null("load_number")])
