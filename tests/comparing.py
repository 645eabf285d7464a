"""Assertion helpers for DataFrame contents and physical plans."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallhouse.queries.definitions import sql_definition
from stallhouse.sources.raw import RAW_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``raw_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(raw_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_query(raw_dir: str, query_name: str) -> list[dict]:
    """Run a reference SQL query against the raw tables and return its rows as dicts."""
    with connect_duckdb(raw_dir) as connection:
        relation = connection.sql(sql_definition(query_name))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, float))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both collections contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference(
    result_df: DataFrame, raw_dir: str, query_name: str
) -> None:
    """Assert that the schema and rows match those of the reference SQL query on the same tables."""
    with connect_duckdb(raw_dir) as connection:
        relation = connection.sql(sql_definition(query_name))
        spark_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, spark_types))
        expected_rows = relation.fetchall()
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)


def assert_rows(df: DataFrame, columns: str, expected) -> None:
    """Assert that the space-separated ``columns`` contain the expected rows, in any order.

    For a single column, pass scalar values instead of tuples.
    """
    column_names = columns.split()
    expected_rows = (
        expected if len(column_names) > 1 else [(value,) for value in expected]
    )
    assert_same_rows(df.select(*column_names).collect(), expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, row-wise Python UDF or global window.

    The window over ``_range`` is exempt, since it has one row per shuffle partition.
    """
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    window_pattern = r"Window (?!.*windowspecdefinition\(_range#).*"
    assert not re.search(
        window_pattern + r"\n(?:.*Sort .*\n)?.*Exchange SinglePartition", plan
    )
