"""Shared fixtures for the Spark session, sample tables and an empty warehouse."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from stallhouse.session import build_session
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")

# The tests run many short jobs, which finish before the optimising JIT compiler would pay off.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
            # Use a non-UTC zone with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the smallest sample dataset."""
    return str(data_dir / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "warehouse"), Settings(buckets=2))


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame passed to the Parquet writer for each path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return dfs_by_path


@pytest.fixture(scope="session")
def case_pool():
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, case_pool):
    """Run a check concurrently for all selected cases of a parametrised test; wait for this one.

    Small Spark jobs are dominated by single-threaded planning, so this is several times faster.
    """
    pool, futures = case_pool

    def run_check(check):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.node.function:
                    futures[case] = pool.submit(check, **case.callspec.params)
        futures[request.node].result()

    return run_check
