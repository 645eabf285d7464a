"""Session setup, the shared scratch directory, and helpers for running multiple Spark actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

# Results never depend on these settings; they only affect performance and cleanup.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use AQE to split skewed partitions and coalesce small ones, including in cached plans.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Share the codegen cache across a job's many stages and streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A long-running stream would otherwise leave a checkpoint behind for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("stallhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config, overridden by ``settings``. Temp views are not copied."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(name) != value:
            try:
                session.conf.set(name, value)
            except AnalysisException as error:
                # ``getOrCreate`` can leave read-only application settings in the session config.
                if name in settings or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session


def with_isolated_session(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a new session so ``settings`` affect no other query."""
    spark = rows.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        session = clone_session(spark, settings)
        reader = session.readStream if rows.isStreaming else session.read
        return reader.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results that is accessible to all executors.

    It is configured by ``spark.checkpoint.dir``. This may be left unset only in local mode, which
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stallhouse-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    log.info("the %s goes to %s", label, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, at_once: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed.

    Set ``at_once`` to populate the cache eagerly, so concurrent actions don't each compute the rows.
    """
    rows.persist()
    try:
        if at_once:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in order.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
