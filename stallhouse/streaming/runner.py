"""Run checkpointed streaming queries that write through ``foreachBatch``.

A job is a stream and a function ``write_batch(batch_df, load_id)``. A retried micro-batch gets the
same ``load_id``. With a trigger interval ``every``, such as "5 minutes", the running query is
returned immediately. Without it, the call blocks until all available data has been processed.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallhouse.session import cached, with_isolated_session
from stallhouse.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, str], object]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Late events are never dropped, so state does not expire and must be stored on disk, not on heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the configuration of a stream's isolated session."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_stream(
    warehouse: Warehouse,
    job: str,
    df: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Run a streaming job, checkpointed in the warehouse under the job name.

    Spark pins a stream's shuffle partition count and may disable adaptive query execution. Both
    settings are restored within each micro-batch, where joins and writes need them to handle skew.
    """
    spark = warehouse.spark
    batch_conf = {
        name: spark.conf.get(name)
        for name in (_SHUFFLE_PARTITIONS_KEY, _AQE_ENABLED_KEY)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with _override_conf(batch_df.sparkSession, batch_conf):
            write_batch(batch_df, f"stream-{query_id}@{batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{job}"
    ).start()
    if not every:
        query.awaitTermination()
    return query


def run_stateful_stream(
    warehouse: Warehouse,
    job: str,
    df: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Run a streaming job with a stateful aggregation.

    Each micro-batch contains the changed rows and is cached so that state is updated exactly once.
    """
    conf = df.sparkSession.conf
    state_conf = {
        name: conf.get(name, default)
        for name, default in _ROCKSDB_STATE_STORE_CONF.items()
    }
    state_conf[_SHUFFLE_PARTITIONS_KEY] = str(warehouse.settings.state_partitions)

    def write_changes(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df, at_once=True):
            write_batch(batch_df, load_id)

    return run_stream(
        warehouse, job, with_isolated_session(df, state_conf), write_changes, every
    )
