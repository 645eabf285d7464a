"""Readers for raw input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stallhouse import tables
from stallhouse.sources.folders import Folder

MESSAGE_SCHEMA = tables.to_ddl(tables.MESSAGE_COLUMNS)

RAW_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "click_messages": MESSAGE_SCHEMA,
    "catalog_responses": (
        "response_id bigint, feed string, source_url string, fetched_at timestamp_ntz, body string"
    ),
    "erasure_requests": "request_id bigint, customer_id string, requested_at timestamp_ntz",
    "metric_samples": tables.to_ddl(tables.METRIC_COLUMNS),
    "audit_events": tables.to_ddl(tables.AUDIT_COLUMNS),
    **{table.flat_name: table.schema for table in (*tables.BRONZE, tables.ERASURE_LOG)},
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that processes each file once. Spark's default skips files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at ``path``, a directory or a single file.

    Files are processed oldest first. If ``files_per_batch`` splits them across micro-batches, jobs
    that keep the first record to arrive require the files to be landed in arrival order.
    """
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    if not Folder(spark, path).is_file():
        return reader.parquet(str(path))
    # The file source accepts a single file only when it is given as a glob pattern.
    parent, separator, name = str(path).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class RawTables:
    """Reads the raw tables in one directory with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a raw table as a batch DataFrame."""
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        return read_file_stream(
            self.spark, self._path(name), RAW_SCHEMAS[name], files_per_batch
        )

    def history(self, table: tables.Table) -> DataFrame:
        """Read the rows that a legacy system loaded into a bronze table or the erasure log."""
        return self.read(table.flat_name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
