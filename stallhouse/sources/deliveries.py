"""Streaming message sources, mapped to a common envelope that jobs use to order messages by arrival."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.times import EPOCH, instant
from stallhouse.sources.raw import MESSAGE_SCHEMA, file_stream_reader

# Kafka offsets are only unique per partition; message IDs stay unique for up to this many partitions.
_MAX_KAFKA_PARTITIONS = 1 << 16


def _to_utc(timestamp_col: str) -> Column:
    return instant(EPOCH) + F.lit(EPOCH.resolution) * F.unix_micros(timestamp_col)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").cast("bigint").alias("partition_id"),
        _to_utc("timestamp").alias("enqueued_at"),
        F.col("value").cast("string").alias("body"),
    )


def kafka_messages(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a Kafka topic as a message stream. Requires Spark's Kafka connector on the classpath.

    Topic partitions are few and skewed, so ``minPartitions`` splits them to balance load across cores.
    """
    defaults = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    source_options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    reader = spark.readStream.format("kafka").options(
        **{**defaults, **options, **source_options}
    )
    return from_kafka_records(reader.load())


def json_lines_messages(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a directory, with one message per non-empty line.

    Messages are ordered by file modification time, then by line. Large files are split across tasks,
    and each task numbers its lines from the starting byte offset of its split. This keeps the IDs
    unique and ordered, since a split has fewer lines than bytes.
    """
    file_id = F.shiftright(F.xxhash64("_metadata.file_path"), 1)
    lines = (
        file_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .filter(F.col("value") != "")
    )
    messages = lines.select(
        (file_id + F.col("_metadata.file_block_start")).alias("message_id"),
        F.lit(0).cast("bigint").alias("partition_id"),
        _to_utc("_metadata.file_modification_time").alias("enqueued_at"),
        F.col("value").alias("body"),
    )

    def assign_message_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_ids: dict[int, int] = {}
        for batch in batches:
            split_ids = batch["message_id"].to_numpy()
            ids = split_ids.copy()
            for split_id, count in zip(*np.unique(split_ids, return_counts=True)):
                start_id = next_ids.get(split_id, split_id)
                ids[split_ids == split_id], next_ids[split_id] = (
                    start_id + np.arange(count),
                    start_id + count,
                )
            yield batch.set_column(0, "message_id", pa.array(ids))

    return messages.mapInArrow(assign_message_ids, MESSAGE_SCHEMA)
