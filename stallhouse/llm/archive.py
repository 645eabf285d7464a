"""A content-addressed web archive: each payload is stored once, keyed by its SHA-256.

An archive is a directory with two Parquet tables. ``payloads`` maps digests to bytes. ``heads``
stores each record's exact header bytes and payload digest. It is written last, so its presence
marks the archive as complete. Joining the two tables reconstructs the original WARC records.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.llm import warc
from stallhouse.llm.frames import write_table
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize

# Revisit records have longer headers than responses, so they save no space on small payloads.
MIN_REVISIT_BYTES = 1000

_HEAD_SCHEMA = "head binary, digest binary, embedded boolean"
_PAYLOAD_SCHEMA = "digest binary, content binary"


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _binary_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


class Archive:
    """A write-once archive in a directory, populated by one of the ``store`` methods."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def store_records(self, records_df: DataFrame) -> None:
        """Store WARC records unchanged, keeping duplicates and treating null bytes as empty."""
        content = _binary_or_empty("payload")
        self._store_payloads(records_df, content)
        self._write(
            "heads",
            records_df.select(
                _binary_or_empty("head").alias("head"),
                _digest(content).alias("digest"),
                F.lit(True).alias("embedded"),
            ),
        )

    def store_pages(
        self,
        pages_df: DataFrame,
        fetched_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Store one record per row of ``pages_df``, with its UTF-8 encoded ``html`` as the payload.

        Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the highest id
        becomes the response record and the rest become revisit records. Rows tied for that id are
        all responses. A page with a null id revisits one with a non-null id, if any. Null html
        becomes an empty payload, and a null URL becomes ``about:blank``. Other columns are ignored.
        """
        content = _binary_or_empty("html")
        self._store_payloads(pages_df, content)
        metadata_df = materialize(
            pages_df.select(
                F.col("page_id").cast("long"),
                F.col("url").cast("string"),
                _digest(content).alias("digest"),
                F.sha1(content).alias("sha1"),
                F.octet_length(content).alias("bytes"),
            )
        )
        responses_df = (
            metadata_df.filter(F.col("bytes") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
            .filter("pages > 1")
        )
        page_id = F.col("page_id")
        response_id = F.col("response")
        refers_to_id = F.when(~response_id.eqNullSafe(page_id), response_id)
        header = warc.build_record_head(
            page_id,
            F.col("url"),
            F.col("bytes"),
            F.col("sha1"),
            refers_to_id,
            fetched_at,
        )
        self._write(
            "heads",
            join_dimension(metadata_df, responses_df, "digest").select(
                header.alias("head"), "digest", refers_to_id.isNull().alias("embedded")
            ),
        )

    def records(self) -> DataFrame:
        """Return each stored record's ``head``, ``payload`` and resolved ``content``.

        ``payload`` and ``content`` differ for revisit records written by :meth:`store_pages`, whose
        own payload is empty. A missing payload or a digest mismatch fails the job.
        """
        content = F.col("content")
        hex_digest = F.lower(F.hex("digest"))

        def raise_payload_error(reason: str) -> Column:
            return F.raise_error(
                F.concat(F.lit(f"{self.path}: payload "), hex_digest, F.lit(reason))
            )

        valid_content = F.when(_digest(content) == F.col("digest"), content)
        verified_df = self._read("payloads", _PAYLOAD_SCHEMA).withColumn(
            "content", valid_content.otherwise(raise_payload_error(" is damaged"))
        )
        joined_df = join_dimension(
            self._read("heads", _HEAD_SCHEMA), verified_df, "digest"
        )
        resolved_content = F.coalesce(content, raise_payload_error(" is missing"))
        payload = F.when(F.col("embedded"), resolved_content).otherwise(F.lit(b""))
        return joined_df.select(
            "head", payload.alias("payload"), resolved_content.alias("content")
        )

    def _store_payloads(self, df: DataFrame, content: Column) -> None:
        """Write payloads, deduplicating on bytes so that a hash collision shows up as two rows."""
        distinct_df = df.select(content.alias("content")).distinct()
        self._write(
            "payloads", distinct_df.withColumn("digest", _digest(F.col("content")))
        )
        digest_counts_df = (
            self._read("payloads", _PAYLOAD_SCHEMA).groupBy("digest").count()
        )
        if not digest_counts_df.filter("count > 1").isEmpty():
            raise ValueError(f"{self.path}: different payloads have the same SHA-256")

    def _write(self, table: str, df: DataFrame) -> None:
        write_table(df, f"{self.path}/{table}")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
