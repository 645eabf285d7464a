"""Catalogue feed sources: HTTP endpoints or landed files that each contain one JSON array."""

import http.client
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.json import is_array_of_objects, parse_string_fields
from stallhouse.functions.numbers import parse_int
from stallhouse.functions.times import instant
from stallhouse.operators.constraints import violates_any
from stallhouse.operators.rows import evaluate_once
from stallhouse.session import materialize

FEED_TABLES = {"products": tables.BRONZE_PRODUCT, "sellers": tables.BRONZE_SELLER}

UNREACHABLE = "unreachable"

TIMEOUT_SECONDS = 100

# Per-task limit on both in-flight requests and response bodies held in memory.
_MAX_CONCURRENT_REQUESTS = 8

_RESPONSE_SCHEMA = "source_url string, body string, error string"


def download(
    spark: SparkSession, urls: Sequence[str], timeout: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Fetch the URLs on the executors, returning ``source_url`` and either ``body`` or ``error``.

    A non-UTF-8 response is not a failed request, so both columns are null. The result is
    checkpointed because recomputing it could return different responses.
    """
    schema = pa.schema(dict.fromkeys(("source_url", "body", "error"), pa.string()))

    def fetch_url(url: str) -> dict:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return {"source_url": url, "body": response.read().decode("utf-8-sig")}
        except UnicodeDecodeError:
            return {"source_url": url}
        except (OSError, http.client.HTTPException, ValueError) as error:
            return {"source_url": url, "error": f"{type(error).__name__}: {error}"}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_urls = [url for batch in batches for url in batch["url"].to_pylist()]
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for start in range(0, len(task_urls), _MAX_CONCURRENT_REQUESTS):
                for row in pool.map(
                    fetch_url, task_urls[start : start + _MAX_CONCURRENT_REQUESTS]
                ):
                    yield pa.RecordBatch.from_pylist([row], schema)

    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return materialize(urls_df.mapInArrow(fetch_partition, _RESPONSE_SCHEMA))


def read_landed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read landed files in the ``download`` schema: a row per file, an error row per missing path."""
    try:
        files_df = spark.read.text(list(paths), wholetext=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if middle := len(paths) // 2:
            return read_landed(spark, paths[:middle]).union(
                read_landed(spark, paths[middle:])
            )
        return spark.createDataFrame(
            [(paths[0], None, "the path does not exist")], _RESPONSE_SCHEMA
        )
    return files_df.selectExpr(
        "_metadata.file_path source_url", "value body", "string(NULL) error"
    )


def fetch_responses(
    spark: SparkSession,
    feed_locations: Mapping[str, Sequence[str]],
    fetched_at: datetime,
) -> DataFrame | None:
    """Fetch each feed's HTTP(S) URLs, files and directories. Return None if there are no locations."""
    response_dfs = []
    for feed, locations in feed_locations.items():
        urls = [
            location
            for location in locations
            if location.startswith(("http://", "https://"))
        ]
        paths = [location for location in locations if location not in urls]
        for fetch, sources in ((download, urls), (read_landed, paths)):
            if sources:
                response_dfs.append(
                    fetch(spark, sources).withColumn("feed", F.lit(feed))
                )
    if not response_dfs:
        return None
    return reduce(DataFrame.union, response_dfs).withColumn(
        "fetched_at", instant(fetched_at)
    )


def _parse_strict_int(text: Column) -> Column:
    """Parse an optionally signed integer, quoted or not. Return null if it contains spaces."""
    return F.when(~text.contains(" "), parse_int(text))


def read_feed(responses_df: DataFrame, feed: str) -> DataFrame:
    """Explode one feed's responses into a row per array element, with its bronze table's columns.

    Each row also has its ``source_url``, its ``item_number`` in the array, and a rejection reason in
    ``refusal``, which is null if the row is valid for bronze. A response that is not one well-formed
    array of objects yields a single 'unreadable' row and is never partially parsed. One with an
    ``error`` yields an 'unreachable' row with that ``cause``. ``load_id`` is a hash of the whole
    response.
    """
    table = FEED_TABLES[feed]
    fields = {
        name: dtype for name, dtype in table.columns.items() if name != "load_datetime"
    }
    schema = f"array<struct<{tables.to_ddl(tables.text(*fields))}>>"
    body = F.col("body")
    input_cols = responses_df.columns
    cause = F.col("error") if "error" in input_cols else F.lit(None).cast("string")
    response_id = F.col("response_id") if "response_id" in input_cols else F.lit(None)
    key_parts = (
        response_id,
        F.col("source_url"),
        F.col("fetched_at"),
        F.sha2(body, 256),
        cause,
    )
    response_key = F.to_json(
        F.array(F.lit(feed), *(part.cast("string") for part in key_parts))
    )
    validated_df = evaluate_once(
        responses_df.filter(F.col("feed") == feed),
        readable=is_array_of_objects(body) & cause.isNull(),
        load_id=F.substring(F.sha2(response_key, 256), 1, 32),
        cause=cause,
    )
    elements = F.posexplode_outer(
        F.when(F.col("readable"), parse_string_fields(body, schema))
    )
    exploded_df = (
        validated_df.select("*", elements.alias("index", "element"))
        .filter(F.isnotnull("index") | ~F.col("readable"))
        .select("*", "element.*")
    )
    int_cols = {
        name: _parse_strict_int(F.col(name))
        for name, dtype in fields.items()
        if dtype == "int"
    }
    rejection_reason = (
        F.when(F.isnotnull("cause"), UNREACHABLE)
        .when(~F.col("readable"), "unreadable")
        .when(violates_any(table.checks), "too_long")
    )
    return exploded_df.withColumns(int_cols).select(
        *fields,
        F.col("fetched_at").alias("load_datetime"),
        "feed",
        "source_url",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("item_number"),
        rejection_reason.alias("refusal"),
        "cause",
        "load_id",
    )
