"""Two-pass, bounded-memory shuffle of a table into training shards.

The first pass partitions rows into buckets by a seeded hash. The second loads one bucket at a
time, applies a Fisher-Yates shuffle and writes it. Concatenating the buckets gives a uniformly
random permutation of all rows, which is split into shards whose row counts differ by at most one.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.llm.copies import DuplicateCounts, explode_copies
from stallhouse.llm.frames import dealt_in_turn
from stallhouse.llm.words import lengths_to_offsets
from stallhouse.operators.joins import unseen_rows
from stallhouse.operators.rows import evaluate_once

# A task uses about three times this much memory while shuffling a bucket.
BUCKET_BYTES = 16 << 20

_SHARD_POSITION_COLUMNS = ("shard", "slot")
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def fisher_yates(count: int, seed: str) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    rng = random.Random(seed)
    for i in range(count - 1, 0, -1):
        j = rng.randrange(i + 1)
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_buckets(
    df: DataFrame, seed: int, bucket_bytes: int, min_buckets: int
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Return the bucketed first occurrences, the bucketed duplicates, and the bucket offsets.

    Identical rows have the same hash, so they would cluster in the output. They are numbered in
    the first occurrence's bucket, and only the duplicates are repartitioned a second time. Heavily
    duplicated rows (hot keys) are too large for one bucket, so all their copies are regenerated
    from a single representative.
    """
    row_json = F.to_json(F.struct(*df.columns), _LOSSLESS_JSON_OPTIONS)
    hashed = evaluate_once(df, digest=F.unhex(F.sha2(row_json, 256)))
    duplicate_counts = DuplicateCounts(hashed, F.octet_length(row_json), bucket_bytes)
    num_buckets = max(min_buckets, -(-duplicate_counts.total_bytes // bucket_bytes))

    def hash_to_bucket(copy_num: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "digest", copy_num.cast("long")), F.lit(num_buckets)
        )

    small_groups = unseen_rows(
        duplicate_counts.groups, duplicate_counts.crowds, ["digest"]
    )
    copies = small_groups.select(
        "digest", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    copies = copies.unionByName(explode_copies(duplicate_counts.crowds, "digest"))
    bucket_counts = copies.groupBy(hash_to_bucket(F.col("copy"))).count().toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()

    bucketed = duplicate_counts.uncrowded_rows().withColumn(
        "bucket", hash_to_bucket(F.lit(1))
    )
    copy_num = F.row_number().over(
        Window.partitionBy("bucket", "digest").orderBy("digest")
    )
    numbered = dealt_in_turn(bucketed, "bucket").withColumn(
        "copy", copy_num.cast("long")
    )
    duplicates = (
        numbered.filter("copy > 1")
        .drop("bucket")
        .unionByName(explode_copies(duplicate_counts.merged_crowds(), "digest"))
        .withColumn("bucket", hash_to_bucket(F.col("copy")))
    )
    return (
        numbered.filter("copy = 1"),
        dealt_in_turn(duplicates, "bucket"),
        lengths_to_offsets(counts),
    )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, a contiguous zero-based index within the shard.

    The order depends on the row values, the seed, the number of shards and the bucket size, but
    not on input partitioning or ordering. Null values and long texts pass through unchanged, and
    duplicate rows are positioned independently. With fewer rows than shards, some shards are
    empty. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be at least 1")
    df = df.drop(*_SHARD_POSITION_COLUMNS)
    renamed = df.toDF(*(f"value{i}" for i in range(len(df.columns))))
    value_columns = renamed.columns
    first_rows, duplicates, bucket_starts = _assign_buckets(
        renamed, seed, bucket_bytes, num_shards
    )
    shard_starts = np.array(
        [-(-i * bucket_starts[-1] // num_shards) for i in range(num_shards)]
    )

    def shuffle_bucket(key, left, right):
        bucket = key[0].as_py()
        rows = pa.concat_tables([left, right], promote_options="default")
        sort_index = rows.select(["digest", "copy"]).append_column(
            "at", [np.arange(len(rows))]
        )
        sort_index = sort_index.sort_by(
            [("digest", "ascending"), ("copy", "ascending")]
        )["at"]
        permutation = sort_index.take(fisher_yates(len(rows), f"{seed}/{bucket}"))
        positions = bucket_starts[bucket] + np.arange(len(rows))
        if len(rows) != bucket_starts[bucket + 1] - bucket_starts[bucket]:
            raise ValueError(
                "the rows changed between the two passes; store them first"
            )
        shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
        return (
            rows.select(value_columns)
            .take(permutation)
            .append_column("shard", pa.array(shard_ids, pa.int32()))
            .append_column(
                "slot", pa.array(positions - shard_starts[shard_ids], pa.int64())
            )
        )

    schema = renamed.schema.toNullable().add("shard", "integer").add("slot", "long")
    buckets = first_rows.groupBy("bucket").cogroup(
        duplicates.toDF(*duplicates.columns).groupBy("bucket")
    )
    return buckets.applyInArrow(shuffle_bucket, schema).toDF(
        *df.columns, *_SHARD_POSITION_COLUMNS
    )


def save_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to the new directory ``path``, and read it back.

    Each shard is a Parquet partition ``shard=N`` with multiple files, so that many tasks can write
    it in parallel. Rows within each file are sorted by slot.
    """
    sorted_df = sharded_df.sortWithinPartitions(*_SHARD_POSITION_COLUMNS)
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
