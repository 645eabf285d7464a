"""Tests that the external shuffle is lossless, balanced, random and reproducible."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stallhouse.llm.sharding import assign_shards, fisher_yates, save_shards
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    assert_shuffle_reused,
    make_documents_df,
    with_conflicting_columns,
)


def assert_contiguous_and_balanced(sharded_rows, num_shards):
    shard_sizes = Counter(row.shard for row in sharded_rows)
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in sharded_rows) == expected_slots
    assert {
        shard_sizes[shard] - len(sharded_rows) // num_shards
        for shard in range(num_shards)
    } <= {0, 1}


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(3, str(seed))) for seed in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shuffle_depends_on_seed_but_not_on_input_partitioning_or_order(spark):
    df = spark.range(3001).withColumn("text", F.lit("the same text"))
    sharded_df = assign_shards(df, 7, seed=1, bucket_bytes=4000)
    sharded_rows = sharded_df.collect()
    assert_contiguous_and_balanced(sharded_rows, 7)
    assert_shuffle_reused(sharded_df)
    rerun_df = assign_shards(
        df.repartition(3).orderBy(F.desc("id")), 7, seed=1, bucket_bytes=4000
    )
    assert_same_rows(rerun_df.collect(), sharded_rows)
    reseeded_rows = assign_shards(df, 7, seed=2, bucket_bytes=4000).collect()
    assert len(set(reseeded_rows) & set(sharded_rows)) < 10
    shuffled_ids = [
        row.id for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.06


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    df = spark.range(2400).select(F.greatest("id", F.lit(799)).alias("id"))
    copies_per_shard = Counter(
        row.shard for row in assign_shards(df, 8).collect() if row.id == 799
    )
    assert len(copies_per_shard) == 8 and all(
        70 < count < 130 for count in copies_per_shard.values()
    )


def test_duplicates_exceeding_bucket_size_are_preserved_and_evenly_distributed(spark):
    df = spark.range(2400).select(F.greatest("id", F.lit(799)).alias("id"))
    df = df.withColumn("tags", F.struct("id", F.create_map(F.lit("k"), F.array("id"))))
    sharded_df = assign_shards(df, 8, bucket_bytes=4000)
    sharded_rows = sharded_df.collect()
    assert_shuffle_reused(sharded_df)
    assert_contiguous_and_balanced(sharded_rows, 8)
    assert_same_rows([row[:2] for row in sharded_rows], df.collect())
    copies_per_shard = Counter(row.shard for row in sharded_rows if row.id == 799)
    assert len(copies_per_shard) == 8 and all(
        70 < count < 130 for count in copies_per_shard.values()
    )


def test_edge_case_rows_are_written_unchanged_and_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents_df(spark, *EDGE_CASE_DOCUMENTS))
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("k"), F.array("doc_id")))
    written_df = save_shards(
        assign_shards(docs_df.withColumn("slot", F.lit("x")), 16), f"{tmp_path}/out"
    )
    assert_contiguous_and_balanced(written_df.collect(), 16)
    assert_same_rows(written_df.drop("shard", "slot").collect(), docs_df.collect())
    for file in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
