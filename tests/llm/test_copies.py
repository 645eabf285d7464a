"""Tests for collapsing heavily duplicated rows into counts and exploding them across tasks."""

from collections import Counter

from pyspark.sql import functions as F

from stallhouse.llm.copies import DuplicateCounts, explode_copies
from tests.building import make_df
from tests.comparing import assert_rows


def test_collapses_only_duplicates_exceeding_one_eighth_of_task_bytes(spark):
    uncollapsed_rows = [("alone", 500), *[("at the limit", 50)] * 2]
    df = make_df(
        spark, "digest string, size int", [*uncollapsed_rows, *[("crowd", 1)] * 101]
    )
    duplicate_counts = DuplicateCounts(df, F.col("size"), task_bytes=800)
    assert duplicate_counts.total_bytes == 701
    assert_rows(duplicate_counts.uncrowded_rows(), "digest size", uncollapsed_rows)
    assert_rows(
        duplicate_counts.merged_crowds(), "digest size copies", [("crowd", 1, 101)]
    )


def test_copies_are_numbered_without_gaps(spark):
    counts = [1, 2, 3, 4, 5, 15, 16, 17]
    df = make_df(spark, "id int, copies int", [(count, count) for count in counts])
    expected = [(count, copy + 1) for count in counts for copy in range(count)]
    assert_rows(explode_copies(df, "id"), "id copy", expected)


def test_copies_of_one_row_are_distributed_across_all_partitions(spark):
    copies_df = explode_copies(
        make_df(spark, "id int, copies int", [(None, 40_000)]), "id"
    )
    partition_sizes = Counter(
        row[0] for row in copies_df.select(F.spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 40_000
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 10_000
