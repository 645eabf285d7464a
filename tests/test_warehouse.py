"""Tests for creating, resetting and writing warehouse tables."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.plans.setup import create_warehouse, count_table_rows, take_over
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from tests.building import START, customer, day, make_df, make_order_line
from tests.comparing import assert_rows, get_physical_plan
from tests.stopping import (
    StoppedOnPurpose,
    CrashBeforeWriteWarehouse,
    RecordingWarehouse,
    list_data_files,
    count_input_rows,
)

NOTES_TABLE = tables.Table(
    "test.notes",
    {"id": "string", "time": tables.TIMESTAMP_TYPE},
    key=("id",),
    period_of="time",
)
APPEND_ONLY_TABLE = tables.Table(
    "test.journal", NOTES_TABLE.columns, ("id",), period_of="time", appended=True
)
JUNE, JULY = day(-1), day(0)


def make_notes_df(spark, **timestamps_by_id):
    return make_df(spark, NOTES_TABLE, timestamps_by_id.items())


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        create_warehouse(spark, str(tmp_path), reset=True)
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_settings_are_immutable_after_creation(spark, warehouse):
    assert Warehouse.create(spark, warehouse.root).settings == warehouse.settings
    with pytest.raises(ValueError, match="was created with"):
        Warehouse.create(spark, warehouse.root, Settings(buckets=3))


def test_reset_truncates_medallion_tables_and_preserves_erasure_log(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    settings = Settings(erasure_log=str(tmp_path / "log"))
    history = {
        tables.BRONZE_ORDERS: make_df(
            spark, tables.BRONZE_ORDERS, [make_order_line()] * 2
        ),
        tables.BRONZE_CUSTOMER: make_df(spark, tables.BRONZE_CUSTOMER, [customer()]),
        tables.ERASURE_LOG: make_df(spark, tables.ERASURE_LOG, [(None, START, None)]),
    }
    for _ in range(2):
        warehouse = create_warehouse(spark, root, history=history, settings=settings)
        assert [len(warehouse.read(table).collect()) for table in history] == [2, 1, 1]

    warehouse = create_warehouse(spark, root, reset=True)
    assert [len(warehouse.read(table).collect()) for table in history] == [0, 0, 1]
    assert list((tmp_path / "log").rglob("*.parquet"))
    for table in tables.MEDALLION_TABLES:
        assert dict(warehouse.read(table).dtypes) == table.columns


@pytest.mark.parametrize("period", ["year", "month", "day"])
def test_retried_append_writes_only_missing_rows(spark, tmp_path, period):
    warehouse = Warehouse.create(spark, str(tmp_path), Settings(period=period))
    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE), "first")
    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE, b=JULY), "first")
    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE), "second")
    assert_rows(warehouse.read(APPEND_ONLY_TABLE), "id", "aab")
    assert_rows(warehouse.read_load(APPEND_ONLY_TABLE, "first"), "id", "ab")
    with pytest.raises(ValueError):
        warehouse.append(
            APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE), "../elsewhere"
        )


def test_retried_append_to_keyless_table_accounts_for_duplicate_counts(
    spark, warehouse
):
    table = tables.BRONZE_ORDERS
    for row_count in (1, 3, 2):
        warehouse.append(
            table, make_df(spark, table, [make_order_line()] * row_count), "only"
        )
    assert warehouse.read(table).count() == 3


def test_inserts_only_new_keys_without_shuffling_existing_rows(spark, warehouse):
    warehouse_spy = RecordingWarehouse(warehouse)
    warehouse_spy.insert_unseen(APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE, b=JUNE))
    warehouse_spy.insert_unseen(APPEND_ONLY_TABLE, make_notes_df(spark, b=JULY, c=JULY))
    assert_rows(
        warehouse.read(APPEND_ONLY_TABLE),
        "id time",
        [("a", JUNE), ("b", JUNE), ("c", JULY)],
    )
    semi_join_plan = warehouse_spy.plans[APPEND_ONLY_TABLE.name].partition(
        "LeftSemi, BuildRight"
    )[2]
    assert (
        "FileScan" in semi_join_plan
        and "Exchange" not in semi_join_plan.partition("FileScan")[0]
    )


def test_null_and_out_of_range_timestamps_share_undated_partition(spark, warehouse):
    timestamps_by_id = {
        "a": datetime(1970, 1, 1),
        "b": datetime(9999, 1, 1),
        "c": None,
        "d": JULY,
    }
    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, **timestamps_by_id))
    partitions = {
        path.name for path in Path(warehouse.path(APPEND_ONLY_TABLE)).glob("period=*")
    }
    assert partitions == {"period=undated", "period=2025-07"}
    assert_rows(warehouse.stored_since(APPEND_ONLY_TABLE, JUNE), "id", "bd")


def test_replace_overwrites_selected_partitions_or_whole_table(spark, warehouse):
    warehouse.replace(NOTES_TABLE, make_notes_df(spark, a=JUNE, b=JULY))
    warehouse.replace(NOTES_TABLE, make_notes_df(spark), [])
    warehouse.replace(NOTES_TABLE, make_notes_df(spark, c=JULY), ["2025-07"])
    assert_rows(warehouse.read(NOTES_TABLE), "id", "ac")
    warehouse.replace(NOTES_TABLE, make_notes_df(spark, d=JULY))
    assert_rows(warehouse.read(NOTES_TABLE), "id", "d")


@pytest.mark.parametrize("buckets", [1, 2])
def test_gold_files_are_sorted_by_seller(spark, tmp_path, buckets):
    warehouse = Warehouse.create(spark, str(tmp_path), Settings(buckets=buckets))
    rows = [{"product_id": f"p{n}", "seller_id": f"s{n % 7}"} for n in range(200)]
    warehouse.replace(tables.GOLD_PRODUCT, make_df(spark, tables.GOLD_PRODUCT, rows))
    sellers_per_file = [
        pq.ParquetFile(file).read()["seller_id"] for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, sellers_per_file)) == 200
    assert all(
        sellers.to_pylist() == sorted(sellers.to_pylist())
        for sellers in sellers_per_file
    )


def test_failed_rewrite_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NOTES_TABLE, make_notes_df(spark, a=JUNE, b=JULY))
    failing_expr = F.when(F.col("id") == "a", "changed").otherwise(
        F.raise_error("lost a task")
    )
    with pytest.raises(Exception, match="lost a task"):
        warehouse.replace(
            NOTES_TABLE, warehouse.read(NOTES_TABLE).withColumn("id", failing_expr)
        )
    assert_rows(warehouse.read(NOTES_TABLE), "id", "ab")


def test_interrupted_commit_preserves_partitions_for_readers_and_next_writer(
    spark, warehouse
):
    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE))
    # Simulate a crash mid-swap: the staged copy is complete, but the July partition is not yet in place.
    crashing_warehouse = CrashBeforeWriteWarehouse(warehouse)
    with pytest.raises(StoppedOnPurpose):
        crashing_warehouse.rewrite(
            APPEND_ONLY_TABLE, {"period=2025-07": None}, make_notes_df(spark, b=JULY)
        )
    assert_rows(warehouse.read(APPEND_ONLY_TABLE), "id", "ab")
    assert warehouse.stored_counts([APPEND_ONLY_TABLE]) == {APPEND_ONLY_TABLE: 2}

    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, c=JULY))
    assert_rows(warehouse.read(APPEND_ONLY_TABLE), "id", "abc")
    assert not list(Path(warehouse.root, "rewrites").rglob("*.parquet"))


def test_row_counts_include_duplicates_and_nulls_without_scanning_rows(
    spark, warehouse
):
    table = tables.BRONZE_ORDERS
    original_conf = spark.conf.getAll
    warehouse.append(
        table,
        make_df(spark, table, [make_order_line(), make_order_line(None), {}] * 100),
    )
    rows_read = count_input_rows(spark, lambda: count_table_rows(warehouse).collect())
    assert rows_read <= len(list_data_files(warehouse, table))

    counts_df = count_table_rows(warehouse)
    assert_rows(
        counts_df.filter("row_count > 0"), "table_name row_count", [(table.name, 300)]
    )
    assert counts_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_row_counts_deduplicate_history_versions_and_are_zero_for_emptied_tables(
    spark, warehouse
):
    history_table = tables.SILVER_SELLER
    emptied_table = tables.BRONZE_ORDERS
    versions = [
        {"seller_id": seller_id, "valid_from": JUNE} for seller_id in ("s1", None)
    ]
    for _ in range(2):
        warehouse.append(history_table, make_df(spark, history_table, versions))
    warehouse.append(emptied_table, make_df(spark, emptied_table, [make_order_line()]))
    assert warehouse.stored_counts([history_table, emptied_table]) == {
        history_table: 4,
        emptied_table: 1,
    }

    warehouse.remove_rows(emptied_table, F.lit(True))
    counted_tables = (*tables.MEDALLION_TABLES, tables.ERASURE_LOG)
    expected = [
        (table.name, 2 if table is history_table else 0) for table in counted_tables
    ]
    assert count_table_rows(warehouse).collect() == expected


def test_row_counts_work_when_session_has_application_level_conf(spark, warehouse):
    warehouse.append(APPEND_ONLY_TABLE, make_notes_df(spark, a=JUNE, b=JULY))
    session = spark.newSession()
    # Mimic how ``getOrCreate`` applies builder options to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    assert Warehouse.open(session, warehouse.root).stored_counts(
        [APPEND_ONLY_TABLE]
    ) == {APPEND_ONLY_TABLE: 2}


def test_random_ids_compress_to_just_over_half_their_size(spark, warehouse):
    df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS id", "NULL::timestamp_ntz AS time"
    )
    warehouse.append(APPEND_ONLY_TABLE, df)
    assert (
        sum(
            file.stat().st_size
            for file in list_data_files(warehouse, APPEND_ONLY_TABLE)
        )
        < 20_000 * 20
    )


@pytest.mark.parametrize("months, shuffled", [(2, False), (40, True)])
def test_history_import_shuffles_only_if_files_span_many_partitions(
    spark, warehouse, tmp_path, written, months, shuffled
):
    table = tables.BRONZE_ORDERS
    source_path = str(tmp_path / "history")
    lines = [make_order_line(load_datetime=day(31 * month)) for month in range(months)]
    for _ in range(2):
        make_df(spark, table, lines).coalesce(1).write.mode("append").parquet(
            source_path
        )
    take_over(warehouse, {table: spark.read.parquet(source_path)})
    assert ("Exchange" in get_physical_plan(written[warehouse.path(table)])) == shuffled
    assert warehouse.read(table).count() == 2 * months
