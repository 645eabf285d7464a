"""Tests for which rows and files compaction, retention and rollback rewrite or preserve."""

from datetime import timedelta, timezone
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.plans import compaction, erasure
from stallhouse.plans.ingest import ingest_catalog
from stallhouse.plans.quarantine import quarantine
from stallhouse.plans.refresh import refresh_warehouse
from stallhouse.plans.retention import enforce_retention
from stallhouse.plans.rollback import rollback_warehouse
from stallhouse.plans.setup import take_over
from stallhouse.plans.silver import load_silver
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.landing import land
from tests.building import (
    click,
    customer,
    day,
    make_df,
    make_messages_df,
    make_order_line,
    product,
    responses,
    seconds_after_start,
    seller,
)
from tests.comparing import assert_rows, assert_same_rows, get_physical_plan
from tests.stopping import list_data_files, count_input_rows, run_with_restarts

ORDERS = tables.BRONZE_ORDERS


def append_rows(warehouse, table, *rows, load_id=None):
    warehouse.append(table, make_df(warehouse.spark, table, rows), load_id)


def test_compaction_is_idempotent_and_downstream_jobs_process_rows_exactly_once(
    spark, warehouse
):
    def append_batch(batch_id):
        rows = make_order_line(f"o{batch_id}"), make_order_line(
            f"bad{batch_id}", quantity="two"
        )
        append_rows(warehouse, ORDERS, *rows, load_id=f"stream@{batch_id}")

    take_over(warehouse, {ORDERS: make_df(spark, ORDERS, [make_order_line("history")])})
    history_files = list_data_files(warehouse, ORDERS)
    append_batch(0)
    quarantine(warehouse)
    refresh_warehouse(warehouse, day(1))
    append_batch(1)
    append_batch(2)
    assert run_with_restarts(warehouse, compaction.compact_warehouse) == {ORDERS.name}
    files_after = list_data_files(warehouse, ORDERS)
    assert files_after > history_files and len(files_after - history_files) == 1
    compaction.compact_warehouse(warehouse)
    assert list_data_files(warehouse, ORDERS) == files_after

    append_batch(2)
    append_batch(3)
    quarantine(warehouse)
    refresh_warehouse(warehouse, day(2))
    valid_ids = ["history", *(f"o{n}" for n in range(4))]
    invalid_ids = [f"bad{n}" for n in range(4)]
    assert_rows(warehouse.read(ORDERS), "order_id", valid_ids + invalid_ids)
    assert_rows(warehouse.read(tables.SILVER_ORDERS), "order_id", valid_ids)
    assert_rows(
        warehouse.read(tables.QUARANTINE_TABLES[ORDERS]), "order_id", invalid_ids
    )


def test_compaction_merges_small_files_without_shuffle(warehouse, written):
    for order_id in "abc":
        append_rows(
            warehouse,
            ORDERS,
            *(make_order_line(order_id, load_datetime=day(n)) for n in (0, 40)),
        )
    compaction.compact_table(warehouse, ORDERS)
    assert "Exchange" not in get_physical_plan(written[warehouse.path(ORDERS)])
    assert len(list_data_files(warehouse, ORDERS)) == 2
    assert_rows(warehouse.read(ORDERS), "order_id", "aabbcc")


def test_compaction_skips_full_size_files(warehouse):
    def append_twice_and_compact(row_count):
        for prefix in "ab":
            append_rows(
                warehouse,
                ORDERS,
                *(make_order_line(f"{prefix}{n**5}") for n in range(row_count)),
            )
        compaction.compact_table(warehouse, ORDERS, target_bytes=100_000)
        return list_data_files(warehouse, ORDERS)

    files_before = append_twice_and_compact(2000)
    files_after = append_twice_and_compact(1)
    assert (
        len(files_before) == 1 and len(files_after) == 2 and files_after > files_before
    )
    assert warehouse.read(ORDERS).count() == 4002


def test_compaction_handles_gold_and_merge_on_read_history_tables(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path), Settings(buckets=1))
    for day_offset, name in enumerate("xyz"):
        append_rows(
            warehouse,
            tables.BRONZE_SELLER,
            seller(name=name, load_datetime=day(day_offset)),
        )
        load_silver(warehouse, day(day_offset + 1))
    repartitioned_df = make_df(
        spark, tables.GOLD_SELLER, map(seller, "abcd")
    ).repartition(4)
    repartitioned_df.write.parquet(f"{warehouse.path(tables.GOLD_SELLER)}/bucket=0")
    seller_tables = (tables.SILVER_SELLER, tables.GOLD_SELLER)
    rows_before = {table: warehouse.read(table).collect() for table in seller_tables}

    compaction.compact_warehouse(warehouse, seller_tables)
    for table, rows in rows_before.items():
        assert len(list_data_files(warehouse, table)) == 1
        assert_same_rows(
            warehouse.stored_rows(table).select(*table.columns).collect(), rows
        )


def test_compaction_aborts_when_output_rows_differ(warehouse, monkeypatch):
    for order_id in "ab":
        append_rows(warehouse, ORDERS, make_order_line(order_id))
    files_before = list_data_files(warehouse, ORDERS)
    original_placed = warehouse._placed
    monkeypatch.setattr(
        warehouse, "_placed", lambda table, df: original_placed(table, df.limit(1))
    )
    with pytest.raises(RuntimeError, match="differ"):
        compaction.compact_table(warehouse, ORDERS)
    warehouse.recover(ORDERS)
    assert list_data_files(warehouse, ORDERS) == files_before


def test_retention_keeps_rows_at_cutoff_and_deletes_older_rows_from_disk(
    spark, warehouse
):
    land(
        warehouse,
        "click_messages",
        make_messages_df(spark, "expired", "at the limit", None),
        "first",
    )
    expire = partial(
        enforce_retention, periods={"click_messages": timedelta(seconds=10)}
    )
    assert run_with_restarts(warehouse, partial(expire, as_of=seconds_after_start(11)))
    files = Path(warehouse.root).rglob("*.parquet")
    bodies = [
        body
        for file in files
        for body in pq.ParquetFile(file).read()["body"].to_pylist()
    ]
    assert sorted(bodies, key=str) == [None, "at the limit"]

    columns = "rows_removed rows_kept oldest_kept"
    assert_rows(
        expire(warehouse, seconds_after_start(11)),
        columns,
        [(0, 2, seconds_after_start(1))],
    )
    assert_rows(expire(warehouse, day(1)), columns, [(2, 0, None)])
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_interrupted_rollback_restores_previous_state_and_allows_later_refreshes(
    spark, warehouse
):
    def load_day(day_offset, seller_name):
        load_metadata = {"load_datetime": day(day_offset)}
        append_rows(
            warehouse,
            tables.BRONZE_CUSTOMER,
            customer(f"c{day_offset}", **load_metadata),
        )
        append_rows(
            warehouse, ORDERS, make_order_line(f"o{day_offset}", **load_metadata)
        )
        append_rows(
            warehouse,
            tables.BRONZE_CLICKSTREAM,
            click(f"e{day_offset}", **load_metadata),
        )
        responses_df = responses(
            spark, "sellers", [seller(name=seller_name)], fetched_at=day(day_offset)
        )
        ingest_catalog(warehouse, responses_df)
        return refresh_warehouse(warehouse, day(day_offset + 1))

    append_rows(warehouse, tables.BRONZE_PRODUCT, product())
    load_day(0, "Old")
    non_customer_tables = [
        table
        for table in tables.MEDALLION_TABLES
        if table not in erasure.CUSTOMER_TABLES
    ]
    rows_before = {
        table: warehouse.read(table).collect() for table in non_customer_tables
    }
    load_day(1, "New")
    erasure.purge_on_request(warehouse, "c0", day(2))

    assert run_with_restarts(
        warehouse, partial(rollback_warehouse, restore_point=day(1))
    )
    for table, rows in rows_before.items():
        assert_same_rows(warehouse.read(table).collect(), rows)
    for table in erasure.CUSTOMER_TABLES:
        assert_rows(warehouse.read(table), "customer_id email", [("c0", None)])
    assert_rows(warehouse.read(tables.ERASURE_LOG), "customer_id", ["c0"])

    assert_rows(load_day(1, "New"), "seller_name total_orders", [("New", 2)])
    assert_rows(warehouse.read(tables.GOLD_CLICKSTREAM), "event_id", ["e0", "e1"])


def test_rollback_of_entire_loads_preserves_earlier_files(warehouse):
    def load_day(day_offset):
        append_rows(
            warehouse,
            ORDERS,
            make_order_line(f"o{day_offset}", load_datetime=day(day_offset)),
        )
        load_silver(warehouse, day(day_offset + 1))
        return {
            table: list_data_files(warehouse, table)
            for table in (ORDERS, tables.SILVER_ORDERS)
        }

    files_before = load_day(0)
    load_day(1)
    rollback_warehouse(warehouse, day(1))
    for table, files in files_before.items():
        assert list_data_files(warehouse, table) == files
        assert_rows(warehouse.read(table), "order_id", ["o0"])


def test_rollback_prunes_partitions_before_restore_point_and_scans_once(
    spark, warehouse
):
    for day_offset in (-40, 0, 1):
        append_rows(
            warehouse, ORDERS, *[make_order_line(load_datetime=day(day_offset))] * 100
        )
    reports = []
    rows_read = count_input_rows(
        spark, lambda: reports.append(rollback_warehouse(warehouse, day(1)))
    )
    assert 200 <= rows_read < 300

    other_tables = [
        table
        for table in (*tables.MEDALLION_TABLES, tables.ERASURE_LOG)
        if table is not ORDERS
    ]
    expected = [
        (ORDERS.name, 300, 200, 0, 0),
        *((table.name, 0, 0, 0, 0) for table in other_tables),
    ]
    assert_same_rows(reports[0].collect(), expected)


def test_rollback_handles_undated_partition_and_non_utc_restore_point(warehouse):
    retained = {"no time": None, "ancient": day(-20_000), "earlier": day(-1)}
    removed = {
        "later": seconds_after_start(-1),
        "far ahead": day(20_000),
        None: day(40),
    }
    lines = [
        make_order_line(id, load_datetime=time)
        for id, time in (retained | removed).items()
    ]
    append_rows(warehouse, ORDERS, *lines, *lines)
    # The restore point falls in June in UTC, but in July in its local time zone.
    restore_point = (
        seconds_after_start(-1)
        .replace(tzinfo=timezone.utc)
        .astimezone(timezone(timedelta(hours=2)))
    )
    rollback_warehouse(warehouse, restore_point)
    assert_rows(warehouse.read(ORDERS), "order_id", [*retained, *retained])


def test_remove_rows_deletes_from_compacted_files(warehouse):
    for order_id in ("bad", "good"):
        append_rows(
            warehouse,
            ORDERS,
            make_order_line(order_id),
            make_order_line("bad", load_datetime=day(40)),
        )
    compaction.compact_table(warehouse, ORDERS)
    warehouse.remove_rows(ORDERS, F.col("order_id") == "bad")
    assert_rows(warehouse.read(ORDERS), "order_id", ["good"])


def test_remove_rows_preserves_non_matching_rows_in_same_load(warehouse):
    append_rows(warehouse, ORDERS, make_order_line("bad"), make_order_line("good"))
    append_rows(warehouse, ORDERS, make_order_line("bad"), make_order_line(None))
    append_rows(warehouse, ORDERS, make_order_line("bad"))
    predicate = F.col("order_id") == "bad"
    assert run_with_restarts(warehouse, lambda wh: wh.remove_rows(ORDERS, predicate))
    assert_rows(warehouse.read(ORDERS), "order_id", ["good", None])
