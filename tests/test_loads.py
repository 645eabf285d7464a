"""Tests for the silver load, gold load and daily refresh across successive runs."""

from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.operators.constraints import ConstraintError
from stallhouse.plans import gold, order_status, refresh, silver
from stallhouse.plans.quarantine import quarantine
from stallhouse.queries import layers
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from tests.building import (
    click,
    customer,
    day,
    make_df,
    make_order_line,
    product,
    seller,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.stopping import (
    StoppedOnPurpose,
    StoppingWarehouse,
    CrashBeforeWriteWarehouse,
    list_data_files,
    count_input_rows,
    run_with_restarts,
)


def append_rows(warehouse, table, *rows):
    warehouse.append(table, make_df(warehouse.spark, table, rows))


def load_clicks(warehouse, *rows):
    silver.load_clicks(
        warehouse, make_df(warehouse.spark, tables.BRONZE_CLICKSTREAM, rows), day(1)
    )


def test_gold_is_unchanged_when_silver_load_fails(warehouse):
    append_rows(warehouse, tables.BRONZE_SELLER, seller())
    with pytest.raises(StoppedOnPurpose):
        refresh.refresh_warehouse(StoppingWarehouse(warehouse), day(1))
    assert warehouse.is_empty(tables.GOLD_SELLER)


def test_loaded_order_keeps_initial_status(warehouse):
    append_rows(warehouse, tables.BRONZE_ORDERS, make_order_line("o1"))
    silver.load_silver(warehouse, day(1))
    shipped = make_order_line("o1", status="SHIPPED", load_datetime=day(1))
    append_rows(warehouse, tables.BRONZE_ORDERS, shipped, make_order_line("o2"))
    silver.load_silver(warehouse, day(2))
    silver.load_silver(warehouse, day(3))
    assert_rows(
        warehouse.read(tables.SILVER_ORDERS),
        "order_id status silver_load_datetime",
        [("o1", "PLACED", day(1)), ("o2", "PLACED", day(2))],
    )


def test_silver_click_load_deduplicates_with_one_shuffle(warehouse, written):
    table = tables.SILVER_CLICKSTREAM
    load_clicks(warehouse, click("e1"), click("e1"), click("e2"))
    assert get_physical_plan(written[warehouse.path(table)]).count("Exchange") == 1
    assert_rows(warehouse.read(table), "event_id", ["e1", "e2"])


def test_reset_clears_silver_state(warehouse):
    for status in ("PLACED", "SHIPPED"):
        warehouse.reset()
        append_rows(warehouse, tables.BRONZE_ORDERS, make_order_line(status=status))
        silver.load_silver(warehouse, day(1))
        assert_rows(warehouse.read(tables.SILVER_ORDERS), "status", [status])


def test_initial_dimension_load_scans_bronze_once_and_skips_invalid_rows(
    spark, warehouse
):
    sellers = [
        *[seller(name="Old", load_datetime=day(-40)), seller(" s1 ", name="New")] * 2,
        seller(name=None, load_datetime=day(0.5)),
        seller(None),
        seller("no time", load_datetime=None),
    ]
    customers = [customer("c1"), customer("c1"), customer("c2", email=None)]
    append_rows(warehouse, tables.BRONZE_SELLER, *sellers)
    append_rows(warehouse, tables.BRONZE_CUSTOMER, *customers)
    append_rows(warehouse, tables.BRONZE_PRODUCT)

    rows_read = count_input_rows(spark, partial(silver.load_silver, warehouse, day(1)))
    assert_rows(warehouse.read(tables.SILVER_SELLER), "seller_id name", [("s1", "New")])
    assert_rows(warehouse.read(tables.SILVER_CUSTOMER), "customer_id", ["c1"])
    assert warehouse.is_empty(tables.SILVER_PRODUCT)
    assert rows_read == len(sellers) + len(customers)


def test_late_arriving_snapshot_does_not_overwrite_newer_version(warehouse):
    append_rows(warehouse, tables.BRONZE_SELLER, seller(name="New"))
    silver.load_silver(warehouse, day(1))
    late_rows = [
        seller(seller_id, name="Old", load_datetime=day(-40))
        for seller_id in ("s1", "s2")
    ]
    append_rows(warehouse, tables.BRONZE_SELLER, *late_rows)
    silver.load_silver(warehouse, day(2))
    versions = warehouse.read(tables.SILVER_SELLER)
    assert_rows(
        versions,
        "seller_id name is_current",
        [("s1", "New", True), ("s2", "Old", True)],
    )


def test_backdated_load_is_rejected_and_next_load_processes_its_rows(warehouse):
    append_rows(warehouse, tables.BRONZE_SELLER, seller(name="Old"))
    silver.load_silver(warehouse, day(5))
    append_rows(
        warehouse, tables.BRONZE_SELLER, seller(name="New", load_datetime=day(1))
    )
    with pytest.raises(ValueError, match="already has versions later than"):
        silver.load_silver(warehouse, day(2))
    silver.load_silver(warehouse, day(6))
    versions = warehouse.read(tables.SILVER_SELLER)
    assert_rows(versions, "name valid_from", [("Old", day(5)), ("New", day(6))])


def test_load_resumed_after_new_data_uses_latest_snapshot(warehouse):
    append_rows(warehouse, tables.BRONZE_SELLER, seller(name="Monday"))
    append_rows(warehouse, tables.BRONZE_ORDERS, make_order_line(status="PLACED"))
    with pytest.raises(StoppedOnPurpose):
        silver.load_silver(CrashBeforeWriteWarehouse(warehouse), day(1))
    append_rows(
        warehouse, tables.BRONZE_SELLER, seller(name="Tuesday", load_datetime=day(1))
    )
    append_rows(
        warehouse,
        tables.BRONZE_ORDERS,
        make_order_line(status="SHIPPED", load_datetime=day(1)),
    )
    silver.load_silver(warehouse, day(2))
    assert_rows(
        warehouse.read(tables.SILVER_SELLER), "name valid_from", [("Tuesday", day(2))]
    )
    assert_rows(warehouse.read(tables.SILVER_ORDERS), "status", ["SHIPPED"])


def test_rerun_with_same_as_of_applies_newly_arrived_change(warehouse):
    append_rows(warehouse, tables.BRONZE_SELLER, seller(name="Old"))
    with pytest.raises(StoppedOnPurpose, match="silver.seller"):
        refresh.refresh_warehouse(StoppingWarehouse(warehouse), day(1))
    append_rows(
        warehouse, tables.BRONZE_SELLER, seller(name="New", load_datetime=day(0.5))
    )
    for as_of in (day(1), day(2)):
        assert_rows(refresh.refresh_warehouse(warehouse, as_of), "seller_name", ["New"])
        versions = warehouse.read(tables.SILVER_SELLER)
        assert_rows(versions, "name valid_from is_current", [("New", day(1), True)])


def test_scd2_merge_writes_only_closed_and_new_versions(warehouse):
    def load_snapshot(day_offset, **stocks):
        rows = (
            product(id, stock=stock, load_datetime=day(day_offset))
            for id, stock in stocks.items()
        )
        append_rows(warehouse, tables.BRONZE_PRODUCT, *rows)
        silver.load_silver(warehouse, day(day_offset + 1))
        return list_data_files(warehouse, tables.SILVER_PRODUCT)

    load_snapshot(0, a=1, b=1, c=1)
    files_before = load_snapshot(1, a=2, b=2, c=2)
    files_after = load_snapshot(2, a=2, b=3, c=2)
    (new_file,) = files_after - files_before
    assert files_after > files_before
    new_rows = (
        pq.ParquetFile(new_file).read(["product_id", "stock", "is_current"]).to_pylist()
    )
    assert sorted(tuple(row.values()) for row in new_rows) == [
        ("b", 2, False),
        ("b", 3, True),
    ]


def test_backdated_order_does_not_reprocess_later_bronze_rows(warehouse, monkeypatch):
    append_rows(
        warehouse, tables.BRONZE_ORDERS, make_order_line("o1"), make_order_line("o2")
    )
    silver.load_silver(warehouse, day(1))
    append_rows(
        warehouse,
        tables.BRONZE_ORDERS,
        make_order_line("backdated", load_datetime=day(-900)),
    )
    batches = []
    monkeypatch.setattr(silver, "load_orders", lambda _, df, *__: batches.append(df))
    silver.load_silver(warehouse, day(2))
    assert_rows(*batches, "order_id", ["backdated"])


def test_line_grain_attributes_all_lines_to_current_product_seller(spark, tmp_path):
    warehouse = Warehouse.create(
        spark, str(tmp_path), Settings(order_grain="line", buckets=2)
    )
    append_rows(warehouse, tables.BRONZE_SELLER, seller("s1"), seller("s2"))
    append_rows(warehouse, tables.BRONZE_PRODUCT, product("a"), product("b"))
    lines = [make_order_line("o1", "a"), make_order_line("o1", "b", status="CANCELLED")]
    append_rows(
        warehouse, tables.BRONZE_ORDERS, *lines, make_order_line("o2", "unlisted")
    )
    columns = "seller_id total_sales total_orders unique_customers"
    sales = refresh.refresh_warehouse(warehouse, day(1))
    assert_rows(sales, columns, [("s1", Decimal("20.00"), 1, 1), ("s2", None, 0, 0)])

    append_rows(
        warehouse,
        tables.BRONZE_PRODUCT,
        product("b", seller_id="s2", load_datetime=day(1)),
    )
    refresh.refresh_warehouse(warehouse, day(2))
    expected = [(seller_id, Decimal("10.00"), 1, 1) for seller_id in ("s1", "s2")]
    assert_rows(layers.sales_by_seller(spark, warehouse.root), columns, expected)


def test_gold_loads_clicks_incrementally_and_rejects_duplicate_keys(warehouse):
    table = tables.GOLD_CLICKSTREAM
    load_clicks(warehouse, click("e1"))
    gold.publish_gold(warehouse)
    initial_files = list_data_files(warehouse, table)
    load_clicks(warehouse, click("e2"))
    gold.publish_gold(warehouse)
    assert list_data_files(warehouse, table) > initial_files

    warehouse.append(
        tables.SILVER_CLICKSTREAM, warehouse.read(tables.SILVER_CLICKSTREAM)
    )
    with pytest.raises(ConstraintError, match=r"unique\(event_id\)"):
        gold.publish_gold(warehouse)
    assert_rows(warehouse.read(table), "event_id", ["e1", "e2"])


def test_published_clicks_are_rescanned_only_when_gold_is_missing_rows(
    spark, warehouse
):
    table = tables.GOLD_CLICKSTREAM
    ids = [f"e{n}" for n in range(100)]
    load_clicks(warehouse, *map(click, ids))
    gold.publish_gold(warehouse)
    assert count_input_rows(spark, partial(gold.publish_gold, warehouse)) < len(ids)

    warehouse.remove_rows(table, F.col("event_id") == "e0")
    gold.publish_gold(warehouse)
    assert_rows(warehouse.read(table), "event_id", ids)


def test_gold_click_load_avoids_shuffle_for_few_partitions(warehouse, written):
    table = tables.GOLD_CLICKSTREAM
    load_clicks(
        warehouse,
        click("e1"),
        click("e2", event_timestamp="2024-01-01T00:00:00.0000000Z"),
    )
    gold.publish_gold(warehouse)
    assert "Exchange" not in get_physical_plan(written[warehouse.path(table)])
    assert_rows(warehouse.read(table, ["2024-01"]), "event_id", ["e2"])
    assert_rows(warehouse.read(table), "event_id", ["e1", "e2"])


def test_publish_gold_removes_rows_absent_from_silver(spark, warehouse):
    stale_click = {"event_id": "stale", "event_timestamp": day(-400)}
    append_rows(warehouse, tables.GOLD_CLICKSTREAM, stale_click)
    warehouse.replace(
        tables.GOLD_SELLER, make_df(spark, tables.GOLD_SELLER, [seller("stale")])
    )
    load_clicks(warehouse, click("e1"))
    gold.publish_gold(warehouse)
    assert_rows(warehouse.read(tables.GOLD_CLICKSTREAM), "event_id", ["e1"])
    assert_rows(warehouse.read(tables.GOLD_SELLER), "seller_id", [])


def test_rejected_rows_are_quarantined_once_without_pii(warehouse):
    append_rows(
        warehouse,
        tables.BRONZE_ORDERS,
        make_order_line(),
        *[make_order_line(quantity="two")] * 2,
    )
    append_rows(
        warehouse, tables.BRONZE_CUSTOMER, customer("c1"), customer("c2", email="")
    )
    assert run_with_restarts(warehouse, quarantine)
    append_rows(warehouse, tables.BRONZE_ORDERS, make_order_line(status="LOST"))
    quarantine(warehouse)

    orders = warehouse.read(tables.QUARANTINE_TABLES[tables.BRONZE_ORDERS])
    assert_rows(
        orders, "quantity reasons", [*[("two", "quantity")] * 2, ("1", "status")]
    )
    customers = warehouse.spark.read.parquet(f"{warehouse.root}/quarantine/customer")
    assert_rows(customers, "customer_id reasons", [("c2", "email")])
    assert "Name c2" not in str(customers.collect())


def test_order_line_upsert_applies_only_strictly_newer_rows_across_partitions(
    warehouse,
):
    append_rows(
        warehouse,
        tables.BRONZE_ORDERS,
        make_order_line("moved", order_timestamp="2025-01-01"),
    )
    append_rows(warehouse, tables.BRONZE_ORDERS, make_order_line("same time"))
    order_status.follow_order_status(warehouse)
    newer_line = make_order_line("moved", status="RETURNED", load_datetime=day(1))
    append_rows(
        warehouse,
        tables.BRONZE_ORDERS,
        newer_line,
        make_order_line("same time", status="SHIPPED"),
    )
    assert run_with_restarts(warehouse, order_status.follow_order_status)
    assert_rows(
        warehouse.read(order_status.ORDER_LINES),
        "order_id status",
        [("moved", "RETURNED"), ("same time", "PLACED")],
    )
