"""Tests for seller row-level access in SQL sessions, metastore views and extracts."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stallhouse import tables
from stallhouse.plans import extracts, gold, sql_access
from stallhouse.plans.refresh import refresh_warehouse
from stallhouse.queries.access import seller_scoped_sales
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from tests.building import START, day, make_df, make_order_line, product, seller
from tests.comparing import assert_rows, assert_same_rows, get_physical_plan
from tests.stopping import StoppedOnPurpose, CrashBeforeWriteWarehouse

SPECIAL_CHARS_ID = "../S1 o'clock"
TEN = Decimal("10.00")


@pytest.fixture(scope="module")
def me(spark) -> str:
    return spark.sql("SELECT current_user()").first()[0]


@pytest.fixture(scope="module")
def published(spark, me, tmp_path_factory):
    """Gold tables with one product and order per seller. 'idle' has none; 'unlisted' has no seller row."""
    warehouse = Warehouse.create(
        spark, str(tmp_path_factory.mktemp("gold")), Settings(buckets=2)
    )
    product_order_rows = [
        {
            "seller_id": seller_id,
            "product_id": f"p{n}",
            "order_id": f"o{n}",
            "customer_id": "c1",
        }
        | {"order_timestamp": START, "total_price": TEN}
        for n, seller_id in enumerate(["s1", SPECIAL_CHARS_ID, me, "unlisted", None])
    ]
    sellers = map(seller, ["s1", SPECIAL_CHARS_ID, me, "idle"])
    for table, rows in zip(
        tables.SELLER_READABLE_TABLES, (sellers, product_order_rows, product_order_rows)
    ):
        warehouse.replace(table, make_df(spark, table, rows))
    return warehouse


@pytest.mark.parametrize(
    "principal, orders",
    [
        ("boss", "01234"),
        ("sqladmin", ""),
        ("s1", "0"),
        ("S1", ""),
        (SPECIAL_CHARS_ID, "1"),
        (None, "2"),
    ],
)
def test_only_administrators_bypass_row_filter(published, principal, orders):
    scoped_tables = gold.seller_tables(published).scoped_to(
        principal, administrators=["boss"]
    )
    assert_rows(scoped_tables.orders, "order_id", [f"o{number}" for number in orders])


def test_seller_session_excludes_customer_and_clickstream_views(published):
    session = sql_access.create_sql_session(published, "idle")
    assert_rows(
        session.table("gold_sales_by_seller"), "seller_id total_sales", [("idle", None)]
    )
    for view in ("gold_customer", "gold_clickstream", "bronze_orders"):
        with pytest.raises(AnalysisException):
            session.table(view)
    assert (
        sql_access.create_sql_session(published, "sqladmin")
        .table("gold_customer")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT email FROM parquet.`{root}/gold/customer`",
        "SELECT * FROM parquet.`{root}/gold/orders`",
        "SELECT input_file_name() FROM gold_orders",
        "SET spark.sql.runSQLOnFiles = true",
        "CREATE TEMPORARY VIEW mine USING parquet OPTIONS (path '{root}/gold/orders')",
        "SELECT (SELECT max(order_id) FROM IDENTIFIER('global' || '_temp.everything'))",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.dir')",
    ],
)
def test_seller_cannot_bypass_scoped_views(published, statement):
    published.read(tables.GOLD_ORDERS).createOrReplaceGlobalTempView("everything")
    with pytest.raises((AnalysisException, PermissionError)):
        sql_access.query_as(published, "s1", statement.format(root=published.root))


def test_seller_can_query_scoped_views(published):
    statement = "WITH own AS (SELECT * FROM gold_orders) SELECT o.order_id FROM own o ORDER BY 1;"
    assert_rows(sql_access.query_as(published, "s1", statement), "order_id", ["o0"])


def test_seller_report_pushes_down_filter_and_leaks_no_views(spark, published):
    views_before = spark.catalog.listTables()
    report = seller_scoped_sales(spark, published.root, ["s1"])
    assert_rows(report, "seller_id total_sales", [("s1", TEN)])
    scans = [
        line for line in get_physical_plan(report).splitlines() if "FileScan" in line
    ]
    assert scans and all("EqualNullSafe(seller_id,s1)" in scan for scan in scans)
    assert spark.catalog.listTables() == views_before


def test_refresh_keeps_metastore_tables_and_views_current(spark, warehouse):
    sql_access.register_in_metastore(warehouse, "kept_")
    for i, name in enumerate(["Old", "New"]):
        bronze_rows = {
            tables.BRONZE_SELLER: seller(name=name, load_datetime=day(i)),
            tables.BRONZE_PRODUCT: product(),
            tables.BRONZE_ORDERS: make_order_line(
                name, order_timestamp=f"2025-0{i + 1}-01"
            ),
        }
        for table, row in bronze_rows.items():
            warehouse.append(table, make_df(spark, table, [row]))
        refresh_warehouse(warehouse, day(i + 1))
        view = spark.table("kept_gold.sales_by_seller")
        assert_rows(view, "seller_name total_orders", [(name, i + 1)])
        for table in (tables.BRONZE_ORDERS, tables.SILVER_SELLER):
            metastore_df = spark.table(f"kept_{table.name}")
            assert_same_rows(metastore_df.collect(), warehouse.read(table).collect())


def test_metastore_views_filter_by_current_user(spark, published, me, warehouse):
    report = gold.seller_tables(published).sales()
    sql_access.register_in_metastore(published, "shop_", [SPECIAL_CHARS_ID])
    metastore_df = spark.table("shop_gold.sales_by_seller")
    assert metastore_df.dtypes == report.dtypes
    assert_same_rows(metastore_df.collect(), report.collect())
    assert_rows(
        spark.table("shop_sellers.sales_by_seller"),
        "seller_id total_sales",
        [(me, TEN)],
    )

    sql_access.register_in_metastore(published, "shop_", [me])
    assert spark.table("shop_sellers.orders").count() == 5
    with pytest.raises(ValueError, match="belongs to something else"):
        sql_access.register_in_metastore(warehouse, "shop_")


def test_export_writes_one_extract_per_seller_and_overwrites_previous_export(published):
    seller_tables = gold.seller_tables(published)
    manifest = extracts.export_seller_extracts(published, seller_tables).collect()
    locations = {row.seller_id: Path(row.location) for row in manifest}
    assert len(set(locations.values())) == 4
    extracts_dir = Path(published.root, "extracts", "sellers")
    assert all(path.resolve().parent == extracts_dir for path in locations.values())
    extract = extracts.read_extract(published, SPECIAL_CHARS_ID).by_name()
    for name, expected_df in (
        seller_tables.scoped_to(SPECIAL_CHARS_ID).by_name().items()
    ):
        assert_same_rows(extract[name].collect(), expected_df.collect())

    idle_tables = seller_tables.scoped_to("idle")
    with pytest.raises(StoppedOnPurpose):
        extracts.export_seller_extracts(
            CrashBeforeWriteWarehouse(published), idle_tables
        )
    assert_rows(extracts.read_extract(published, "s1").orders, "order_id", ["o0"])

    manifest = extracts.export_seller_extracts(published, idle_tables)
    assert_rows(
        manifest, "table_name row_count", [("seller", 1), ("product", 0), ("orders", 0)]
    )
    assert [path.name for path in extracts_dir.parent.glob("*/extract=*")] == [
        "extract=idle"
    ]
    with pytest.raises(LookupError):
        extracts.read_extract(published, "s1")
