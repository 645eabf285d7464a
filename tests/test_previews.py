"""Dry-run previews on a persisted warehouse must exactly match the actual job results."""

from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.plans import erasure, refresh
from stallhouse.queries.calendar import ERASURE_RUN, FIRST_REFRESH, MIGRATION_TIME
from stallhouse.queries.directory import named_queries
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.sources.raw import RawTables
from stallhouse.streaming.bronze import stream_orders_to_bronze
from tests.building import make_df, make_order_line, product
from tests.comparing import assert_matches_reference, assert_same_rows


def test_previews_match_job_results(spark, sample):
    raw = RawTables(spark, sample)
    queries = named_queries()
    warehouse = create_scratch_warehouse(raw, *tables.BRONZE, tables.ERASURE_LOG)
    refresh.refresh_warehouse(warehouse, MIGRATION_TIME)
    for table, row in (
        (tables.BRONZE_ORDERS, make_order_line()),
        (tables.BRONZE_PRODUCT, product()),
    ):
        warehouse.append(table, make_df(spark, table, [row]))

    def collect_previews(*names):
        return {
            n: queries[n](spark, warehouse.root, inputs=sample).collect() for n in names
        }

    def read_refreshed_rows(table, timestamp_column):
        return warehouse.read(table).filter(
            F.col(timestamp_column) == instant(FIRST_REFRESH)
        )

    def assert_previews_match(previews, *actual_dfs):
        for (name, rows), actual_df in zip(previews.items(), actual_dfs, strict=True):
            assert rows, name
            common_columns = [
                column for column in actual_df.columns if column in rows[0]
            ]
            expected = [[row[column] for column in common_columns] for row in rows]
            assert_same_rows(actual_df.select(*common_columns).collect(), expected)
            queries[name](spark, warehouse.root).collect()

    for name in ("drop_unwritable_rows", "feed_health"):
        assert_matches_reference(
            queries[name](spark, warehouse.root, inputs=sample), sample, name
        )
        queries[name](spark, warehouse.root).collect()

    load_previews = collect_previews(
        "insert_new_customers", "unseen_rows", "changed_rows", "new_or_changed_rows"
    )
    stream_orders_to_bronze(warehouse, raw.stream("order_messages"))
    refresh.refresh_warehouse(warehouse, FIRST_REFRESH, raw.read("catalog_responses"))
    assert_previews_match(
        load_previews,
        warehouse.read(tables.BRONZE_CUSTOMER).exceptAll(
            raw.history(tables.BRONZE_CUSTOMER)
        ),
        read_refreshed_rows(tables.SILVER_ORDERS, "silver_load_datetime"),
        read_refreshed_rows(tables.SILVER_PRODUCT, "valid_to"),
        read_refreshed_rows(tables.SILVER_PRODUCT, "valid_from"),
    )

    erasure_previews = collect_previews("anonymise_customers", "purge_audit")
    erasure.purge_on_request(warehouse, raw.read("erasure_requests"), ERASURE_RUN)
    assert_previews_match(
        erasure_previews,
        *map(warehouse.read, (tables.BRONZE_CUSTOMER, tables.ERASURE_LOG))
    )
