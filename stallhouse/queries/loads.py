"""Queries that run batch loads on the raw tables in a scratch warehouse and return the output."""

import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.operators.constraints import drop_unwritable_rows
from stallhouse.plans import (
    erasure,
    gold,
    ingest,
    order_status,
    quarantine,
    refresh,
    retention,
    rollback,
    setup,
    silver,
    sql_access,
)
from stallhouse.queries.calendar import (
    ERASURE_RUN,
    FIRST_REFRESH,
    RETENTION_RUNS,
    MIGRATION_TIME,
    YEAR_START,
)
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.session import run_in_parallel, scratch_path, clone_session
from stallhouse.sources.feeds import FEED_TABLES
from stallhouse.sources.marketplace import Marketplace
from stallhouse.sources.messages import flatten_order_items, read_order_events
from stallhouse.sources.raw import RawTables
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.landing import land
from stallhouse.tables import Table


def _split_into_runs(
    df: DataFrame, time: str = "load_datetime"
) -> dict[datetime, DataFrame]:
    """Split rows at ``YEAR_START`` into two incremental batches, keyed by run time."""
    in_first_batch = F.col(time) < instant(YEAR_START)
    return {
        YEAR_START: df.filter(in_first_batch),
        MIGRATION_TIME: df.filter(~in_first_batch),
    }


def _load_bronze_incrementally(
    warehouse: Warehouse, raw: RawTables
) -> Iterator[datetime]:
    """Load bronze in two batches, yielding the run time after each."""
    batches_by_table = {
        table: _split_into_runs(raw.history(table)) for table in tables.BRONZE
    }
    for as_of in (YEAR_START, MIGRATION_TIME):
        new_rows = {
            table: batches[as_of] for table, batches in batches_by_table.items()
        }
        setup.take_over(warehouse, new_rows, f"history-{as_of:%Y%m%d}")
        yield as_of


def _load_silver_table(warehouse: Warehouse, market: Marketplace, table: Table) -> None:
    """Load a silver table in two runs. Dimensions get an SCD2 version for each day with changes."""
    if table is tables.SILVER_ORDERS:
        for as_of, batch_df in _split_into_runs(
            market.bronze(tables.BRONZE_ORDERS)
        ).items():
            silver.load_orders(
                warehouse, batch_df, as_of, warehouse.settings.order_grain
            )
    elif table is tables.SILVER_CLICKSTREAM:
        for as_of, batch_df in _split_into_runs(
            market.bronze(tables.BRONZE_CLICKSTREAM)
        ).items():
            silver.load_clicks(warehouse, batch_df, as_of)
    else:
        for snapshots in _split_into_runs(
            market.sightings(silver.DIMENSIONS[table]), "valid_from"
        ).values():
            silver.merge_history(warehouse, table, snapshots)


def _load_and_read_silver(
    spark: SparkSession, location: str, table: Table
) -> DataFrame:
    market = Marketplace(spark, location)
    warehouse = create_scratch_warehouse(market.raw)
    _load_silver_table(warehouse, market, table)
    return warehouse.read(table)


def _ingest_and_read_feed(spark: SparkSession, location: str, feed: str) -> DataFrame:
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    ingest.ingest_catalog(warehouse, raw.read("catalog_responses"), [feed])
    return warehouse.read(FEED_TABLES[feed])


def _quarantine_and_read_rejects(
    spark: SparkSession, location: str, details: dict[Table, Column]
) -> DataFrame:
    """Quarantine and return the given bronze tables' invalid rows, each with one detail column."""
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)

    def quarantine_table(bronze: Table) -> DataFrame:
        quarantine.quarantine_rows(
            warehouse, bronze, raw.history(bronze), setup.HISTORY_LOAD_ID
        )
        return warehouse.read(tables.QUARANTINE_TABLES[bronze]).select(
            F.lit(bronze.entity).alias("table_name"),
            F.col(next(iter(bronze.columns))).alias("row_id"),
            details[bronze],
            "load_datetime",
            "reasons",
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, [partial(quarantine_table, t) for t in details]),
    )


def create_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Return table row counts after a backfill, a warehouse reset and a bronze reload.

    Simulates a rebuild: bronze contains each source row exactly once, silver and gold are empty,
    and the erasure log is preserved.
    """
    raw = RawTables(spark, location)
    root = create_scratch_warehouse(raw, *tables.BRONZE, tables.ERASURE_LOG).root
    bronze = {table: raw.history(table) for table in tables.BRONZE}
    return setup.count_table_rows(
        setup.create_warehouse(spark, root, reset=True, history=bronze)
    )


def ingest_products(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the product feed responses and return the rows added to bronze.

    Values are copied without validation and tagged with the fetch time. A malformed response is
    skipped entirely, since a partial snapshot would look as if products had been removed.
    """
    return _ingest_and_read_feed(spark, location, "products")


def ingest_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the seller feed responses and return the rows added to bronze.

    As with products, values are copied without validation and tagged with the fetch time.
    """
    return _ingest_and_read_feed(spark, location, "sellers")


def scd2_products(spark: SparkSession, location: str) -> DataFrame:
    """Merge all daily snapshots and return the SCD2 product history.

    Supports point-in-time lookups of price, stock and seller. If a day's last valid row differs
    from the current version, it creates a new version effective from the following midnight.
    """
    return _load_and_read_silver(spark, location, tables.SILVER_PRODUCT)


def scd2_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Merge all daily snapshots and return the SCD2 seller history.

    Lets reports track a seller's name, category and status over time.
    """
    return _load_and_read_silver(spark, location, tables.SILVER_SELLER)


def scd2_customers(spark: SparkSession, location: str) -> DataFrame:
    """Merge customer records from bronze and order messages, and return the SCD2 history.

    Bronze holds only each customer's first record, so changes come from later orders. An erased
    customer keeps a single version with null attributes, regardless of the messages.
    """
    return _load_and_read_silver(spark, location, tables.SILVER_CUSTOMER)


def load_silver_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return silver orders after two insert-only incremental loads.

    ``silver_load_datetime`` identifies the run that inserted each order. Later status changes are
    ignored here; ``upsert_order_status`` applies them.
    """
    return _load_and_read_silver(spark, location, tables.SILVER_ORDERS)


def load_silver_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Return silver clicks after two insert-only incremental loads.

    ``silver_load_datetime`` identifies the run that inserted each event.
    """
    return _load_and_read_silver(spark, location, tables.SILVER_CLICKSTREAM)


def bronze_to_silver(spark: SparkSession, location: str) -> DataFrame:
    """Report the rows inserted and closed by two incremental loads of the silver layer.

    Each run validates the new bronze rows, versions the three dimensions as of the run time, and
    appends new orders and clicks. Returns one row per silver table and run.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    for as_of in _load_bronze_incrementally(warehouse, raw):
        silver.load_silver(warehouse, as_of)
    return silver.build_load_report(warehouse, [YEAR_START, MIGRATION_TIME])


def silver_to_gold(spark: SparkSession, location: str) -> DataFrame:
    """Publish the gold layer and return its orders joined to their dimensions.

    All five gold tables are overwritten. Orders with no matching dimension row are retained, with
    nulls in that dimension's columns.
    """
    market = Marketplace(spark, location)
    warehouse = create_scratch_warehouse(market.raw)
    run_in_parallel(
        spark,
        [partial(_load_silver_table, warehouse, market, t) for t in tables.SILVER],
    )
    gold.publish_gold(warehouse)
    return gold.orders_with_dimensions(warehouse)


def refresh_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales view after refreshing from historical data and then from the new feeds.

    Simulates two runs of the daily job. If the feeds move a product to another seller, its past
    sales are reattributed to that seller.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw, *tables.BRONZE)
    refresh.refresh_warehouse(warehouse, MIGRATION_TIME)
    return refresh.refresh_warehouse(
        warehouse, FIRST_REFRESH, raw.read("catalog_responses")
    )


def messages_to_sales(spark: SparkSession, location: str) -> DataFrame:
    """Build a warehouse from only messages and catalogue responses, and return its sales view.

    Runs the pipeline once end to end: both streams, both feeds, silver and gold.
    """
    raw = RawTables(spark, location)
    return refresh.messages_to_sales(
        spark,
        create_scratch_warehouse(raw).root,
        FIRST_REFRESH,
        orders=raw.stream("order_messages"),
        clicks=raw.stream("click_messages"),
        responses=raw.read("catalog_responses"),
    )


def serve_sales_view(spark: SparkSession, location: str) -> DataFrame:
    """Return snapshots of the published sales view taken after each of two refreshes.

    The warehouse is registered in the metastore once, up front. Each snapshot is read in a new
    session using only the view name, and is persisted because the next refresh overwrites gold.
    """
    raw = RawTables(spark, location)
    prefix = f"trial_{uuid.uuid4().hex}_"
    warehouse = create_scratch_warehouse(raw)
    output_path = scratch_path(spark, "readings")
    sql_access.register_in_metastore(warehouse, prefix)
    try:
        for as_of in _load_bronze_incrementally(warehouse, raw):
            refresh.refresh_warehouse(warehouse, as_of)
            view = clone_session(spark, {}).table(f"{prefix}gold.sales_by_seller")
            view.select(instant(as_of).alias("as_of"), "*").write.mode(
                "append"
            ).parquet(output_path)
    finally:
        for schema in sql_access.SCHEMAS:
            spark.sql(f"DROP SCHEMA {prefix}{schema} CASCADE")
    return spark.read.parquet(output_path)


def rollback_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Roll back to the first of two refreshes after an erasure, and report the changes per table.

    Rollback is used to recover from a bad load. Closed SCD2 versions become current again, but data
    erased in the meantime is not restored.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw, tables.ERASURE_LOG)
    for as_of in _load_bronze_incrementally(warehouse, raw):
        silver.load_silver(warehouse, as_of)
    gold.publish_gold(warehouse)
    erasure.purge_on_request(warehouse, raw.read("erasure_requests"), ERASURE_RUN)
    return rollback.rollback_warehouse(warehouse, YEAR_START)


def enforce_retention(spark: SparkSession, location: str) -> DataFrame:
    """Report the landed messages and telemetry deleted by two runs of the retention job.

    Messages contain PII and are retained for one day; metrics and audit events for 30 days.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    land_table = partial(land, warehouse, load_id=setup.HISTORY_LOAD_ID)
    run_in_parallel(
        spark,
        [partial(land_table, name, raw.read(name)) for name in tables.LANDING_TABLES],
    )
    reports = [
        retention.enforce_retention(warehouse, as_of) for as_of in RETENTION_RUNS
    ]
    return reduce(DataFrame.union, reports)


def quarantine_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """Return quarantined product, seller and customer rows with the columns that failed validation.

    The silver load drops these rows silently, so the quarantine is used to trace them to their
    source. Customer PII is not copied to the quarantine.
    """
    details = {
        tables.BRONZE_PRODUCT: F.col("seller_id"),
        tables.BRONZE_SELLER: F.col("seller_id"),
        tables.BRONZE_CUSTOMER: F.lit(None).cast("string").alias("seller_id"),
    }
    return _quarantine_and_read_rejects(spark, location, details)


def quarantine_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return quarantined order lines and clicks with the columns that failed validation.

    Valid rows dropped by deduplication are not included.
    """
    details = {
        tables.BRONZE_ORDERS: F.col("order_timestamp").alias("raw_timestamp"),
        tables.BRONZE_CLICKSTREAM: F.col("event_timestamp").alias("raw_timestamp"),
    }
    return _quarantine_and_read_rejects(spark, location, details)


def upsert_order_status(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the order messages and return each stored order line with its merge action.

    Silver orders are insert-only, so this table tracks shipments, cancellations and returns.
    A line is updated only by a strictly newer record.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    order_status.upsert_order_status(warehouse, raw.history(tables.BRONZE_ORDERS))
    source_df = flatten_order_items(read_order_events(raw.read("order_messages")))
    changes_df = order_status.upsert_order_status(
        warehouse, drop_unwritable_rows(source_df, tables.BRONZE_ORDERS.constraints)
    )
    target_df = warehouse.read(order_status.ORDER_LINES)
    merged_df = target_df.join(changes_df, list(order_status.ORDER_LINES.key), "left")
    return merged_df.fillna({"merge_action": "untouched"})
