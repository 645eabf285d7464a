"""Queries that run the erasure jobs in scratch warehouses and audit for residual PII."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.operators import history, privacy
from stallhouse.plans import (
    customer_changes,
    customer_export,
    erasure,
    gold,
    setup,
    silver,
)
from stallhouse.queries.calendar import (
    ERASURE_RUN,
    FIRST_MERGE,
    FIRST_REFRESH,
    RESTORE_POINT,
    MIGRATION_TIME,
)
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.session import run_in_parallel, scratch_path
from stallhouse.sources.marketplace import Marketplace, open_marketplace
from stallhouse.sources.messages import (
    extract_customer_candidates,
    decode,
    extract_customers,
    read_order_events,
)
from stallhouse.sources.raw import RawTables
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.bronze import stream_orders_to_bronze
from stallhouse.streaming.landing import land
from stallhouse.tables import Table
from stallhouse.vocabulary import PERSONAL_COLUMNS


def _create_customer_warehouse(
    market: Marketplace, snapshots: DataFrame, *extra_tables: Table
) -> Warehouse:
    """Create a scratch warehouse with customers in all layers and ``extra_tables`` backfilled."""
    warehouse = create_scratch_warehouse(market.raw)

    def load_silver_and_gold() -> None:
        silver.merge_history(warehouse, tables.SILVER_CUSTOMER, snapshots)
        gold.publish_dimension(warehouse, tables.GOLD_CUSTOMER)

    history_dfs = {
        table: market.raw.history(table)
        for table in (tables.BRONZE_CUSTOMER, *extra_tables)
    }
    run_in_parallel(
        warehouse.spark,
        [partial(setup.take_over, warehouse, history_dfs), load_silver_and_gold],
    )
    return warehouse


def _migrated_customer_snapshot(market: Marketplace) -> DataFrame:
    return market.complete_customers().withColumn("valid_from", instant(MIGRATION_TIME))


def _union_layers(layers: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [df.withColumn("layer", F.lit(layer)) for layer, df in layers.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _read_customer_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table.layer: warehouse.read(table) for table in erasure.CUSTOMER_TABLES}


def purge_inactive(
    spark: SparkSession, location: str, as_of: datetime = ERASURE_RUN
) -> DataFrame:
    """Purge inactive customers and return bronze customers with a purge flag and audit row count.

    PII must not be retained indefinitely, so customers with no order or click for 30 months are
    erased in all layers. Their rows, IDs and orders are preserved, and each erasure is logged.
    """
    market = Marketplace(spark, location)
    extra_tables = (tables.BRONZE_ORDERS, tables.BRONZE_CLICKSTREAM, tables.ERASURE_LOG)
    warehouse = _create_customer_warehouse(
        market, _migrated_customer_snapshot(market), *extra_tables
    )
    purged = erasure.purge_inactive(warehouse, as_of)

    customers = warehouse.read(tables.BRONZE_CUSTOMER).drop("load_datetime")
    log_by_customer = warehouse.read(tables.ERASURE_LOG).groupBy("customer_id")
    return (
        privacy.flag_customers(customers, purged, "purged")
        .join(
            log_by_customer.agg(F.count("*").alias("audit_rows")), "customer_id", "left"
        )
        .fillna({"audit_rows": 0})
    )


def purge_on_request(
    spark: SparkSession, location: str, as_of: datetime = ERASURE_RUN
) -> DataFrame:
    """Process open erasure requests and return customer rows from all layers plus new audit rows.

    Implements the right to be forgotten. Closed SCD2 versions are also erased, and every request is
    logged, even if it matches no customer.
    """
    market = Marketplace(spark, location)
    warehouse = _create_customer_warehouse(market, market.sightings(history.CUSTOMERS))
    audit_df = erasure.purge_on_request(
        warehouse, market.raw.read("erasure_requests"), as_of
    )
    return _union_layers(
        {**_read_customer_tables(warehouse), "audit": audit_df}
    ).select(
        "layer",
        "customer_id",
        F.coalesce("load_datetime", "valid_from", "action_date").alias("row_time"),
        *PERSONAL_COLUMNS,
        "action_type",
    )


def replay_purges(
    spark: SparkSession, location: str, restore_date: datetime = RESTORE_POINT
) -> DataFrame:
    """Replay the erasures reverted by a restore and return the customers from all layers.

    Restoring a backup reintroduces PII erased after the backup was taken. The affected customers
    are read from the erasure log, and the replay adds no log entries.
    """
    market = Marketplace(spark, location)
    warehouse = _create_customer_warehouse(
        market, _migrated_customer_snapshot(market), tables.ERASURE_LOG
    )
    erasure.replay_purges(warehouse, restore_date)
    return _union_layers(_read_customer_tables(warehouse)).select(
        "layer", *tables.CUSTOMER_COLUMNS
    )


def erasure_survives_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Return gold customers after processing erasure requests, streaming new orders and refreshing.

    Shows that erasure is permanent: an erased customer's PII stays null even if they order again.
    """
    market = Marketplace(spark, location)
    warehouse = _create_customer_warehouse(market, _migrated_customer_snapshot(market))
    erasure.purge_on_request(
        warehouse, market.raw.read("erasure_requests"), ERASURE_RUN
    )
    stream_orders_to_bronze(warehouse, market.raw.stream("order_messages"))
    bronze = warehouse.read(tables.BRONZE_CUSTOMER)
    silver.load_dimension(warehouse, tables.BRONZE_CUSTOMER, bronze, ERASURE_RUN)
    gold.publish_dimension(warehouse, tables.GOLD_CUSTOMER)
    return warehouse.read(tables.GOLD_CUSTOMER)


def merge_customer_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer history after two merges of order messages with an erasure in between.

    Changed attributes create new SCD2 versions, except for erased customers. The subsequent silver
    load does not restore the stale attributes held in bronze.
    """
    market = Marketplace(spark, location)
    warehouse = _create_customer_warehouse(market, _migrated_customer_snapshot(market))
    messages = market.order_messages()
    in_first_batch = F.col("enqueued_at") < instant(FIRST_MERGE)
    customer_changes.merge_customer_changes(
        warehouse, messages.filter(in_first_batch), FIRST_MERGE
    )
    erasure.purge_on_request(
        warehouse, market.raw.read("erasure_requests"), ERASURE_RUN
    )
    customer_changes.merge_customer_changes(
        warehouse, messages.filter(~in_first_batch), FIRST_REFRESH
    )
    silver.load_silver(warehouse, ERASURE_RUN)
    return warehouse.read(tables.SILVER_CUSTOMER)


def export_customer_data(spark: SparkSession, location: str) -> DataFrame:
    """Export all raw rows for customers with an open erasure request and return the manifest.

    Supports data subject access requests ahead of erasure. Invalid and duplicate rows are included,
    and an ID with no stored data gets a document stating that none was found.
    """
    raw = RawTables(spark, location)
    source_tables = (
        tables.BRONZE_CUSTOMER,
        tables.BRONZE_ORDERS,
        tables.BRONZE_CLICKSTREAM,
    )
    manifest = customer_export.export_customer_data(
        create_scratch_warehouse(raw, *source_tables, tables.ERASURE_LOG),
        raw.read("erasure_requests"),
        scratch_path(spark, "export"),
        raw.read("order_messages"),
        raw.read("click_messages"),
    )
    return manifest.drop("document")


def erasure_leftovers(spark: SparkSession, location: str) -> DataFrame:
    """Find customers logged as erased whose PII is still in bronze or in order messages.

    This is the compliance check to run after erasures and restores; an empty result means it
    passed. The result contains no PII values.
    """
    market = open_marketplace(spark, location)
    return privacy.erasure_leftovers(
        market.erasure_log(),
        market.bronze(tables.BRONZE_CUSTOMER),
        extract_customers(read_order_events(market.order_messages())),
    )


def erasure_request_review(
    spark: SparkSession, location: str, requests: DataFrame | None = None
) -> DataFrame:
    """Report whether each open request would erase data or has a mistyped or not yet loaded ID.

    Run this before purging, since an erasure is logged as complete even if it matches no customer.
    """
    market = open_marketplace(spark, location)
    return privacy.review_erasure_requests(
        market.raw.read("erasure_requests") if requests is None else requests,
        market.bronze(tables.BRONZE_CUSTOMER),
        extract_customer_candidates(market.order_messages()),
    )


def scrub_order_messages(spark: SparkSession, location: str) -> DataFrame:
    """Return the landed order messages after redacting PII for customers who requested erasure.

    Raw messages would otherwise retain PII after an erasure. Replaying the redacted messages
    produces the same order lines.
    """
    raw = RawTables(spark, location)
    warehouse = create_scratch_warehouse(raw)
    land(warehouse, "order_messages", raw.read("order_messages"), setup.HISTORY_LOAD_ID)
    erasure.scrub_order_messages(warehouse, raw.read("erasure_requests"))
    messages = warehouse.read(tables.LANDING_ORDERS)
    return decode(
        messages, texts=["order_id"], customer="struct<id: string, email: string>"
    ).select(
        *("message_id", "partition_id", "enqueued_at", "outcome", "order_id"),
        F.col("customer.id").alias("customer_id"),
        "customer.email",
        "body",
    )
