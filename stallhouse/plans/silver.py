"""Bronze to silver: validate rows, maintain the SCD2 dimensions and append new facts."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.operators import history
from stallhouse.operators.cleaning import clean_clicks, clean_orders
from stallhouse.operators.constraints import with_constraint_assertions
from stallhouse.operators.joins import filter_by_keys, unseen_rows
from stallhouse.operators.star import deduplicate_clicks, deduplicate_orders
from stallhouse.plans.incremental import process_new_rows
from stallhouse.session import cached, run_in_parallel
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table

DIMENSIONS = {
    tables.SILVER_CUSTOMER: history.CUSTOMERS,
    tables.SILVER_PRODUCT: history.PRODUCTS,
    tables.SILVER_SELLER: history.SELLERS,
}


def merge_history(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    keys: DataFrame | None = None,
) -> None:
    """Merge one or more days of source records into an SCD2 dimension table.

    Only the versions closed or opened by the merge are written, and existing files are not modified.
    Versions of the same key share a directory, so they become visible atomically. If given, ``keys``
    is a cached DataFrame with at least the keys in ``updates_df``, used to skip comparing all others.
    """
    dimension = DIMENSIONS[table]
    existing_df = warehouse.stored_rows(table)
    if warehouse.is_empty(table):
        changes_df = history.build_scd2_history(updates_df, dimension)
    else:
        target_df = existing_df if keys is None else filter_by_keys(existing_df, keys)
        merged_df = history.compute_scd2_changes(
            history.get_current_versions(target_df, dimension), updates_df, dimension
        )
        changes_df = merged_df.filter("is_new OR NOT is_current")
    warehouse.append(
        table,
        with_constraint_assertions(changes_df, table.constraints, table.name).select(
            *table.columns
        ),
    )


def merge_snapshot(
    warehouse: Warehouse,
    table: Table,
    snapshot_df: DataFrame,
    as_of: datetime,
    keys: DataFrame,
) -> None:
    """Merge a snapshot with one valid row per key, opening and closing versions at ``as_of``.

    An ``as_of`` earlier than a previous run's is rejected, since the merge would treat its rows as stale.
    """
    if (
        not warehouse.stored_rows(table)
        .filter(F.col("valid_from") > instant(as_of))
        .isEmpty()
    ):
        raise ValueError(f"{table.name} already has versions later than {as_of}")
    merge_history(
        warehouse, table, snapshot_df.withColumn("valid_from", instant(as_of)), keys
    )


def load_dimension(
    warehouse: Warehouse,
    bronze_table: Table,
    batch_df: DataFrame,
    as_of: datetime,
    is_initial_load: bool = False,
) -> None:
    """Merge the latest valid bronze row for each key in ``batch_df`` into the silver dimension.

    The batch alone is not enough, since a late-arriving snapshot must not override newer ones.
    Bronze keeps only a customer's first record, so customers that already have a version are skipped.
    An initial load has no earlier rows or versions to look up, so it reads the batch only once.
    """
    table = tables.SILVER_TABLE_LOOKUP[bronze_table]
    dimension = DIMENSIONS[table]
    key_col = (
        F.col(dimension.key)
        if bronze_table.key
        else F.trim(dimension.key).alias(dimension.key)
    )
    with cached(batch_df.select(key_col, "load_datetime")) as key_load_times_df:
        keys = key_load_times_df.select(dimension.key)
        min_load_time = (
            None
            if is_initial_load
            else key_load_times_df.agg(F.min("load_datetime")).first()[0]
        )
        if bronze_table.key:
            existing_df = filter_by_keys(warehouse.stored_rows(table), keys)
            candidates_df = unseen_rows(batch_df, existing_df, bronze_table.key)
        elif is_initial_load:
            candidates_df = batch_df.filter(F.isnotnull("load_datetime"))
        elif min_load_time is not None:
            recent_df = warehouse.stored_since(bronze_table, min_load_time).select(
                *bronze_table.columns
            )
            candidates_df = filter_by_keys(
                recent_df.withColumn(dimension.key, key_col), keys
            )
        else:
            return
        merge_snapshot(
            warehouse,
            table,
            history.get_latest_records(candidates_df, dimension),
            as_of,
            keys,
        )


def _append_new_rows(
    warehouse: Warehouse,
    table: Table,
    bronze_df: DataFrame,
    latest_df: DataFrame,
    as_of: datetime,
) -> None:
    timestamped_df = latest_df.withColumn("silver_load_datetime", instant(as_of))
    validated_df = with_constraint_assertions(
        timestamped_df, table.constraints, table.name
    )
    # The rows were just shuffled by key, and are all written to this run's time partition.
    warehouse.insert_unseen(table, validated_df, keys=bronze_df, clustered=True)


def load_orders(
    warehouse: Warehouse, bronze_df: DataFrame, as_of: datetime, grain: str
) -> None:
    """Append the orders (or order lines, at grain 'line') that are not yet in silver.

    Existing rows are never updated, so later status changes are ignored.
    """
    latest_df = deduplicate_orders(clean_orders(bronze_df), grain)
    _append_new_rows(
        warehouse,
        tables.with_grain(tables.SILVER_ORDERS, grain),
        bronze_df,
        latest_df,
        as_of,
    )


def load_clicks(warehouse: Warehouse, bronze_df: DataFrame, as_of: datetime) -> None:
    """Append the click events that are not yet in silver."""
    latest_df = deduplicate_clicks(clean_clicks(bronze_df))
    _append_new_rows(warehouse, tables.SILVER_CLICKSTREAM, bronze_df, latest_df, as_of)


def load_silver(warehouse: Warehouse, as_of: datetime) -> None:
    """Incrementally load the five silver tables from bronze. ``as_of`` must not decrease between runs.

    Only rows added to bronze since the last run are processed, but the result is the same as
    processing all of bronze.
    """

    def load_batch(bronze_table: Table, batch_df: DataFrame, _load_id: str) -> None:
        if bronze_table is tables.BRONZE_ORDERS:
            load_orders(warehouse, batch_df, as_of, warehouse.settings.order_grain)
        elif bronze_table is tables.BRONZE_CLICKSTREAM:
            load_clicks(warehouse, batch_df, as_of)
        else:
            is_initial_load = warehouse.is_empty(
                tables.SILVER_TABLE_LOOKUP[bronze_table]
            )
            load_dimension(warehouse, bronze_table, batch_df, as_of, is_initial_load)

    def load_table(bronze_table: Table) -> None:
        process_new_rows(
            warehouse,
            bronze_table,
            tables.SILVER_TABLE_LOOKUP[bronze_table],
            partial(load_batch, bronze_table),
        )

    run_in_parallel(
        warehouse.spark,
        [partial(load_table, bronze_table) for bronze_table in tables.BRONZE],
    )


def build_load_report(warehouse: Warehouse, run_times: Sequence[datetime]) -> DataFrame:
    """Return the rows inserted, rows closed and resulting row count per run and silver table."""

    def build_table_report(table: Table) -> DataFrame:
        is_dimension = table in DIMENSIONS
        inserted_at = F.col("valid_from" if is_dimension else "silver_load_datetime")
        closed_at = F.col("valid_to") if is_dimension else F.lit(None)
        run_stats = [
            F.struct(
                F.lit(table.entity).alias("table_name"),
                run_time.alias("as_of"),
                F.count_if(inserted_at == run_time).alias("rows_inserted"),
                F.count_if(closed_at == run_time).alias("rows_closed"),
                F.count_if(inserted_at <= run_time).alias("row_count"),
            )
            for run_time in map(instant, run_times)
        ]
        return (
            warehouse.read(table)
            .agg(F.array(*run_stats).alias("runs"))
            .select(F.inline("runs"))
        )

    return reduce(DataFrame.union, map(build_table_report, tables.SILVER))
