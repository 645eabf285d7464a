"""Undo bad loads by rolling the medallion layers back to an earlier refresh.

Nothing is restored from a backup. Later rows are deleted and closed SCD2 versions are reopened, so
values erased after the restore point stay erased, and the erasure log keeps every row.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.operators.privacy import has_personal_data
from stallhouse.plans.erasure import CUSTOMER_TABLES
from stallhouse.plans.gold import publish_gold
from stallhouse.plans.setup import count_table_rows
from stallhouse.plans.silver import DIMENSIONS
from stallhouse.session import run_in_parallel, materialize
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table


def _is_added_after(table: Table, restore_point: datetime) -> Column:
    """Return a predicate for rows that a refresh as of ``restore_point`` had not yet read or written."""
    if table.layer != "silver":
        return F.coalesce(
            F.col("load_datetime") >= instant(restore_point), F.lit(False)
        )
    added_at_col = "valid_from" if table in DIMENSIONS else "silver_load_datetime"
    return F.col(added_at_col) > instant(restore_point)


def _should_reopen(table: Table, restore_point: datetime) -> Column:
    if table not in DIMENSIONS:
        return F.lit(False)
    is_closed_later = F.coalesce(
        F.col("valid_to") > instant(restore_point), F.lit(False)
    )
    return is_closed_later & ~_is_added_after(table, restore_point)


def _rollback_table(
    warehouse: Warehouse, table: Table, restore_point: datetime
) -> None:
    should_delete = _is_added_after(table, restore_point)
    should_reopen = _should_reopen(table, restore_point)

    def restore_versions(df: DataFrame) -> DataFrame:
        retained_df = df.filter(~should_delete)
        valid_to = F.when(~should_reopen, F.col("valid_to"))
        return retained_df.withColumns(
            {"valid_to": valid_to, "is_current": valid_to.isNull()}
        )

    if table in DIMENSIONS:
        warehouse.update(
            table, lambda df: df.filter(should_delete | should_reopen), restore_versions
        )
    else:
        warehouse.remove_rows(table, should_delete, since=restore_point)


def rollback_warehouse(warehouse: Warehouse, restore_point: datetime) -> DataFrame:
    """Irreversibly roll back to the refresh as of ``restore_point`` and return a per-table report.

    The report counts the rows before and after, the reopened versions, and the remaining customer
    rows without PII. If interrupted, rerun it before any other job. The next refresh reprocesses
    all remaining bronze rows, since changes from late-arriving ones may have been rolled back.
    """

    def get_reopen_condition(table: Table) -> Column | None:
        return _should_reopen(table, restore_point) if table in DIMENSIONS else None

    def get_erased_condition(table: Table) -> Column | None:
        return (
            ~has_personal_data(list(table.columns))
            if table in CUSTOMER_TABLES
            else None
        )

    counts_before_df = materialize(
        count_table_rows(warehouse, rows_reopened=get_reopen_condition)
    )
    for bronze_table in tables.BRONZE:
        warehouse.progress(bronze_table, tables.SILVER_TABLE_LOOKUP[bronze_table]).set(
            0
        )
    warehouse.progress(tables.SILVER_CLICKSTREAM, tables.GOLD_CLICKSTREAM).set(0)
    warehouse.progress(tables.LANDING_ORDERS, tables.SILVER_CUSTOMER).set(0)
    target_tables = (*tables.BRONZE, *tables.QUARANTINE_TABLES.values(), *tables.SILVER)
    run_in_parallel(
        warehouse.spark,
        [partial(_rollback_table, warehouse, t, restore_point) for t in target_tables],
    )
    publish_gold(warehouse)
    counts_after_df = materialize(
        count_table_rows(warehouse, erased_rows=get_erased_condition)
    )
    return (
        counts_before_df.withColumnRenamed("row_count", "rows_before")
        .join(
            counts_after_df.withColumnRenamed("row_count", "rows_after"), "table_name"
        )
        .select(
            "table_name", "rows_before", "rows_after", "rows_reopened", "erased_rows"
        )
    )
