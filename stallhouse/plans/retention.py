"""Delete expired raw data from the landing tables, including the PII in messages."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.times import instant
from stallhouse.plans.erasure import check_no_orphaned_files
from stallhouse.session import run_in_parallel
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import LANDING_TABLES

RETENTION = {
    "order_messages": timedelta(days=1),
    "click_messages": timedelta(days=1),
    "metric_samples": timedelta(days=30),
    "audit_events": timedelta(days=30),
}

_REPORT_SCHEMA = (
    "table_name string, as_of timestamp_ntz, rows_removed bigint, rows_kept bigint, "
    "oldest_kept timestamp_ntz"
)


def enforce_retention(
    warehouse: Warehouse, as_of: datetime, periods: Mapping[str, timedelta] = RETENTION
) -> DataFrame:
    """Delete landing rows older than their table's retention period and return a per-table report.

    A row exactly at the cutoff is retained. Only partitions with expired rows are rewritten; the
    medallion layers and the erasure log are never modified.
    """

    def delete_expired_rows(table_name: str, period: timedelta) -> tuple:
        table = LANDING_TABLES[table_name]
        is_expired = F.coalesce(
            F.col(table.period_of) < instant(as_of - period), F.lit(False)
        )
        removed_count = warehouse.read(table).filter(is_expired).count()
        warehouse.update(
            table, lambda df: df.filter(is_expired), lambda df: df.filter(~is_expired)
        )
        retained_stats = (
            warehouse.read(table).agg(F.count("*"), F.min(table.period_of)).first()
        )
        return table_name, as_of, removed_count, *retained_stats

    if any(period < timedelta(0) for period in periods.values()):
        raise ValueError("a retention period must not be negative")
    report_rows = run_in_parallel(
        warehouse.spark,
        [partial(delete_expired_rows, *entry) for entry in periods.items()],
    )
    check_no_orphaned_files(
        warehouse, [LANDING_TABLES[table_name] for table_name in periods]
    )
    return warehouse.spark.createDataFrame(report_rows, _REPORT_SCHEMA)
