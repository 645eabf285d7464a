"""Erase personal data (PII) from the warehouse tables.

The erasure log is written before any table is modified. To complete an interrupted run, rerun it
or call ``replay_purges`` with a date before that run.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.operators import privacy
from stallhouse.plans.sql_access import sync_metastore
from stallhouse.session import run_in_parallel
from stallhouse.sources.messages import decode
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import ERASURE_LOG, LANDING_ORDERS, Table
from stallhouse.vocabulary import ERASED_AS_INACTIVE, ERASED_ON_REQUEST

CUSTOMER_TABLES = (tables.BRONZE_CUSTOMER, tables.SILVER_CUSTOMER, tables.GOLD_CUSTOMER)


class OrphanedFilesError(Exception):
    """The tables were purged, but orphaned files from a killed job may still contain the data."""


def check_no_orphaned_files(
    warehouse: Warehouse, purged_tables: Iterable[Table]
) -> None:
    """Raise ``OrphanedFilesError`` if orphaned files exist. Only an operator may remove them."""
    if paths := [
        path for table in purged_tables for path in warehouse.abandoned_writes(table)
    ]:
        raise OrphanedFilesError(
            f"remove what killed jobs left, and run again: {paths}"
        )


def erase_customers(warehouse: Warehouse, ids: DataFrame) -> None:
    """Null out the given customers' PII columns in bronze, every silver version and gold.

    Only partitions that still contain their PII are rewritten, and the old files are deleted.
    """

    def erase_from_table(table: Table) -> None:
        def find_rows_to_erase(df: DataFrame) -> DataFrame:
            pii_df = df.filter(privacy.has_personal_data(df.columns))
            return privacy.flag_customers(pii_df, ids, "listed").filter("listed")

        warehouse.update(
            table, find_rows_to_erase, partial(privacy.anonymise_customers, ids=ids)
        )

    run_in_parallel(
        warehouse.spark, [partial(erase_from_table, table) for table in CUSTOMER_TABLES]
    )
    sync_metastore(warehouse)
    check_no_orphaned_files(warehouse, CUSTOMER_TABLES)


def _log_and_erase(
    warehouse: Warehouse, entries_df: DataFrame, load_id: str
) -> DataFrame:
    warehouse.append(ERASURE_LOG, entries_df, load_id)
    logged_df = warehouse.read_load(ERASURE_LOG, load_id)
    erase_customers(warehouse, logged_df)
    return logged_df


def purge_inactive(
    warehouse: Warehouse, as_of: datetime, months: int = privacy.RETENTION_MONTHS
) -> DataFrame:
    """Erase customers with no order or click for ``months`` months and return the run's log rows.

    A rerun with the same arguments adds no duplicate log rows and erases the customers already logged.
    """
    inactive_df = privacy.find_inactive_customers(
        warehouse.read(tables.BRONZE_CUSTOMER),
        warehouse.read(tables.BRONZE_ORDERS),
        warehouse.read(tables.BRONZE_CLICKSTREAM),
        as_of,
        months,
    )
    entries_df = privacy.purge_audit(inactive_df, ERASED_AS_INACTIVE, as_of)
    return _log_and_erase(
        warehouse, entries_df, f"inactive-{months}-{as_of:%Y%m%dT%H%M%S.%f}"
    )


def purge_on_request(
    warehouse: Warehouse, requests: DataFrame | str, as_of: datetime
) -> DataFrame:
    """Erase one customer by id, or all those in a requests DataFrame, and return the new log rows.

    Every request is logged, even if its id is duplicated, unknown or null. A rerun with the same
    ``requests`` and ``as_of`` does not log them again.
    """
    if isinstance(requests, str):
        requests = warehouse.spark.range(1).select(F.lit(requests).alias("customer_id"))
    digest = requests.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    entries_df = privacy.purge_audit(requests, ERASED_ON_REQUEST, as_of)
    return _log_and_erase(
        warehouse, entries_df, f"requests-{digest}-{as_of:%Y%m%dT%H%M%S.%f}"
    )


def replay_purges(warehouse: Warehouse, restore_date: datetime) -> None:
    """Reapply all erasures logged strictly after ``restore_date``. The log is not modified."""
    erase_customers(
        warehouse,
        privacy.get_logged_erasures(warehouse.read(ERASURE_LOG), restore_date),
    )


def scrub_order_messages(warehouse: Warehouse, requests: DataFrame) -> None:
    """Redact the requested customers' PII from the order messages in the landing table.

    The orders remain replayable. Unparseable bodies are removed entirely, since they cannot be
    attributed to a customer.
    """

    def flag_requested_messages(messages_df: DataFrame) -> DataFrame:
        events_df = decode(messages_df, customer="struct<id: string>")
        keyed_df = events_df.withColumn("customer_id", F.col("customer.id"))
        return privacy.flag_customers(keyed_df, requests, "requested")

    def find_messages_to_scrub(messages_df: DataFrame) -> DataFrame:
        return flag_requested_messages(messages_df).filter(
            "outcome = 'kept' AND (requested OR NOT readable)"
        )

    def scrub_messages(messages_df: DataFrame) -> DataFrame:
        is_requested = F.col("requested")
        is_readable = F.col("readable")
        body = F.col("body")
        outcome = F.when(is_requested, "scrubbed").when(is_readable, F.col("outcome"))
        redacted_body = privacy.redact_customer_pii(F.when(is_requested, body))
        return flag_requested_messages(messages_df).withColumns(
            {
                "outcome": outcome.otherwise("unreadable"),
                "body": F.when(is_requested, redacted_body).when(is_readable, body),
            }
        )

    warehouse.update(LANDING_ORDERS, find_messages_to_scrub, scrub_messages)
    check_no_orphaned_files(warehouse, [LANDING_ORDERS])
