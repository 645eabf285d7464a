"""Capture customer changes from order messages. Bronze only keeps each customer's first record."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.operators.cleaning import get_valid_rows
from stallhouse.operators.history import CUSTOMERS
from stallhouse.operators.joins import unseen_rows
from stallhouse.operators.rows import latest_row_per_key
from stallhouse.plans.gold import publish_dimension
from stallhouse.plans.incremental import process_new_rows
from stallhouse.plans.silver import merge_snapshot
from stallhouse.plans.sql_access import sync_metastore
from stallhouse.session import cached
from stallhouse.sources.messages import extract_customer_candidates
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.bronze import insert_new_customers


def merge_customer_changes(
    warehouse: Warehouse, messages: DataFrame, as_of: datetime
) -> None:
    """Merge customer records from order messages into bronze, silver and gold.

    Each customer's latest valid record creates a version at ``as_of`` if it differs from the
    current one. Customers erased in bronze get no new version. The merge is idempotent.
    """
    key = [CUSTOMERS.key]
    with cached(extract_customer_candidates(messages), at_once=True) as candidates:
        insert_new_customers(warehouse, candidates)
        valid = get_valid_rows(candidates, CUSTOMERS.rules)
        latest = latest_row_per_key(
            valid, key, "load_datetime", [F.bitwise_not("message_id")]
        )
        erased = warehouse.read(tables.BRONZE_CUSTOMER).filter(CUSTOMERS.is_erased)
        snapshot = unseen_rows(latest, erased, key)
        merge_snapshot(
            warehouse, tables.SILVER_CUSTOMER, snapshot, as_of, candidates.select(key)
        )
    publish_dimension(warehouse, tables.GOLD_CUSTOMER)
    sync_metastore(warehouse)


def follow_customer_changes(warehouse: Warehouse, as_of: datetime) -> None:
    """Incrementally merge customer changes from order messages landed since the last run."""

    def merge_batch(messages: DataFrame, _load_id: str) -> None:
        merge_customer_changes(warehouse, messages, as_of)

    process_new_rows(
        warehouse, tables.LANDING_ORDERS, tables.SILVER_CUSTOMER, merge_batch
    )
