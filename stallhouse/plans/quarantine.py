"""Quarantine bronze rows that fail silver validation, along with their rejection reasons."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stallhouse.operators.cleaning import get_rejected_rows
from stallhouse.plans.incremental import process_new_rows
from stallhouse.session import run_in_parallel
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import BRONZE, QUARANTINE_TABLES, VALIDATION_RULES, Table


def quarantine_rows(
    warehouse: Warehouse, bronze: Table, rows: DataFrame, load_id: str
) -> None:
    """Quarantine the bronze ``rows`` that fail validation, at most once per ``load_id``."""
    warehouse.append(
        QUARANTINE_TABLES[bronze],
        get_rejected_rows(rows, VALIDATION_RULES[bronze]),
        load_id,
    )


def quarantine(warehouse: Warehouse, bronze_tables: Sequence[Table] = BRONZE) -> None:
    """Quarantine the invalid rows added to the bronze tables since the last run."""

    def quarantine_new_rows(bronze: Table) -> None:
        write_batch = partial(quarantine_rows, warehouse, bronze)
        process_new_rows(warehouse, bronze, QUARANTINE_TABLES[bronze], write_batch)

    run_in_parallel(
        warehouse.spark,
        [partial(quarantine_new_rows, bronze) for bronze in bronze_tables],
    )
