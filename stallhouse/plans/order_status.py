"""Track the latest status of each order line. Silver keeps only the first status it loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.cleaning import clean_orders
from stallhouse.operators.joins import filter_by_keys
from stallhouse.operators.rows import make_latest_load_deduplicator
from stallhouse.operators.star import deduplicate_orders
from stallhouse.plans.incremental import process_new_rows
from stallhouse.session import cached, materialize
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import BRONZE_ORDERS, ORDER_COLUMNS, TIMESTAMP_TYPE, Table
from stallhouse.vocabulary import ORDER_KEYS

ORDER_LINES = Table(
    "live.order_lines",
    {**ORDER_COLUMNS, "load_datetime": TIMESTAMP_TYPE},
    key=ORDER_KEYS["line"],
    period_of="order_timestamp",
    appended=True,
    fold=make_latest_load_deduplicator(*ORDER_KEYS["line"]),
)


def upsert_order_status(warehouse: Warehouse, raw_lines_df: DataFrame) -> DataFrame:
    """Validate rows with the bronze orders schema and upsert them into ``ORDER_LINES``.

    New lines are inserted, and an existing line is replaced if the incoming row has a strictly
    later ``load_datetime``. Only those lines are written. Returns the key of each, with its
    ``merge_action`` and ``previous_status``.
    """
    key_cols = list(ORDER_LINES.key)
    previous_state = F.struct("status", "load_datetime").alias("previous")
    with cached(
        clean_orders(raw_lines_df.select(*ORDER_LINES.columns)), at_once=True
    ) as valid_df:
        existing_df = filter_by_keys(
            warehouse.stored_rows(ORDER_LINES), valid_df.select(*key_cols)
        )
        previous_df = ORDER_LINES.fold(existing_df).select(*key_cols, previous_state)
        joined_df = deduplicate_orders(valid_df, "line").join(
            previous_df, key_cols, "left"
        )
        changes_df = materialize(
            joined_df.filter(
                "previous IS NULL OR load_datetime > previous.load_datetime"
            )
        )
    warehouse.append(ORDER_LINES, changes_df)
    return changes_df.select(
        *key_cols,
        F.when(F.isnull("previous"), "inserted")
        .otherwise("replaced")
        .alias("merge_action"),
        F.col("previous.status").alias("previous_status"),
    )


def follow_order_status(warehouse: Warehouse) -> None:
    """Upsert the order lines added to bronze since the last run."""

    def upsert_batch(raw_lines_df: DataFrame, _load_id: str) -> None:
        upsert_order_status(warehouse, raw_lines_df)

    process_new_rows(warehouse, BRONZE_ORDERS, ORDER_LINES, upsert_batch)
