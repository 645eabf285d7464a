"""Create a warehouse and backfill it with historical data from a legacy system."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.session import run_in_parallel
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import ERASURE_LOG, MEDALLION_TABLES, Table

HISTORY_LOAD_ID = "history"


def create_warehouse(
    spark: SparkSession,
    root: str,
    *,
    reset: bool = False,
    history: Mapping[Table, DataFrame] | None = None,
    settings: Settings | None = None,
) -> Warehouse:
    """Create or open the warehouse, truncate its layers if ``reset``, and backfill ``history``.

    Idempotent unless ``reset`` is set.
    """
    warehouse = Warehouse.create(spark, root, settings)
    if reset:
        warehouse.reset()
    take_over(warehouse, history or {})
    return warehouse


def take_over(
    warehouse: Warehouse,
    history: Mapping[Table, DataFrame],
    load_id: str = HISTORY_LOAD_ID,
) -> None:
    """Backfill rows as is into bronze tables or the erasure log, at most once per ``load_id``.

    Existing customers are not overwritten, so a backfill never undoes an erasure.
    """

    def backfill_table(table: Table, df: DataFrame) -> None:
        if table.key:
            warehouse.insert_unseen(table, df, bulk=True)
        else:
            is_clustered = warehouse.is_clustered(table, df)
            warehouse.append(table, df, load_id, bulk=True, clustered=is_clustered)

    run_in_parallel(
        warehouse.spark,
        [partial(backfill_table, table, df) for table, df in history.items()],
    )


def count_table_rows(
    warehouse: Warehouse, **extra_counts: Callable[[Table], Column | None]
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for the fifteen medallion tables and the erasure log.

    Each callable in ``extra_counts`` adds a column counting the rows that match the condition it
    returns for a table, or 0 if it returns None. A table is scanned only to deduplicate its rows or
    evaluate a condition; other tables are counted from their file footers.
    """
    all_tables = (*MEDALLION_TABLES, ERASURE_LOG)

    def needs_scan(table: Table) -> bool:
        return bool(table.fold) or any(
            get_condition(table) is not None for get_condition in extra_counts.values()
        )

    def count_matches(condition: Column | None) -> Column:
        return F.lit(0).cast("bigint") if condition is None else F.count_if(condition)

    footer_counts = warehouse.stored_counts(
        [table for table in all_tables if not needs_scan(table)]
    )

    def count_rows(table: Table) -> DataFrame:
        extra_cols = [
            count_matches(get_condition(table))
            for get_condition in extra_counts.values()
        ]
        if table in footer_counts:
            count_df = warehouse.spark.sql(
                "VALUES (?, bigint(?))", [table.name, footer_counts[table]]
            )
            return count_df.select("*", *extra_cols).coalesce(1)
        return warehouse.read(table).agg(F.lit(table.name), F.count("*"), *extra_cols)

    return reduce(DataFrame.union, map(count_rows, all_tables)).toDF(
        "table_name", "row_count", *extra_counts
    )
