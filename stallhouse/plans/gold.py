"""Silver to gold: rebuild the star schema and publish the sales view."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.operators.constraints import enforce, with_constraint_assertions, unique
from stallhouse.operators.history import get_current_versions
from stallhouse.operators.joins import join_dimension, filter_by_keys
from stallhouse.operators.star import build_click_fact, build_order_fact
from stallhouse.plans.incremental import process_new_rows
from stallhouse.plans.silver import DIMENSIONS
from stallhouse.plans.sql_access import seller_tables, sync_metastore
from stallhouse.session import cached, run_in_parallel
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table

SALES_VIEW = "gold_sales_by_seller"


def publish_dimension(warehouse: Warehouse, table: Table) -> None:
    """Overwrite a gold dimension with the current versions from its silver SCD2 table."""
    silver_table = tables.SILVER_TABLE_LOOKUP[table]
    current_df = get_current_versions(
        warehouse.stored_rows(silver_table), DIMENSIONS[silver_table]
    )
    warehouse.replace(
        table, with_constraint_assertions(current_df, table.constraints, table.name)
    )


def _publish_products_and_orders(warehouse: Warehouse) -> None:
    table = tables.with_grain(tables.GOLD_ORDERS, warehouse.settings.order_grain)
    orders_df = warehouse.read(tables.SILVER_ORDERS)
    prerequisite_jobs = [
        partial(publish_dimension, warehouse, tables.GOLD_PRODUCT),
        partial(enforce, orders_df, table.constraints, table.name),
    ]
    run_in_parallel(warehouse.spark, prerequisite_jobs)
    warehouse.replace(
        table, build_order_fact(orders_df, warehouse.read(tables.GOLD_PRODUCT))
    )


def _publish_clicks(warehouse: Warehouse) -> None:
    """Load the click fact incrementally, since it is the largest table and depends on no dimension.

    A full rebuild happens on the first run, or if the silver and gold row counts differ, such as
    after a restore.
    """
    silver_table = tables.SILVER_CLICKSTREAM
    table = tables.GOLD_CLICKSTREAM
    checkpoint = warehouse.progress(silver_table, table)
    latest_load = warehouse.last_load(silver_table)
    clicks_df = warehouse.read(silver_table)

    def append_clicks(new_clicks_df: DataFrame, load_id: str) -> None:
        with cached(new_clicks_df.select(*table.key), at_once=True) as keys_df:
            enforce(
                filter_by_keys(clicks_df, keys_df), [unique(*table.key)], table.name
            )
        enforce(new_clicks_df, table.checks, table.name)
        warehouse.append(table, build_click_fact(new_clicks_df), load_id)

    if checkpoint.get():
        process_new_rows(warehouse, silver_table, table, append_clicks)
        row_counts = warehouse.stored_counts([silver_table, table])
        if row_counts[table] == row_counts[silver_table]:
            return
    enforce(clicks_df, table.constraints, table.name)
    warehouse.replace(
        table,
        build_click_fact(clicks_df),
        clustered=warehouse.is_clustered(table, clicks_df),
    )
    checkpoint.set(latest_load)


def publish_gold(warehouse: Warehouse) -> DataFrame:
    """Refresh the five gold tables from silver and return the sales view (``SALES_VIEW`` in SQL).

    A table keeps its existing rows until the new ones are fully written, or if they violate its
    key constraint. Anything already published to a metastore is also synced.
    """
    jobs = [
        partial(publish_dimension, warehouse, tables.GOLD_CUSTOMER),
        partial(publish_dimension, warehouse, tables.GOLD_SELLER),
        partial(_publish_products_and_orders, warehouse),
        partial(_publish_clicks, warehouse),
    ]
    run_in_parallel(warehouse.spark, jobs)
    sync_metastore(warehouse)
    sales_df = seller_tables(warehouse).sales()
    sales_df.createOrReplaceTempView(SALES_VIEW)
    return sales_df


def orders_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return gold orders enriched with product name, seller name and customer country."""
    enriched_df = warehouse.read(tables.GOLD_ORDERS)
    for table, attribute in (
        (tables.GOLD_PRODUCT, F.col("name").alias("product_name")),
        (tables.GOLD_SELLER, F.col("name").alias("seller_name")),
        (tables.GOLD_CUSTOMER, F.col("country")),
    ):
        dimension_df = warehouse.read(table).select(*table.key, attribute)
        enriched_df = join_dimension(enriched_df, dimension_df, table.key)
    return enriched_df.select(
        *("order_id", "product_id", "customer_id", "total_price", "order_year"),
        *("product_name", "seller_id", "seller_name", "country"),
    )
