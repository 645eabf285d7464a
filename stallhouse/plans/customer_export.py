"""Handle data subject access requests by exporting all of each customer's data as one document."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.text import safe_folder_name, is_present
from stallhouse.operators.joins import join_dimension
from stallhouse.session import cached
from stallhouse.sources.folders import Folder
from stallhouse.sources.messages import decode
from stallhouse.sources.warehouse import Warehouse

_MARKER_FILE = "customer-export.txt"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _to_export_records(
    df: DataFrame, id_col: str, time_col: str, columns: Mapping[str, str]
) -> DataFrame:
    return df.select(id_col, time_col, F.struct(*columns)).toDF(
        "customer_id", "time", "row"
    )


def _read_export_sources(
    warehouse: Warehouse, orders: DataFrame, clicks: DataFrame
) -> dict[str, DataFrame]:
    def read_table_records(
        table: tables.Table, id_col: str, time_col: str = "load_datetime"
    ) -> DataFrame:
        return _to_export_records(
            warehouse.read(table), id_col, time_col, table.columns
        )

    def to_message_records(messages_df: DataFrame, id_col: str) -> DataFrame:
        return _to_export_records(
            messages_df, id_col, "enqueued_at", tables.MESSAGE_COLUMNS
        )

    return {
        "bronze_customer": read_table_records(tables.BRONZE_CUSTOMER, "customer_id"),
        "bronze_orders": read_table_records(tables.BRONZE_ORDERS, "customer_id"),
        "bronze_clickstream": read_table_records(tables.BRONZE_CLICKSTREAM, "user_id"),
        "order_messages": to_message_records(
            decode(orders, customer="struct<id: string>"), "customer.id"
        ),
        "click_messages": to_message_records(
            decode(clicks, texts=["user_id"]), "user_id"
        ),
        "audit_purge": read_table_records(
            tables.ERASURE_LOG, "customer_id", "action_date"
        ),
    }


def _build_export_lines(
    sources: Mapping[str, DataFrame], customers_df: DataFrame
) -> DataFrame:
    """Build a header line for each customer, even an unknown one, and a JSON line per record."""
    line_dfs = [customers_df.withColumn("line", F.to_json(F.struct("customer_id")))]
    for name, records_df in sources.items():
        matched_df = join_dimension(
            records_df, customers_df, "customer_id", "semi"
        ).withColumn("source", F.lit(name))
        json_line = F.to_json(F.struct("source", "row"), _JSON_OPTIONS)
        line_dfs.append(matched_df.withColumn("line", json_line).drop("row"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), line_dfs)


def _summarize_source(name: str) -> Column:
    is_from_source = F.col("source") == name
    return F.struct(
        F.lit(name).alias("source_name"),
        F.count_if(is_from_source).alias("row_count"),
        F.min(F.when(is_from_source, F.col("time"))).alias("first_at"),
        F.max(F.when(is_from_source, F.col("time"))).alias("last_at"),
    )


def export_customer_data(
    warehouse: Warehouse,
    requests: DataFrame,
    destination: str,
    orders: DataFrame | None = None,
    clicks: DataFrame | None = None,
) -> DataFrame:
    """Export the raw rows that exactly match a requested customer id, and return the manifest.

    Each customer's document is written as JSON Lines to its own partition under ``documents``; a
    very large one is split into several files. ``manifest`` is written last and contains no PII
    other than the id. ``orders`` and ``clicks`` are raw messages and default to the landing tables.
    The warehouse is not modified. ``destination`` must be outside it, and must be either a new path
    or a previous export, which is overwritten.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, destination)
    if f"{folder.address()}/".startswith(f"{Folder(spark, warehouse.root).address()}/"):
        raise ValueError("an export must lie outside the warehouse")
    folder.claim(
        _MARKER_FILE,
        "Personal data, exported on request. No erasure reaches this folder.\n",
    )
    sources = _read_export_sources(
        warehouse,
        warehouse.read(tables.LANDING_ORDERS) if orders is None else orders,
        (
            warehouse.read(tables.LANDING_TABLES["click_messages"])
            if clicks is None
            else clicks
        ),
    )
    ids_df = requests.filter(is_present("customer_id")).select("customer_id").distinct()
    with cached(ids_df, at_once=True) as customers_df, cached(
        _build_export_lines(sources, customers_df)
    ) as lines_df:
        documents_df = lines_df.withColumn(
            "document", safe_folder_name(F.col("customer_id"))
        )
        rebalanced_df = documents_df.hint("rebalance", "document")
        sorted_df = rebalanced_df.sortWithinPartitions("document", "source", "time")
        writer = sorted_df.select("line", "document").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").partitionBy("document").text(
            f"{folder.path}/documents"
        )
        summaries = F.array(*map(_summarize_source, sources)).alias("summaries")
        summaries_df = documents_df.groupBy("customer_id", "document").agg(summaries)
        manifest_df = summaries_df.select(
            "customer_id", F.inline("summaries"), "document"
        )
        manifest_df.write.mode("overwrite").parquet(f"{folder.path}/manifest")
    return spark.read.schema(manifest_df.schema).parquet(f"{folder.path}/manifest")
