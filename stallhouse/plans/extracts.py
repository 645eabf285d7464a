"""Export extracts partitioned by seller, so that access can be granted per directory."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_SUM_TYPE
from stallhouse.functions.text import safe_folder_name
from stallhouse.operators.access import SellerTables
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import SELLER_READABLE_TABLES, Table, to_ddl, text

MANIFEST = Table(
    "extracts.manifest",
    {
        **text("seller_id", "table_name"),
        "row_count": "bigint",
        "total_sales": MONEY_SUM_TYPE,
        "location": "string",
    },
    key=("seller_id", "table_name"),
    bucket_by="seller_id",
)


def _get_inactive_and_active_paths(warehouse: Warehouse) -> list[str]:
    """Return the two alternating export paths, inactive first. The manifest points to the active one."""
    paths = [
        f"{warehouse.root}/extracts/{name}" for name in ("sellers", "sellers-next")
    ]
    manifest_row = warehouse.read(MANIFEST).first()
    return (
        paths[::-1]
        if manifest_row and manifest_row.location.split("/")[-2] == "sellers"
        else paths
    )


def _write_extracts(extracts_df: DataFrame, path: str) -> None:
    writer = extracts_df.drop("seller_id", "row_id").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy("extract").parquet(path)


def _build_extract_rows(gold: SellerTables) -> DataFrame:
    """Union the three tables for known sellers, nesting each row in a struct named after its table."""
    nested_dfs = [
        gold.by_name()[table.entity].select(
            "seller_id",
            F.col(table.key[0]).alias("row_id"),
            F.struct(*table.columns).alias(table.entity),
        )
        for table in SELLER_READABLE_TABLES
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), nested_dfs
    )
    matched_df = join_dimension(
        combined_df, gold.seller.select("seller_id"), "seller_id", "semi"
    )
    return matched_df.withColumn("extract", safe_folder_name(F.col("seller_id")))


def _build_manifest(extracts_df: DataFrame, path: str) -> DataFrame:
    table_stats = [
        F.struct(
            F.lit(table.entity).alias("table_name"),
            F.count(table.entity).alias("row_count"),
            F.sum(F.when(F.isnotnull(table.entity), F.col("orders.total_price"))).alias(
                "total_sales"
            ),
        )
        for table in SELLER_READABLE_TABLES
    ]
    location = F.concat(F.lit(f"{path}/extract="), "extract").alias("location")
    seller_stats_df = extracts_df.groupBy("seller_id", location).agg(
        F.array(*table_stats).alias("tables")
    )
    return seller_stats_df.select("seller_id", F.inline("tables"), "location")


def export_seller_extracts(warehouse: Warehouse, gold: SellerTables) -> DataFrame:
    """Replace all extracts and their manifest, and return the new manifest.

    The previous extracts stay readable until the new ones are complete and the manifest points to
    them. The three tables share one set of files per seller, since most sellers are small. Range
    partitioning keeps a small seller in one file and spreads a large one over many tasks.
    """
    target_path, previous_path = _get_inactive_and_active_paths(warehouse)
    num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    extracts_df = materialize(_build_extract_rows(gold))
    _write_extracts(
        extracts_df.repartitionByRange(num_partitions, "extract", "row_id"), target_path
    )
    warehouse.replace(MANIFEST, _build_manifest(extracts_df, target_path))
    _write_extracts(extracts_df.limit(0), previous_path)
    return warehouse.read(MANIFEST)


def read_extract(warehouse: Warehouse, seller_id: str) -> SellerTables:
    """Read the three tables in a seller's extract."""
    manifest_row = (
        warehouse.read(MANIFEST).filter(F.col("seller_id") == seller_id).first()
    )
    if manifest_row is None:
        raise LookupError(f"there is no extract for seller {seller_id!r}")
    schema = to_ddl(
        {table.entity: f"struct<{table.schema}>" for table in SELLER_READABLE_TABLES}
    )
    extract_df = warehouse.spark.read.schema(schema).parquet(manifest_row.location)
    table_dfs = [
        extract_df.filter(F.isnotnull(t.entity)).select(f"{t.entity}.*")
        for t in SELLER_READABLE_TABLES
    ]
    return SellerTables(*table_dfs, warehouse.settings.order_grain)
