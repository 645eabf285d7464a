"""Live price, stock and availability of each product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.operators.history import PRODUCTS, get_latest_records
from stallhouse.operators.rows import latest_row_per_key
from stallhouse.sources.feeds import read_feed
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.runner import run_stream
from stallhouse.tables import BRONZE_PRODUCT, PRODUCT_COLUMNS, TIMESTAMP_TYPE, Table

# Name and category are stored as tie-breakers for rows with the same timestamp.
STOCK_LEVELS = Table(
    "live.stock_levels",
    {**PRODUCT_COLUMNS, "available": "boolean", "updated_at": TIMESTAMP_TYPE},
    key=("product_id",),
    appended=True,
    fold=lambda df: latest_row_per_key(
        df, ["product_id"], "updated_at", PRODUCTS.tracked
    ),
)


def update_stock_levels(
    warehouse: Warehouse, raw_products_df: DataFrame, load_id: str | None = None
) -> None:
    """Append the latest valid record per product from rows with the bronze product schema.

    Existing rows are never read or rewritten: the table's ``fold`` selects the latest record on
    read, so updates are idempotent and order-independent.
    """
    products_df = raw_products_df.select(*BRONZE_PRODUCT.columns)
    latest_df = (
        get_latest_records(products_df, PRODUCTS)
        .withColumnRenamed("load_datetime", "updated_at")
        .withColumn("available", F.col("stock") > 0)
    )
    warehouse.append(STOCK_LEVELS, latest_df, load_id)


def stream_stock_levels(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update stock levels from a stream of catalogue responses, skipping malformed ones."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        products_df = read_feed(batch_df, "products").filter(F.isnull("refusal"))
        update_stock_levels(warehouse, products_df, load_id)

    return run_stream(warehouse, "stock_levels", responses, write_batch, every)
