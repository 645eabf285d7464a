"""Materialize expensive, frequently read results: customer sketches and recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.times import instant
from stallhouse.models.recommendations import recommend
from stallhouse.reports.estimates import customer_sketches
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table

CUSTOMER_SKETCHES = Table(
    "summaries.seller_customers",
    {
        "seller_id": "string",
        "order_year": "int",
        "order_lines": "bigint",
        "customers": "binary",
    },
    key=("seller_id", "order_year"),
    bucket_by="seller_id",
)
RECOMMENDATIONS = Table(
    "summaries.recommendations",
    {"customer_id": "string", "list_rank": "int", "product_id": "string"},
    key=("customer_id", "list_rank"),
    bucket_by="customer_id",
)


def store_customer_sketches(warehouse: Warehouse, seller_lines: DataFrame) -> DataFrame:
    """Overwrite the customer sketches per seller and year, and return the stored table."""
    warehouse.replace(CUSTOMER_SKETCHES, customer_sketches(seller_lines))
    return warehouse.read(CUSTOMER_SKETCHES)


def store_recommendations(
    warehouse: Warehouse, seller_lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Overwrite and return recommendations trained on catalogue product orders before ``as_of``."""
    training_filter = F.isnotnull("seller_id") & (
        F.col("order_timestamp") < instant(as_of)
    )
    warehouse.replace(RECOMMENDATIONS, recommend(seller_lines.filter(training_filter)))
    return warehouse.read(RECOMMENDATIONS)
