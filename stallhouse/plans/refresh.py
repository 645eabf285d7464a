"""Multi-stage pipeline jobs. Each stage starts only if the previous one succeeded."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallhouse.plans.gold import publish_gold
from stallhouse.plans.ingest import ingest_catalog
from stallhouse.plans.silver import load_silver
from stallhouse.session import run_in_parallel
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.bronze import stream_clicks_to_bronze, stream_orders_to_bronze


def refresh_warehouse(
    warehouse: Warehouse,
    as_of: datetime,
    responses: DataFrame | None = None,
    allow_partial_feeds: bool = False,
) -> DataFrame:
    """Run the daily job: ingest the catalogue, load silver, rebuild gold and return the sales view.

    If a download failed, the other responses are kept in bronze and ``FeedError`` is raised before
    the silver load, unless ``allow_partial_feeds`` is set. After this or any other failure, rerun
    with the same ``as_of``.
    """
    if responses is not None:
        ingest_catalog(warehouse, responses, allow_partial=allow_partial_feeds)
    load_silver(warehouse, as_of)
    return publish_gold(warehouse)


def messages_to_sales(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    *,
    orders: DataFrame,
    clicks: DataFrame,
    responses: DataFrame | None,
    settings: Settings | None = None,
    allow_partial_feeds: bool = False,
) -> DataFrame:
    """Create the warehouse if needed, drain both message streams into it, and refresh it."""
    warehouse = Warehouse.create(spark, root, settings)
    streaming_jobs = [
        partial(stream_orders_to_bronze, warehouse, orders),
        partial(stream_clicks_to_bronze, warehouse, clicks),
    ]
    run_in_parallel(spark, streaming_jobs)
    return refresh_warehouse(warehouse, as_of, responses, allow_partial_feeds)
