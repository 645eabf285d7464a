"""Persist raw messages and telemetry beyond the source's retention period."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.runner import run_stream
from stallhouse.tables import LANDING_TABLES


def land(warehouse: Warehouse, name: str, rows: DataFrame, load_id: str) -> None:
    """Append raw input rows to their landing table so that they can be replayed."""
    warehouse.append(
        LANDING_TABLES[name], rows.withColumn("outcome", F.lit("kept")), load_id
    )


def stream_to_landing(
    warehouse: Warehouse, name: str, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Land a raw input unchanged. Messages contain personal data and need a retention policy."""
    return run_stream(
        warehouse, f"land_{name}", rows, partial(land, warehouse, name), every
    )
