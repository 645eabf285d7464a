"""Temporary warehouses used by the named queries to run their jobs."""

import json

from pyspark.sql import SparkSession

from stallhouse.plans.setup import create_warehouse
from stallhouse.session import scratch_path
from stallhouse.sources.raw import RawTables
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table

# Spark config key for the scratch warehouse ``Settings``, as JSON. Only affects performance.
LAYOUT_SETTING = "spark.stallhouse.scratchLayout"
DEFAULT_SCRATCH_LAYOUT = '{"period": "year", "buckets": 2, "state_partitions": 4}'


def scratch_settings(spark: SparkSession) -> Settings:
    """Read the scratch layout from the session config, falling back to the default."""
    return Settings(
        **json.loads(spark.conf.get(LAYOUT_SETTING, DEFAULT_SCRATCH_LAYOUT))
    )


def create_scratch_warehouse(raw: RawTables, *seed_tables: Table) -> Warehouse:
    """Create a temporary warehouse seeded with the raw history of ``seed_tables``."""
    return create_warehouse(
        raw.spark,
        scratch_path(raw.spark, "warehouse"),
        history={table: raw.history(table) for table in seed_tables},
        settings=scratch_settings(raw.spark),
    )
