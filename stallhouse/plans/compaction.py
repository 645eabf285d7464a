"""Compact the small files produced by batch loads and streaming writes.

Appends go to a table's active *segment*, a subfolder of each partition. Compaction rewrites
segments with multiple small files and rolls over to a new segment once it produces a full-size
file. Bulk loads and fully compacted files are not rewritten, so the cost scales with the new data.
Merge-on-read tables are instead compacted by whole partition and stored in merged form.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallhouse.plans.sql_access import sync_metastore
from stallhouse.session import run_in_parallel
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import MEDALLION_TABLES, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def list_data_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ``path`` and ``length`` of each of the table's data files."""
    reader = warehouse.spark.read.format("binaryFile")
    files = reader.load(
        warehouse.path(table), pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return files.select("path", "length")


def _find_folders_to_compact(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> dict[str, int]:
    """Return total bytes per compactable folder with multiple files under half the target size."""
    segment_pattern = "/segment=[^/]+" if table.appended and not table.fold else ""
    folder = F.regexp_extract(
        "path", f".*/({table.partition_column}=[^/]+{segment_pattern})/", 1
    )
    files_by_folder = list_data_files(warehouse, table).groupBy(folder.alias("folder"))
    folder_stats = files_by_folder.agg(
        F.sum("length").alias("bytes"),
        F.count("*").alias("files"),
        F.count_if(2 * F.col("length") < target_bytes).alias("small"),
    )
    reduces_file_count = F.ceil(F.col("bytes") / target_bytes) < F.col("files")
    compactable = folder_stats.filter("folder != '' AND small > 1").filter(
        reduces_file_count
    )
    return dict(compactable.select("folder", "bytes").collect())


def _checksum(table: Table, stored: DataFrame) -> Row:
    df = table.fold(stored) if table.fold else stored
    columns = table.columns if table.fold else table.stored_columns
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()


def _compact_files(
    warehouse: Warehouse, table: Table, file_counts: dict[str, int]
) -> None:
    output = original = warehouse.scan(table, file_counts)
    if table.fold:
        # Leave rows from an interrupted load unmerged so that its retry can find them.
        is_uncommitted = F.coalesce(
            F.col("load_number") > warehouse.last_load(table), F.lit(False)
        )
        merged = table.fold(original.filter(~is_uncommitted))
        output = original.filter(is_uncommitted).unionByName(
            merged, allowMissingColumns=True
        )
    elif table.appended:
        segment = F.regexp_extract("_metadata.file_path", ".*/segment=([^/]+)/", 1)
        output = original.withColumn("segment", segment)

    def verify_checksum(compacted: DataFrame) -> None:
        if _checksum(table, compacted) != _checksum(table, original):
            raise RuntimeError(
                f"the merged rows of {table.name} differ; its files are kept"
            )

    warehouse.rewrite(table, file_counts, output, verify_checksum)


def compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table's small files into files of about ``target_bytes``, preserving its data."""
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    warehouse.recover(table)
    if warehouse.is_empty(table):
        return
    # Tiny files are mostly overhead, so the output may still be small enough to need another pass.
    while folder_sizes := _find_folders_to_compact(warehouse, table, target_bytes):
        _compact_files(
            warehouse,
            table,
            {name: -(-size // target_bytes) for name, size in folder_sizes.items()},
        )
        log.info("compacted %d folders of %s", len(folder_sizes), table.name)
        if 2 * max(folder_sizes.values()) >= target_bytes:
            segment_counter = warehouse.counter(table, "segment")
            segment_counter.set(segment_counter.get() + 1)


def compact_warehouse(
    warehouse: Warehouse,
    tables: Iterable[Table] = MEDALLION_TABLES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the tables in parallel. Other writers must be paused. A rerun rewrites nothing."""
    jobs = [partial(compact_table, warehouse, table, target_bytes) for table in tables]
    run_in_parallel(warehouse.spark, jobs)
    sync_metastore(warehouse)
