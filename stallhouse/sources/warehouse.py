"""Warehouse storage: plain partitioned Parquet directories under a single root.

Batch loads and streams are append-only, so their cost scales with the batch size. Each appended row
is tagged with load metadata, which makes retries idempotent and lets downstream jobs read
incrementally. Each table supports one writer at a time.
"""

import json
import logging
import re
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict
from datetime import datetime, timezone
from functools import cache, cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.times import instant
from stallhouse.operators.joins import filter_by_keys, unseen_rows
from stallhouse.session import cached, run_in_parallel, clone_session
from stallhouse.sources.folders import PersistentCounter, Folder
from stallhouse.sources.raw import file_stream_reader
from stallhouse.sources.settings import Settings
from stallhouse.tables import Table, Transform

log = logging.getLogger(__name__)

SETTINGS_FILE = "warehouse.json"
_FORMAT = 2
_REWRITE_PLAN_FILE = "_folders.json"

# Average number of output files per task above which shuffling by partition is worth the cost.
_FILES_PER_TASK = 12

# Only the DataSource V2 Parquet reader can push a count down to the file footers. Each task then
# returns a single number, so adaptive query execution has nothing to optimize.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}


class Warehouse:
    """Reads and writes the declared tables. Use ``create`` or ``open`` to get an instance."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.settings = settings
        self._folder_at = cache(partial(Folder, spark))

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a warehouse exists at ``root``."""
        return Folder(spark, root).holds(SETTINGS_FILE)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the existing warehouse at ``root``."""
        folder = Folder(spark, root)
        if not folder.holds(SETTINGS_FILE):
            raise FileNotFoundError(f"there is no warehouse at {root}")
        settings = json.loads(folder.read_text(SETTINGS_FILE))
        if settings.pop("format", None) != _FORMAT:
            raise ValueError(
                f"{root} has an older layout; take its bronze over into a new one"
            )
        return cls(spark, root, Settings(**settings))

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, settings: Settings | None = None
    ) -> "Warehouse":
        """Create the medallion layers and the erasure log, or open them if they exist.

        A directory with unrelated content is rejected, so that later writes can only overwrite
        the warehouse's own files.
        """
        metadata = {"format": _FORMAT, **asdict(settings or Settings())}
        Folder(spark, root).claim(SETTINGS_FILE, json.dumps(metadata, indent=2))
        warehouse = cls.open(spark, root)
        if settings is not None and settings != warehouse.settings:
            raise ValueError(
                f"the warehouse at {root} was created with {warehouse.settings}"
            )
        for table in (*tables.MEDALLION_TABLES, tables.ERASURE_LOG):
            warehouse._folder(table).create()
        return warehouse

    def reset(self) -> None:
        """Truncate the medallion and quarantine tables. The erasure log is preserved."""

        def reset_table(table: Table) -> None:
            self.recover(table)
            if self._folder(table).find("*"):
                self._truncate(table, self.path(table))

        targets = (*tables.MEDALLION_TABLES, *tables.QUARANTINE_TABLES.values())
        run_in_parallel(self.spark, [partial(reset_table, table) for table in targets])

    def path(self, table: Table) -> str:
        """Return the path of the table's directory."""
        if table is tables.ERASURE_LOG and self.settings.erasure_log:
            return self.settings.erasure_log
        return f"{self.root}/{table.name.replace('.', '/')}"

    def address(self, table: Table) -> str:
        """Return the fully qualified URI of the table's directory."""
        return self._folder(table).address()

    def is_empty(self, table: Table) -> bool:
        """Return True if nothing has been written to the table since it was created or reset."""
        return not self._partitions(table)

    def counter(self, table: Table, name: str) -> PersistentCounter:
        """Return a counter stored in the table's directory, so it is reset or restored with it."""
        return PersistentCounter(self._folder(table), f"_counters/{name}")

    def last_load(self, table: Table) -> int:
        """Return the ``load_number`` of the last completed append, or 0 if there is none."""
        return self.counter(table, "loads").get()

    def progress(self, source: Table, target: Table) -> PersistentCounter:
        """Return the high-water mark: the last source ``load_number`` processed into ``target``."""
        return self.counter(target, f"read-{source.name}")

    def abandoned_writes(self, table: Table) -> list[str]:
        """List the table's hidden staging directories with files left by killed applications."""
        paths = (
            f"{self.path(table)}/{name}"
            for name in self._folder(table).find(".*staging*")
        )
        return sorted(path for path in paths if self._folder_at(path).has_files())

    # Reading

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions (periods or buckets)."""
        df = self.stored_rows(table, partitions)
        return (table.fold(df) if table.fold else df).select(*table.columns)

    def stored_rows(
        self, table: Table, partitions: Collection | None = None
    ) -> DataFrame:
        """Like ``read``, but include the load metadata and do not apply ``table.fold``."""
        folders = self._partitions(table)
        if partitions is not None:
            folders &= {f"{table.partition_column}={value}" for value in partitions}
        return self.scan(table, folders)

    def stored_since(self, table: Table, since: datetime) -> DataFrame:
        """Read the stored rows whose partitioning timestamp is at or after ``since``."""
        min_period = f"period={self.settings.period_at(since)}"
        periods = {folder for folder in self._partitions(table) if folder >= min_period}
        return self.scan(table, periods).filter(
            F.col(table.period_of) >= instant(since)
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows appended by the given load."""
        return self._read_where(table, F.col("load_id") == load_id)

    def read_other_loads(self, table: Table, load_id: str) -> DataFrame:
        """Read all rows except those appended by the given load."""
        return self._read_where(table, ~F.col("load_id").eqNullSafe(load_id))

    def read_unprocessed(
        self, source: Table, target: Table, end: int | None = None
    ) -> DataFrame:
        """Read rows past the target's ``progress``, through load ``end`` or the last completed one.

        Parquet footer statistics let Spark skip the data of all other loads.
        """
        start = self.progress(source, target).get() + 1
        in_load_range = F.col("load_number").between(
            start, end or self.last_load(source)
        )
        return self._read_where(source, in_load_range)

    def scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the stored rows under the given directories without listing any other files.

        A directory left missing by a rewrite killed mid-swap is read from the staging copy.
        """
        table_dir = self._folder(table)
        staging_dir = self._copy(table)
        missing = {
            folder
            for folder in self._pending_rewrite(table)
            if not table_dir.holds(folder)
        }
        paths = [
            f"{table_dir.path}/{folder}" for folder in sorted(set(folders) - missing)
        ]
        for folder in missing:
            if folder.partition("/")[0] in folders and staging_dir.holds(folder):
                paths.append(f"{staging_dir.path}/{folder}")
        if not paths:
            return self._no_rows(table)
        reader = self.spark.read.schema(tables.to_ddl(table.stored_columns))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream. Rewritten files would be reprocessed."""
        self._folder(table).create()
        reader = file_stream_reader(self.spark).schema(table.schema)
        return reader.parquet(self.path(table), recursiveFileLookup=True)

    def stored_counts(self, tables_to_count: Collection[Table]) -> dict[Table, int]:
        """Count each table's ``stored_rows``, reading only the Parquet footers."""
        count_dfs = [
            self._footer_reader.stored_rows(table).agg(F.lit(table.name), F.count("*"))
            for table in tables_to_count
            if not self.is_empty(table)
        ]
        counts_by_name = (
            dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}
        )
        # Truncated directories have no footers to aggregate, so their count is null.
        return {table: counts_by_name.get(table.name) or 0 for table in tables_to_count}

    def partitions_of(self, table: Table, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df``. The settings bound their number."""
        partitions = df.select(self.settings.partition_of(table)).distinct()
        return [row[0] for row in partitions.collect()]

    def is_clustered(self, table: Table, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce few files per task.

        This scans the partitioning column, so it is meant for DataFrames read directly from files.
        """
        task = F.spark_partition_id().alias("task")
        partition = self.settings.partition_of(table)
        task_partitions = df.select(task, partition).distinct()
        num_files, num_tasks = task_partitions.agg(
            F.count("*"), F.count_distinct("task")
        ).first()
        return num_files <= _FILES_PER_TASK * num_tasks

    # Appending

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        bulk: bool = False,
        clustered: bool = False,
    ) -> None:
        """Append ``df``. A retry with the same ``load_id`` appends only the missing rows.

        An id like ``name@7`` identifies a micro-batch, which is skipped once it or a later batch
        has completed. If no id is given, ``df`` may supply its own ``load_id`` column.
        A ``bulk`` load is stored separately from the small files that compaction will merge.
        ``clustered`` skips the shuffle, for input where each task writes to few partitions.
        """
        self.recover(table)
        load_counter = self.counter(table, "loads")
        # Using the clock as a lower bound keeps load numbers monotonic even after a table restore.
        load_number = max(load_counter.get() + 1, time.time_ns() // 1000)
        metadata_columns = {
            "load_number": F.lit(load_number),
            "segment": F.lit(
                "bulk" if bulk else str(self.counter(table, "segment").get())
            ),
            "load": F.lit(uuid.uuid4().hex),
        }
        if load_id is None:
            self._write(table, df.withColumns(metadata_columns), clustered)
        else:
            if not (match := re.fullmatch(r"([A-Za-z0-9_.-]+)(?:@(\d+))?", load_id)):
                raise ValueError(f"{load_id!r} cannot name a load")
            progress = self.counter(table, f"load-{match[1]}")
            started = 2 * int(match[2] or 0) + 1
            if (load_state := progress.get()) <= started:
                if load_state == started:
                    df = self._missing_from(table, load_id, df)
                progress.set(started)
                metadata_columns["load_id"] = F.lit(load_id)
                self._write(table, df.withColumns(metadata_columns), clustered)
                if match[2]:
                    progress.set(started + 1)
        load_counter.set(load_number)

    def insert_unseen(
        self,
        table: Table,
        df: DataFrame,
        keys: DataFrame | None = None,
        bulk: bool = False,
        clustered: bool = False,
    ) -> None:
        """Append the rows whose key is not yet in the table. ``df`` must have one row per key.

        ``keys`` is an optional, cheap-to-read DataFrame containing at least the keys of ``df``.
        """
        append = partial(self.append, table, bulk=bulk, clustered=clustered)
        if self.is_empty(table):
            append(df)
            return
        with cached(
            (df if keys is None else keys).select(*table.key), at_once=True
        ) as batch_keys:
            existing_df = filter_by_keys(self.stored_rows(table), batch_keys)
            append(unseen_rows(df, existing_df, table.key))

    # Overwriting

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite a derived table, or only the given partitions, with ``df``.

        Existing rows remain until the new ones are fully written. A job killed during the commit
        can lose a partition, so use this only for tables that a rerun rebuilds from upstream data.
        """
        self.recover(table)
        folders = [f"{table.partition_column}={value}" for value in partitions or ()]
        target_folders = self._partitions(table) if partitions is None else folders
        self._overwrite(table, target_folders, df, clustered)

    def update(
        self, table: Table, filter_affected: Transform, transform: Transform
    ) -> None:
        """Rewrite, via ``transform``, the partitions with rows selected by ``filter_affected``.

        Both functions receive the stored rows. ``transform`` must keep all columns, and may drop
        rows but not move them to another partition. The old files are deleted.
        """
        self.recover(table)
        if self.is_empty(table):
            return
        if partitions := self.partitions_of(
            table, filter_affected(self.stored_rows(table))
        ):
            folders = dict.fromkeys(
                f"{table.partition_column}={value}" for value in partitions
            )
            self.rewrite(table, folders, transform(self.scan(table, folders)))

    def remove_rows(
        self, table: Table, condition: Column, since: datetime | None = None
    ) -> None:
        """Delete the stored rows that match ``condition``.

        A load directory in which every row matches is truncated without rewriting its siblings.
        Pass ``since`` to prune earlier periods if no match has an earlier partitioning timestamp.
        """
        self.recover(table)
        folders = (
            self._partitions(table)
            if since is None
            else self._periods_since(table, since)
        )
        if not folders:
            return
        should_delete = condition.eqNullSafe(True)
        loads = self._loads_with(table, folders, should_delete)
        if to_truncate := {load.folder: None for load in loads if load.whole}:
            self.rewrite(table, to_truncate, self._no_rows(table))
        if to_rewrite := {load.partition: None for load in loads if not load.whole}:
            self.rewrite(
                table, to_rewrite, self.scan(table, to_rewrite).filter(~should_delete)
            )

    def rewrite(
        self,
        table: Table,
        file_counts: Mapping[str, int | None],
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Safely overwrite directories whose data cannot be rebuilt from another source.

        ``file_counts`` maps each directory to an optional target number of files. ``df`` is first
        written to a staging copy, which ``validate`` may reject by raising. If the job is killed
        after that, the table's next writer resumes from the staging copy.
        """
        staging_dir = self._copy(table)
        output_df = self._placed(table, df)
        _build_writer(table, output_df, "static").parquet(staging_dir.path)
        if validate:
            validate(self.spark.read.schema(output_df.schema).parquet(staging_dir.path))
        staging_dir.write_text(_REWRITE_PLAN_FILE, json.dumps(file_counts))
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Finish any fully staged rewrite, then clear the staging copy, complete or not."""
        staging = self._copy(table)
        if plan := self._pending_rewrite(table):
            partition_columns = re.findall(r"(\w+)=", next(iter(plan)))
            schema = tables.to_ddl(
                {**table.stored_columns, **tables.text(*partition_columns)}
            )
            if all(plan.values()):
                compact = partial(self._merge_from_copy, table, schema)
                run_in_parallel(
                    self.spark, [partial(compact, *entry) for entry in plan.items()]
                )
            else:
                self._overwrite(
                    table, plan, self.spark.read.schema(schema).parquet(staging.path)
                )
        if staging.find("*") - {"_SUCCESS"}:
            self._truncate(table, staging.path)

    def _merge_from_copy(
        self, table: Table, schema: str, folder: str, num_files: int
    ) -> None:
        """Compact a staged directory to ``num_files``, shuffling only if it has too few splits."""
        staging_dir = self._copy(table)
        if staging_dir.holds(folder):
            reader = self.spark.read.schema(schema).option("basePath", staging_dir.path)
            df = reader.parquet(f"{staging_dir.path}/{folder}")
            splits = min(len(df.inputFiles()), df.rdd.getNumPartitions())
            compacted = (
                df.coalesce(num_files)
                if splits >= num_files
                else df.repartition(num_files)
            )
            self._write(table, compacted, clustered=True)

    @cached_property
    def _footer_reader(self) -> "Warehouse":
        """This warehouse in an isolated session, so the pushdown settings affect no other query."""
        return Warehouse(
            clone_session(self.spark, _FOOTER_SETTINGS), self.root, self.settings
        )

    def _folder(self, table: Table) -> Folder:
        return self._folder_at(self.path(table))

    def _copy(self, table: Table) -> Folder:
        return self._folder_at(f"{self.root}/rewrites/{table.flat_name}")

    def _pending_rewrite(self, table: Table) -> dict[str, int | None]:
        staging = self._copy(table)
        return (
            json.loads(staging.read_text(_REWRITE_PLAN_FILE))
            if staging.holds(_REWRITE_PLAN_FILE)
            else {}
        )

    def _partitions(self, table: Table) -> set[str]:
        pending = {folder.partition("/")[0] for folder in self._pending_rewrite(table)}
        return self._folder(table).find(f"{table.partition_column}=*") | pending

    def _periods_since(self, table: Table, since: datetime) -> set[str]:
        since_utc = since.astimezone(timezone.utc) if since.tzinfo else since
        min_period = f"period={self.settings.period_at(since_utc)}"
        return {folder for folder in self._partitions(table) if folder >= min_period}

    def _loads_with(
        self, table: Table, folders: Collection[str], condition: Column
    ) -> list[Row]:
        """Return the ``partition`` and ``folder`` of each load with rows matching ``condition``.

        ``whole`` is true if every row matches. Rewritten files are no longer in a load directory,
        so they are never ``whole``.
        """
        by_file = self.scan(table, folders).groupBy(
            F.col("_metadata.file_path").alias("path")
        )
        files = by_file.agg(
            F.some(condition).alias("some"), F.every(condition).alias("every")
        )
        prefix = rf"{table.partition_column}=[\w-]+"
        loads = files.groupBy(
            F.regexp_extract("path", f".*/({prefix})/", 1).alias("partition"),
            F.regexp_extract(
                "path", rf"/({prefix}/segment=\w+/load=\w+)/[^/]+$", 1
            ).alias("folder"),
        ).agg(F.some("some").alias("some"), F.every("every").alias("every"))
        all_match = F.col("every") & (F.col("folder") != "")
        return (
            loads.filter("some")
            .select("partition", "folder", all_match.alias("whole"))
            .collect()
        )

    def _read_where(self, table: Table, condition: Column) -> DataFrame:
        return self.stored_rows(table).filter(condition).select(*table.columns)

    def _missing_from(self, table: Table, load_id: str, df: DataFrame) -> DataFrame:
        existing_df = self.read_load(table, load_id)
        if table.key:
            return unseen_rows(df, existing_df, table.key)
        return df.select(*table.columns).exceptAll(existing_df)

    def _no_rows(self, table: Table) -> DataFrame:
        nulls = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in table.stored_columns.items()
        ]
        return self.spark.range(1).selectExpr(*nulls).limit(0)

    def _placed(self, table: Table, df: DataFrame) -> DataFrame:
        """Select the stored columns, followed by the partition columns."""
        input_columns = df.columns
        columns = [
            (
                name
                if name in input_columns or name in table.columns
                else F.lit(None).cast(dtype).alias(name)
            )
            for name, dtype in table.stored_columns.items()
        ]
        partition = self.settings.partition_of(table).alias(table.partition_column)
        return df.select(
            *columns, partition, *(n for n in ("segment", "load") if n in input_columns)
        )

    def _write(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        """Write with dynamic partition overwrite. Each directory appears complete on job commit."""
        df = self._placed(table, df)
        if not clustered:
            # Coalesce small partitions into few files and split large ones across tasks.
            df = df.hint("rebalance", table.partition_column)
        if table.sorted_by:
            df = df.sortWithinPartitions(table.partition_column, table.sorted_by)
        start_time = time.monotonic()
        writer = _build_writer(table, df, "dynamic")
        if table.layer == "bronze" and "load" in df.columns and not clustered:
            # Use the faster codec for ingestion; compaction recompresses these files later.
            writer = writer.option("compression", "snappy")
        writer.parquet(self.path(table))
        log.info("wrote %s in %.1f s", table.name, time.monotonic() - start_time)

    def _overwrite(
        self,
        table: Table,
        folders: Collection[str],
        df: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Write ``df``, then truncate the ``folders`` that got no rows, since Spark skips them."""
        table_dir = self._folder(table)
        pattern = re.sub(
            "=[^/]+", "=*", next(iter(folders), f"{table.partition_column}=*")
        )
        previous_mtimes = table_dir.modified(pattern)
        self._write(table, df, clustered)
        unmodified = previous_mtimes.items() & table_dir.modified(pattern).items()
        paths = [
            f"{table_dir.path}/{folder}"
            for folder, _ in unmodified
            if folder in folders
        ]
        run_in_parallel(
            self.spark, [partial(self._truncate, table, path) for path in paths]
        )

    def _truncate(self, table: Table, path: str) -> None:
        _build_writer(
            table, self._placed(table, self._no_rows(table)), "static"
        ).parquet(path)


def _build_writer(table: Table, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    # Most of the data is random string ids, which Spark's default codec cannot compress.
    options = {"partitionOverwriteMode": overwrite_mode, "compression": "zstd"}
    writer = df.write.mode("overwrite").options(**options)
    return writer.partitionBy(*df.columns[len(table.stored_columns) :])
