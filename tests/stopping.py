"""Helpers for instrumenting jobs and injecting failures to verify that reruns are idempotent."""

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table
from tests.comparing import get_physical_plan


class StoppedOnPurpose(Exception):
    """Raised to simulate an application crash."""


class StoppingWarehouse(Warehouse):
    """Crashes right after the first write to each table, before the job can record its progress."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root, warehouse.settings)
        self.stopped_after = set()

    def _write(self, table, df, clustered=False):
        super()._write(table, df, clustered)
        if table.name not in self.stopped_after:
            self.stopped_after.add(table.name)
            raise StoppedOnPurpose(table.name)


class CrashBeforeWriteWarehouse(StoppingWarehouse):
    """Crashes before anything is written."""

    def _write(self, table, df, clustered=False):
        raise StoppedOnPurpose(table.name)


class RecordingWarehouse(Warehouse):
    """Records the physical plan of the last write to each table and the input files scanned."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root, warehouse.settings)
        self.plans, self.opened = {}, set()

    def scan(self, table, directories):
        df = super().scan(table, directories)
        self.opened.update(df.inputFiles())
        return df

    def _write(self, table, df, clustered=False):
        self.plans[table.name] = get_physical_plan(df)
        super()._write(table, df, clustered)


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    """Return the table's Parquet files, including hidden ones."""
    return set(Path(warehouse.path(table)).rglob("*.parquet"))


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and sum the input rows of its stages. A cached batch counts as one row."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs, as if the executors had been replaced."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_with_restarts(
    warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> set[str]:
    """Retry the job until it completes and return the tables that triggered a simulated crash."""
    crashing_warehouse = StoppingWarehouse(warehouse)
    while True:
        try:
            job(crashing_warehouse)
            return crashing_warehouse.stopped_after
        except StoppedOnPurpose:
            continue
        except StreamingQueryException as error:
            if StoppedOnPurpose.__name__ not in str(error):
                raise
