"""Incremental processing: read only the rows added to a table since a job last succeeded."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table


def process_new_rows(
    warehouse: Warehouse,
    source: Table,
    target: Table,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``write_batch(df, load_id)`` with the ``source`` rows not yet processed for ``target``.

    A retry after a failure gets the same ``load_id``, with the same rows plus any added since. Rows
    keep their load number when compaction or erasure rewrites their files, so they are not reprocessed.
    """
    checkpoint = warehouse.progress(source, target)
    last_processed_load = checkpoint.get()
    latest_load = warehouse.last_load(source)
    if latest_load > last_processed_load:
        write_batch(
            warehouse.read_unprocessed(source, target, latest_load),
            f"after-{last_processed_load}",
        )
        checkpoint.set(latest_load)
