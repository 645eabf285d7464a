"""Append catalogue snapshots to bronze idempotently: a redelivered response is stored only once."""

import logging
from collections.abc import Collection
from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import join_dimension
from stallhouse.session import cached, run_in_parallel
from stallhouse.sources.feeds import FEED_TABLES, UNREACHABLE, read_feed
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import TIMESTAMP_TYPE, Table, text

log = logging.getLogger(__name__)

# ``item_number`` is the 1-based position within a response, or 0 if the whole response is rejected.
# ``cause`` records why an endpoint was unreachable.
FEED_DEAD_LETTERS = Table(
    "dead_letters.feeds",
    {
        **text("feed", "source_url", "refusal", "cause"),
        "load_datetime": TIMESTAMP_TYPE,
        "item_number": "int",
    },
    period_of="load_datetime",
    appended=True,
)


class FeedError(Exception):
    """Some endpoints were unreachable. Responses from the others have been stored."""


def _append_new_responses(
    warehouse: Warehouse, table: Table, rows: DataFrame, oldest: datetime
) -> None:
    """Append the responses that are not already stored.

    Each response has its own ``load_id``. Its rows share a directory, so they are written atomically.
    """
    existing_loads_df = (
        warehouse.stored_since(table, oldest).select("load_id").distinct()
    )
    warehouse.append(table, join_dimension(rows, existing_loads_df, "load_id", "anti"))


def ingest_catalog(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: Collection[str] = tuple(FEED_TABLES),
    allow_partial: bool = False,
) -> None:
    """Append the items in the feed responses to bronze.

    Unparseable responses, rejected items and failed downloads are recorded in
    ``FEED_DEAD_LETTERS``. Failed downloads then raise ``FeedError``, unless ``allow_partial`` is set.
    """
    with ExitStack() as cache_stack:
        feed_dfs = {
            feed: cache_stack.enter_context(cached(read_feed(responses, feed)))
            for feed in feeds
        }
        outcomes_df = reduce(
            DataFrame.union,
            (
                rows.select(*FEED_DEAD_LETTERS.columns, "load_id")
                for rows in feed_dfs.values()
            ),
        )
        oldest, rejected_count, failed_count, sample_error = outcomes_df.agg(
            F.min("load_datetime"),
            F.count("refusal"),
            F.count_if(F.col("refusal") == UNREACHABLE),
            F.min(F.concat("source_url", F.lit(": "), "cause")),
        ).first()
        rows_by_table = {
            FEED_TABLES[feed]: rows.filter("refusal IS NULL")
            for feed, rows in feed_dfs.items()
        }
        if rejected_count:
            log.warning(
                "the feeds had %d refusals, listed in %s",
                rejected_count,
                FEED_DEAD_LETTERS.name,
            )
            rows_by_table[FEED_DEAD_LETTERS] = outcomes_df.filter("refusal IS NOT NULL")
        append = partial(
            _append_new_responses, warehouse, oldest=oldest or datetime.min
        )
        run_in_parallel(
            warehouse.spark,
            [partial(append, *entry) for entry in rows_by_table.items()],
        )
    if failed_count and not allow_partial:
        raise FeedError(
            f"{failed_count} of the downloads failed, such as {sample_error}"
        )
