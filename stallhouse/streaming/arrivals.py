"""Streaming deduplication that keeps the first row per key, however late its duplicates arrive.

No watermark is used, since it would drop late rows. The state therefore retains every key, but no
payload: the earliest row is selected within the micro-batch in which the key first appears.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.rows import first_row_per_key
from stallhouse.sources.messages import valid_clicks
from stallhouse.vocabulary import ORDER_KEYS


@dataclass(frozen=True)
class DeduplicationSpec:
    """The deduplication key and the columns that sort duplicates by arrival."""

    key: Sequence[str]
    order: Sequence[str]

    def marked(self, stream_df: DataFrame) -> DataFrame:
        """Return a stateful stream of the input rows plus a marker row for each new key.

        Streaming ``dropDuplicates`` would send all duplicates of a key to one task, whereas an
        aggregation combines them before the shuffle. Update mode emits the keys of the current
        micro-batch, and a key is new if it appeared in no earlier one.
        """
        tagged = stream_df.withColumn("_batch", F.current_timestamp())
        keys = tagged.groupBy(*self.key).agg(
            (F.min("_batch") == F.max("_batch")).alias("_marker")
        )
        data_df = stream_df.withColumn("_marker", F.lit(False))
        return data_df.unionByName(keys.filter("_marker"), allowMissingColumns=True)

    def first(self, batch_df: DataFrame) -> DataFrame:
        """Return the earliest row for each new key in a micro-batch of the ``marked`` stream."""
        is_new = F.bool_or("_marker").alias("_new")
        earliest_df = first_row_per_key(
            batch_df, self.key, ["_marker", *self.order], is_new
        )
        return earliest_df.filter("_new").drop("_marker", "_new")


CLICKS = DeduplicationSpec(["event_id"], ["load_datetime", "message_id"])
ORDER_LINES = DeduplicationSpec(ORDER_KEYS["line"], [*CLICKS.order, "item_number"])


def watermarked_clicks(messages: DataFrame) -> DataFrame:
    """Return the user, type and time of valid clicks as a marked stream for ``CLICKS.first``."""
    columns = ("event_id", "user_id", "event_type", "event_timestamp")
    return CLICKS.marked(valid_clicks(messages).select(*columns, *CLICKS.order))
