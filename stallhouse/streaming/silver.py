"""Stream clicks directly into silver without waiting for the daily load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallhouse.operators.rows import first_row_per_key
from stallhouse.session import cached
from stallhouse.sources.messages import valid_clicks
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.runner import run_stream
from stallhouse.tables import SILVER_CLICKSTREAM


def stream_silver_clicks(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first valid arrival of each event that is not yet in silver.

    The daily load also inserts events, so this deduplicates against the table instead of streaming
    state, which also makes retries idempotent. Do not run it concurrently with the daily load.
    """

    def write_batch(batch_df: DataFrame, _load_id: str) -> None:
        valid_df = valid_clicks(batch_df).withColumnRenamed(
            "load_datetime", "silver_load_datetime"
        )
        with cached(valid_df):
            arrival_order = ["silver_load_datetime", "message_id"]
            deduplicated_df = first_row_per_key(
                valid_df, SILVER_CLICKSTREAM.key, arrival_order
            )
            warehouse.insert_unseen(SILVER_CLICKSTREAM, deduplicated_df, keys=valid_df)

    return run_stream(warehouse, "silver_clicks", messages, write_batch, every)
