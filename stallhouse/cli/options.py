"""Shared CLI options and readers for the inputs they specify."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from stallhouse.operators import alerts
from stallhouse.sources.deliveries import json_lines_messages, kafka_messages
from stallhouse.sources.feeds import FEED_TABLES, fetch_responses
from stallhouse.sources.raw import RAW_SCHEMAS, read_file_stream
from stallhouse.vocabulary import ADMINISTRATORS

Option = Callable[[ArgumentParser], object]

# Maps each input option to the raw table that defines its schema.
INPUTS = {
    "orders": "order_messages",
    "clicks": "click_messages",
    "responses": "catalog_responses",
    "requests": "erasure_requests",
    "metrics": alerts.METRICS_SOURCE,
    "audit": alerts.AUDIT_LOG_SOURCE,
}


def option(name: str, **settings) -> Option:
    """Return a callable that adds this argument to a command's parser."""
    return lambda parser: parser.add_argument(name, **settings)


def mutually_exclusive(*alternatives: Option) -> Option:
    """Return an option group that requires exactly one of the alternatives."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_alternative in alternatives:
            add_alternative(group)

    return add_group


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, or "now", into a naive UTC datetime."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


AS_OF_OPTION = option(
    "--as-of", type=utc_time, default="now", help="ISO time in UTC; by default now"
)
OPTIONAL_AS_OF_OPTION = option("--as-of", type=utc_time, help="ISO time in UTC")
ADMINS_OPTION = option(
    "--administrators", nargs="+", default=ADMINISTRATORS, help="who sees all rows"
)
MODEL_PATH_OPTION = option(
    "--model-path", required=True, help="where the model was saved"
)
FEED_OPTIONS = (
    *(
        option(f"--{feed}", nargs="+", default=[], help="URLs, files or folders")
        for feed in FEED_TABLES
    ),
    option("--responses", help="Parquet table of responses fetched earlier"),
    option(
        "--allow-partial-feeds", action="store_true", help="go on if a download fails"
    ),
)


def stream_input_options(*input_names: str) -> list[Option]:
    """Build the options for a command that reads the named inputs as streams."""
    help_text = "Parquet folder; for orders and clicks also jsonl:FOLDER or kafka://servers/topic"
    source_options = [
        option(f"--{name}", required=True, help=help_text) for name in input_names
    ]
    return [
        *source_options,
        option("--files-per-batch", type=int, help="most files in one batch"),
    ]


def read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    """Read the Parquet table specified by an input option."""
    return spark.read.schema(RAW_SCHEMAS[INPUTS[name]]).parquet(getattr(args, name))


def read_input_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    """Read the directory or Kafka topic specified by an input option as a stream."""
    uri = getattr(args, name)
    if uri.startswith("kafka://"):
        _, servers, topic, settings, _ = urlsplit(uri)
        return kafka_messages(
            spark, servers, topic.strip("/"), **dict(parse_qsl(settings))
        )
    if uri.startswith("jsonl:"):
        return json_lines_messages(
            spark, uri.removeprefix("jsonl:"), args.files_per_batch
        )
    return read_file_stream(spark, uri, RAW_SCHEMAS[INPUTS[name]], args.files_per_batch)


def load_feed_responses(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Union the responses from all ``FEED_OPTIONS`` sources, or return None if none is given."""
    uris_by_feed = {feed: getattr(args, feed) for feed in FEED_TABLES}
    fetched_df = fetch_responses(spark, uris_by_feed, args.as_of)
    if not args.responses:
        return fetched_df
    stored_df = read_input_table(spark, args, "responses")
    return (
        stored_df
        if fetched_df is None
        else stored_df.unionByName(fetched_df, allowMissingColumns=True)
    )
