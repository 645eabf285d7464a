"""Parse order and click messages from the broker into rows for the bronze tables.

A message is an envelope (``message_id``, ``partition_id``, ``enqueued_at``) and a JSON ``body``.
All functions support both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions import json
from stallhouse.functions.logic import any_of
from stallhouse.functions.times import bronze_time_text, parse_epoch
from stallhouse.operators.cleaning import clean_clicks, clean_orders
from stallhouse.operators.constraints import drop_unwritable_rows
from stallhouse.operators.rows import evaluate_once
from stallhouse.vocabulary import PERSONAL_COLUMNS

ENVELOPE_COLUMNS = ("message_id", "partition_id", "enqueued_at")

# Allowlist of body fields. The parser discards all others, such as a click's user agent and IP
# address.
_CLICK_STRING_FIELDS = ("event_id", "session_id", "user_id", "url", "event_type")
_CUSTOMER_TYPE = f"struct<{tables.to_ddl(tables.text('id', *PERSONAL_COLUMNS))}>"
_ITEM_TYPE = "struct<product_id: string, quantity: string, unit_price: string>"


def _parse_raw_fields(
    texts: Sequence[str], numbers: Sequence[str], nested: Mapping[str, str]
) -> Column:
    """Reparse the body for nested values and raw numeric literals. Flat messages rarely need this."""

    def may_be_normalised(name: str) -> Column:
        return json.may_be_normalised_number(F.col(f"_outline.{name}"))

    rounding_checks = (
        may_be_normalised(name) & (F.col(f"_numbers.{name}") % 1 == 0)
        for name in numbers
    )
    is_ambiguous = any_of([*map(may_be_normalised, texts), *rounding_checks])
    needs_reparse = F.isnotnull("_outline") if nested else is_ambiguous
    schema = tables.to_ddl({**tables.text(*texts, *numbers), **nested})
    return F.when(needs_reparse, json.parse_string_fields(F.col("body"), schema))


def decode(
    messages: DataFrame,
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
    **nested: str,
) -> DataFrame:
    """Parse the JSON body, adding a ``readable`` flag and a column for each requested field.

    A body is readable if it is one well-formed JSON object; otherwise all its fields are null.
    ``numbers`` are returned as strings, or null if they are not JSON numbers. Their raw literals are
    preserved if any field is ``nested``; otherwise only the integer part is guaranteed to be exact.
    ``nested`` maps field names to DDL types whose leaves are strings.
    """
    body = F.col("body")
    parsed_df = evaluate_once(
        messages, _outline=json.parse_top_level_fields(body, [*texts, *numbers])
    )
    if numbers:
        parsed_df = evaluate_once(
            parsed_df, _numbers=json.parse_numeric_fields(body, numbers)
        )
    if texts or numbers or nested:
        parsed_df = evaluate_once(
            parsed_df, _written=_parse_raw_fields(texts, numbers, nested)
        )

    def get_field(name: str) -> Column:
        return F.coalesce(f"_written.{name}", f"_outline.{name}")

    return parsed_df.select(
        *messages.columns,
        F.isnotnull("_outline").alias("readable"),
        *(get_field(name).alias(name) for name in texts),
        *(
            F.when(F.isnotnull(f"_numbers.{name}"), get_field(name)).alias(name)
            for name in numbers
        ),
        *(f"_written.{name}" for name in nested),
    )


def _with_event_time(decoded_df: DataFrame) -> DataFrame:
    events_df = evaluate_once(
        decoded_df.drop("body"), event_time=parse_epoch(F.col("timestamp"))
    )
    return events_df.drop("timestamp")


def read_order_events(messages: DataFrame) -> DataFrame:
    """Parse each order message into a row with nested ``customer`` and ``items``, and ``event_time``."""
    orders_df = decode(
        messages,
        texts=["order_id", "status"],
        numbers=["total_amount", "timestamp"],
        customer=_CUSTOMER_TYPE,
        items="array<string>",
    )
    # Parse items individually so that a non-object element does not null out the others.
    items = F.transform("items", lambda item: F.from_json(item, _ITEM_TYPE))
    return _with_event_time(orders_df).withColumn("items", items)


def read_click_events(messages: DataFrame) -> DataFrame:
    """Parse each click message into a row with its fields and ``event_time``."""
    return _with_event_time(
        decode(messages, texts=_CLICK_STRING_FIELDS, numbers=["timestamp"])
    )


def read_event_times(messages: DataFrame) -> DataFrame:
    """Return the envelope and ``event_time`` of order or click messages with a valid timestamp."""
    events_df = _with_event_time(decode(messages, numbers=["timestamp"]))
    return events_df.filter(F.isnotnull("event_time")).select(
        *ENVELOPE_COLUMNS, "event_time"
    )


def flatten_order_items(events_df: DataFrame) -> DataFrame:
    """Explode order events into one raw line per item, with its ``message_id`` and ``item_number``."""
    # An inner explode would make Catalyst parse the items again for its inferred non-empty filter.
    items_df = events_df.select(
        "*", F.posexplode_outer("items").alias("position", "item")
    )
    return items_df.filter(F.isnotnull("position")).select(
        "order_id",
        "item.product_id",
        F.col("customer.id").alias("customer_id"),
        "item.quantity",
        "item.unit_price",
        "status",
        bronze_time_text(F.col("event_time")).alias("order_timestamp"),
        F.col("enqueued_at").alias("load_datetime"),
        "message_id",
        (F.col("position") + 1).alias("item_number"),
    )


def extract_customers(events_df: DataFrame) -> DataFrame:
    """Extract the customer and ``message_id`` from each readable order event."""
    return events_df.filter("readable").select(
        F.col("customer.id").alias("customer_id"),
        *(f"customer.{name}" for name in PERSONAL_COLUMNS),
        F.col("enqueued_at").alias("load_datetime"),
        "message_id",
    )


def project_clicks(events_df: DataFrame) -> DataFrame:
    """Project readable click events onto the bronze clickstream columns plus ``message_id``."""
    timestamp_cols = {
        "event_timestamp": bronze_time_text(F.col("event_time")),
        "load_datetime": F.col("enqueued_at"),
    }
    clicks_df = events_df.filter("readable").withColumns(timestamp_cols)
    return clicks_df.select(*tables.BRONZE_CLICKSTREAM.columns, "message_id")


def extract_customer_candidates(messages: DataFrame) -> DataFrame:
    """Extract customers that satisfy bronze constraints from order messages, keeping duplicates."""
    candidates_df = extract_customers(read_order_events(messages))
    return drop_unwritable_rows(candidates_df, tables.BRONZE_CUSTOMER.constraints)


def valid_order_lines(messages: DataFrame) -> DataFrame:
    """Parse messages into typed order lines that pass both bronze and silver validation."""
    lines_df = flatten_order_items(read_order_events(messages))
    return clean_orders(
        drop_unwritable_rows(lines_df, tables.BRONZE_ORDERS.constraints)
    )


def valid_clicks(messages: DataFrame) -> DataFrame:
    """Parse messages into typed clicks that pass both bronze and silver validation."""
    clicks_df = project_clicks(read_click_events(messages))
    return clean_clicks(
        drop_unwritable_rows(clicks_df, tables.BRONZE_CLICKSTREAM.constraints)
    )
