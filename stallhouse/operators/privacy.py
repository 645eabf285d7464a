"""Select customers for erasure, remove their personal data (PII), and audit incomplete erasures."""

import json
import re
from collections.abc import Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.logic import any_of
from stallhouse.functions.numbers import zero_if_null
from stallhouse.functions.text import is_one_of, is_present
from stallhouse.functions.times import instant, months_before, parse_time
from stallhouse.operators.joins import join_dimension
from stallhouse.vocabulary import (
    ERASED_AS_INACTIVE,
    ERASED_ON_REQUEST,
    PERSONAL_COLUMNS,
)

RETENTION_MONTHS = 30


def has_personal_data(columns: Sequence[str] = PERSONAL_COLUMNS) -> Column:
    """Return whether any PII column in ``columns`` is non-null. Empty strings count as data."""
    return any_of(F.isnotnull(name) for name in columns if name in PERSONAL_COLUMNS)


def flag_customers(df: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's ``customer_id`` is in ``ids``."""
    lookup = ids.select("customer_id").distinct().withColumn(flag_col, F.lit(True))
    flagged = join_dimension(df, lookup, "customer_id")
    return flagged.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def anonymise_customers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Set PII columns to null for the customers in ``ids``, preserving their rows and ids."""
    redacted_cols = {
        name: F.when(~F.col("_erase"), F.col(name))
        for name in customers.columns
        if name in PERSONAL_COLUMNS
    }
    return (
        flag_customers(customers, ids, "_erase")
        .withColumns(redacted_cols)
        .drop("_erase")
    )


def find_inactive_customers(
    customers: DataFrame,
    orders: DataFrame,
    clicks: DataFrame,
    as_of: datetime,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Return the ids of bronze customers with no raw order line or click in the last ``months``.

    Erasure is irreversible, so the check is conservative: invalid rows count as activity, as do
    timestamps that are present but cannot be parsed.
    """
    cutoff = months_before(as_of, months)

    def get_active_ids(
        events: DataFrame, customer_col: str, time_col: str
    ) -> DataFrame:
        is_recent = F.coalesce(
            parse_time(F.col(time_col)) >= cutoff, is_present(time_col)
        )
        return events.filter(is_recent).select(F.col(customer_col).alias("customer_id"))

    active_ids = get_active_ids(orders, "customer_id", "order_timestamp").union(
        get_active_ids(clicks, "user_id", "event_timestamp")
    )
    return customers.select("customer_id").join(
        active_ids.distinct(), "customer_id", "left_anti"
    )


def purge_audit(ids: DataFrame, action_type: str, as_of: datetime) -> DataFrame:
    """Build one erasure log entry per row of ``ids``, including duplicate, unknown and null ids."""
    return ids.select(
        "customer_id",
        instant(as_of).alias("action_date"),
        F.lit(action_type).alias("action_type"),
    )


def get_logged_erasures(
    erasure_log: DataFrame, after: datetime | None = None
) -> DataFrame:
    """Return each customer's latest logged erasure time, strictly later than ``after`` if given."""
    erasures = erasure_log.filter(
        F.isnotnull("customer_id")
        & is_one_of("action_type", [ERASED_ON_REQUEST, ERASED_AS_INACTIVE])
    )
    if after is not None:
        erasures = erasures.filter(F.col("action_date") > instant(after))
    return erasures.groupBy("customer_id").agg(
        F.max("action_date").alias("last_erased_at")
    )


def erasure_leftovers(
    erasure_log: DataFrame, customers: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return customers logged as erased whose PII is still in bronze or in order messages.

    ``candidates`` has one customer record per message. The result contains no PII columns.
    """
    customers_with_pii = customers.filter(has_personal_data())
    message_counts = (
        candidates.filter(has_personal_data()).groupBy("customer_id").count()
    )
    return (
        flag_customers(
            get_logged_erasures(erasure_log), customers_with_pii, "in_bronze"
        )
        .join(message_counts, "customer_id", "left")
        .withColumn("message_count", zero_if_null("count"))
        .drop("count")
        .filter(F.col("in_bronze") | (F.col("message_count") > 0))
    )


def review_erasure_requests(
    requests: DataFrame, customers: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Report the expected outcome of each erasure request in a ``finding`` column.

    Erasure matches ids exactly, so it is a silent no-op for an id that differs in case or spacing
    ('mistyped'), or for a customer that only exists in ``candidates`` so far ('not_loaded'). The
    other findings are 'erasable', 'already_erased' and 'unknown'.
    """
    normalised_id = F.nullif(F.lower(F.trim("customer_id")), F.lit("")).alias(
        "spelling"
    )
    pii_status = customers.select("customer_id", has_personal_data().alias("has_data"))
    similar_ids = customers.groupBy(normalised_id).agg(
        F.min("customer_id").alias("similar_id")
    )
    enriched = join_dimension(
        flag_customers(requests, candidates, "waiting"), pii_status, "customer_id"
    )
    finding = (
        F.when(F.col("has_data"), "erasable")
        .when(~F.col("has_data"), "already_erased")
        .when(F.col("waiting"), "not_loaded")
        .when(F.isnotnull("similar_id"), "mistyped")
        .otherwise("unknown")
    )
    return join_dimension(
        enriched.select("*", normalised_id), similar_ids, "spelling"
    ).select(
        "request_id",
        "customer_id",
        finding.alias("finding"),
        F.when(finding == "mistyped", F.col("similar_id")).alias("suggested_id"),
    )


def redact_customer_pii(body: Column) -> Column:
    """Replace the customer's PII values with null in a well-formed JSON order message.

    The nulls are spliced into the raw text, so everything else is preserved exactly, including
    unknown fields. No built-in function edits JSON in place, so this uses a pandas UDF. Its helpers
    are nested so that they are serialised with it and executors do not need this package.
    """

    def iter_fields(text: str, object_start: int):
        """Yield (name, value start, value end) for each field of the object at ``object_start``."""
        decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
        separators = re.compile(r"[\s,:]*")
        position = separators.match(text, object_start + 1).end()
        while text[position] != "}":
            name, position = decode(text, position)
            start = separators.match(text, position).end()
            end = decode(text, start)[1]
            yield name, start, end
            position = separators.match(text, end).end()

    def redact(text: str) -> str:
        pii_spans = [
            (start, end)
            for field, value_start, _ in iter_fields(text, text.index("{"))
            if field == "customer" and text[value_start] == "{"
            for name, start, end in iter_fields(text, value_start)
            if name in PERSONAL_COLUMNS
        ]
        for start, end in reversed(pii_spans):
            text = f"{text[:start]}null{text[end:]}"
        return text

    @F.pandas_udf("string")
    def redact_udf(bodies: pd.Series) -> pd.Series:
        return bodies.map(redact, na_action="ignore")

    return redact_udf(body)
