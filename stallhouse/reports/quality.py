"""Data quality reports: validation failures, their sources, reconciliation and ingestion lag."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.numbers import (
    MONEY_TYPE,
    zero_if_null,
    parse_int,
    parse_money,
    safe_divide,
)
from stallhouse.functions.times import date_of, millis_between, parse_time
from stallhouse.operators.cleaning import (
    ORDER_RULES,
    PRODUCT_RULES,
    get_valid_rows,
    with_validation_failures,
)
from stallhouse.operators.constraints import check_constraints
from stallhouse.operators.event_time import LATE_TOLERANCE
from stallhouse.operators.ordered import exact_quantiles
from stallhouse.operators.rows import evaluate_once
from stallhouse.sources.feeds import FEED_TABLES, read_feed
from stallhouse.tables import Table

_PARSERS = {
    "int": parse_int,
    MONEY_TYPE: parse_money,
    tables.TIMESTAMP_TYPE: parse_time,
}

# Maps each product column to the report column that counts its validation failures.
_DEFECT_COLUMNS = {
    "product_id": "bad_product_id",
    "name": "bad_name",
    "category": "bad_category",
    "unit_price": "bad_price",
    "stock": "bad_stock",
}

_EVENT_TIME_COLUMNS = {
    tables.BRONZE_ORDERS: "order_timestamp",
    tables.BRONZE_CLICKSTREAM: "event_timestamp",
}


def _union_table_reports(reports: Mapping[Table, DataFrame]) -> DataFrame:
    tagged = [
        df.select(F.lit(t.entity).alias("table_name"), "*") for t, df in reports.items()
    ]
    return reduce(DataFrame.union, tagged)


def constraint_violations(bronze: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the bronze rows that would violate each silver constraint if cast but not validated."""

    def count_violations(table: Table, df: DataFrame) -> DataFrame:
        silver = tables.SILVER_TABLE_LOOKUP[table]
        parsed_columns = {
            name: _PARSERS[silver.columns[name]](F.col(name))
            for name, data_type in table.columns.items()
            if silver.columns.get(name, data_type) != data_type
        }
        constraints = [
            c for c in silver.constraints if set(c.columns) <= set(table.columns)
        ]
        return check_constraints(evaluate_once(df, **parsed_columns), constraints)

    return _union_table_reports(
        {table: count_violations(table, df) for table, df in bronze.items()}
    )


def seller_data_quality(bronze_products: DataFrame) -> DataFrame:
    """Count product rows and failures of each validation rule per seller and day."""
    seller_id = F.nullif(F.trim("seller_id"), F.lit(""))
    return (
        with_validation_failures(bronze_products, PRODUCT_RULES)
        .groupBy(
            seller_id.alias("seller_id"), date_of("load_datetime").alias("load_date")
        )
        .agg(
            F.count("*").alias("rows_sent"),
            F.count_if(F.col("reasons") != "").alias("rows_rejected"),
            *(
                F.count_if(f"failed.{column}").alias(name)
                for column, name in _DEFECT_COLUMNS.items()
            ),
        )
        .withColumn("reject_rate", safe_divide("rows_rejected", "rows_sent"))
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count fetches and rows per endpoint, and flag endpoints whose latest fetch was unreadable."""
    endpoint_keys = ["feed", "source_url"]
    fetches = responses.filter(F.col("feed").isin(list(FEED_TABLES)))
    outcomes = [
        fetches.select(*endpoint_keys, "fetched_at", F.lit("fetched").alias("outcome"))
    ]
    for feed in FEED_TABLES:
        outcome = F.coalesce("refusal", F.lit("accepted"))
        records = read_feed(responses, feed)
        outcomes.append(
            records.select(F.lit(feed), "source_url", "load_datetime", outcome)
        )
    metric_outcomes = {
        "fetches": "fetched",
        "unreadable_fetches": "unreadable",
        "rows_accepted": "accepted",
        "rows_refused": "too_long",
    }
    readable_at = F.when(
        F.col("fetches") > F.col("unreadable_fetches"), F.col("fetched_at")
    )
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy(*endpoint_keys, "fetched_at")
        .agg(
            *(
                F.count_if(F.col("outcome") == value).alias(name)
                for name, value in metric_outcomes.items()
            )
        )
        .groupBy(*endpoint_keys)
        .agg(
            *(F.sum(name).alias(name) for name in metric_outcomes),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(readable_at).alias("last_readable_at"),
        )
        .withColumn(
            "is_failing",
            ~F.col("last_fetched_at").eqNullSafe(F.col("last_readable_at")),
        )
    )


def load_reconciliation(bronze_facts: Mapping[Table, DataFrame]) -> DataFrame:
    """Break down daily bronze row counts into rejected, superseded (duplicate) and kept rows."""
    load_date = date_of("load_datetime").alias("load_date")

    def reconcile_table(table: Table, df: DataFrame) -> DataFrame:
        key = tables.SILVER_TABLE_LOOKUP[table].key
        latest_load_date = F.max("load_date").over(Window.partitionBy(*key))
        valid_counts = (
            get_valid_rows(df, tables.VALIDATION_RULES[table])
            .groupBy(*key, load_date)
            .count()
            .withColumn("is_last", F.col("load_date") == latest_load_date)
            .groupBy("load_date")
            .agg(F.sum("count").alias("valid"), F.count_if("is_last").alias("kept"))
        )
        daily_counts = df.groupBy(load_date).agg(F.count("*").alias("bronze_rows"))
        return daily_counts.join(valid_counts, "load_date", "left").select(
            "load_date",
            "bronze_rows",
            (F.col("bronze_rows") - zero_if_null("valid")).alias("rejected_rows"),
            zero_if_null(F.col("valid") - F.col("kept")).alias("superseded_rows"),
            zero_if_null("kept").alias("kept_rows"),
        )

    return _union_table_reports(
        {table: reconcile_table(table, df) for table, df in bronze_facts.items()}
    )


def ingestion_lag(bronze_facts: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute exact daily percentiles of event-to-bronze lag for orders and clicks."""

    def compute_lags(table: Table, df: DataFrame) -> DataFrame:
        silver = tables.SILVER_TABLE_LOOKUP[table]
        load_time = F.min("load_datetime")
        event_time = F.min(_EVENT_TIME_COLUMNS[table])
        lag = millis_between(event_time, load_time).alias("lag")
        events = get_valid_rows(df, tables.VALIDATION_RULES[table]).groupBy(*silver.key)
        return events.agg(load_time.cast("date").alias("load_date"), lag).drop(
            *silver.key
        )

    group_keys = ["table_name", "load_date"]
    events = _union_table_reports(
        {table: compute_lags(table, df) for table, df in bronze_facts.items()}
    )
    is_late = F.col("lag") > int(LATE_TOLERANCE.total_seconds() * 1000)
    return exact_quantiles(
        events.groupBy(*group_keys, "lag").count(),
        group_keys,
        "lag",
        {
            "median_ms": Fraction(50, 100),
            "p95_ms": Fraction(95, 100),
            "max_ms": Fraction(1),
        },
        F.sum("count").alias("events"),
        zero_if_null(F.sum(F.when(is_late, F.col("count")))).alias("late_events"),
    )


@dataclass(frozen=True)
class ForeignKeyIds:
    """Single-column DataFrames of IDs: referenced, loaded into the dimension, and received in bronze."""

    used: DataFrame
    loaded: DataFrame
    received: DataFrame


def orphan_references(foreign_keys: Mapping[str, ForeignKeyIds]) -> DataFrame:
    """Find foreign key values missing from their dimension, with cause 'rejected' or 'unknown'."""

    def find_orphans(name: str, ids: ForeignKeyIds) -> DataFrame:
        loaded = ids.loaded.toDF("missing_id").withColumn("loaded", F.lit(True))
        received = ids.received.toDF("missing_id").distinct()
        rejected = received.withColumn("cause", F.lit("rejected"))
        return (
            ids.used.toDF("missing_id")
            .groupBy("missing_id")
            .agg(F.count("*").alias("row_count"))
            # An anti join would be pushed below the aggregation and shuffle every referencing row.
            .join(loaded, "missing_id", "left")
            .filter(F.isnull("loaded"))
            .join(rejected, "missing_id", "left")
            .select(F.lit(name).alias("link_name"), "missing_id", "row_count", "cause")
            .fillna({"cause": "unknown"})
        )

    return reduce(
        DataFrame.union, (find_orphans(name, ids) for name, ids in foreign_keys.items())
    )


def order_total_mismatches(events: DataFrame) -> DataFrame:
    """Find order events whose item quantities and prices are valid but don't match the stated total."""

    def parse_valid_field(item, name: str):
        rule = ORDER_RULES[name]
        return F.when(rule.test(rule.read(item[name])), rule.read(item[name]))

    def add_item(total, item):
        return total + parse_valid_field(item, "quantity") * parse_valid_field(
            item, "unit_price"
        )

    amount = F.col("total_amount")
    totals = evaluate_once(
        events.select("message_id", "order_id", "items", "total_amount"),
        stated_total=F.coalesce(
            parse_money(amount), amount.try_cast("double").try_cast(MONEY_TYPE)
        ),
        item_total=F.aggregate("items", F.lit(0).cast("decimal(38,2)"), add_item),
        has_items=F.size("items") > 0,
    )
    difference = (F.col("stated_total") - F.col("item_total")).alias("difference")
    return totals.filter("has_items AND stated_total != item_total").select(
        "message_id", "order_id", "stated_total", "item_total", difference
    )
