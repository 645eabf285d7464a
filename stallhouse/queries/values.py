"""Data profiling queries: distinct raw values, their frequencies, and how the loads parse them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.numbers import parse_int, parse_money
from stallhouse.functions.text import fold, is_present, visible_length
from stallhouse.functions.times import date_of, months_before, parse_time, time_of_day
from stallhouse.operators.cleaning import ORDER_RULES, with_validation_failures
from stallhouse.operators.privacy import RETENTION_MONTHS
from stallhouse.queries.calendar import ERASURE_RUN
from stallhouse.sources.marketplace import open_marketplace
from stallhouse.sources.messages import read_order_events
from stallhouse.vocabulary import PERSONAL_COLUMNS


def _count_by_value(df: DataFrame, *columns: str) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("row_count"))


def scalar_strings(spark: SparkSession, location: str) -> DataFrame:
    """Profile raw strings in bronze sellers with their trimmed and normalised comparison forms."""
    sellers = open_marketplace(spark, location).bronze(tables.BRONZE_SELLER)
    return _count_by_value(sellers, "name", "category", "status").withColumns(
        {
            "is_present": is_present("raw_value"),
            "trimmed": F.trim("raw_value"),
            "compared_as": fold("raw_value"),
            "visible_length": visible_length("raw_value"),
        }
    )


def scalar_casts(spark: SparkSession, location: str) -> DataFrame:
    """Profile numeric strings in bronze orders, parsed as integers and as monetary amounts."""
    orders = open_marketplace(spark, location).bronze(tables.BRONZE_ORDERS)
    raw_value = F.col("raw_value")
    return _count_by_value(orders, "quantity", "unit_price").withColumns(
        {"as_integer": parse_int(raw_value), "as_money": parse_money(raw_value)}
    )


def scalar_dates(spark: SparkSession, location: str) -> DataFrame:
    """Profile parsed timestamps in bronze orders and flag those within the retention period."""
    orders = open_marketplace(spark, location).bronze(tables.BRONZE_ORDERS)
    timestamp_counts = _count_by_value(orders, "order_timestamp")
    return timestamp_counts.withColumn(
        "as_time", parse_time(F.col("raw_value"))
    ).withColumns(
        {
            "as_date": date_of("as_time"),
            "time_of_day": time_of_day(F.col("as_time")),
            "is_retained": F.col("as_time")
            >= months_before(ERASURE_RUN, RETENTION_MONTHS),
        }
    )


def scalar_predicates(spark: SparkSession, location: str) -> DataFrame:
    """Count the bronze order values that fail a required-field, range or allowed-values check."""
    orders = open_marketplace(spark, location).bronze(tables.BRONZE_ORDERS)
    failure_exprs = [
        F.when(
            F.col(f"failed.{name}"),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name in ORDER_RULES
    ]
    invalid_values = with_validation_failures(orders, ORDER_RULES).select(
        F.inline(F.array_compact(F.array(failure_exprs)))
    )
    return invalid_values.groupBy(*invalid_values.columns).agg(
        F.count("*").alias("row_count")
    )


def scalar_nested(spark: SparkSession, location: str) -> DataFrame:
    """Count non-null and null values for each nested field of the order messages."""
    messages = open_marketplace(spark, location).order_messages()
    events = read_order_events(messages).filter("readable")
    items = (
        events.select(F.posexplode_outer("items"))
        .filter("pos IS NOT NULL")
        .select("col.*")
    )

    def profile_completeness(
        parent: str, df: DataFrame, fields: list[str]
    ) -> DataFrame:
        unpivoted = df.unpivot([], fields, "field", "value")
        return unpivoted.groupBy(F.lit(parent).alias("parent"), "field").agg(
            F.count("value").alias("filled"),
            F.count_if(F.isnull("value")).alias("missing"),
        )

    customer_counts = profile_completeness(
        "customer", events.select("customer.*"), ["id", *PERSONAL_COLUMNS]
    )
    return customer_counts.union(profile_completeness("items", items, items.columns))
