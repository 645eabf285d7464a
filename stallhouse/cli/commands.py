"""CLI command handlers. Each returns a DataFrame to display, or None."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.cli import options
from stallhouse.cli.options import (
    ADMINS_OPTION,
    AS_OF_OPTION,
    FEED_OPTIONS,
    MODEL_PATH_OPTION,
    OPTIONAL_AS_OF_OPTION,
    option,
)
from stallhouse.models import categories, lapse
from stallhouse.operators import alerts, privacy
from stallhouse.plans import (
    erasure,
    extracts,
    gold,
    ingest,
    refresh,
    setup,
    silver,
    sql_access,
)
from stallhouse.plans.compaction import TARGET_FILE_BYTES, compact_warehouse
from stallhouse.plans.customer_changes import (
    follow_customer_changes,
    merge_customer_changes,
)
from stallhouse.plans.customer_export import export_customer_data
from stallhouse.plans.order_status import ORDER_LINES, follow_order_status
from stallhouse.plans.quarantine import quarantine
from stallhouse.plans.retention import RETENTION, enforce_retention
from stallhouse.plans.rollback import rollback_warehouse
from stallhouse.plans.summaries import store_customer_sketches, store_recommendations
from stallhouse.queries.directory import named_queries
from stallhouse.queries.erasure import erasure_request_review
from stallhouse.reports import estimates
from stallhouse.sources.marketplace import open_marketplace
from stallhouse.sources.raw import RawTables
from stallhouse.sources.settings import PERIOD_LENGTHS, Settings
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming import bronze, event_time
from stallhouse.streaming.alerts import ALERT_EVENTS, stream_alerts
from stallhouse.streaming.checkouts import (
    CHECKOUTS,
    ORDER_TIMES,
    stream_checkout_to_order,
)
from stallhouse.streaming.landing import stream_to_landing
from stallhouse.streaming.sales import SALES_TOTALS, stream_sales_by_seller
from stallhouse.streaming.silver import stream_silver_clicks
from stallhouse.streaming.stock import (
    STOCK_LEVELS,
    stream_stock_levels,
    update_stock_levels,
)
from stallhouse.streaming.traffic import TRAFFIC_WINDOWS, stream_traffic_windows
from stallhouse.streaming.visits import VISITS, stream_user_visits
from stallhouse.vocabulary import ORDER_KEYS


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: its help summary, options and handler."""

    summary: str
    options: tuple[options.Option, ...]
    run: Callable[[SparkSession, Namespace], DataFrame | None]


COMMANDS: dict[str, Command] = {}

_WAREHOUSE_OPTION = option("warehouse", help="location of the warehouse")
_LOCATION_OPTION = option("location", help="a warehouse or a folder of raw tables")
_REQUESTS_OPTION = option(
    "--requests", required=True, help="Parquet table of erasure requests"
)

# The live sales contributions are deliberately excluded: a stream reads them file by file.
_COMPACTABLE_TABLES = {
    table.name: table
    for table in (
        *(
            *tables.MEDALLION_TABLES,
            tables.ERASURE_LOG,
            *tables.LANDING_TABLES.values(),
            *tables.QUARANTINE_TABLES.values(),
        ),
        *(
            bronze.DEAD_LETTERS,
            ingest.FEED_DEAD_LETTERS,
            ORDER_LINES,
            ALERT_EVENTS,
            CHECKOUTS,
            ORDER_TIMES,
        ),
        *(
            event_time.ADJUSTED_EVENTS,
            event_time.PARTITION_PROGRESS,
            SALES_TOTALS,
            STOCK_LEVELS,
        ),
        *(TRAFFIC_WINDOWS, VISITS),
    )
}


def _register_command(name: str, *command_options: options.Option) -> Callable:
    """Register a handler that takes the Spark session and the parsed arguments."""

    def decorator(handler: Callable) -> Callable:
        COMMANDS[name] = Command(handler.__doc__, command_options, handler)
        return handler

    return decorator


def _register_warehouse_job(
    name: str, *command_options: options.Option, summary: str | None = None
) -> Callable:
    """Register a handler that takes an existing warehouse and the parsed arguments."""

    def decorator(handler: Callable) -> Callable:
        COMMANDS[name] = Command(
            summary or handler.__doc__,
            (_WAREHOUSE_OPTION, *command_options),
            lambda spark, args: handler(Warehouse.open(spark, args.warehouse), args),
        )
        return handler

    return decorator


def _register_streaming_job(
    name: str, start_stream: Callable, *input_names: str
) -> None:
    """Register a streaming job that receives the named input streams in the given order."""
    trigger_option = option(
        "--every", help="keep running at this interval, like '5 minutes'"
    )

    @_register_warehouse_job(
        name,
        *options.stream_input_options(*input_names),
        trigger_option,
        summary=start_stream.__doc__.splitlines()[0],
    )
    def run(warehouse: Warehouse, args: Namespace) -> None:
        streams = [
            options.read_input_stream(warehouse.spark, args, source)
            for source in input_names
        ]
        query_or_queries = start_stream(warehouse, *streams, args.every)
        queries = (
            query_or_queries
            if isinstance(query_or_queries, list)
            else [query_or_queries]
        )
        while not any(query.awaitTermination(1) for query in queries):
            continue


def _register_landing_stream(name: str, source: str) -> None:
    """Register a streaming job that writes a raw input to its landing table."""

    def start_stream(
        warehouse: Warehouse, stream_df: DataFrame, trigger_interval: str | None
    ):
        return stream_to_landing(
            warehouse, options.INPUTS[source], stream_df, trigger_interval
        )

    start_stream.__doc__ = (
        f"Keep the raw {options.INPUTS[source].replace('_', ' ')} in the warehouse."
    )
    _register_streaming_job(name, start_stream, source)


# Batch loads


@_register_command(
    "create",
    _WAREHOUSE_OPTION,
    option("--reset", action="store_true", help="empty the three layers"),
    option("--history", help="folder of raw tables to take over"),
    option(
        "--order-grain", choices=ORDER_KEYS, help="one fact row per order, or per line"
    ),
    option("--period", choices=PERIOD_LENGTHS, help="how facts are partitioned"),
    option("--first-year", type=int, help="earlier times share one partition"),
    option("--last-year", type=int, help="and so do later ones"),
    option("--buckets", type=int, help="partitions of each dimension"),
    option("--state-partitions", type=int, help="tasks that share a stream's state"),
    option("--erasure-log", help="a location of its own for the erasure log"),
)
def _create_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or reset a warehouse, optionally importing bronze history and the erasure log."""
    setting_args = {field.name: getattr(args, field.name) for field in fields(Settings)}
    overrides = {
        name: value for name, value in setting_args.items() if value is not None
    }
    history_tables = (*tables.BRONZE, tables.ERASURE_LOG) if args.history else ()
    warehouse = setup.create_warehouse(
        spark,
        args.warehouse,
        reset=args.reset,
        history={
            table: RawTables(spark, args.history).history(table)
            for table in history_tables
        },
        settings=Settings(**overrides) if overrides else None,
    )
    return setup.count_table_rows(warehouse)


@_register_command(
    "run-all",
    _WAREHOUSE_OPTION,
    *options.stream_input_options("orders", "clicks"),
    *FEED_OPTIONS,
    AS_OF_OPTION,
)
def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the warehouse if needed, ingest all available orders and clicks, and refresh it."""
    return refresh.messages_to_sales(
        spark,
        args.warehouse,
        args.as_of,
        orders=options.read_input_stream(spark, args, "orders"),
        clicks=options.read_input_stream(spark, args, "clicks"),
        responses=options.load_feed_responses(spark, args),
        allow_partial_feeds=args.allow_partial_feeds,
    )


@_register_warehouse_job("refresh", *FEED_OPTIONS, AS_OF_OPTION)
def _refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the daily job: ingest the feeds, load silver and rebuild gold."""
    responses_df = options.load_feed_responses(warehouse.spark, args)
    return refresh.refresh_warehouse(
        warehouse, args.as_of, responses_df, args.allow_partial_feeds
    )


@_register_warehouse_job("ingest", *FEED_OPTIONS, AS_OF_OPTION)
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Append the catalogue feeds to bronze."""
    responses_df = options.load_feed_responses(warehouse.spark, args)
    if responses_df is None:
        raise SystemExit("give --products, --sellers or --responses")
    ingest.ingest_catalog(
        warehouse, responses_df, allow_partial=args.allow_partial_feeds
    )


@_register_warehouse_job("silver", AS_OF_OPTION)
def _load_silver(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load new bronze rows into silver."""
    silver.load_silver(warehouse, args.as_of)
    return silver.build_load_report(warehouse, [args.as_of])


@_register_warehouse_job("gold")
def _rebuild_gold(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """Rebuild gold from silver."""
    return gold.publish_gold(warehouse)


@_register_warehouse_job("quarantine")
def _quarantine(warehouse: Warehouse, _args: Namespace) -> None:
    """Quarantine new bronze rows that fail silver validation."""
    quarantine(warehouse)


@_register_warehouse_job("order-status")
def _upsert_order_status(warehouse: Warehouse, _args: Namespace) -> None:
    """Upsert new bronze order lines into the latest-status table."""
    follow_order_status(warehouse)


@_register_warehouse_job("stock-levels")
def _seed_stock_levels(warehouse: Warehouse, _args: Namespace) -> None:
    """Merge all bronze products into the live stock levels to bootstrap the stock stream."""
    update_stock_levels(warehouse, warehouse.read(tables.BRONZE_PRODUCT))


@_register_warehouse_job(
    "merge-customers",
    option("--orders", help="by default, the newly landed messages"),
    AS_OF_OPTION,
)
def _merge_customers(warehouse: Warehouse, args: Namespace) -> None:
    """Merge customer updates from order messages into all layers."""
    if args.orders is None:
        follow_customer_changes(warehouse, args.as_of)
    else:
        messages_df = options.read_input_table(warehouse.spark, args, "orders")
        merge_customer_changes(warehouse, messages_df, args.as_of)


# Maintenance


@_register_warehouse_job(
    "compact",
    option(
        "--tables",
        nargs="+",
        choices=_COMPACTABLE_TABLES,
        metavar="TABLE",
        help="by default all",
    ),
    option(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of a merged file",
    ),
)
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files written by batch and streaming jobs."""
    selected_tables = [
        _COMPACTABLE_TABLES[name]
        for name in dict.fromkeys(args.tables or _COMPACTABLE_TABLES)
    ]
    compact_warehouse(warehouse, selected_tables, args.target_mb << 20)


@_register_warehouse_job(
    "expire",
    *(
        option(f"--{name.replace('_', '-')}-days", type=float, default=period.days)
        for name, period in RETENTION.items()
    ),
    AS_OF_OPTION,
)
def _expire_landed_data(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Delete landed messages and telemetry that are past their retention period."""
    retention_periods = {
        name: timedelta(days=getattr(args, f"{name}_days")) for name in RETENTION
    }
    return enforce_retention(warehouse, args.as_of, retention_periods)


@_register_warehouse_job(
    "rollback",
    option("--to", type=options.utc_time, required=True, help="an earlier --as-of"),
)
def _rollback(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Roll back all three layers to an earlier refresh. This cannot be undone."""
    return rollback_warehouse(warehouse, args.to)


# Streaming jobs

_register_streaming_job("stream-orders", bronze.stream_orders_to_bronze, "orders")
_register_streaming_job("stream-clicks", bronze.stream_clicks_to_bronze, "clicks")
_register_landing_stream("stream-landing", "orders")
_register_landing_stream("stream-landing-clicks", "clicks")
_register_landing_stream("stream-landing-metrics", "metrics")
_register_landing_stream("stream-landing-audit", "audit")
_register_streaming_job("stream-silver-clicks", stream_silver_clicks, "clicks")
_register_streaming_job(
    "stream-event-times", event_time.stream_adjust_event_times, "clicks"
)
_register_streaming_job("stream-sales", stream_sales_by_seller, "orders")
_register_streaming_job("stream-traffic", stream_traffic_windows, "clicks")
_register_streaming_job("stream-visits", stream_user_visits, "clicks")
_register_streaming_job(
    "stream-checkouts", stream_checkout_to_order, "clicks", "orders"
)
_register_streaming_job("stream-stock", stream_stock_levels, "responses")
_register_streaming_job("stream-alerts", stream_alerts, "metrics", "audit")


# Erasure


@_register_warehouse_job(
    "purge-inactive",
    AS_OF_OPTION,
    option("--months", type=int, default=privacy.RETENTION_MONTHS),
)
def _purge_inactive(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the monthly job: erase customers who have been inactive beyond the retention period."""
    return erasure.purge_inactive(warehouse, args.as_of, args.months)


@_register_warehouse_job(
    "purge-on-request",
    options.mutually_exclusive(
        option("--customer", help="one customer id"),
        option("--requests", help="Parquet table of erasure requests"),
    ),
    AS_OF_OPTION,
)
def _purge_on_request(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Erase a single customer, or every customer in a table of erasure requests."""
    if args.requests is None:
        return erasure.purge_on_request(warehouse, args.customer, args.as_of)
    requests_df = options.read_input_table(warehouse.spark, args, "requests")
    return erasure.purge_on_request(warehouse, requests_df, args.as_of)


@_register_warehouse_job(
    "replay-purges", option("--restore-date", type=options.utc_time, required=True)
)
def _replay_purges(warehouse: Warehouse, args: Namespace) -> None:
    """Replay the erasures logged since a restore point, or complete an interrupted erasure."""
    erasure.replay_purges(warehouse, args.restore_date)


@_register_command("review-requests", _LOCATION_OPTION, _REQUESTS_OPTION)
def _review_erasure_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report erasure requests that would have no effect, without modifying any data."""
    requests_df = options.read_input_table(spark, args, "requests")
    return erasure_request_review(spark, args.location, requests_df)


@_register_warehouse_job(
    "scrub", option("--requests", help="by default, everyone in the erasure log")
)
def _scrub_order_messages(warehouse: Warehouse, args: Namespace) -> None:
    """Remove erased customers' data from the landed order messages."""
    if args.requests is None:
        customers_df = privacy.get_logged_erasures(warehouse.read(tables.ERASURE_LOG))
    else:
        customers_df = options.read_input_table(warehouse.spark, args, "requests")
    erasure.scrub_order_messages(warehouse, customers_df)


# Data access


@_register_warehouse_job("export")
def _export_seller_extracts(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """Publish one extract per seller."""
    return extracts.export_seller_extracts(warehouse, gold.seller_tables(warehouse))


@_register_warehouse_job(
    "export-customers",
    option("destination", help="a folder outside the warehouse"),
    _REQUESTS_OPTION,
)
def _export_customers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export one document per requesting customer, containing all of their raw records."""
    requests_df = options.read_input_table(warehouse.spark, args, "requests")
    return export_customer_data(warehouse, requests_df, args.destination)


@_register_warehouse_job(
    "register",
    option("--prefix", default="", help="goes before every schema name"),
    ADMINS_OPTION,
)
def _register_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Register the tables and seller views in the metastore."""
    sql_access.register_in_metastore(warehouse, args.prefix, args.administrators)


@_register_warehouse_job(
    "sql", option("statement"), option("--principal", required=True), ADMINS_OPTION
)
def _run_sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a SQL query against the views a principal is allowed to access."""
    return sql_access.query_as(
        warehouse, args.principal, args.statement, args.administrators
    )


# Alerts, reports and models


@_register_command(
    "alerts",
    option("--metrics", required=True, help="Parquet table of metric samples"),
    option("--audit", required=True, help="Parquet table of audit events"),
    option("--rules", type=Path, help="JSON file with a list of rules"),
    OPTIONAL_AS_OF_OPTION,
)
def _evaluate_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate alert rules over the full history, or at a single point in time."""
    rules = alerts.standard_rules()
    if args.rules:
        rules = [
            alerts.AlertRule.from_record(rule)
            for rule in json.loads(args.rules.read_text())
        ]
    sources = {
        alerts.METRICS_SOURCE: options.read_input_table(spark, args, "metrics"),
        alerts.AUDIT_LOG_SOURCE: options.read_input_table(spark, args, "audit"),
    }
    return alerts.evaluate_alerts(sources, rules, args.as_of)


@_register_command(
    "query",
    option("name", choices=named_queries(), metavar="NAME"),
    _LOCATION_OPTION,
    OPTIONAL_AS_OF_OPTION,
    option("--model-path", help="a new folder in which a learned model is saved"),
    option(
        "--inputs", help="folder of raw tables that wait to be loaded into a warehouse"
    ),
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    query = named_queries()[args.name]
    optional_params = ("as_of", "model_path", "inputs")
    query_kwargs = {
        name: value for name in optional_params if (value := getattr(args, name))
    }
    if (
        unsupported_params := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} does not take {' or '.join(sorted(unsupported_params))}"
        )
    return query(spark, args.location, **query_kwargs)


@_register_warehouse_job("sketch-customers")
def _sketch_customers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store per-seller customer sketches and estimate distinct customer counts."""
    order_lines_df = open_marketplace(warehouse.spark, args.warehouse).orders("line")
    return estimates.customers_by_period(
        store_customer_sketches(warehouse, order_lines_df)
    )


@_register_warehouse_job("recommend", AS_OF_OPTION)
def _recommend(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store ten recommended products for each customer."""
    order_lines_df = open_marketplace(warehouse.spark, args.warehouse).orders("line")
    return store_recommendations(warehouse, order_lines_df, args.as_of)


@_register_command("suggest-categories", _LOCATION_OPTION, MODEL_PATH_OPTION)
def _suggest_categories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Suggest categories for uncategorised products with a saved model."""
    products_df = open_marketplace(spark, args.location).bronze(tables.BRONZE_PRODUCT)
    return categories.suggest_with_saved_model(products_df, args.model_path)


@_register_command("score-lapses", _LOCATION_OPTION, MODEL_PATH_OPTION, AS_OF_OPTION)
def _score_churn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each customer's churn risk with a saved model."""
    marketplace = open_marketplace(spark, args.location)
    orders_df = marketplace.valid_orders()
    clicks_df = marketplace.valid_clicks()
    return lapse.score_with_saved_model(
        orders_df, clicks_df, args.as_of, args.model_path
    )
