"""Table definitions: schemas, keys, constraints and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from stallhouse import vocabulary
from stallhouse.functions.numbers import MONEY_TYPE
from stallhouse.operators import cleaning
from stallhouse.operators.constraints import (
    Constraint,
    allowed_values,
    in_range,
    max_length,
    not_null,
    unique,
    column_widths,
)
from stallhouse.operators.rows import make_latest_load_deduplicator

TIMESTAMP_TYPE = "timestamp_ntz"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table in the warehouse, stored at a path derived from its dotted name.

    It is partitioned by the calendar period of ``period_of`` or by a hash of ``bucket_by``, so
    an erasure rewrites only the affected partitions. Rows within a file are sorted by
    ``sorted_by``, so a filter on that column can skip most of the file.

    An ``appended`` table also stores load metadata for each row. Updates are appended as new
    rows, and ``fold`` resolves them into the current state (merge-on-read). Applying ``fold`` to
    a subset of the rows first, as compaction does, must not change the result.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    checks: tuple[Constraint, ...] = ()
    period_of: str | None = None
    bucket_by: str | None = None
    appended: bool = False
    sorted_by: str | None = None
    fold: Transform | None = None

    @property
    def layer(self) -> str:
        """The layer prefix of the table name, such as ``bronze``."""
        return self.name.partition(".")[0]

    @property
    def entity(self) -> str:
        """The table name without its layer prefix."""
        return self.name.rpartition(".")[2]

    @property
    def flat_name(self) -> str:
        """The table name as a single identifier, such as ``bronze_orders``."""
        return self.name.replace(".", "_")

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return to_ddl(self.columns)

    @property
    def partition_column(self) -> str:
        """The name of the top-level partition column."""
        return "bucket" if self.bucket_by else "period"

    @property
    def stored_columns(self) -> dict[str, str]:
        """The columns in the data files, including any load metadata."""
        load_columns = (
            {"load_id": "string", "load_number": "bigint"} if self.appended else {}
        )
        return {**self.columns, **load_columns}

    @property
    def constraints(self) -> tuple[Constraint, ...]:
        """All table constraints: key uniqueness, if there is a key, plus the declared checks."""
        return (unique(*self.key), *self.checks) if self.key else self.checks


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def text(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


def with_grain(orders_table: Table, grain: str) -> Table:
    """Return a copy of an orders table definition keyed at the 'order' or 'line' grain."""
    return replace(orders_table, key=vocabulary.ORDER_KEYS[grain])


MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "partition_id": "bigint",
    "enqueued_at": TIMESTAMP_TYPE,
    "body": "string",
}
METRIC_COLUMNS = {
    "time_generated": TIMESTAMP_TYPE,
    **text("resource", "metric_name"),
    "average": "double",
}
AUDIT_COLUMNS = {"time_generated": TIMESTAMP_TYPE, **text("action_name", "statement")}
CUSTOMER_COLUMNS = text("customer_id", *vocabulary.PERSONAL_COLUMNS)
SELLER_COLUMNS = text("seller_id", "name", "category", "status")
PRODUCT_COLUMNS = {
    **text("product_id", "seller_id", "name", "category"),
    "unit_price": MONEY_TYPE,
    "stock": "int",
}
ORDER_COLUMNS = {
    **text("order_id", "product_id", "customer_id"),
    "quantity": "int",
    "unit_price": MONEY_TYPE,
    "status": "string",
    "order_timestamp": TIMESTAMP_TYPE,
}
CLICK_COLUMNS = {
    **text("event_id", "session_id", "user_id", "url", "event_type"),
    "event_timestamp": TIMESTAMP_TYPE,
}
_SCD2_COLUMNS = {
    "valid_from": TIMESTAMP_TYPE,
    "valid_to": TIMESTAMP_TYPE,
    "is_current": "boolean",
}


def _define_bronze_table(
    entity: str, columns: Mapping[str, str], checks: tuple, key: tuple = ()
) -> Table:
    """Define a bronze table that retains every delivered record.

    Numbers and timestamps are stored as strings so that malformed values can be ingested.
    """
    columns = {**columns, "load_datetime": TIMESTAMP_TYPE}
    return Table(
        f"bronze.{entity}",
        columns,
        key,
        checks,
        period_of="load_datetime",
        appended=True,
    )


BRONZE_CUSTOMER = _define_bronze_table(
    "customer",
    CUSTOMER_COLUMNS,
    not_null("customer_id")
    + column_widths(
        customer_id=50, name=255, email=255, address=500, city=100, country=100
    ),
    key=("customer_id",),
)
BRONZE_PRODUCT = _define_bronze_table(
    "product",
    {**PRODUCT_COLUMNS, "unit_price": "string"},
    column_widths(
        product_id=100, seller_id=100, name=255, category=100, unit_price=255
    ),
)
BRONZE_SELLER = _define_bronze_table(
    "seller",
    SELLER_COLUMNS,
    column_widths(seller_id=100, name=255, category=100, status=100),
)
BRONZE_ORDERS = _define_bronze_table(
    "orders",
    text(*ORDER_COLUMNS),
    column_widths(
        order_id=50,
        product_id=50,
        customer_id=50,
        quantity=100,
        unit_price=100,
        status=50,
    ),
)
BRONZE_CLICKSTREAM = _define_bronze_table(
    "clickstream",
    text(*CLICK_COLUMNS),
    column_widths(event_id=50, session_id=50, user_id=50, event_type=100),
)


def _define_scd2_table(entity: str, columns: Mapping[str, str], checks: tuple) -> Table:
    """Define a silver SCD Type 2 table.

    A version is closed by appending an updated copy to the same partition as its successor.
    """
    key = (f"{entity}_id", "valid_from")
    layout = {
        "bucket_by": key[0],
        "appended": True,
        "fold": make_latest_load_deduplicator(*key),
    }
    return Table(
        f"silver.{entity}", {**columns, **_SCD2_COLUMNS}, key, checks, **layout
    )


# Silver declares a max length only where it is stricter than in bronze.
SILVER_CUSTOMER = _define_scd2_table(
    "customer", CUSTOMER_COLUMNS, not_null("customer_id", "valid_from")
)
SILVER_PRODUCT = _define_scd2_table(
    "product",
    {"tech_id": "string", **PRODUCT_COLUMNS},
    checks=(
        *not_null(
            "tech_id",
            "seller_id",
            "name",
            "category",
            "unit_price",
            "stock",
            "valid_from",
        ),
        in_range("unit_price", *cleaning.CATALOG_PRICE_RANGE),
        in_range("stock", 0, 10000),
        max_length("category", 50),
    ),
)
SILVER_SELLER = _define_scd2_table(
    "seller",
    {"tech_id": "string", **SELLER_COLUMNS},
    checks=(
        *not_null("tech_id", *SELLER_COLUMNS, "valid_from"),
        max_length("category", 50),
        max_length("status", 20),
    ),
)
SILVER_ORDERS = Table(
    "silver.orders",
    {**ORDER_COLUMNS, "silver_load_datetime": TIMESTAMP_TYPE},
    key=("order_id",),
    checks=(
        *not_null(*ORDER_COLUMNS),
        in_range("quantity", *cleaning.QUANTITY_RANGE),
        in_range("unit_price", *cleaning.ORDER_PRICE_RANGE),
        allowed_values("status", vocabulary.ORDER_STATUSES),
    ),
    period_of="silver_load_datetime",
    appended=True,
)
SILVER_CLICKSTREAM = Table(
    "silver.clickstream",
    {**CLICK_COLUMNS, "silver_load_datetime": TIMESTAMP_TYPE},
    key=("event_id",),
    checks=(
        *not_null("event_id", "session_id", "url", "event_type", "event_timestamp"),
        allowed_values("event_type", vocabulary.EVENT_TYPES),
        max_length("url", cleaning.MAX_URL_LENGTH),
        max_length("event_type", 20),
    ),
    period_of="silver_load_datetime",
    appended=True,
)


def _define_gold_table(entity: str, columns: Mapping[str, str], **layout) -> Table:
    """Define a gold table with its first column as the primary key."""
    key = next(iter(columns))
    return Table(f"gold.{entity}", columns, (key,), not_null(key), **layout)


GOLD_CUSTOMER = _define_gold_table(
    "customer",
    text("customer_id", "name", "email", "country", "city"),
    bucket_by="customer_id",
)
GOLD_PRODUCT = _define_gold_table(
    "product", PRODUCT_COLUMNS, bucket_by="product_id", sorted_by="seller_id"
)
GOLD_SELLER = _define_gold_table("seller", SELLER_COLUMNS, bucket_by="seller_id")
GOLD_ORDERS = _define_gold_table(
    "orders",
    {
        **ORDER_COLUMNS,
        "seller_id": "string",
        "total_price": "decimal(29,2)",
        "order_year": "int",
        "order_month": "int",
        "order_day": "int",
    },
    period_of="order_timestamp",
    sorted_by="seller_id",
)
GOLD_CLICKSTREAM = _define_gold_table(
    "clickstream",
    {**CLICK_COLUMNS, "event_date": "date", "event_time": "string"},
    period_of="event_timestamp",
    appended=True,
)

BRONZE = (
    BRONZE_CUSTOMER,
    BRONZE_PRODUCT,
    BRONZE_SELLER,
    BRONZE_ORDERS,
    BRONZE_CLICKSTREAM,
)
SILVER = (
    SILVER_CUSTOMER,
    SILVER_PRODUCT,
    SILVER_SELLER,
    SILVER_ORDERS,
    SILVER_CLICKSTREAM,
)
GOLD = (GOLD_CUSTOMER, GOLD_PRODUCT, GOLD_SELLER, GOLD_ORDERS, GOLD_CLICKSTREAM)
MEDALLION_TABLES = (*BRONZE, *SILVER, *GOLD)

# Tables in which sellers have row-level read access to their own data.
SELLER_READABLE_TABLES = (GOLD_SELLER, GOLD_PRODUCT, GOLD_ORDERS)

# Maps each bronze table to its silver target, and each gold table to its silver source.
SILVER_TABLE_LOOKUP = {**dict(zip(BRONZE, SILVER)), **dict(zip(GOLD, SILVER))}

ERASURE_LOG = Table(
    "audit_purge",
    {"customer_id": "string", "action_date": TIMESTAMP_TYPE, "action_type": "string"},
    appended=True,
)


def _define_landing_table(
    name: str, columns: Mapping[str, str], time_column: str, key: tuple = ()
) -> Table:
    return Table(f"landing.{name}", columns, key, period_of=time_column, appended=True)


# ``outcome`` is 'kept' until PII scrubbing marks the message as 'unreadable' or 'scrubbed'.
LANDING_ORDERS = _define_landing_table(
    "order_messages",
    {**MESSAGE_COLUMNS, "outcome": "string"},
    "enqueued_at",
    ("message_id",),
)

# Landing tables for the raw inputs that can be persisted in the warehouse, keyed by input name.
LANDING_TABLES = {
    table.entity: table
    for table in (
        LANDING_ORDERS,
        _define_landing_table(
            "click_messages", MESSAGE_COLUMNS, "enqueued_at", ("message_id",)
        ),
        _define_landing_table("metric_samples", METRIC_COLUMNS, "time_generated"),
        _define_landing_table("audit_events", AUDIT_COLUMNS, "time_generated"),
    )
}

# Validation rules that bronze rows must pass to be loaded into silver.
VALIDATION_RULES = {
    BRONZE_CUSTOMER: cleaning.CUSTOMER_RULES,
    BRONZE_PRODUCT: cleaning.PRODUCT_RULES,
    BRONZE_SELLER: cleaning.SELLER_RULES,
    BRONZE_ORDERS: cleaning.ORDER_RULES,
    BRONZE_CLICKSTREAM: cleaning.CLICK_RULES,
}


def _define_quarantine_table(bronze: Table) -> Table:
    """Define a quarantine table for rejected rows, with all bronze columns except customer PII."""
    excluded_columns = vocabulary.PERSONAL_COLUMNS if bronze is BRONZE_CUSTOMER else ()
    columns = {
        name: data_type
        for name, data_type in bronze.columns.items()
        if name not in excluded_columns
    }
    name = f"quarantine.{bronze.entity}"
    return replace(
        bronze, name=name, columns={**columns, "reasons": "string"}, checks=()
    )


QUARANTINE_TABLES = {bronze: _define_quarantine_table(bronze) for bronze in BRONZE}
