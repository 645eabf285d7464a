"""Test data builders. All people, addresses and IDs are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallhouse.sources.raw import MESSAGE_SCHEMA, RAW_SCHEMAS
from stallhouse.tables import Table

START = datetime(2025, 7, 1)
START_EPOCH = 1_751_328_000


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after ``START``."""
    return START + timedelta(days=number)


def seconds_after_start(number: float) -> datetime:
    """Return the timestamp ``number`` seconds after ``START``."""
    return START + timedelta(seconds=number)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str | Table, rows) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema or table definition."""
    schema = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_raw_tables(
    output_dir: Path, base_dir: str | None = None, **rows_by_table: list
) -> str:
    """Write all raw tables with the given rows, preceded by the rows in ``base_dir`` if set."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        table = make_arrow_table(schema, rows_by_table.get(name, []))
        if base_dir:
            base_table = pq.read_table(f"{base_dir}/{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def customer(customer_id="c1", **changes) -> dict:
    """Build a fully populated bronze customer record."""
    return {
        "customer_id": customer_id,
        "name": f"Name {customer_id}",
        "email": f"{customer_id}@example.org",
        "address": f"1 {customer_id} Street",
        "city": "Town",
        "country": "Land",
        "load_datetime": START,
        **changes,
    }


def seller(seller_id="s1", **changes) -> dict:
    """Build a valid bronze seller record."""
    defaults = {"name": f"Shop {seller_id}", "category": "Books", "status": "active"}
    return {"seller_id": seller_id, **defaults, "load_datetime": START, **changes}


def product(product_id="p1", **changes) -> dict:
    """Build a valid bronze product record."""
    return {
        "product_id": product_id,
        "seller_id": "s1",
        "name": "Atlas",
        "category": "Books",
        "unit_price": "10",
        "stock": 5,
        "load_datetime": START,
        **changes,
    }


def make_order_line(order_id="o1", product_id="p1", **changes) -> dict:
    """Build a valid bronze order line."""
    return {
        "order_id": order_id,
        "product_id": product_id,
        "customer_id": "c1",
        "quantity": "1",
        "unit_price": "10",
        "status": "PLACED",
        "order_timestamp": "2025-06-30T12:00:00.0000000Z",
        "load_datetime": START,
        **changes,
    }


def click(event_id="e1", **changes) -> dict:
    """Build a valid bronze click record."""
    return {
        "event_id": event_id,
        "session_id": "v1",
        "user_id": "c1",
        "url": "/",
        "event_type": "view_page",
        "event_timestamp": "2025-06-30T12:00:00.0000000Z",
        "load_datetime": START,
        **changes,
    }


def make_order_item(product_id="p1", **changes) -> dict:
    """Build a valid line item for an order message."""
    return {"product_id": product_id, "quantity": 1, "unit_price": 10, **changes}


def make_order_body(order_id="o1", customer_id="c1", **changes) -> str:
    """Build the JSON body of a valid order message."""
    customer_fields = customer(customer_id)
    del customer_fields["load_datetime"], customer_fields["customer_id"]
    fields = {
        "items": [make_order_item()],
        "total_amount": 10,
        "status": "PLACED",
        "timestamp": START_EPOCH,
    }
    return json.dumps(
        {
            "order_id": order_id,
            "customer": {"id": customer_id, **customer_fields},
            **fields,
            **changes,
        }
    )


def click_body(event_id="e1", **changes) -> str:
    """Build the JSON body of a valid click message."""
    fields = click(event_id, timestamp=START_EPOCH)
    del fields["load_datetime"], fields["event_timestamp"]
    return json.dumps({**fields, **changes})


def make_message_rows(bodies, first_id: int = 1) -> list[tuple]:
    """Build one message row per body, enqueued one second apart on a single partition."""
    return [
        (first_id + n, 0, seconds_after_start(n), body) for n, body in enumerate(bodies)
    ]


def make_messages_df(spark: SparkSession, *bodies: str | None) -> DataFrame:
    """Build a DataFrame of messages from the bodies, with IDs starting at 1."""
    return make_df(spark, MESSAGE_SCHEMA, make_message_rows(bodies))


def make_response_rows(
    feed: str, bodies, fetched_at: datetime = START, first_id: int = 1
) -> list:
    """Build one response row per body (JSON text or a list of bronze rows), each with its own URL."""
    payloads = [
        json.dumps(body, default=str) if isinstance(body, list) else body
        for body in bodies
    ]
    return [
        (
            response_id,
            feed,
            f"https://example.org/{feed}/{response_id}",
            fetched_at,
            payload,
        )
        for response_id, payload in enumerate(payloads, first_id)
    ]


def responses(
    spark: SparkSession, feed: str, *bodies, fetched_at: datetime = START
) -> DataFrame:
    """Build a DataFrame of catalogue responses from the bodies."""
    return make_df(
        spark,
        RAW_SCHEMAS["catalog_responses"],
        make_response_rows(feed, bodies, fetched_at),
    )
