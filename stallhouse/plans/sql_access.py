"""Expose the warehouse to SQL clients through session-scoped views or a shared metastore."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from stallhouse import tables
from stallhouse.operators.access import SellerTables
from stallhouse.session import clone_session
from stallhouse.sources.folders import Folder
from stallhouse.sources.warehouse import Warehouse
from stallhouse.tables import Table
from stallhouse.vocabulary import ADMINISTRATORS

# Grant sellers access to this schema only. Its views filter rows by the current user.
SELLER_SCHEMA = "sellers"
SCHEMAS = ("bronze", "silver", "gold", SELLER_SCHEMA)

# The metastore stores views as SQL text, so the sales report also needs a SQL definition.
_SALES_VIEW_SQL = """
    WITH totals AS (
        SELECT seller_id, sum(total_price) AS sales, count(DISTINCT order_id) AS orders,
            count(DISTINCT customer_id) AS customers
        FROM {schema}.orders
        GROUP BY seller_id
    )
    SELECT seller_id, name AS seller_name, sales AS total_sales,
        coalesce(orders, 0) AS total_orders, coalesce(customers, 0) AS unique_customers
    FROM {schema}.seller LEFT JOIN totals USING (seller_id)
"""
_HISTORY_VIEW_SQL = """
    SELECT {columns}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY load_number DESC) AS age
        FROM {changes}
    )
    WHERE age = 1
"""

# Raise maxToStringFields so the plan string is not truncated before it is validated.
_READER_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.debug.maxToStringFields": str(2**31 - 1),
}

# Matches catalog relations, script transforms, JVM calls and input_file_* in an analysed plan.
_FORBIDDEN_PLAN_PATTERN = re.compile(
    r"SubqueryAlias .*\.|ScriptTransformation|(reflect|java_method|input_file_\w+)\(",
    re.I,
)


def seller_tables(warehouse: Warehouse) -> SellerTables:
    """Read the gold seller, product and order tables without row-level filtering."""
    dfs = map(warehouse.read, tables.SELLER_READABLE_TABLES)
    return SellerTables(*dfs, warehouse.settings.order_grain)


def create_sql_session(
    warehouse: Warehouse,
    principal: str,
    administrators: Collection[str] = ADMINISTRATORS,
) -> SparkSession:
    """Create a session with temporary views of the data the principal is allowed to read.

    Every principal gets scoped ``gold_seller``, ``gold_product``, ``gold_orders`` and sales views.
    Administrators also get all other tables, as ``<layer>_<table>``. SQL on files is disabled, but
    anyone holding the session can re-enable it, so run untrusted statements through ``query_as``.
    """
    session = clone_session(warehouse.spark, _READER_SETTINGS)
    session_warehouse = Warehouse(session, warehouse.root, warehouse.settings)
    if principal in administrators:
        for table in (*tables.MEDALLION_TABLES, tables.ERASURE_LOG):
            session_warehouse.read(table).createOrReplaceTempView(table.flat_name)
    seller_tables(session_warehouse).scoped_to(principal, administrators).create_views(
        "gold_"
    )
    return session_warehouse.spark


def query_as(
    warehouse: Warehouse,
    principal: str,
    statement: str,
    administrators: Collection[str] = ADMINISTRATORS,
) -> DataFrame:
    """Run a query against the principal's views, rejecting commands and other data sources."""
    session = create_sql_session(warehouse, principal, administrators)
    # Spark executes commands eagerly. Wrap the statement in parentheses so that only queries parse.
    result = session.sql(f"({statement.rstrip().rstrip(';')}\n)")
    if _FORBIDDEN_PLAN_PATTERN.search(
        result._jdf.queryExecution().analyzed().toString()
    ):
        raise PermissionError(f"the query reaches beyond the views of {principal}")
    return result


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ownership_comment(warehouse: Warehouse) -> str:
    return (
        f"Part of the warehouse at {Folder(warehouse.spark, warehouse.root).address()}"
    )


def _claim_schema(warehouse: Warehouse, schema: str) -> None:
    """Create the schema under the warehouse root so jobs can discover it, and verify ownership."""
    owner_comment = _ownership_comment(warehouse)
    location = Folder(warehouse.spark, f"{warehouse.root}/published/{schema}").address()
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {_quote_sql_string(owner_comment)} LOCATION {_quote_sql_string(location)}"
    )
    if warehouse.spark.catalog.getDatabase(schema).description != owner_comment:
        raise ValueError(
            f"the schema {schema} belongs to something else; choose a prefix"
        )


def _physical_table_name(table: Table, prefix: str) -> str:
    return f"{prefix}{table.name}_changes" if table.fold else f"{prefix}{table.name}"


def _sync_table(spark: SparkSession, table: Table, prefix: str) -> None:
    name = _physical_table_name(table, prefix)
    spark.sql(
        f"REFRESH TABLE {name}"
        if table.appended
        else f"REPAIR TABLE {name} SYNC PARTITIONS"
    )


def _register_table(warehouse: Warehouse, table: Table, prefix: str) -> None:
    """Register an external table. Append tables are unpartitioned, so new loads need no repair."""
    spark = warehouse.spark
    name = _physical_table_name(table, prefix)
    layout_clause = f"PARTITIONED BY ({table.partition_column} string)"
    if table.appended:
        layout_clause = "OPTIONS (recursiveFileLookup 'true')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} "
        f"({tables.to_ddl(table.stored_columns if table.fold else table.columns)}) "
        f"USING parquet {layout_clause} LOCATION {_quote_sql_string(warehouse.address(table))}"
    )
    _sync_table(spark, table, prefix)
    if table.fold:
        columns = ", ".join(table.columns)
        key = ", ".join(table.key)
        history_sql = _HISTORY_VIEW_SQL.format(columns=columns, key=key, changes=name)
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{table.name} AS {history_sql}")


def sync_metastore(warehouse: Warehouse) -> None:
    """Sync new partitions and files to the session's metastore, if the layers are registered."""
    catalog = warehouse.spark.catalog
    owner_comment = _ownership_comment(warehouse)
    for entry in Folder(warehouse.spark, warehouse.root).find("published/*gold"):
        gold = entry.removeprefix("published/")
        registered = catalog.databaseExists(gold) and catalog.tableExists(
            f"{gold}.sales_by_seller"
        )
        if registered and catalog.getDatabase(gold).description == owner_comment:
            for table in tables.MEDALLION_TABLES:
                _sync_table(warehouse.spark, table, gold.removesuffix("gold"))


def register_in_metastore(
    warehouse: Warehouse,
    prefix: str = "",
    administrators: Collection[str] = ADMINISTRATORS,
) -> None:
    """Register the layers as external tables, such as ``gold.orders``, and create their views.

    ``prefix`` is prepended to every schema name. It is persisted in the warehouse, so later jobs
    that modify gold keep the registered tables in sync. Registration is idempotent.
    """
    if not re.fullmatch(r"\w*", prefix, re.ASCII):
        raise ValueError("a prefix may hold only letters, digits and underscores")
    spark = warehouse.spark
    gold_schema = f"{prefix}gold"
    seller_schema = f"{prefix}{SELLER_SCHEMA}"
    for schema in SCHEMAS:
        _claim_schema(warehouse, f"{prefix}{schema}")
    for table in tables.MEDALLION_TABLES:
        _register_table(warehouse, table, prefix)

    allowed_users = ", ".join(["seller_id", *map(_quote_sql_string, administrators)])
    for table in tables.SELLER_READABLE_TABLES:
        spark.sql(
            f"CREATE OR REPLACE VIEW {seller_schema}.{table.entity} AS SELECT {', '.join(table.columns)} "
            f"FROM {gold_schema}.{table.entity} WHERE current_user() IN ({allowed_users})"
        )
    for schema in (gold_schema, seller_schema):
        sales_sql = _SALES_VIEW_SQL.format(schema=schema)
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.sales_by_seller AS {sales_sql}")
