"""Queries for row-level access audits and per-seller extracts."""

import uuid
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.functions.logic import any_of
from stallhouse.operators.access import SellerTables, seller_predicate
from stallhouse.plans import extracts
from stallhouse.queries.scratch import create_scratch_warehouse
from stallhouse.session import run_in_parallel, materialize
from stallhouse.sources.marketplace import open_marketplace
from stallhouse.vocabulary import ADMINISTRATORS

UNKNOWN_PRINCIPAL = "nobody"


def _select_audit_principals(
    products: DataFrame, administrators: Collection[str]
) -> list[str]:
    """Return the administrators, an unknown principal and the top two sellers by product count."""
    counts = products.groupBy("seller_id").count()
    top_sellers = [
        row.seller_id for row in counts.orderBy(F.desc("count"), "seller_id").take(2)
    ]
    return list(dict.fromkeys([*administrators, UNKNOWN_PRINCIPAL, *top_sellers]))


def _read_scoped_views(
    spark: SparkSession,
    location: str,
    principals: Sequence[str] | None,
    administrators: Collection[str],
) -> dict[str, dict[str, DataFrame]]:
    """Create and read each principal's scoped temporary views, then drop them.

    Rows that no principal can access are filtered out at the scan. With multiple principals, the
    remaining rows are materialized once and reused.
    """
    gold = open_marketplace(spark, location).seller_tables()
    principals = principals or _select_audit_principals(gold.product, administrators)
    is_visible = any_of(
        seller_predicate(principal, administrators) for principal in principals
    )
    visible_dfs = [df.filter(is_visible) for df in gold.by_name().values()]
    if len(principals) > 1:
        visible_dfs = run_in_parallel(
            spark, [partial(materialize, df) for df in visible_dfs]
        )
    gold, prefix = (
        SellerTables(*visible_dfs, gold.order_grain),
        f"scoped_{uuid.uuid4().hex}_",
    )
    view_names = (*gold.by_name(), "sales_by_seller")
    views = {}
    for principal in principals:
        gold.scoped_to(principal, administrators).create_views(prefix)
        views[principal] = {name: spark.table(f"{prefix}{name}") for name in view_names}
    for name in view_names:
        spark.catalog.dropTempView(f"{prefix}{name}")
    return views


def seller_scoped_tables(
    spark: SparkSession,
    location: str,
    principals: Sequence[str] | None = None,
    administrators: Collection[str] = ADMINISTRATORS,
) -> DataFrame:
    """Audit access by listing every gold row each principal can read through the scoped views.

    The default principals are the administrators (all rows), an unknown principal (no rows) and the
    two largest sellers, who must see only their own rows.
    """
    visible_dfs = [
        views[table.entity].select(
            F.lit(principal).alias("principal"),
            F.lit(table.entity).alias("table_name"),
            F.col(table.key[0]).alias("row_id"),
            "seller_id",
        )
        for principal, views in _read_scoped_views(
            spark, location, principals, administrators
        ).items()
        for table in tables.SELLER_READABLE_TABLES
    ]
    return reduce(DataFrame.union, visible_dfs)


def seller_scoped_sales(
    spark: SparkSession,
    location: str,
    principals: Sequence[str] | None = None,
    administrators: Collection[str] = ADMINISTRATORS,
) -> DataFrame:
    """Return the sales report scoped to each principal.

    A seller gets only their own row, with the same figures that an administrator sees for it.
    """
    reports = [
        views["sales_by_seller"].select(F.lit(principal).alias("principal"), "*")
        for principal, views in _read_scoped_views(
            spark, location, principals, administrators
        ).items()
    ]
    return reduce(DataFrame.union, reports)


def export_seller_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Write per-seller extracts to a scratch warehouse and return the manifest.

    Each seller gets a directory with only their own seller, product and order rows, so it can be
    shared without granting access to the warehouse.
    """
    market = open_marketplace(spark, location)
    warehouse = create_scratch_warehouse(market.raw)
    return extracts.export_seller_extracts(warehouse, market.seller_tables()).drop(
        "location"
    )
