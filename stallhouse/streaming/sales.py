"""Live sales totals per seller."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.functions.numbers import MONEY_SUM_TYPE
from stallhouse.operators.rows import make_latest_load_deduplicator
from stallhouse.operators.star import build_order_fact
from stallhouse.sources.messages import valid_order_lines
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.arrivals import ORDER_LINES
from stallhouse.streaming.runner import run_stateful_stream
from stallhouse.tables import GOLD_PRODUCT, Table, text

log = logging.getLogger(__name__)

# Per-batch aggregates for each seller: one totals row, plus one row per order and per customer.
SALES_CONTRIBUTIONS = Table(
    "live.sales_contributions",
    {
        **text("seller_id", "order_id", "customer_id"),
        "sales": MONEY_SUM_TYPE,
        "lines": "bigint",
    },
    appended=True,
)
SALES_TOTALS = Table(
    "live.sales_by_seller",
    {
        "seller_id": "string",
        "total_sales": MONEY_SUM_TYPE,
        "order_lines": "bigint",
        "total_orders": "bigint",
        "unique_customers": "bigint",
    },
    key=("seller_id",),
    appended=True,
    fold=make_latest_load_deduplicator("seller_id"),
)


def _aggregate_contributions(order_lines: DataFrame) -> DataFrame:
    grouping_sets = [
        ["seller_id"],
        ["seller_id", "order_id"],
        ["seller_id", "customer_id"],
    ]
    return order_lines.groupingSets(
        grouping_sets, "seller_id", "order_id", "customer_id"
    ).agg(F.sum("total_price").alias("sales"), F.count("*").alias("lines"))


def _compute_running_totals(contributions: DataFrame) -> DataFrame:
    key_columns = ["seller_id", "order_id", "customer_id"]
    is_total = F.isnull("order_id") & F.isnull("customer_id")
    distinct_keys = (
        contributions.filter(~is_total).select(*key_columns).dropDuplicates(key_columns)
    )
    return (
        contributions.filter(is_total)
        .unionByName(distinct_keys, allowMissingColumns=True)
        .groupBy("seller_id")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("lines").alias("order_lines"),
            F.count("order_id").alias("total_orders"),
            F.count("customer_id").alias("unique_customers"),
        )
    )


def stream_sales_by_seller(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each seller's sales, line count and exact distinct order and customer counts.

    The first query deduplicates by order and product, keeping the first valid arrival, and assigns
    each line to the product's seller in gold at processing time. The second sums the contributions.
    They are separate because one query cannot chain two aggregations without a watermark, which
    would drop late rows.
    """
    if warehouse.is_empty(GOLD_PRODUCT):
        log.warning(
            "gold has no products yet; lines that arrive until then count for no seller"
        )

    def write_contributions(batch_df: DataFrame, load_id: str) -> None:
        lines = ORDER_LINES.first(batch_df)
        sales = build_order_fact(lines, warehouse.read(GOLD_PRODUCT)).filter(
            F.isnotnull("seller_id")
        )
        warehouse.append(SALES_CONTRIBUTIONS, _aggregate_contributions(sales), load_id)

    def write_totals(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(SALES_TOTALS, batch_df, load_id)

    marked = ORDER_LINES.marked(valid_order_lines(messages))
    totals = _compute_running_totals(warehouse.stream(SALES_CONTRIBUTIONS))
    return [
        run_stateful_stream(
            warehouse, "sales_contributions", marked, write_contributions, every
        ),
        run_stateful_stream(warehouse, "sales_by_seller", totals, write_totals, every),
    ]
