"""Tests comparing sketch estimates with exact results on data large enough to force approximation."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stallhouse.plans.summaries import store_customer_sketches
from stallhouse.reports import estimates
from tests.building import make_df


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_stored_sketches_estimate_distinct_customers_for_any_set_of_years(
    spark, warehouse
):
    order_lines = spark.range(90_000).selectExpr(
        "CASE WHEN id % 9000 = 1 THEN 'small' WHEN id % 50 > 0 THEN 'large' END AS seller_id",
        "CAST(2023 + id DIV 30000 AS INT) AS order_year",
        "concat('c', id % 40000, IF(id % 7 = 0, ' ', '')) AS customer_id",
    )
    customers = defaultdict(list)
    for seller_id, year, customer_id in order_lines.filter(
        "seller_id IS NOT NULL"
    ).collect():
        for period in (str(year), "all"):
            customers[seller_id, period].append(customer_id)

    sketches = store_customer_sketches(warehouse, order_lines)
    assert max(len(row.customers) for row in sketches.collect()) < 70_000
    estimated_counts = {
        row[:2]: row[2:] for row in estimates.customers_by_period(sketches).collect()
    }
    assert estimated_counts == {
        key: (len(ids), approx_count(len(set(ids)))) for key, ids in customers.items()
    }
    for row in estimates.customers_in_years(sketches, [2023, 2025]).collect():
        distinct_ids = {
            *customers[row.seller_id, "2023"],
            *customers[row.seller_id, "2025"],
        }
        assert row.approx_customers == approx_count(len(distinct_ids))


def test_rolling_active_users_cover_thirty_calendar_days(spark):
    start_date = date(2025, 1, 1)
    users_by_day = {
        0: range(20_000),
        29: range(15_000, 25_000),
        30: range(5),
        90: range(1),
    }
    rows = [
        (start_date + timedelta(n), f"u{user}")
        for n, ids in users_by_day.items()
        for user in ids
    ]
    rows += [
        (start_date + timedelta(n), blank) for n in (0, 10) for blank in (None, "", " ")
    ]
    active_users = estimates.active_users(
        make_df(spark, "event_date date, user_id string", rows)
    )

    def get_expected_counts(day: int):
        window_users = {
            user for n, ids in users_by_day.items() if 0 <= day - n < 30 for user in ids
        }
        return (
            len(users_by_day[day]),
            approx_count(len(users_by_day[day])),
            approx_count(len(window_users)),
        )

    estimated_counts = {
        (row.event_date - start_date).days: row[1:] for row in active_users.collect()
    }
    assert estimated_counts == {day: get_expected_counts(day) for day in users_by_day}


def test_approximate_quantiles_are_within_rank_error(spark):
    order_lines = spark.range(60_001).selectExpr(
        "IF(id = 0, 'unlisted', 'p1') AS product_id",
        "CAST(pmod(hash(id), 1000000) / 100 AS DECIMAL(29, 2)) AS total_price",
    )
    products = make_df(spark, "product_id string, category string", [("p1", "BOOKS ")])
    prices_by_category = defaultdict(list)
    for product_id, price in order_lines.orderBy("total_price").collect():
        prices_by_category["books" if product_id == "p1" else "unknown"].append(price)

    rows = estimates.line_value_quantiles(order_lines, products).collect()
    assert {row.category: row.order_lines for row in rows} == {
        "books": 60_000,
        "unknown": 1,
    }
    for row in rows:
        for name, probability in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((probability - 0.001) * row.order_lines), 1)
            max_rank = math.ceil((probability + 0.001) * row.order_lines)
            assert (
                row[name] in prices_by_category[row.category][min_rank - 1 : max_rank]
            )


def test_frequent_pages_finds_heavy_hitters_in_long_tailed_data(spark):
    total = 100_000
    counts = {"/": 30_000, "/at-the-limit": 100, "": 150, "/too-rare": 49}
    url, start = F.concat(F.lit("/product/"), "id"), 0
    for page, count in counts.items():
        is_page_click = (F.col("id") * 7919 % total).between(start, start + count - 1)
        url = F.when(is_page_click, F.concat(F.lit(f"{page}?"), "id")).otherwise(url)
        start += count

    pages = estimates.frequent_pages(
        spark.range(total).select(url.alias("url"))
    ).collect()
    expected = {
        page: pytest.approx(n, abs=50) for page, n in counts.items() if n >= 100
    }
    assert {row.page: row.approx_clicks for row in pages} == expected
    assert {row.total_clicks for row in pages} == {total}
