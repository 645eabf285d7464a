"""Tests for fetching and ingesting catalogue feeds. The malformed response bodies are synthetic."""

import json

import pytest

from stallhouse import tables
from stallhouse.plans.ingest import FEED_DEAD_LETTERS, FeedError, ingest_catalog
from stallhouse.plans.refresh import refresh_warehouse
from stallhouse.sources.feeds import download, fetch_responses, read_feed
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from tests.building import START, day, product, responses, seller
from tests.comparing import assert_rows


def test_malformed_response_is_rejected_entirely(spark):
    malformed_bodies = [
        None,
        "",
        "<html>",
        "{}",
        '[{"name": "a"}, {"na',
        "[{}, 1]",
        "[{}, null]",
        "[] []",
    ]
    malformed_bodies.append('[{"seller_id":"a"}]],"values":[[]')
    feed_df = read_feed(
        responses(spark, "sellers", *malformed_bodies, "[]", " [ {} ]\n"), "sellers"
    )
    assert_rows(feed_df, "refusal", ["unreadable"] * len(malformed_bodies) + [None])


def test_stock_is_parsed_as_strict_integer_and_price_text_is_preserved(spark):
    stocks = ["5", '"-5"', '" 5"', "5.0", '"plenty"', "2147483648", "null"]
    body = (
        "["
        + ",".join(f'{{"stock": {stock}, "unit_price": 1.50}}' for stock in stocks)
        + "]"
    )
    feed_df = read_feed(responses(spark, "products", body), "products")
    assert_rows(
        feed_df, "stock unit_price", [(5, "1.50"), (-5, "1.50"), *[(None, "1.50")] * 5]
    )


def test_failed_download_returns_null_body_and_error(spark, tmp_path):
    existing_path = tmp_path / "products.json"
    missing_path = tmp_path / "missing.json"
    existing_path.write_text("\N{BYTE ORDER MARK}[]", encoding="utf-8")
    responses_df = download(spark, [existing_path.as_uri(), missing_path.as_uri()])
    assert_rows(
        responses_df,
        "source_url body",
        [(existing_path.as_uri(), "[]"), (missing_path.as_uri(), None)],
    )
    assert_rows(
        responses_df.filter("error LIKE '%No such file%'"),
        "source_url",
        [missing_path.as_uri()],
    )


@pytest.mark.parametrize("period", ["year", "month", "day"])
def test_unreachable_endpoint_fails_refresh_and_retry_is_idempotent(
    spark, tmp_path, period
):
    warehouse = Warehouse.create(
        spark, f"{tmp_path}/warehouse", Settings(period=period, buckets=1)
    )
    first_path = tmp_path / "first.json"
    second_path = tmp_path / "second.json"

    def fetch_and_refresh():
        responses_df = fetch_responses(
            spark, {"sellers": [first_path.as_uri(), second_path.as_uri()]}, START
        )
        return refresh_warehouse(warehouse, START, responses_df)

    first_path.write_text(json.dumps([seller("s1")], default=str))
    with pytest.raises(FeedError, match="second.json: the path does not exist"):
        fetch_and_refresh()
    assert_rows(warehouse.read(tables.BRONZE_SELLER), "seller_id", ["s1"])
    assert warehouse.is_empty(tables.SILVER_SELLER) and warehouse.is_empty(
        tables.GOLD_SELLER
    )

    second_path.write_text(json.dumps([seller("s1"), seller("s2")], default=str))
    for _ in range(2):
        assert_rows(fetch_and_refresh(), "seller_id", ["s1", "s2"])
        assert_rows(
            warehouse.read(tables.BRONZE_SELLER), "seller_id", ["s1", "s1", "s2"]
        )
    dead_letters = warehouse.read(FEED_DEAD_LETTERS)
    assert_rows(
        dead_letters, "source_url refusal", [(second_path.as_uri(), "unreachable")]
    )


def test_refresh_succeeds_when_partial_feeds_are_allowed(spark, warehouse, tmp_path):
    failed_df = fetch_responses(spark, {"products": [f"{tmp_path}/missing"]}, START)
    responses_df = responses(spark, "sellers", [seller()]).unionByName(
        failed_df, allowMissingColumns=True
    )
    sales = refresh_warehouse(warehouse, START, responses_df, allow_partial_feeds=True)
    assert_rows(sales, "seller_id", ["s1"])


def test_each_landed_file_is_read_as_one_response(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.json").write_text(
            json.dumps([{"seller_id": name}], indent=2)
        )
    feed_df = read_feed(
        fetch_responses(spark, {"sellers": [str(tmp_path)]}, START), "sellers"
    )
    assert_rows(feed_df, "seller_id load_datetime", [("a", START), ("b", START)])
    assert fetch_responses(spark, {"sellers": []}, START) is None


def test_ingestion_keeps_earlier_snapshots_and_writes_dead_letters_once(
    spark, warehouse
):
    first_batch = responses(
        spark, "products", [product("p1"), product("p2", name="x" * 256)], "<html>"
    )
    first_batch = first_batch.union(responses(spark, "sellers", [seller()]))
    second_batch = responses(spark, "products", [product("p1")], fetched_at=day(1))
    for batch in (first_batch, first_batch, second_batch.union(first_batch)):
        ingest_catalog(warehouse, batch)

    products = warehouse.read(tables.BRONZE_PRODUCT)
    assert_rows(products, "product_id load_datetime", [("p1", START), ("p1", day(1))])
    assert_rows(warehouse.read(tables.BRONZE_SELLER), "seller_id", ["s1"])
    dead_letters = warehouse.read(FEED_DEAD_LETTERS)
    assert_rows(
        dead_letters, "refusal item_number", [("too_long", 2), ("unreadable", 0)]
    )
