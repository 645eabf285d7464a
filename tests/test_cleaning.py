"""Tests for row validation, deduplication and constraint checks."""

from decimal import Decimal

import pytest

from stallhouse import tables
from stallhouse.operators import cleaning, constraints, star
from tests.building import click, day, make_df, make_order_line, product, seller
from tests.comparing import assert_rows, get_physical_plan


def test_orders_allow_zero_price_and_products_allow_max_price(spark):
    prices = ["0", "0.005", "9999.99", "9999.995", "10000.01"]
    orders = make_df(
        spark, tables.BRONZE_ORDERS, [make_order_line(unit_price=p) for p in prices]
    )
    products = make_df(
        spark, tables.BRONZE_PRODUCT, [product(unit_price=p) for p in prices]
    )
    common_prices = [Decimal("0.01"), Decimal("9999.99")]
    assert_rows(
        cleaning.clean_orders(orders), "unit_price", [Decimal("0.00"), *common_prices]
    )
    assert_rows(
        cleaning.clean_products(products),
        "unit_price",
        [*common_prices, Decimal("10000.00")],
    )


def test_snapshots_are_deduplicated_after_cleaning(spark):
    rows = [
        seller(" s1 ", name="Shop ", category="books", status="ACTIVE"),
        seller("s1", name="Shop", category="books", load_datetime=day(3)),
        seller("s1", status="inactive", load_datetime=day(4)),
    ]
    cleaned_df = cleaning.clean_sellers(make_df(spark, tables.BRONZE_SELLER, rows))
    assert [tuple(row) for row in cleaned_df.collect()] == [
        ("s1", "Shop", "books", "active", day(3))
    ]


def test_every_row_is_either_valid_or_rejected_with_all_reasons(spark):
    rows = [
        make_order_line("good"),
        make_order_line("two", quantity="2.0", order_timestamp="soon"),
        make_order_line(" ", status=None),
    ]
    bronze_df = make_df(spark, tables.BRONZE_ORDERS, rows)
    assert_rows(cleaning.clean_orders(bronze_df), "order_id", ["good"])
    assert_rows(
        cleaning.get_rejected_rows(bronze_df, cleaning.ORDER_RULES),
        "quantity reasons",
        [("2.0", "quantity,order_timestamp"), ("1", "order_id,status")],
    )


def test_deduplicates_orders_at_order_or_line_grain(spark):
    rows = [
        make_order_line("o1", "a", load_datetime=day(-1)),
        make_order_line("o1", "b", quantity="10"),
        make_order_line("o1", "b", quantity="9"),
        make_order_line("o1", "c"),
    ]
    cleaned_df = cleaning.clean_orders(make_df(spark, tables.BRONZE_ORDERS, rows))
    assert_rows(star.deduplicate_orders(cleaned_df), "product_id quantity", [("b", 9)])
    order_lines = star.deduplicate_orders(cleaned_df, "line")
    assert_rows(order_lines, "product_id quantity", [("a", 1), ("b", 9), ("c", 1)])


def test_newer_invalid_duplicate_does_not_replace_valid_click(spark):
    rows = [
        click(user_id="a"),
        click(user_id=None),
        click(url="", load_datetime=day(1)),
    ]
    cleaned_df = cleaning.clean_clicks(make_df(spark, tables.BRONZE_CLICKSTREAM, rows))
    assert_rows(star.deduplicate_clicks(cleaned_df), "url user_id", [("/", None)])


RULES = (
    constraints.unique("id"),
    *constraints.not_null("id"),
    constraints.in_range("size", 1, 9),
    constraints.allowed_values("colour", ["Red"]),
    constraints.max_length("colour", 3),
)


def make_sample_df(spark, *rows):
    return make_df(spark, "id string, size int, colour string", rows)


def test_violations_are_counted_per_rule_and_skip_nulls(spark):
    df = make_sample_df(
        spark,
        ("a", 1, "RED  "),
        ("a", 9, "blue"),
        ("a", None, None),
        *[(None,) * 3] * 2,
    )
    assert_rows(
        constraints.check_constraints(df, RULES),
        "rule_name violations",
        [("unique", 2), ("not_null", 2), ("range", 0), ("allowed", 1), ("length", 1)],
    )


@pytest.mark.parametrize("key, repeats", [(("id",), 2), (("id", "size"), 1)])
def test_unique_and_key_column_constraints_share_one_scan(
    spark, tmp_path, key, repeats
):
    rows = [("a", 1, None), ("a", 1, None), ("a", None, None), *[(None, 1, None)] * 3]
    make_sample_df(spark, *rows).write.parquet(f"{tmp_path}/things")
    df = spark.read.parquet(f"{tmp_path}/things")
    rules = [constraints.unique(*key), *constraints.not_null("id")]

    violations = constraints.check_constraints(df, rules)
    assert get_physical_plan(violations).count("FileScan") == 1
    assert_rows(
        violations, "rule_name violations", [("unique", repeats), ("not_null", 3)]
    )
    assert_rows(constraints.check_constraints(df.limit(0), rules), "violations", [0, 0])


def test_unique_constraint_ignores_null_and_nan_keys(spark):
    df = make_df(spark, "size double", zip([1.0, float("nan"), None] * 2))
    violations = constraints.check_constraints(df, [constraints.unique("size")])
    assert_rows(violations, "violations", [1])


@pytest.mark.parametrize(
    "bad_row, rule",
    [(("a", 2, "red"), r"unique\(id\)"), (("b", 0, "red"), r"range\(size\)")],
)
def test_constraint_violations_raise_when_enforced(spark, bad_row, rule):
    df = make_sample_df(spark, ("a", 1, "red"), bad_row)
    with pytest.raises(constraints.ConstraintError, match=rule):
        constraints.enforce(df, RULES, "things")
    with pytest.raises(Exception, match=rule):
        constraints.with_constraint_assertions(df, RULES, "things").collect()
