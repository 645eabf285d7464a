"""Validation and cleaning rules for loading bronze rows into silver.

Each table's rules are declared once and shared by the silver load, the quarantine and the data
quality reports, so all three reject exactly the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse import vocabulary
from stallhouse.functions.logic import all_of, join_matching_names
from stallhouse.functions.numbers import parse_int, parse_money
from stallhouse.functions.text import is_one_of, is_present, visible_length
from stallhouse.functions.times import parse_time
from stallhouse.operators.rows import evaluate_once

# Inclusive bounds for valid values. A zero price is valid for orders but not catalogue entries.
QUANTITY_RANGE = (1, 999)
ORDER_PRICE_RANGE = (Decimal("0.00"), Decimal("9999.99"))
CATALOG_PRICE_RANGE = (Decimal("0.01"), Decimal("10000.00"))
STOCK_RANGE = (0, 9999)
MAX_URL_LENGTH = 1000


@dataclass(frozen=True)
class FieldRule:
    """The rule for one column: ``read`` parses the raw value and ``test`` validates the result."""

    test: Callable[[Column], Column]
    read: Callable[[Column], Column] | None = None


class TableRules(dict[str, FieldRule]):
    """A table's rules, keyed by column name. Expressions are built lazily and cached."""

    @cached_property
    def parsed(self) -> dict[str, Column]:
        """Parsing expressions, keyed as ``_<column>`` to avoid colliding with the raw columns."""
        return {
            f"_{name}": rule.read(F.col(name))
            for name, rule in self.items()
            if rule.read
        }

    @cached_property
    def cleaned(self) -> dict[str, Column]:
        """References to each column's cleaned value. Requires the ``parsed`` columns."""
        return {
            name: F.col(f"_{name}" if rule.read else name)
            for name, rule in self.items()
        }

    @cached_property
    def tests(self) -> dict[str, Column]:
        """Validation predicates for each cleaned column. A null result counts as a failure."""
        return {name: rule.test(self.cleaned[name]) for name, rule in self.items()}


def _allowed_values_rule(
    values: Sequence[str], parser: Callable[[Column], Column] | None = None
) -> FieldRule:
    return FieldRule(lambda col: is_one_of(col, values), parser)


def _range_rule(
    bounds: tuple, parser: Callable[[Column], Column] | None = None
) -> FieldRule:
    return FieldRule(lambda col: col.between(*bounds), parser)


def _bounded_url(url: Column) -> Column:
    return F.when(
        visible_length(url) <= MAX_URL_LENGTH, F.substring(url, 1, MAX_URL_LENGTH)
    )


_REQUIRED_RULE = FieldRule(is_present)
_REQUIRED_TRIMMED_RULE = FieldRule(is_present, F.trim)
_TIMESTAMP_RULE = FieldRule(F.isnotnull, parse_time)

CUSTOMER_RULES = TableRules.fromkeys(
    ("customer_id", *vocabulary.PERSONAL_COLUMNS), _REQUIRED_RULE
)
PRODUCT_RULES = TableRules(
    product_id=_REQUIRED_TRIMMED_RULE,
    seller_id=_REQUIRED_TRIMMED_RULE,
    name=_REQUIRED_TRIMMED_RULE,
    category=_allowed_values_rule(vocabulary.CATEGORIES),
    unit_price=_range_rule(CATALOG_PRICE_RANGE, parse_money),
    stock=_range_rule(STOCK_RANGE),
)
SELLER_RULES = TableRules(
    seller_id=_REQUIRED_TRIMMED_RULE,
    name=_REQUIRED_TRIMMED_RULE,
    category=_allowed_values_rule(vocabulary.CATEGORIES),
    status=_allowed_values_rule(vocabulary.SELLER_STATUSES, F.lower),
)
ORDER_RULES = TableRules(
    order_id=_REQUIRED_RULE,
    product_id=_REQUIRED_RULE,
    customer_id=_REQUIRED_RULE,
    quantity=_range_rule(QUANTITY_RANGE, parse_int),
    unit_price=_range_rule(ORDER_PRICE_RANGE, parse_money),
    status=_allowed_values_rule(vocabulary.ORDER_STATUSES),
    order_timestamp=_TIMESTAMP_RULE,
)
CLICK_RULES = TableRules(
    event_id=_REQUIRED_RULE,
    session_id=_REQUIRED_RULE,
    url=FieldRule(is_present, _bounded_url),
    event_type=_allowed_values_rule(vocabulary.EVENT_TYPES),
    event_timestamp=_TIMESTAMP_RULE,
)


def get_valid_rows(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Return the cleaned rows that pass every rule. Columns without a rule are unchanged."""
    valid_df = evaluate_once(raw_df, **rules.parsed).filter(
        all_of(rules.tests.values())
    )
    return valid_df.select(
        [rules.cleaned.get(name, name) for name in raw_df.columns]
    ).toDF(*raw_df.columns)


def with_validation_failures(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Add a ``failed`` struct with one flag per rule and a ``reasons`` column to the raw rows.

    ``reasons`` is a comma-separated list of the failing columns, and is empty for valid rows.
    """
    parsed_df = evaluate_once(raw_df, **rules.parsed)
    failure_flags = [
        (~predicate.eqNullSafe(True)).alias(name)
        for name, predicate in rules.tests.items()
    ]
    flagged_df = parsed_df.select(
        *raw_df.columns, F.struct(*failure_flags).alias("failed")
    )
    reasons = join_matching_names({name: F.col(f"failed.{name}") for name in rules})
    return flagged_df.withColumn("reasons", reasons)


def get_rejected_rows(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Return the raw rows that ``get_valid_rows`` rejects, with their ``reasons``."""
    return (
        with_validation_failures(raw_df, rules)
        .filter(F.col("reasons") != "")
        .drop("failed")
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Return customers with all required fields, which excludes erased customers."""
    return get_valid_rows(bronze, CUSTOMER_RULES)


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Return valid order lines with parsed quantity, price and timestamp. Duplicates are kept."""
    return get_valid_rows(bronze, ORDER_RULES)


def clean_clicks(bronze: DataFrame) -> DataFrame:
    """Return valid clicks with parsed timestamps. Duplicates and anonymous clicks are kept."""
    return get_valid_rows(bronze, CLICK_RULES)


def _deduplicate_valid_rows(bronze: DataFrame, rules: TableRules) -> DataFrame:
    last_loaded = F.max("load_datetime").alias("last_loaded")
    return get_valid_rows(bronze, rules).groupBy(*rules).agg(last_loaded)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Return each distinct valid version of a product with its ``last_loaded`` timestamp."""
    return _deduplicate_valid_rows(bronze, PRODUCT_RULES)


def clean_sellers(bronze: DataFrame) -> DataFrame:
    """Return each distinct valid version of a seller with its ``last_loaded`` timestamp."""
    return _deduplicate_valid_rows(bronze, SELLER_RULES)
