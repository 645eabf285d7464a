"""Strict parsers for numeric strings.

Spark's casts also accept exponents, tabs and non-ASCII digits, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(38,2)"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to two places; null for anything else."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0 in the column's numeric type."""
    return F.coalesce(column, F.lit(0))
