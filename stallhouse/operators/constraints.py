"""Table constraints as data. Parquet enforces none, so rows are checked before they are written."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.logic import all_of, any_of
from stallhouse.functions.numbers import zero_if_null
from stallhouse.functions.text import is_one_of, visible_length


class ConstraintError(ValueError):
    """Rows that were about to be written break a constraint of their table."""


@dataclass(frozen=True)
class Constraint:
    """A named rule on columns. ``broken_by`` tests one value; without it the rule is uniqueness."""

    rule: str
    columns: tuple[str, ...]
    broken_by: Callable[[Column], Column] | None = None

    def __str__(self) -> str:
        return f"{self.rule}({','.join(self.columns)})"

    @cached_property
    def is_broken(self) -> Column:
        """Whether a row breaks this single-row rule. Never null."""
        return F.coalesce(self.broken_by(F.col(*self.columns)), F.lit(False))


def unique(*columns: str) -> Constraint:
    """No two rows share these values. Rows with a null among them are skipped."""
    return Constraint("unique", columns)


def not_null(*columns: str) -> tuple[Constraint, ...]:
    """One constraint per column. Empty text is not null."""
    return tuple(Constraint("not_null", (column,), F.isnull) for column in columns)


def in_range(column: str, low: int | Decimal, high: int | Decimal) -> Constraint:
    """The value lies between two inclusive bounds."""
    return Constraint("range", (column,), lambda value: ~value.between(low, high))


def allowed_values(column: str, values: Sequence[str]) -> Constraint:
    """The text is in a value list, ignoring case and trailing spaces."""
    return Constraint("allowed", (column,), lambda text: ~is_one_of(text, values))


def max_length(
    column: str, limit: int, measure: Callable[[Column], Column] = visible_length
) -> Constraint:
    """The text has at most ``limit`` characters, by default not counting trailing spaces."""
    return Constraint("length", (column,), lambda text: measure(text) > limit)


def column_widths(**limits: int) -> tuple[Constraint, ...]:
    """The most characters that each column stores, spaces included."""
    return tuple(
        max_length(column, limit, F.length) for column, limit in limits.items()
    )


def violates_any(constraints: Sequence[Constraint]) -> Column:
    """Whether a row breaks at least one of the single-row constraints. Never null."""
    return any_of(
        constraint.is_broken for constraint in constraints if constraint.broken_by
    )


def drop_unwritable_rows(
    rows: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """The rows that pass every single-row constraint."""
    return rows.filter(~violates_any(constraints))


def _all_columns_present(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Whether none of these columns is null or NaN."""
    floats = [
        name
        for name, kind in rows.select(*columns).dtypes
        if kind in ("float", "double")
    ]
    return ~any_of([*map(F.isnull, columns), *map(F.isnan, floats)])


def check_constraints(rows: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """One row per constraint: ``column_name``, ``rule_name`` and its number of ``violations``.

    All single-row rules share one scan without a shuffle of rows; a key shuffles only its columns.
    Rules that test nothing but the last key's columns use its scan instead of one of their own.
    """

    def finding(constraint: Constraint, violations: Column) -> Column:
        return F.struct(
            F.lit(",".join(constraint.columns)).alias("column_name"),
            F.lit(constraint.rule).alias("rule_name"),
            violations.alias("violations"),
        )

    def of_key(key: Constraint, rules: Sequence[Constraint] = ()) -> DataFrame:
        copies = F.col("count")
        counted = [(key, F.when(_all_columns_present(rows, key.columns), copies - 1))]
        counted += [(rule, F.when(rule.is_broken, copies)) for rule in rules]
        totals = [
            finding(constraint, zero_if_null(F.sum(number)))
            for constraint, number in counted
        ]
        return rows.groupBy(*key.columns).count().agg(F.array(*totals))

    keys = [constraint for constraint in constraints if not constraint.broken_by]
    per_row = [constraint for constraint in constraints if constraint.broken_by]
    tested = {column for rule in per_row for column in rule.columns}
    if keys and tested <= set(keys[-1].columns):
        findings = [*map(of_key, keys[:-1]), of_key(keys[-1], per_row)]
    else:
        broken = [finding(rule, F.count_if(rule.is_broken)) for rule in per_row]
        findings = [*map(of_key, keys), rows.agg(F.array(*broken))]
    return (
        reduce(DataFrame.union, findings).toDF("findings").select(F.inline("findings"))
    )


def enforce(
    rows: DataFrame, constraints: Sequence[Constraint], table_name: str
) -> None:
    """Raise ``ConstraintError`` unless the rows meet all constraints."""
    broken = check_constraints(rows, constraints).filter("violations > 0").collect()
    if broken:
        details = "; ".join(
            f"{r.rule_name}({r.column_name}): {r.violations}" for r in broken
        )
        raise ConstraintError(f"rows for {table_name} break its constraints: {details}")


def with_constraint_assertions(
    rows: DataFrame, constraints: Sequence[Constraint], table_name: str
) -> DataFrame:
    """The same rows, but any job that computes them fails at the first broken constraint.

    A failed write commits nothing, so this protects a table like ``enforce`` does, without
    computing the rows a second time. It adds no shuffle to rows just grouped by their key.
    """

    def is_broken(constraint: Constraint) -> Column:
        if constraint.broken_by:
            return constraint.is_broken
        same_key = Window.partitionBy(*constraint.columns).orderBy(*constraint.columns)
        return (F.row_number().over(same_key) > 1) & all_of(
            map(F.isnotnull, constraint.columns)
        )

    broken = F.coalesce(*(F.when(is_broken(c), str(c)) for c in constraints))
    message = F.concat(
        F.lit(f"a row for {table_name} breaks its constraint "), "_broken"
    )
    checked = rows.withColumn("_broken", broken)
    return checked.filter(F.assert_true(F.isnull("_broken"), message).isNull()).drop(
        "_broken"
    )
