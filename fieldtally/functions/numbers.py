"""Parsing, rounding and null-safe arithmetic for reported metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_number(cell: Column) -> Column:
    """Parse a spreadsheet cell as a finite number; return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity`` and Java literals such as ``1d``.
    """
    number = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def coalesce_zero(figure: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(figure, F.lit(0))


def total(figure: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(figure))


def sum_columns(*columns: str) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({name}, 0)" for name in columns) or "0")


def truncate_to_long(figure: Column | str) -> Column:
    """Truncate toward zero; return null if the result does not fit in a 64-bit integer.

    The value is first rounded to nine decimals, so that order-dependent floating-point error in a
    sum cannot leave it just below a whole number.
    """
    return F.round(figure, 9).try_cast("long")


def cap(value: Column | str, limit: Column | str) -> Column:
    """Cap ``value`` at ``limit``. Nulls are treated as 0, whereas ``least`` would skip them."""
    return F.least(coalesce_zero(value), coalesce_zero(limit))


def round_two_decimals(figure: Column) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even, and scaling back.

    Spark's decimal rounding functions give different results for values such as 1.015.
    """
    return F.rint(figure * 100) / 100


def mean(figure: Column | str) -> Column:
    """Average a group's values to two decimals. The result is independent of summation order."""
    return F.rint(F.round(F.avg(figure) * 100, 6)) / 100


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded to two decimals, or null if the denominator is 0."""
    return round_two_decimals(F.try_divide(numerator, denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded to two decimals, or null if the denominator is 0."""
    return round_two_decimals(F.try_divide(numerator, denominator) * 100)
