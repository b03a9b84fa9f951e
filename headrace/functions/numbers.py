"""Strict string-to-number conversions. Ties are rounded away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headrace.functions.text import null_unless_matches

PLAIN_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def to_decimal(text: Column, precision: int = 38, scale: int = 0) -> Column:
    """Parse digits with an optional sign and fractional part. Invalid input and overflow return null."""
    return null_unless_matches(text, PLAIN_NUMBER).try_cast(
        f"decimal({precision},{scale})"
    )


def to_whole(text: Column) -> Column:
    """Parse a plain number and round it to the nearest bigint. A direct cast would reject fractional values."""
    return to_decimal(text).try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the conversion to double that ``/`` makes."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_mean(value: Column, unit: int = 1) -> Column:
    """Compute the mean of non-negative integers, divided by ``unit`` and rounded to the nearest integer.

    Integer arithmetic keeps rounding at or near a tie independent of partitioning.
    Returns null if there are no non-null values.
    """
    divisor = F.nullif(F.count(value) * unit, F.lit(0))
    return integer_divide(F.sum(value.cast("decimal(24,0)")) * 2 + divisor, divisor * 2)
