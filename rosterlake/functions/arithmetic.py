"""Null-aware arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if an operand is null or the divisor is zero."""
    return try_divide(numerator, denominator)


def clip_upper(value: Column, limit: float) -> Column:
    """Cap a value at ``limit``. Unlike ``least``, this preserves nulls."""
    return when(value > limit, limit).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, for counts and totals over empty groups."""
    return coalesce(value, lit(0))
