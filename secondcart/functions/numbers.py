"""Null-aware arithmetic. A missing number is always null, never NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def as_column(value: str | Column) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: str | Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    # Spark orders NaN above infinity, so this one comparison rejects it too.
    return F.when(F.abs(number) < math.inf, number)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        *[as_column(term).cast("double") for term in (numerator, denominator)]
    )


def zero_if_null(value: str | Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def at_most(value: str | Column, limit: float) -> Column:
    """Clip the value to an upper ``limit``. Unlike ``least``, this preserves nulls."""
    return F.when(as_column(value) > limit, limit).otherwise(as_column(value))


def clip_lower(value: str | Column, limit: float) -> Column:
    """Clip the value to a lower ``limit``. Unlike ``greatest``, this preserves nulls."""
    return F.when(as_column(value) < limit, limit).otherwise(as_column(value))


def money_sum(amount: str | Column, zero_if_empty: bool = True) -> Column:
    """Sum a group's non-null amounts as an exact decimal."""
    total = F.sum(amount)
    return (zero_if_null(total) if zero_if_empty else total).cast(MONEY_TYPE)
