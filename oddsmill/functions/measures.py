"""Aggregates and ratios shared by several marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    try_mod,
    when,
)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator for decimals, or null if the denominator is 0.

    The result is rounded to 2 places, half away from zero. Spark rounds a decimal quotient to a
    fixed scale, so a value just below a tie could be rounded twice. Subtracting the remainder
    first makes the division exact.
    """
    dividend = F.abs(numerator) * 20_000 + F.abs(denominator)
    divisor = F.abs(denominator) * 2
    hundredths = try_divide(dividend - try_mod(dividend, divisor), divisor)
    sign = when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return (hundredths.cast("decimal(30,0)") * sign / 100).cast("decimal(30,2)")


def leader(name_col: str, value_col: str) -> Column:
    """Return the `name_col` with the group's highest non-null `value_col`; the smallest on ties."""
    sort_key = struct((-col(value_col)).alias("lead"), col(name_col))
    return F.min(when(col(value_col).isNotNull(), sort_key))[name_col]


def log_odds(probability: Column) -> Column:
    """Return ln(p / (1 - p)), with p clamped to at least one price tick away from 0 and 1."""
    clamped = least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
    return log(clamped / (1 - clamped))


def clamped_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating negative and null values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))
