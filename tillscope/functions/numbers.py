"""Helpers for ratios, totals and money. Ratios are doubles, money is decimal, and none produces NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

AMOUNT_TYPE = "decimal(10,2)"
AMOUNT_TOTAL_TYPE = "decimal(20,2)"


def as_double(value: Column | str) -> Column:
    """Cast a column, given by name or as an expression, to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(as_double(numerator), as_double(denominator))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the group's mean of `value`, weighted by `weight`."""
    return safe_divide(F.sum(as_double(value) * as_double(weight)), F.sum(weight))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the group's rows that match `condition`, returning zero if none matches."""
    return zero_if_null(F.sum(when(condition, zero_if_null(value))))


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to `AMOUNT_TOTAL_TYPE`, replacing null with zero."""
    return zero_if_null(amount).cast(AMOUNT_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum the group's monetary amounts, returning zero if there are none."""
    return to_money_total(F.sum(amount))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None).cast("double"))


def round_to_cents(value: Column | str) -> Column:
    """Cast a double to `AMOUNT_TYPE`, rounding ties away from zero. Return null on NaN or overflow."""
    return nan_to_null(value).try_cast(AMOUNT_TYPE)
