"""Locale-independent number formatting with half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit

from tillscope.functions.numbers import as_double, safe_divide


def format_fixed(value: Column | str, scale: int) -> Column:
    """Format a number with exactly `scale` decimal places, e.g. 0.0312. Zero is never signed."""
    return bround(value, scale).cast(f"decimal(38,{scale})").cast("string")


def format_dollars(value: Column | str) -> Column:
    """Format an amount in dollars, e.g. $0.47."""
    return concat(lit("$"), format_fixed(value, 2))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a percentage, e.g. 41.07%. Scaling before dividing keeps rounding ties exact."""
    return concat(
        format_fixed(safe_divide(as_double(numerator) * 100, denominator), 2), lit("%")
    )
