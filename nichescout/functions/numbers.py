"""Arithmetic that returns null for undefined results, and deterministic rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort keys are rounded to this precision, as the last digits of double sums depend on row order.
COMPARISON_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, using two comparisons that allow Parquet pushdown.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    column = as_column(value)
    return (column > -math.inf) & (column < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def round_for_comparison(value: Column | str) -> Column:
    """Round to `COMPARISON_DECIMALS` places so that floating-point noise does not break ties."""
    scale = 10.0**COMPARISON_DECIMALS
    return F.rint(as_column(value) * scale) / scale


def format_fixed(value: Column | str, decimals: int) -> Column:
    """Format a number with a fixed number of decimal places and no thousands separators.

    Rounds the double's exact binary value half to even. Spark's `round`, `bround` and
    `format_string` round its shortest decimal representation instead, which can differ near a tie.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", as_column(value), F.lit(pattern))


def format_dollars(value: Column | str) -> Column:
    """Format a dollar amount, e.g. `$9.99`."""
    return F.concat(F.lit("$"), format_fixed(value, 2))


def percent(value: Column | str) -> Column:
    """Format a value on a 0-100 scale as a percentage, e.g. `91.2%`."""
    return F.concat(format_fixed(value, 1), F.lit("%"))


def format_compact_dollars(value: Column | str) -> Column:
    """Format an amount like `$1.23M`, `$45K` or `$999`. The unit is chosen before rounding."""
    amount = as_column(value)
    formatted = (
        F.when(amount >= 1e6, F.concat(format_fixed(amount / 1e6, 2), F.lit("M")))
        .when(amount >= 1e3, F.concat(format_fixed(amount / 1e3, 0), F.lit("K")))
        .otherwise(format_fixed(amount, 0))
    )
    return F.concat(F.lit("$"), formatted)
