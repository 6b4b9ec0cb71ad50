"""Sums, ratios and percentages with explicit null and division-by-zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"
CREDITS_TYPE = "decimal(28,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_or_zero(amount: Column | str, sql_type: str = "bigint") -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount).cast(sql_type), lit(0).cast(sql_type))


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0. A null denominator still returns null."""
    return when(_to_column(denominator) == 0, 0.0).otherwise(
        ratio_or_null(numerator, denominator)
    )


def percent(part: Column | str, total: Column | str, decimal_places: int) -> Column:
    """Return ``part`` as a percentage of a positive ``total``, rounded half up, or null if ``total`` is 0.

    Uses integer division to avoid double rounding, which can push a value into the next band.
    """
    part = _to_column(part)
    total = _to_column(total)
    scale_factor = 10**decimal_places
    rounded = call_function(
        "div", F.abs(part) * (200 * scale_factor) + total, nullif(total * 2, lit(0))
    )
    signed = when(part < 0, -rounded).otherwise(rounded)
    return (signed.cast("decimal(20,0)") / scale_factor).cast(
        f"decimal(20,{decimal_places})"
    )
