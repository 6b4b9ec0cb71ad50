"""Credits used by compute warehouses, from the metering log. Dates are UTC."""

import calendar
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, greatest, lit, when

from tillstar.functions.numbers import CREDITS_TYPE, sum_or_zero
from tillstar.functions.times import utc_date

_CREDIT_COLUMNS = (
    "credits_used",
    "credits_used_compute",
    "credits_used_cloud_services",
)


def credits_daily(metering: DataFrame, prefix: str) -> DataFrame:
    """Sum daily credits for each warehouse whose name starts with ``prefix``."""
    return (
        metering.filter(col("warehouse_name").startswith(prefix))
        .groupBy("warehouse_name", utc_date("start_time").alias("usage_date"))
        .agg(*(F.sum(name).alias(name) for name in _CREDIT_COLUMNS))
    )


def run_rate(month_to_date: Column, as_of: date) -> Column:
    """Extrapolate the month-to-date daily average to a full-month total."""
    return month_to_date.cast("double") / as_of.day * _days_in_month(as_of)


def credits_to_usd(credits: Column, rate: Decimal) -> Column:
    return credits.cast("double") * float(rate)


def spend_summary(daily_credits: DataFrame, rate: Decimal, as_of: date) -> DataFrame:
    """Return one row with lifetime spend, month-to-date spend and the month's run-rate forecast."""
    total_credits = sum_or_zero("credits_used", CREDITS_TYPE)
    mtd_credits = sum_or_zero(
        when(col("usage_date") >= as_of.replace(day=1), col("credits_used")),
        CREDITS_TYPE,
    )
    forecast = run_rate(mtd_credits, as_of)
    return daily_credits.agg(
        F.min("usage_date").alias("period_start"),
        F.max("usage_date").alias("period_end"),
        lit(rate).cast("decimal(10,2)").alias("credit_rate"),
        total_credits.alias("total_credits"),
        credits_to_usd(total_credits, rate).alias("total_usd"),
        mtd_credits.alias("mtd_credits"),
        credits_to_usd(mtd_credits, rate).alias("mtd_usd"),
        forecast.alias("forecast_credits"),
        credits_to_usd(forecast, rate).alias("forecast_usd"),
    )


def credits_pivot(daily_credits: DataFrame, warehouses: Sequence[str]) -> DataFrame:
    """Pivot credits to one row per date and one column per listed warehouse. The rest go in ``other_warehouses``."""
    pivot_key = when(
        col("warehouse_name").isin(*warehouses), col("warehouse_name")
    ).otherwise("other_warehouses")
    columns = [*warehouses, "other_warehouses"]
    pivoted = (
        daily_credits.withColumn("column", pivot_key)
        .groupBy("usage_date")
        .pivot("column", columns)
        .sum("credits_used")
    )
    return pivoted.select(
        "usage_date",
        *(col(f"`{name}`").cast(CREDITS_TYPE).alias(name.lower()) for name in columns),
    )


def spend_forecast(
    daily_credits: DataFrame, as_of: date, training_days: int = 56
) -> DataFrame:
    """Forecast each warehouse's month-end credits by linear regression on recent complete days, and by run rate.

    Missing days count as 0. They contribute nothing to the least-squares sums, so no gap filling is needed.
    """
    day = col("usage_date")
    credits = col("credits_used")
    training_start = as_of - timedelta(training_days)
    month_start = as_of.replace(day=1)
    is_training = (day >= training_start) & (day < as_of)
    # Doubling the offset from the training window's midpoint makes it an integer, which keeps the sum exact.
    doubled_offset = 2 * datediff(day, lit(training_start)) - (training_days - 1)
    sum_of_squared_offsets = training_days * (training_days**2 - 1) / 12
    slope = (
        sum_or_zero(when(is_training, credits * doubled_offset), "double")
        / 2
        / sum_of_squared_offsets
    )

    stats = (
        daily_credits.groupBy("warehouse_name")
        .agg(
            bool_or(is_training).alias("was_metered"),
            (sum_or_zero(when(is_training, credits), "double") / training_days).alias(
                "mean"
            ),
            slope.alias("slope"),
            sum_or_zero(
                when((day >= month_start) & (day < as_of), credits), "double"
            ).alias("before_today"),
            sum_or_zero(when(day >= month_start, credits), "double").alias(
                "month_to_date"
            ),
        )
        .filter("was_metered")
    )
    day_offsets = range(_days_in_month(as_of) - as_of.day + 1)
    predictions = [
        stats["mean"] + stats.slope * ((training_days + 1) / 2 + offset)
        for offset in day_offsets
    ]
    return stats.select(
        "warehouse_name",
        stats.slope.alias("slope_per_day"),
        sum(
            (greatest(pred, lit(0.0)) for pred in predictions), stats.before_today
        ).alias("trend_forecast_credits"),
        run_rate(stats.month_to_date, as_of).alias("run_rate_forecast_credits"),
    )


def _days_in_month(day: date) -> int:
    return calendar.monthrange(day.year, day.month)[1]
