"""Compare warehouse credit usage with monthly quotas. Reporting only: nothing here suspends a warehouse."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    when,
    zeroifnull,
)

from tillstar.functions.labels import label_by_threshold, first_match, translate
from tillstar.functions.numbers import CREDITS_TYPE, percent, sum_or_zero
from tillstar.functions.times import (
    timestamp_literal,
    start_of_day,
    month_start,
    utc_date,
)
from tillstar.operators.metrics import Entity, MetricModel, column_dimensions
from tillstar.operators.running import with_running_totals
from tillstar.plans.cost.warehouses import credits_daily
from tillstar.settings import BudgetRule

#: Action to take when monthly spend reaches each percentage of the quota.
QUOTA_ACTIONS = {75: "NOTIFY", 100: "SUSPEND", 110: "SUSPEND_IMMEDIATE"}
#: Budget status and dashboard colour band, keyed by the minimum percentage of quota used.
STATUS_THRESHOLDS = {80: "Warning", 100: "Critical"}
BAND_THRESHOLDS = {50: "warn", 75: "serious", 100: "crit"}

BUDGET_COLUMNS = ("warehouse_name", "workload", "credit_quota")


def with_budget(df: DataFrame, rules: Sequence[BudgetRule]) -> DataFrame:
    """Add ``workload`` and ``credit_quota`` from the first matching rule, dropping warehouses without a budget."""
    cases = [(col("warehouse_name").startswith(rule.prefix), rule) for rule in rules]
    return df.withColumns(
        {
            "workload": first_match((cond, rule.workload) for cond, rule in cases).cast(
                "string"
            ),
            "credit_quota": first_match(
                (cond, rule.credit_quota) for cond, rule in cases
            ).cast("decimal(10,2)"),
        }
    ).filter(col("credit_quota").isNotNull())


def warehouse_budgets(metering: DataFrame, rules: Sequence[BudgetRule]) -> DataFrame:
    """Return the workload and quota of each budgeted warehouse in the metering log."""
    return with_budget(metering.select("warehouse_name").distinct(), rules)


def budget_status(budgets: DataFrame, metering: DataFrame, as_of: date) -> DataFrame:
    """Compare each budget with month-to-date credits. Status is based on the rounded percentage, as displayed."""
    mtd_spend = (
        metering.filter(_is_this_month(as_of))
        .groupBy("warehouse_name")
        .agg(F.sum("credits_used").alias("spent"))
    )
    credits_used = zeroifnull("spent").cast(CREDITS_TYPE)
    pct_used = col("pct_of_budget_used")
    return (
        budgets.join(mtd_spend, "warehouse_name", "left")
        .select(
            *BUDGET_COLUMNS,
            credits_used.alias("credits_used_mtd"),
            greatest(col("credit_quota") - credits_used, lit(0))
            .cast(CREDITS_TYPE)
            .alias("credits_remaining"),
            percent(credits_used, "credit_quota", 1).alias("pct_of_budget_used"),
        )
        .withColumn(
            "budget_status", label_by_threshold(pct_used, STATUS_THRESHOLDS, "Healthy")
        )
        .withColumn(
            "dashboard_band", label_by_threshold(pct_used, BAND_THRESHOLDS, "good")
        )
    )


def has_reached_threshold(credits: Column, threshold_pct: Column | int) -> Column:
    return credits * 100 >= col("credit_quota") * threshold_pct


def quota_crossings(
    metering: DataFrame,
    rules: Sequence[BudgetRule],
    actions: Mapping[int, str] = QUOTA_ACTIONS,
) -> DataFrame:
    """Find when cumulative spend first reached each threshold, per warehouse and month."""
    partition_keys = ["warehouse_name", "month"]
    interval_credits = (
        with_budget(metering, rules)
        .groupBy("warehouse_name", "credit_quota", "start_time")
        .agg(sum_or_zero("credits_used", CREDITS_TYPE).alias("credits"))
        .withColumn("month", month_start(utc_date("start_time")))
    )
    running_totals = with_running_totals(
        interval_credits,
        partition_keys,
        "start_time",
        {"spend": col("credits")},
        block=utc_date("start_time"),
    ).withColumn("spend", col("spend").cast(CREDITS_TYPE))
    threshold = col("threshold_pct")
    return (
        running_totals.withColumn("threshold_pct", explode(lit(list(actions))))
        .filter(has_reached_threshold(col("spend"), threshold))
        .groupBy(
            *partition_keys, threshold, translate(threshold, actions).alias("action")
        )
        .agg(
            F.min("start_time").alias("crossed_at"),
            min_by("spend", "start_time").alias("credits_at_crossing"),
        )
    )


def workload_credits(
    metering: DataFrame,
    rules: Sequence[BudgetRule],
    as_of: date,
    with_total: bool = True,
) -> DataFrame:
    """Return credits and budget usage per workload, plus an optional ``All`` row. Each warehouse quota counts once."""
    per_warehouse = metering.groupBy("warehouse_name").agg(
        F.sum("credits_used").alias("lifetime"),
        F.sum(when(_is_this_month(as_of), col("credits_used"))).alias("this_month"),
    )
    budgeted = with_budget(per_warehouse, rules)
    return (
        (budgeted.rollup("workload") if with_total else budgeted.groupBy("workload"))
        .agg(
            count("*").alias("warehouse_count"),
            F.sum("credit_quota").alias("credit_quota"),
            sum_or_zero("lifetime", CREDITS_TYPE).alias("total_credits"),
            sum_or_zero("this_month", CREDITS_TYPE).alias("credits_used_mtd"),
        )
        .fillna("All", "workload")
        .withColumn(
            "pct_of_budget_used", percent("credits_used_mtd", "credit_quota", 1)
        )
    )


def cost_metrics(
    metering: DataFrame, rules: Sequence[BudgetRule], prefix: str
) -> MetricModel:
    """Build the metric model for warehouse cost. Warehouses without a budget have a null workload."""
    tables = {
        "budgets": warehouse_budgets(metering, rules),
        "daily": credits_daily(metering, prefix),
    }
    budget = Entity(
        "budgets",
        "warehouse_name",
        dimensions=column_dimensions("workload", "credit_quota"),
    )
    usage = Entity(
        "daily",
        "usage_date",
        dimensions={
            **column_dimensions("warehouse_name", "usage_date"),
            "month": month_start("usage_date"),
        },
        metrics={"total_credits": F.sum("credits_used").cast(CREDITS_TYPE)},
        parents=[budget],
    )
    return MetricModel([budget, usage], tables.get)


def _is_this_month(as_of: date) -> Column:
    return col("start_time") >= timestamp_literal(start_of_day(as_of.replace(day=1)))
