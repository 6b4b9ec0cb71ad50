"""Jobs that read the ``warehouse_metering``, ``query_history`` and ``ai_service_log`` usage logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions.times import timestamp_literal, start_of_day
from tillstar.plans.cost import ai_services, attribution, budgets, warehouses
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake

PIVOT_DAYS = 7
FORECAST_TRAINING_DAYS = 56


def warehouse_credits_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum daily credit usage for each of the platform's compute warehouses."""
    return warehouses.credits_daily(
        read_input(spark, data_dir, "warehouse_metering"), settings.warehouse_prefix
    )


def budget_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert quotas into the budget table and compare each with its warehouse's month-to-date credits."""
    metering = read_input(spark, data_dir, "warehouse_metering")
    budget_table = Lake(spark, settings.lake_dir).table(
        "warehouse_budgets", key=["warehouse_name"]
    )
    budget_table.upsert(budgets.warehouse_budgets(metering, settings.budget_rules))
    return budgets.budget_status(budget_table.read(), metering, settings.as_of)


def quota_crossings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find when each warehouse's cumulative monthly spend first reached its notify and suspend thresholds."""
    return budgets.quota_crossings(
        read_input(spark, data_dir, "warehouse_metering"), settings.budget_rules
    )


def workload_credit_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return credits and the percentage of budget used per workload and for the whole platform."""
    metering = read_input(spark, data_dir, "warehouse_metering")
    return budgets.workload_credits(metering, settings.budget_rules, settings.as_of)


def workload_credits_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Query the ``total_credits`` metric by workload and day; unbudgeted spend has a null workload."""
    metering = read_input(spark, data_dir, "warehouse_metering")
    model = budgets.cost_metrics(
        metering, settings.budget_rules, settings.warehouse_prefix
    )
    return model.query(["total_credits"], by=["workload", "usage_date"])


def spend_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lifetime and month-to-date warehouse spend, with a month-end forecast."""
    daily_credits = warehouse_credits_daily(spark, data_dir, settings)
    return warehouses.spend_summary(daily_credits, settings.credit_rate, settings.as_of)


def credits_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the past week's credits, with dates as rows and warehouses as columns."""
    return warehouses.credits_pivot(
        _read_recent_daily_credits(spark, data_dir, settings, PIVOT_DAYS),
        settings.main_warehouses,
    )


def warehouse_spend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each warehouse's month-end credits using both a linear trend and the run rate."""
    daily_credits = _read_recent_daily_credits(
        spark, data_dir, settings, FORECAST_TRAINING_DAYS
    )
    return warehouses.spend_forecast(
        daily_credits, settings.as_of, FORECAST_TRAINING_DAYS
    )


def query_cost_by_role(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute query counts, execution time and service credits to roles, per day and over the lookback window."""
    queries = read_input(spark, data_dir, "query_history")
    return attribution.cost_by_role(
        queries, settings.warehouse_prefix, settings.as_of, settings.recent_days
    )


def query_cost_by_user(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute compute credits to users, per day and over the lookback window."""
    queries = read_input(spark, data_dir, "query_history")
    return attribution.cost_by_user(
        queries, settings.warehouse_prefix, settings.as_of, settings.recent_days
    )


def ai_credits_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize four AI usage logs with different schemas into one daily table of credits, tokens and requests."""
    return ai_services.ai_credits_daily(read_input(spark, data_dir, "ai_service_log"))


def ai_usage_by_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the lifetime credits, tokens and requests of each AI service."""
    return ai_services.usage_by_source(ai_credits_daily(spark, data_dir, settings))


def all_compute_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union warehouse and AI credits into one daily spend table."""
    warehouse_daily = warehouse_credits_daily(spark, data_dir, settings)
    return ai_services.all_compute_daily(
        warehouse_daily, ai_credits_daily(spark, data_dir, settings)
    )


def monthly_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly platform and chatbot spend in credits and USD, projecting the current month."""
    platform_daily = all_compute_daily(spark, data_dir, settings)
    chatbot_daily = ai_services.agent_daily(
        read_input(spark, data_dir, "ai_service_log")
    )
    return ai_services.monthly_spend(
        platform_daily, chatbot_daily, settings.credit_rate, settings.as_of
    )


def agent_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report chatbot requests, tokens and cost per user and day, per user, and overall."""
    chatbot_daily = ai_services.agent_daily(
        read_input(spark, data_dir, "ai_service_log")
    )
    return ai_services.agent_usage(chatbot_daily, settings.credit_rate)


def _read_recent_daily_credits(
    spark: SparkSession, data_dir: str, settings: Settings, days: int
) -> DataFrame:
    """Read daily credits starting ``days`` days ago, filtering on the raw timestamp to allow predicate pushdown."""
    cutoff = timestamp_literal(start_of_day(settings.as_of - timedelta(days)))
    metering = read_input(spark, data_dir, "warehouse_metering").filter(
        col("start_time") >= cutoff
    )
    return warehouses.credits_daily(metering, settings.warehouse_prefix)
