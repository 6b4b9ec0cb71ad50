"""Sales and loyalty reporting jobs. They read the lake's latest build, falling back to staging if there is none."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar.functions.times import start_of_day
from tillstar.operators.joins import union_all
from tillstar.operators.lookups import lookup
from tillstar.plans.cost.budgets import workload_credits
from tillstar.plans.loyalty import engagement, sales
from tillstar.plans.loyalty.lapse import lapse_scores
from tillstar.plans.loyalty.metric_model import (
    loyalty_metrics,
    standard_question_leaders,
)
from tillstar.plans.models.catalog import BRONZE, Models
from tillstar.session import map_concurrently
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake

LAPSE_HORIZON = timedelta(days=30)


def programme_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the loyalty programme's KPIs as a single row."""
    return engagement.programme_summary(
        *Models.for_reporting(spark, data_dir, settings).layer("bronze").values()
    )


def store_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare stores on signups and redemption rate, including the rate's change over the last four weeks."""
    models = Models.for_reporting(spark, data_dir, settings)
    events = models.pinned_columns(
        "bronze_loyalty_events", "store_id", "event_type", "event_ts"
    )
    return engagement.store_engagement(models["bronze_stores"], events)


def region_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare regions on loyalty signups and redemption rate."""
    models = Models.for_reporting(spark, data_dir, settings)
    return engagement.region_engagement(
        models["bronze_stores"], models["bronze_loyalty_events"]
    )


def segment_behaviour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare basket size and visit frequency between the loyalty tiers and walk-ins."""
    models = Models.for_reporting(spark, data_dir, settings)
    return engagement.segment_behaviour(
        models["bronze_transactions"], models["bronze_customers"], settings.time_zone
    )


def visit_frequency_by_format(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each tier's visit frequency and spend across store formats."""
    models = Models.for_reporting(spark, data_dir, settings)
    formats = models["bronze_stores"].select("store_id", "format")
    staged = models["staging_transactions"]
    transactions = lookup(
        models["bronze_transactions"],
        formats,
        "store_id",
        "transaction_id",
        sample_from=staged,
    )
    return engagement.segment_behaviour(
        transactions, models["bronze_customers"], settings.time_zone, by=["format"]
    )


def loyalty_dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the dashboard's four result sets from one bronze snapshot, and return their metrics in long format."""
    models = Models.for_reporting(spark, data_dir, settings).pin(*BRONZE)
    stores, customers, transactions, events = models.layer("bronze").values()
    sections = {
        "summary": (
            lit("all"),
            engagement.programme_summary(stores, customers, transactions, events),
        ),
        "stores": (col("store_id"), engagement.store_engagement(stores, events)),
        "regions": (col("region"), engagement.region_engagement(stores, events)),
        "segments": (
            col("segment"),
            engagement.segment_behaviour(transactions, customers, settings.time_zone),
        ),
    }
    lake = Lake(spark, settings.lake_dir)

    def refresh_section(section: str) -> DataFrame:
        item_col, report = sections[section]
        return _unpivot_metrics(
            section, item_col, lake.publish(f"loyalty_dashboard/{section}", report)
        )

    return union_all(map_concurrently(spark, refresh_section, sections))


def sales_metrics_by_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the named sales metrics by region, format, current tier, payment type and month."""
    return loyalty_metrics(Models.for_reporting(spark, data_dir, settings)).query(
        ["total_sales", "avg_basket", "transaction_count"],
        by=["region", "format", "tier", "payment_type", "month"],
    )


def cross_fact_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales and event metrics by their shared dimensions, avoiding join fan-out."""
    return loyalty_metrics(Models.for_reporting(spark, data_dir, settings)).query(
        ["total_sales", "transaction_count", "event_count"],
        by=["region", "format", "month"],
    )


def customer_count_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count enrolled customers by tier, home store and signup month."""
    return loyalty_metrics(Models.for_reporting(spark, data_dir, settings)).query(
        ["customer_count"], by=["tier", "home_store_id", "signup_month"]
    )


def metric_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top or bottom group for five standard questions about sales and cost."""
    metering = read_input(spark, data_dir, "warehouse_metering")
    workloads = workload_credits(
        metering, settings.budget_rules, settings.as_of, with_total=False
    )
    return standard_question_leaders(
        loyalty_metrics(Models.for_reporting(spark, data_dir, settings)), workloads
    )


def data_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report current-month coverage, history length and freshness of the transactions."""
    return sales.data_coverage(
        Models.for_reporting(spark, data_dir, settings)["silver_transactions"],
        settings.as_of,
    )


def sales_by_tier_at_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly sales by the customer's tier at purchase time and their current tier."""
    models = Models.for_reporting(spark, data_dir, settings)
    return sales.sales_by_tier_at_purchase(
        models["silver_transactions"],
        models["customer_snapshot"],
        models["bronze_customers"],
        settings.calendar,
        sample_from=models["staging_transactions"],
    )


def trading_pattern(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report transaction volume and sales by store format, weekday and hour."""
    models = Models.for_reporting(spark, data_dir, settings)
    return sales.trading_pattern(
        models["fact_sales_transaction"],
        models["dim_date"],
        models["dim_time"],
        models["dim_store"],
    )


def approx_loyalty_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers per store, per region and chain-wide, monthly and overall."""
    models = Models.for_reporting(spark, data_dir, settings)
    return sales.loyalty_reach(
        models["bronze_transactions"], models["bronze_stores"], settings.time_zone
    )


def customer_lapse_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each customer's 30-day lapse risk at the latest cutoff whose outcome is known."""
    transactions = Models.for_reporting(spark, data_dir, settings)[
        "bronze_transactions"
    ]
    return lapse_scores(
        transactions, start_of_day(settings.as_of) - LAPSE_HORIZON, LAPSE_HORIZON
    )


def _unpivot_metrics(section: str, item_col: Column, report: DataFrame) -> DataFrame:
    """Unpivot a report's metric columns into one row per item and metric."""
    metrics = [
        name
        for name, dtype in report.dtypes
        if dtype in ("bigint", "double") and name != "store_id"
    ]
    labelled = report.select(
        lit(section).alias("section"), item_col.cast("string").alias("item"), *metrics
    )
    return labelled.unpivot(["section", "item"], metrics, "metric", "metric_value")
