"""Sales and loyalty metric and dimension definitions over the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, trunc

from tillstar.functions.numbers import MONEY_TYPE, ratio_or_null
from tillstar.functions.times import local_date, month_start
from tillstar.operators.joins import union_all
from tillstar.operators.metrics import Entity, MetricModel, column_dimensions
from tillstar.operators.ranking import top_n
from tillstar.plans.models.catalog import Models
from tillstar.sources.scratch import materialize


def loyalty_metrics(models: Models) -> MetricModel:
    """Build the metric model. Facts join to the store where they occurred; home store is only a customer attribute."""

    def build_time_dimensions(ts_col: str) -> dict[str, Column]:
        day = local_date(ts_col, models.settings.time_zone)
        return {
            ts_col: col(ts_col),
            "date": day,
            "week": trunc(day, "week"),
            "month": month_start(day),
        }

    stores = Entity(
        "bronze_stores",
        "store_id",
        dimensions=column_dimensions("store_name", "region", "format"),
    )
    customers = Entity(
        "bronze_customers",
        "customer_id",
        dimensions={
            **column_dimensions("tier", "signup_date", "home_store_id"),
            "signup_month": month_start("signup_date"),
        },
        metrics={"customer_count": count("*")},
    )
    transactions = Entity(
        "bronze_transactions",
        "transaction_id",
        dimensions={
            **column_dimensions("store_id", "payment_type"),
            **build_time_dimensions("transaction_ts"),
        },
        metrics={
            "total_sales": F.sum("basket_total").cast(MONEY_TYPE),
            "avg_basket": ratio_or_null(F.sum("basket_total"), count("*")),
            "transaction_count": count("*"),
            "items_sold": F.sum("item_count"),
        },
        parents=[customers, stores],
        sample_from="staging_transactions",
    )
    events = Entity(
        "bronze_loyalty_events",
        "event_id",
        dimensions={
            **column_dimensions("store_id", "event_type"),
            **build_time_dimensions("event_ts"),
        },
        metrics={"event_count": count("*")},
        parents=[stores],
        sample_from="staging_loyalty_events",
    )
    return MetricModel(
        [stores, customers, transactions, events], lambda table: models[table]
    )


def find_leader(
    question: str, df: DataFrame, label_col: str, agg_expr: Column, lowest: bool = False
) -> DataFrame:
    """Return the ``label_col`` group with the highest (or lowest) ``agg_expr``. Ties go to the smallest label."""
    totals = (
        df.filter(col(label_col).isNotNull())
        .groupBy(col(label_col).alias("label"))
        .agg(agg_expr.alias("value"))
    )
    leader = top_n(totals, [asc("value") if lowest else desc("value"), "label"], 1)
    metric_value = col("value").cast("double").alias("metric_value")
    return leader.select(lit(question).alias("question"), "label", metric_value)


def standard_question_leaders(model: MetricModel, workloads: DataFrame) -> DataFrame:
    """Return the leaders for five standard questions. The three sales questions share one scan of the transactions."""
    sales = materialize(
        model.query(
            ["total_sales", "transaction_count"], by=["region", "format", "tier"]
        )
    )
    avg_basket = F.sum("total_sales").cast(MONEY_TYPE) / F.sum("transaction_count")
    return union_all(
        [
            find_leader("region_sales", sales, "region", F.sum("total_sales")),
            find_leader("tier_basket", sales, "tier", avg_basket),
            find_leader("format_basket", sales, "format", avg_basket),
            find_leader(
                "workload_budget", workloads, "workload", F.max("pct_of_budget_used")
            ),
            find_leader(
                "least_credits",
                workloads,
                "workload",
                F.max("credits_used_mtd"),
                lowest=True,
            ),
        ]
    )
