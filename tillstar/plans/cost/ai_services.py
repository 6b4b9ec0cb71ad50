"""AI service and chatbot costs, computed from the combined usage logs. Dates are UTC."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, date_format, lit, when

from tillstar.functions.labels import translate
from tillstar.functions.numbers import CREDITS_TYPE, ratio_or_zero, sum_or_zero
from tillstar.functions.times import month_start, utc_date
from tillstar.operators.joins import union_with_labels
from tillstar.plans.cost.warehouses import credits_to_usd, run_rate

#: Display name for each billable usage log.
SOURCES = {
    "cli": "Cortex Code CLI",
    "functions": "LLM function (COMPLETE etc.)",
    "analyst": "Cortex Analyst",
    "search": "Cortex Search",
}
#: Prefixes for warehouse and AI source names in the combined spend report.
WAREHOUSE_LABEL = "Warehouse: "
AI_LABEL = "Cortex: "
#: Log names of the tools that the chatbots call.
CHATBOT_TOOLS = ("analyst", "search")


def ai_credits_daily(usage_log: DataFrame) -> DataFrame:
    """Normalize principal, model, tokens and requests across the four billable logs, and aggregate usage by day."""
    log_name = col("log_name")
    user = col("user_name")
    model = col("model_name")
    tokens = col("tokens")
    service = concat("database_name", lit("."), "schema_name", lit("."), "service_name")
    requests = translate(
        log_name, {"cli": 1, "functions": 1, "analyst": col("request_count")}
    )
    return (
        usage_log.filter(log_name.isin(*SOURCES))
        .groupBy(
            translate(log_name, SOURCES).alias("source"),
            translate(
                log_name, {"cli": user, "analyst": user, "search": service}
            ).alias("principal"),
            translate(log_name, {"functions": model, "search": model}).alias(
                "model_name"
            ),
            utc_date("start_time").alias("usage_date"),
        )
        .agg(
            F.sum("credits").alias("credits"),
            F.sum(
                translate(
                    log_name, {"cli": tokens, "functions": tokens, "search": tokens}
                )
            ).alias("tokens"),
            F.sum(requests).alias("request_count"),
        )
    )


def usage_by_source(ai_daily: DataFrame) -> DataFrame:
    return ai_daily.groupBy("source").agg(
        sum_or_zero("credits", CREDITS_TYPE).alias("credits"),
        sum_or_zero("tokens").alias("tokens"),
        sum_or_zero("request_count").alias("requests"),
        col("source")
        .isin([SOURCES[tool] for tool in CHATBOT_TOOLS])
        .alias("is_chatbot_tool"),
    )


def all_compute_daily(warehouse_daily: DataFrame, ai_daily: DataFrame) -> DataFrame:
    """Union the daily warehouse and AI credits without further aggregation."""
    warehouse = concat(lit(WAREHOUSE_LABEL), "warehouse_name")
    service = concat(lit(AI_LABEL), "source")
    warehouses = warehouse_daily.select("usage_date", warehouse, "credits_used")
    services = ai_daily.select("usage_date", service, "credits")
    return warehouses.union(services).toDF("usage_date", "compute_source", "credits")


def agent_daily(usage_log: DataFrame) -> DataFrame:
    """Aggregate chatbot requests, credits and tokens per user and day."""
    return (
        usage_log.filter(col("log_name") == "agent")
        .groupBy("user_name", utc_date("start_time").alias("usage_date"))
        .agg(
            count("*").alias("request_count"),
            F.sum("credits").alias("credits"),
            F.sum("tokens").alias("tokens"),
        )
    )


def agent_usage(chatbot_daily: DataFrame, rate: Decimal) -> DataFrame:
    """Union ``agent_daily`` with its per-user rollup and grand total, adding the cost per request."""
    agg_exprs = [
        sum_or_zero("request_count").alias("request_count"),
        sum_or_zero("credits", CREDITS_TYPE).alias("credits"),
        sum_or_zero("tokens").alias("tokens"),
    ]
    per_user = chatbot_daily.groupBy("user_name").agg(*agg_exprs)
    grains = {
        "user_day": chatbot_daily,
        "user": per_user,
        "total": per_user.agg(count("*").alias("callers"), *agg_exprs),
    }
    return union_with_labels("grain", grains).select(
        "grain",
        "user_name",
        "usage_date",
        "request_count",
        coalesce("callers", lit(1)).alias("distinct_callers"),
        "credits",
        "tokens",
        ratio_or_zero(credits_to_usd(col("credits"), rate), "request_count").alias(
            "usd_per_request"
        ),
    )


def monthly_spend(
    all_compute: DataFrame, chatbot_daily: DataFrame, rate: Decimal, as_of: date
) -> DataFrame:
    """Return monthly platform and chatbot spend in credits and USD. Only the current month is projected."""
    actual = col("actual_credits")
    is_current = col("month") == as_of.replace(day=1)
    estimated = when(is_current, run_rate(actual, as_of)).otherwise(
        actual.cast("double")
    )
    return (
        union_with_labels("scope", {"platform": all_compute, "chatbot": chatbot_daily})
        .groupBy("scope", month_start("usage_date").alias("month"))
        .agg(
            sum_or_zero("credits", CREDITS_TYPE).alias("actual_credits"),
            F.sum("request_count").alias("request_count"),
        )
        .select(
            "scope",
            "month",
            date_format("month", "MMMM yyyy").alias("month_label"),
            is_current.alias("is_current"),
            actual,
            credits_to_usd(actual, rate).alias("actual_usd"),
            estimated.alias("estimated_credits"),
            credits_to_usd(estimated, rate).alias("estimated_usd"),
            "request_count",
        )
    )
