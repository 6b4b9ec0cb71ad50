"""Silver layer: one-to-one projections of bronze rows, with business column names and reporting dates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstar.functions.times import timestamp_literal, local_date


def build_stores(bronze_df: DataFrame, now: datetime) -> DataFrame:
    return (
        bronze_df.withColumnRenamed("format", "store_format")
        .drop("ingested_at")
        .select("*", _loaded_at(now))
    )


def build_customers(bronze_df: DataFrame, now: datetime) -> DataFrame:
    return bronze_df.drop("ingested_at").select("*", _loaded_at(now))


def build_transactions(
    bronze_df: DataFrame, time_zone: str, now: datetime
) -> DataFrame:
    return bronze_df.select(
        "transaction_id",
        "store_id",
        "customer_id",
        "transaction_ts",
        local_date("transaction_ts", time_zone).alias("transaction_date"),
        col("basket_total").alias("net_sales_amount"),
        "item_count",
        "payment_type",
        "batch_id",
        _loaded_at(now),
    )


def loyalty_events(bronze_df: DataFrame, time_zone: str, now: datetime) -> DataFrame:
    return bronze_df.select(
        "event_id",
        "customer_id",
        "store_id",
        "event_ts",
        local_date("event_ts", time_zone).alias("event_date"),
        "event_type",
        "reward_id",
        "batch_id",
        _loaded_at(now),
    )


def _loaded_at(now: datetime) -> Column:
    return timestamp_literal(now).alias("loaded_at")
