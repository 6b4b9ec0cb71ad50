"""Dimension tables of the star schema."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    dayname,
    dayofmonth,
    floor,
    lit,
    month,
    monthname,
    quarter,
    unix_micros,
    weekday,
    weekofyear,
    when,
    year,
)

from tillstar.functions.keys import (
    NOT_APPLICABLE_KEY,
    UNKNOWN_KEY,
    date_key,
    surrogate_key,
    time_key,
)
from tillstar.functions.times import timestamp_literal
from tillstar.operators.joins import union_all
from tillstar.sources.inputs import create_literal_df

MIN_VALID_FROM = datetime(1900, 1, 1, tzinfo=UTC)
MAX_VALID_TO = datetime(9999, 12, 31, tzinfo=UTC)


def build_dim_customer(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension. ``valid_from`` is the snapshot time, not the time of the change."""
    versions = history.select(
        surrogate_key(col("customer_id"), unix_micros("valid_from")).alias(
            "customer_key"
        ),
        "customer_id",
        "signup_date",
        "tier",
        "home_store_id",
        "valid_from",
        coalesce("valid_to", timestamp_literal(MAX_VALID_TO)).alias("valid_to"),
        col("valid_to").isNull().alias("is_current"),
        lit("snapshot_observed").alias("tier_effective_source"),
        lit("unknown_between_dbt_runs").alias("tier_effective_precision"),
    )
    standard_members = _standard_members(history.sparkSession).select(
        col("key").alias("customer_key"),
        timestamp_literal(MIN_VALID_FROM).alias("valid_from"),
        timestamp_literal(MAX_VALID_TO).alias("valid_to"),
        lit(True).alias("is_current"),
        lit("standard_member").alias("tier_effective_source"),
        lit("not_applicable").alias("tier_effective_precision"),
    )
    return union_all([versions, standard_members])


def store(silver_stores: DataFrame) -> DataFrame:
    """Build the store dimension, with one row per store holding its current attributes.

    The surrogate key is stable across store renames. It is on every fact row and is not sensitive, so it is not hashed.
    """
    stores = silver_stores.select(
        concat(lit("S"), col("store_id").cast("string")).alias("store_key"),
        "store_id",
        "store_name",
        "region",
        "store_format",
        "opened_date",
    )
    return union_all(
        [
            stores,
            _standard_members(silver_stores.sparkSession).toDF(
                "store_key", "store_name"
            ),
        ]
    )


def build_dim_reward(spark: SparkSession) -> DataFrame:
    """Build the reward dimension. It has only the standard members, since no source provides a reward catalog."""
    return _standard_members(spark).select(
        col("key").alias("reward_key"),
        lit(None).cast("bigint").alias("reward_id"),
        col("name").alias("reward_name"),
        col("name").alias("reward_type"),
        lit(None).cast("bigint").alias("points_required"),
    )


def calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Build the date dimension, with one row per day. Weeks and weekdays use ISO numbering (Monday is 1)."""
    day = date_add(lit(first), col("id").cast("int"))
    return spark.range((last - first).days + 1, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        dayname(day).alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def build_dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row per minute of the day."""
    minute_of_day = col("id").cast("int")
    return spark.range(24 * 60, numPartitions=1).select(
        minute_of_day.alias("minute_of_day"),
        time_key(minute_of_day).alias("time_key"),
        floor(minute_of_day / 60).cast("int").alias("hour_24"),
        (minute_of_day % 60).alias("minute"),
        when(minute_of_day < 12 * 60, "AM").otherwise("PM").alias("period"),
    )


def _standard_members(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark,
        [(UNKNOWN_KEY, "Unknown"), (NOT_APPLICABLE_KEY, "Not Applicable")],
        "key string, name string",
    )
