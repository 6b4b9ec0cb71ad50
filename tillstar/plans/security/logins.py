"""Login reports. Dates are UTC. ``is_success`` values other than ``YES`` and ``NO`` are neither success nor failure."""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from tillstar.functions.times import timestamp_literal, utc_date
from tillstar.operators.ranking import top_n


def filter_recent(logins: DataFrame, now: datetime, days: int) -> DataFrame:
    return logins.filter(
        col("event_timestamp") >= timestamp_literal(now - timedelta(days))
    )


def get_latest_attempts(
    logins: DataFrame, users: Sequence[str], prefix: str, limit: int
) -> DataFrame:
    """Return the latest attempts by ``users`` and by any user whose name starts with the case-insensitive ``prefix``."""
    user_name = col("user_name")
    detail_cols = ["user_name", "is_success", "reported_client_type"]
    matching_logins = logins.filter(
        user_name.isin(*users) | user_name.rlike(rf"(?iu)\A{re.escape(prefix)}")
    )
    latest = top_n(
        matching_logins,
        [desc("event_timestamp"), *map(asc_nulls_last, detail_cols)],
        limit,
    )
    return latest.select("position", "event_timestamp", *detail_cols)


def count_daily_failures(logins: DataFrame) -> DataFrame:
    """Count failed logins per user and day. Many source IPs for one user indicate a brute-force attack."""
    return (
        logins.filter(col("is_success") == "NO")
        .groupBy("user_name", utc_date("event_timestamp").alias("login_date"))
        .agg(
            count("*").alias("failed_attempts"),
            count_distinct("client_ip").alias("distinct_source_ips"),
        )
    )


def aggregate_daily_activity(logins: DataFrame) -> DataFrame:
    return logins.groupBy(utc_date("event_timestamp").alias("login_date")).agg(
        count_if(col("is_success") == "YES").alias("success_count"),
        count_if(col("is_success") == "NO").alias("failed_count"),
    )


def summarize_failures(logins: DataFrame) -> DataFrame:
    """Return one row with counts of failed logins and their distinct non-null users, and the date range of all attempts."""
    is_failure = col("is_success") == "NO"
    return logins.agg(
        count_if(is_failure).alias("failed_logins_30d"),
        count_distinct(when(is_failure, col("user_name"))).alias("failed_login_users"),
        utc_date(F.min("event_timestamp")).alias("period_start"),
        utc_date(F.max("event_timestamp")).alias("period_end"),
    )
