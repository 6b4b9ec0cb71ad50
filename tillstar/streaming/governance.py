"""Streaming queries for warehouse metering, chat messages and security findings."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.labels import first_match
from tillstar.functions.numbers import CREDITS_TYPE, sum_or_zero
from tillstar.functions.times import month_start, utc_date
from tillstar.operators.layout import by_hash
from tillstar.plans.chat.conversations import conversation_index
from tillstar.plans.cost.budgets import (
    QUOTA_ACTIONS,
    has_reached_threshold,
    with_budget,
)
from tillstar.plans.search.findings_index import FindingsIndex
from tillstar.settings import BudgetRule
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake, Table
from tillstar.streaming.sink import start_stream


def quota_alerts_table(lake: Lake) -> Table:
    schema = f"warehouse_name string, month date, credits_used {CREDITS_TYPE}, last_metered_at timestamp, action string"
    return lake.table(
        "live/quota_alerts", key=["warehouse_name", "month"], schema=schema
    )


def conversations_table(lake: Lake) -> Table:
    schema = "conversation_id string, user_name string, title string, created_at timestamp, updated_at timestamp"
    return lake.table(
        "live/conversations", ["conversation_id"], by_hash("conversation_id"), schema
    )


def start_quotas_stream(
    metering_df: DataFrame,
    lake: Lake,
    rules: Sequence[BudgetRule],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the monthly spend and quota action for each budgeted warehouse."""
    credits_used = col("credits_used")
    thresholds_desc = sorted(QUOTA_ACTIONS, reverse=True)
    action = first_match(
        (
            (has_reached_threshold(credits_used, pct), QUOTA_ACTIONS[pct])
            for pct in thresholds_desc
        ),
        "NONE",
    )
    alerts_df = (
        with_budget(metering_df, rules)
        .groupBy(
            "warehouse_name",
            month_start(utc_date("start_time")).alias("month"),
            "credit_quota",
        )
        .agg(
            sum_or_zero("credits_used", CREDITS_TYPE).alias("credits_used"),
            F.max("start_time").alias("last_metered_at"),
        )
        .withColumn("action", action)
        .drop("credit_quota")
    )
    return _upsert_changes(alerts_df, lake, quota_alerts_table, interval)


def start_conversations_stream(
    messages_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the conversation index. The earliest prompt sets the title, even if it is late."""
    return _upsert_changes(
        conversation_index(messages_df), lake, conversations_table, interval
    )


def start_findings_stream(
    findings_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that adds new security findings to the lake's search index."""

    def write_batch(batch_df: DataFrame, txn: Lake) -> None:
        FindingsIndex(txn).add(batch_df)

    return start_stream(
        findings_df,
        lake,
        "findings_index",
        write_batch,
        interval,
        compacted=FindingsIndex(lake).tables,
    )


def _upsert_changes(
    aggregated_df: DataFrame,
    lake: Lake,
    get_table: Callable[[Lake], Table],
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, txn: Lake) -> None:
        # Switch to the lake's session: stateful streams disable AQE, which the table needs to size its files.
        get_table(txn).upsert(materialize(batch_df, txn.spark))

    return start_stream(
        aggregated_df,
        lake,
        get_table(lake).name,
        write_batch,
        interval,
        "update",
        [get_table(lake)],
    )
