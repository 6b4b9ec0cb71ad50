"""Data marts. Each fact table is aggregated to the mart's grain before it is joined to another."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillstar.functions.keys import UNKNOWN_KEY, is_real_member, pack_key
from tillstar.functions.numbers import MONEY_TYPE, ratio_or_null
from tillstar.operators.joins import drill_across, join_null_safe

SPEND_WINDOWS_DAYS = (30, 60, 90)
#: Maximum days since a customer's last activity for the active and at-risk statuses, respectively.
ACTIVE_DAYS, AT_RISK_DAYS = 30, 90

_EVENT_MEASURES = {
    "signups": "signup_count",
    "earn_events": "earn_count",
    "redemptions": "redeem_count",
    "tier_changes": "tier_change_count",
}


def store_daily_performance(
    sales: DataFrame, events: DataFrame, dim_date: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Aggregate sales and loyalty activity per known store and day. Both ratios are null on days without sales."""
    daily_sales = sales.groupBy(
        col("transaction_date_key").alias("date_key"), "store_key"
    ).agg(
        F.sum("transaction_count").alias("transactions"),
        F.sum("net_sales_amount").alias("sales"),
        F.sum("loyalty_identified_transaction_count").alias("identified"),
        count_distinct(
            when(is_real_member("customer_key"), pack_key("customer_key"))
        ).alias("customers"),
    )
    daily_events = events.groupBy(
        col("event_date_key").alias("date_key"), "store_key"
    ).agg(
        *(F.sum(count_col).alias(name) for name, count_col in _EVENT_MEASURES.items())
    )
    return (
        drill_across([daily_sales, daily_events], ["date_key", "store_key"])
        .join(dim_date.select("date_key", "full_date"), "date_key")
        .join(dim_store.filter(is_real_member("store_key")), "store_key")
        .select(
            col("full_date").alias("performance_date"),
            "store_id",
            "store_name",
            "region",
            zeroifnull("transactions").alias("total_transactions"),
            zeroifnull("sales").cast(MONEY_TYPE).alias("net_sales"),
            ratio_or_null("sales", "transactions").alias("average_basket"),
            zeroifnull("identified").alias("identified_loyalty_transactions"),
            ratio_or_null("identified", "transactions").alias("loyalty_scan_rate"),
            zeroifnull("customers").alias("distinct_loyalty_customers"),
            *(zeroifnull(name).alias(name) for name in _EVENT_MEASURES),
        )
    )


def customer_loyalty_activity(
    dim_customer: DataFrame, transactions: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return each current customer's recent spend, visits and status by surrogate key, omitting ``customer_id``.

    Reads silver rather than the fact tables to include purchases that match an earlier customer version or none.
    """
    amount = col("net_sales_amount")
    window_filters = {
        days: col("transaction_date") >= as_of - timedelta(days)
        for days in SPEND_WINDOWS_DAYS
    }
    purchase_metrics = (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first_transaction_date"),
            F.max("transaction_date").alias("latest_transaction_date"),
            *(
                F.sum(when(in_window, amount)).alias(f"sales_{days}")
                for days, in_window in window_filters.items()
            ),
            *(
                count_if(in_window).alias(f"visits_{days}")
                for days, in_window in window_filters.items()
            ),
        )
    )
    loyalty_metrics = events.groupBy("customer_id").agg(
        F.max("event_date").alias("latest_event_date"),
        count_if(col("event_type") == "earn").alias("earns"),
        count_if(col("event_type") == "redeem").alias("redeems"),
    )

    spend_cols = []
    for days in SPEND_WINDOWS_DAYS:
        spend_cols.append(
            zeroifnull(f"sales_{days}").cast(MONEY_TYPE).alias(f"sales_last_{days}d")
        )
        spend_cols.append(zeroifnull(f"visits_{days}").alias(f"visits_last_{days}d"))
    latest_date_cols = ["latest_transaction_date", "latest_event_date"]
    latest_activity = greatest(
        *(coalesce(date_col, "signup_date") for date_col in latest_date_cols)
    )
    inactive_days = datediff(lit(as_of), latest_activity)
    status = (
        when(coalesce(*latest_date_cols).isNull(), "joined_never_active")
        .when(inactive_days <= ACTIVE_DAYS, "active")
        .when(inactive_days <= AT_RISK_DAYS, "at_risk")
        .otherwise("dormant")
    )
    return (
        dim_customer.filter(col("is_current") & col("customer_id").isNotNull())
        .join(purchase_metrics, "customer_id", "left")
        .join(loyalty_metrics, "customer_id", "left")
        .select(
            "customer_key",
            "tier",
            "signup_date",
            "first_transaction_date",
            *latest_date_cols,
            *spend_cols,
            zeroifnull("earns").alias("earn_count"),
            zeroifnull("redeems").alias("redeem_count"),
            latest_activity.alias("latest_activity_date"),
            inactive_days.alias("days_since_latest_activity"),
            status.alias("customer_status"),
        )
    )


def reward_redemption_daily(
    events: DataFrame, dim_store: DataFrame, date_range: tuple[date, date]
) -> DataFrame:
    """Redemptions per calendar day, store and reward. Those without a store stay, under Not Applicable.

    It needs no customer version, so it reads silver rather than the fact.
    """
    daily_redemptions = (
        events.filter(
            (col("event_type") == "redeem") & col("event_date").between(*date_range)
        )
        .groupBy(col("event_date").alias("redemption_date"), "store_id", "reward_id")
        .agg(count("*").alias("redemption_count"))
    )
    enriched_df = join_null_safe(
        daily_redemptions,
        dim_store.filter(col("store_key") != UNKNOWN_KEY),
        ["store_id"],
    )
    return enriched_df.select(
        "redemption_date", "store_id", "store_name", "reward_id", "redemption_count"
    )
