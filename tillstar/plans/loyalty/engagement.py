"""Loyalty dashboard reports built from bronze. Redemption rate is redeems per earn, or 0 if there are no earns."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    unix_micros,
)

from tillstar.functions.numbers import ratio_or_null, ratio_or_zero
from tillstar.functions.times import local_date
from tillstar.operators.joins import drill_across

WALK_IN = "Walk-in"


def programme_summary(
    stores: DataFrame, customers: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the programme's KPIs as a single row, scanning each table once. Every customer counts as a signup."""
    sales = transactions.agg(
        count("*").alias("n_transactions"),
        F.min("transaction_ts").alias("txn_date_min"),
        F.max("transaction_ts").alias("txn_date_max"),
        ratio_or_zero(count("customer_id"), count("*")).alias("loyalty_txn_share"),
        ratio_or_null(F.sum("basket_total"), count("*")).alias("avg_basket_all"),
    )
    loyalty = events.agg(
        count("*").alias("n_events"),
        F.min("event_ts").alias("event_date_min"),
        F.max("event_ts").alias("event_date_max"),
        _count_events("earn").alias("total_earns"),
        _count_events("redeem").alias("total_redeems"),
        _redemption_rate().alias("overall_rr"),
        count_distinct("reward_id").alias("n_distinct_rewards"),
    )
    row_counts = [
        stores.agg(count("*").alias("n_stores")),
        customers.agg(count("*").alias("n_customers")),
    ]
    return drill_across([*row_counts, sales, loyalty]).select(
        *("n_stores", "n_customers", "n_transactions", "n_events"),
        *("txn_date_min", "txn_date_max", "event_date_min", "event_date_max"),
        col("n_customers").alias("total_signups"),
        *(
            "total_earns",
            "total_redeems",
            "overall_rr",
            "loyalty_txn_share",
            "n_distinct_rewards",
            "avg_basket_all",
        ),
    )


def store_engagement(
    stores: DataFrame, events: DataFrame, period: timedelta = timedelta(days=28)
) -> DataFrame:
    """Return each store's signups and its redemption rate overall, in the latest ``period`` and in the prior one.

    Periods count back from the latest event. Events count at the store where they occurred; no events means null rates.
    """
    latest_event_ts = events.agg(F.max("event_ts")).scalar()
    age_micros = unix_micros(latest_event_ts) - unix_micros("event_ts")
    periods_ago = call_function(
        "div", age_micros, lit(period // timedelta(microseconds=1))
    )
    activity = (
        events.withColumn("periods_ago", periods_ago)
        .groupBy("store_id")
        .agg(
            _count_events("signup").alias("signups"),
            _count_events("earn").alias("earns"),
            _count_events("redeem").alias("redeems"),
            _redemption_rate().alias("rr"),
            _redemption_rate(col("periods_ago") == 0).alias("rr_recent"),
            _redemption_rate(col("periods_ago") == 1).alias("rr_prior"),
        )
    )
    return (
        stores.select("store_id", "store_name", "region", "format")
        .join(activity, "store_id", "left")
        .fillna(0, ["signups", "earns", "redeems"])
        .withColumn("rr_delta", col("rr_recent") - col("rr_prior"))
    )


def region_engagement(stores: DataFrame, events: DataFrame) -> DataFrame:
    """Return signups and redemption rate for each region with at least one signup."""
    event_types = ("signup", "earn", "redeem")
    return (
        events.groupBy("store_id")
        .agg(
            *(_count_events(event_type).alias(event_type) for event_type in event_types)
        )
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("region")
        .agg(
            F.sum("signup").alias("signups"),
            ratio_or_zero(F.sum("redeem"), F.sum("earn")).alias("rr"),
        )
        .filter(col("signups") > 0)
    )


def segment_behaviour(
    transactions: DataFrame,
    customers: DataFrame,
    time_zone: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return basket size and visit frequency per current tier and for walk-ins, within each ``by`` group.

    Customers are counted in every group they purchased in. Frequency uses the date range of all transactions.
    """
    per_customer = transactions.groupBy(*by, "customer_id").agg(
        count("*").alias("visits"),
        F.sum("basket_total").alias("sales"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )
    per_segment = (
        per_customer.join(
            customers.select("customer_id", "tier"), "customer_id", "left"
        )
        .groupBy(*by, coalesce("tier", lit(WALK_IN)).alias("segment"))
        .agg(
            F.sum("visits").alias("transactions"),
            ratio_or_null(F.sum("sales"), F.sum("visits")).alias("avg_basket"),
            count("customer_id").alias("distinct_customers"),
            local_date(F.min("first_ts"), time_zone).alias("first_date"),
            local_date(F.max("last_ts"), time_zone).alias("last_date"),
        )
    )
    # An unpartitioned window is safe here: the aggregated report has only four segments per group.
    global_window = Window.partitionBy()
    days = (
        datediff(
            F.max("last_date").over(global_window),
            F.min("first_date").over(global_window),
        )
        + 1
    )
    frequency = ratio_or_null("transactions", "distinct_customers") / (days / 30)
    return per_segment.withColumn("visits_per_30d", frequency).drop(
        "first_date", "last_date"
    )


def _count_events(event_type: str, condition: Column | bool = True) -> Column:
    return count_if((col("event_type") == event_type) & condition)


def _redemption_rate(condition: Column | bool = True) -> Column:
    return ratio_or_zero(
        _count_events("redeem", condition), _count_events("earn", condition)
    )
