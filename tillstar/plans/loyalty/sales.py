"""Sales reports by time, location and customer segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from tillstar.functions.numbers import MONEY_TYPE, ratio_or_null
from tillstar.functions.times import local_date, month_start
from tillstar.operators.lookups import point_in_time_lookup
from tillstar.plans.loyalty.engagement import WALK_IN

#: HyperLogLog precision (log2 of the register count), giving a standard error of about 0.8%.
SKETCH_BITS = 14


def data_coverage(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return coverage of the ``as_of`` month, history length and freshness for the silver transactions."""
    day = col("transaction_date")
    distinct_days = transactions.select(day).distinct()
    return distinct_days.agg(
        count_if(month_start(day) == as_of.replace(day=1)).alias(
            "days_with_data_this_month"
        ),
        F.min(day).alias("first_date"),
        F.max(day).alias("latest_date"),
        datediff(F.max(day), F.min(day)).alias("history_days"),
        datediff(lit(as_of), F.max(day)).alias("days_since_latest"),
    )


def sales_by_tier_at_purchase(
    transactions: DataFrame,
    customer_history: DataFrame,
    customers: DataFrame,
    date_range: tuple[date, date],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate monthly sales by the customer's tier at purchase time and their current tier.

    Uses silver transactions because the sales fact loses the customer ID when its dimension lookup finds no match.
    """
    versions = customer_history.select(
        "customer_id", col("tier").alias("tier_at_purchase"), "valid_from", "valid_to"
    )
    in_range_df = transactions.filter(col("transaction_date").between(*date_range))
    per_customer = (
        point_in_time_lookup(
            in_range_df,
            versions,
            "customer_id",
            "transaction_ts",
            "transaction_id",
            sample_from,
        )
        .groupBy(
            "customer_id",
            month_start("transaction_date").alias("month"),
            "tier_at_purchase",
        )
        .agg(
            count("*").alias("visits"),
            F.sum("net_sales_amount").alias("sales"),
            F.sum("item_count").alias("items"),
        )
    )
    fallback_tier = when(col("customer_id").isNull(), WALK_IN).otherwise("Unknown")
    return (
        per_customer.join(
            customers.select("customer_id", "tier"), "customer_id", "left"
        )
        .groupBy(
            "month",
            coalesce("tier_at_purchase", fallback_tier).alias("tier_at_purchase"),
            coalesce("tier", fallback_tier).alias("current_tier"),
        )
        .agg(
            F.sum("visits").alias("transactions"),
            F.sum("sales").cast(MONEY_TYPE).alias("net_sales"),
            F.sum("items").alias("items_sold"),
        )
    )


def loyalty_reach(
    transactions: DataFrame, stores: DataFrame, time_zone: str
) -> DataFrame:
    """Return exact visits and approximate distinct customers per store, region and chain, monthly and all-time.

    Transactions are scanned once into a HyperLogLog sketch per store and month, then unioned to produce all six grains.
    """
    sketches = (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy(
            "store_id",
            month_start(local_date("transaction_ts", time_zone)).alias("month"),
        )
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
        .join(stores.select("store_id", "region"), "store_id")
    )
    grains = [
        [*location, *period]
        for location in (["store_id"], ["region"], [])
        for period in (["month"], [])
    ]
    level = (
        when(grouping("store_id") == 0, "store")
        .when(grouping("region") == 0, "region")
        .otherwise("chain")
    )
    return (
        sketches.groupingSets(grains, "store_id", "region", "month")
        .agg(
            level.alias("level"),
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("level", "store_id", "region", "month", "visits", "approx_customers")
    )


def trading_pattern(
    sales: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Aggregate transactions and sales by store format, weekday and local hour, to plan staffing and opening hours."""
    return (
        sales.join(
            dim_date.withColumnRenamed("date_key", "transaction_date_key"),
            "transaction_date_key",
        )
        .join(
            dim_time.withColumnRenamed("time_key", "transaction_time_key"),
            "transaction_time_key",
        )
        .groupBy("store_key", "day_of_week", "day_name", "hour_24")
        .agg(count("*").alias("visits"), F.sum("net_sales_amount").alias("sales"))
        .join(dim_store, "store_key")
        .groupBy("store_format", "day_of_week", "day_name", "hour_24")
        .agg(
            F.sum("visits").alias("transactions"),
            F.sum("sales").cast(MONEY_TYPE).alias("net_sales"),
            ratio_or_null(F.sum("sales"), F.sum("visits")).alias("average_basket"),
        )
    )
