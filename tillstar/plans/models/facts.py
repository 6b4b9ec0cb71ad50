"""Fact tables of the star schema. Failed lookups map to Unknown or Not Applicable, so no rows are dropped."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillstar.contract import Dataset
from tillstar.functions.keys import (
    NOT_APPLICABLE_KEY,
    UNKNOWN_KEY,
    UNKNOWN_DATE_KEY,
    date_key,
    is_real_member,
    time_key,
)
from tillstar.functions.times import local_minute_of_day
from tillstar.operators.joins import union_all
from tillstar.operators.layout import is_broadcastable
from tillstar.operators.lookups import lookup, point_in_time_lookup

EVENT_TYPES = ("signup", "earn", "redeem", "tier_change")


def with_dimension_keys(
    df: DataFrame,
    dataset: Dataset,
    dim_store: DataFrame,
    dim_customer: DataFrame,
    staged_df: DataFrame | None = None,
    is_materialized: bool = False,
) -> DataFrame:
    """Add ``store_key`` and the point-in-time ``customer_key`` to silver rows. Unmatched keys are null.

    ``staged_df``, if given, is only sampled to detect skewed join keys. Materialized input is cheap to scan twice, so
    its rows with a null ``customer_id`` bypass the shuffle of the point-in-time join.
    """
    versions = dim_customer.select(
        "customer_id", "customer_key", "valid_from", "valid_to"
    )
    null_customer_dfs = []
    if (
        is_materialized
        and dataset.field("customer_id").nullable
        and not is_broadcastable(versions)
    ):
        df, null_customer_dfs = df.filter("customer_id IS NOT NULL"), [
            df.filter("customer_id IS NULL")
        ]
    # Join the store dimension last to keep store_key out of the customer join's shuffle.
    df = point_in_time_lookup(
        df,
        versions,
        "customer_id",
        dataset.time_field,
        dataset.key,
        sample_from=staged_df,
    )
    df = union_all([df, *null_customer_dfs])
    return lookup(
        df,
        dim_store.select("store_id", "store_key"),
        "store_id",
        dataset.key,
        sample_from=staged_df,
    )


def build_sales_fact(
    keyed_transactions: DataFrame, date_range: tuple[date, date], time_zone: str
) -> DataFrame:
    """Build one fact row per silver transaction. Purchases before a customer's first snapshot map to Unknown."""
    is_identified = col("customer_id").isNotNull()
    return keyed_transactions.select(
        "transaction_id",
        _calendar_key("transaction_date", date_range).alias("transaction_date_key"),
        time_key(local_minute_of_day("transaction_ts", time_zone)).alias(
            "transaction_time_key"
        ),
        coalesce("store_key", lit(UNKNOWN_KEY)).alias("store_key"),
        coalesce(
            "customer_key",
            when(is_identified, UNKNOWN_KEY).otherwise(NOT_APPLICABLE_KEY),
        ).alias("customer_key"),
        "net_sales_amount",
        "item_count",
        lit(1).alias("transaction_count"),
        is_identified.cast("int").alias("loyalty_identified_transaction_count"),
        (is_identified & col("customer_key").isNull()).alias(
            "customer_lookup_unresolved"
        ),
        "batch_id",
    )


def loyalty_events(keyed_events: DataFrame, date_range: tuple[date, date]) -> DataFrame:
    """Build one fact row per silver event. Without a catalog every reward maps to Unknown, so its raw ID is kept."""
    return keyed_events.select(
        "event_id",
        _calendar_key("event_date", date_range).alias("event_date_key"),
        coalesce("customer_key", lit(UNKNOWN_KEY)).alias("customer_key"),
        coalesce("store_key", lit(NOT_APPLICABLE_KEY)).alias("store_key"),
        when(col("reward_id").isNull(), NOT_APPLICABLE_KEY)
        .otherwise(UNKNOWN_KEY)
        .alias("reward_key"),
        "reward_id",
        "event_type",
        lit(1).alias("event_count"),
        *(
            (col("event_type") == event_type).cast("int").alias(f"{event_type}_count")
            for event_type in EVENT_TYPES
        ),
        "batch_id",
    )


def with_business_ids(
    fact_df: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, row_id: str
) -> DataFrame:
    """Look up ``store_id``, ``customer_id`` and ``customer_valid_from`` by surrogate key. Standard members get nulls."""
    versions = dim_customer.select(
        "customer_key", "customer_id", col("valid_from").alias("customer_valid_from")
    )
    df = fact_df
    for join_key, dimension in {
        "store_key": dim_store.select("store_key", "store_id"),
        "customer_key": versions,
    }.items():
        df = lookup(
            df,
            dimension.filter(is_real_member(join_key)),
            join_key,
            row_id,
            sample_from=fact_df,
        )
    return df


def _calendar_key(date_col: str, date_range: tuple[date, date]) -> Column:
    """Return the date key, or Unknown if out of range. The date dimension has no gaps, so no join is needed."""
    return coalesce(
        when(col(date_col).between(*date_range), date_key(col(date_col))),
        lit(UNKNOWN_DATE_KEY),
    )
