"""Streaming queries for staged transactions.

Corrections can arrive at any time, so state must be retained for every transaction. It is kept in a table rather than
Spark's state store. Each micro-batch looks up its IDs using range pruning, file statistics and Bloom filters.
It appends its rows as new files and rewrites only the files that contain a corrected row.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillstar.contract import LANDING_ORDER, TRANSACTIONS
from tillstar.functions.numbers import MONEY_TYPE
from tillstar.functions.times import local_date
from tillstar.operators.joins import union_all
from tillstar.operators.layout import by_id_range, by_month
from tillstar.operators.validation import get_latest_valid_rows
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake, Table
from tillstar.streaming.sink import start_stream

#: Loads the known store and customer keys. Called for each micro-batch so a long-running stream picks up new ones.
ParentKeys = Callable[[], Mapping[str, DataFrame]]

_ID = TRANSACTIONS.key
_COUNTED_TRANSACTIONS_TABLE = "live/store_daily_sales_counted"
_STORE_DAY_KEY = ["store_id", "sales_date"]
_DAILY_SCHEMA = f"""
    store_id bigint, sales_date date, total_transactions bigint, net_sales {MONEY_TYPE},
    identified_loyalty_transactions bigint"""


def transactions_table(lake: Lake, name: str = "live/bronze_transactions") -> Table:
    return lake.table(name, [_ID], by_id_range(_ID), TRANSACTIONS.staging_schema)


def store_sales_table(lake: Lake) -> Table:
    """Return the daily store sales table. A day left with no transactions by corrections keeps a row of zeros."""
    return lake.table(
        "live/store_daily_sales", _STORE_DAY_KEY, by_month("sales_date"), _DAILY_SCHEMA
    )


def start_transactions_stream(
    staged_df: DataFrame,
    lake: Lake,
    load_parent_keys: ParentKeys,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest valid record for each transaction, regardless of arrival order."""

    def write_batch(batch_df: DataFrame, txn: Lake) -> None:
        upsert_latest_records(
            transactions_table(txn),
            get_latest_valid_rows(batch_df, TRANSACTIONS, load_parent_keys()),
        )

    return start_stream(
        staged_df,
        lake,
        "live/bronze_transactions",
        write_batch,
        interval,
        compacted=[transactions_table(lake)],
    )


def start_store_sales_stream(
    staged_df: DataFrame,
    lake: Lake,
    load_parent_keys: ParentKeys,
    time_zone: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates sales by store and local date. A correction retracts the previous row's values."""

    def write_batch(batch_df: DataFrame, txn: Lake) -> None:
        state_table = transactions_table(txn, _COUNTED_TRANSACTIONS_TABLE)
        sales_table = store_sales_table(txn)
        upserted_df, replaced_df = upsert_latest_records(
            state_table,
            get_latest_valid_rows(batch_df, TRANSACTIONS, load_parent_keys()),
        )
        updates_df = _aggregate_by_store_day(
            _compute_sales_deltas(upserted_df, time_zone, +1),
            _compute_sales_deltas(replaced_df, time_zone, -1),
        )
        if sales_table.exists():
            updates_df = materialize(updates_df)
            updates_df = materialize(
                _aggregate_by_store_day(updates_df, sales_table.matching(updates_df))
            )
        sales_table.upsert(updates_df)

    tables = [
        transactions_table(lake, _COUNTED_TRANSACTIONS_TABLE),
        store_sales_table(lake),
    ]
    return start_stream(
        staged_df,
        lake,
        "live/store_daily_sales",
        write_batch,
        interval,
        compacted=tables,
    )


def upsert_latest_records(
    table: Table, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert incoming rows that are new or newer than the stored version. Return the upserted and replaced rows."""
    if not table.exists():
        upserted_df = table.replace(incoming_df).read()
        return upserted_df, upserted_df.limit(0)
    incoming_df = materialize(incoming_df)
    joined_df = incoming_df.join(
        table.matching(incoming_df).select(_ID, struct("*").alias("replaces")),
        _ID,
        "left",
    )
    is_newer = struct(*LANDING_ORDER) > struct(
        *(f"replaces.{name}" for name in LANDING_ORDER)
    )
    changes_df = materialize(joined_df.filter(col("replaces").isNull() | is_newer))
    table.upsert(upserted_df := changes_df.drop("replaces"))
    return upserted_df, changes_df.filter(col("replaces").isNotNull()).select(
        "replaces.*"
    )


def _compute_sales_deltas(
    transactions_df: DataFrame, time_zone: str, sign: int
) -> DataFrame:
    return transactions_df.select(
        "store_id",
        local_date("transaction_ts", time_zone).alias("sales_date"),
        lit(sign).alias("total_transactions"),
        (col("basket_total") * sign).alias("net_sales"),
        when(col("customer_id").isNotNull(), sign)
        .otherwise(0)
        .alias("identified_loyalty_transactions"),
    )


def _aggregate_by_store_day(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*_STORE_DAY_KEY)
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("net_sales").cast(MONEY_TYPE).alias("net_sales"),
            F.sum("identified_loyalty_transactions").alias(
                "identified_loyalty_transactions"
            ),
        )
    )
