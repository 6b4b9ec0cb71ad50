"""SCD Type 2 history of each customer's tier and home store.

Loyalty events do not record which tier a customer moved to, so history is derived from snapshots. Staging records each
row's ingestion time, which determines the rows visible to each snapshot run without replaying the runs sequentially.
"""

from collections.abc import Callable
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, greatest, struct, unix_micros

from tillstar.contract import CUSTOMERS, LANDING_ORDER, STORES
from tillstar.functions.times import (
    from_epoch_micros,
    timestamp_literal,
    month_start,
    next_daily_run,
    utc_date,
    utc_midnight,
)
from tillstar.operators.history import (
    roll_back_history,
    get_last_change_time,
    compute_version_changes,
)
from tillstar.operators.joins import merge_upsert
from tillstar.operators.lookups import lookup
from tillstar.operators.ranking import latest_per_key
from tillstar.operators.validation import enforce_columns, get_valid_rows
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table

VERSION_KEY = ("customer_id", "valid_from")
TRACKED_COLUMNS = ("tier", "home_store_id")
_ATTRIBUTES = ("signup_date", "tier", "home_store_id", "batch_id")


def update_stored_history(
    table: Table,
    compute_changes: Callable[[DataFrame | None], DataFrame],
    now: datetime,
) -> DataFrame:
    """Merge any missing snapshot runs into the stored history and return it.

    The last run, and any run that was still in the future when it was stored, may have received more rows since.
    These provisional runs are rolled back and recomputed, so the result does not depend on when the job runs.
    """
    finalized_history = None
    if table.exists() and (last_run := get_last_change_time(table.read())):
        finalized_history = roll_back_history(
            table.read(), min(last_run, table.bookmark() or last_run)
        )
    history = compute_changes(finalized_history)
    if finalized_history is not None:
        history = merge_upsert(finalized_history, materialize(history), VERSION_KEY)
    with table.lake.all_or_nothing() as txn:
        table.within(txn).replace(history).set_bookmark(now)
    return table.read()


def daily_changes(
    history: DataFrame | None,
    staged_stores: DataFrame,
    staged_customers: DataFrame,
    run_time: time,
) -> DataFrame:
    """Return the versions opened or closed by all daily snapshot runs after ``history``.

    Each run reads bronze as of its run time. A staged row becomes visible at the first run by which both it and a
    valid row for its home store have been ingested, and remains visible until a newer row supersedes it. A row that
    was missed by a run already in ``history`` takes effect from the next run.
    """
    store_arrivals = (
        enforce_columns(staged_stores, STORES)
        .groupBy(col("store_id").alias("home_store_id"))
        .agg(F.min("ingested_at").alias("store_landed_at"))
    )
    visible_from = greatest("ingested_at", "store_landed_at")
    if history is not None and (last_run := get_last_change_time(history)):
        visible_from = greatest(
            visible_from, timestamp_literal(last_run + timedelta(microseconds=1))
        )
    candidates = enforce_columns(staged_customers, CUSTOMERS)
    visible_customers = (
        lookup(
            candidates,
            store_arrivals,
            "home_store_id",
            "file_row_number",
            sample_from=staged_customers,
        )
        .filter(col("home_store_id").isNull() | col("store_landed_at").isNotNull())
        .withColumn("observed_at", next_daily_run(visible_from, run_time))
        .drop("store_landed_at")
    )

    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("observed_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_record = F.max(struct(*LANDING_ORDER, "signup_date", *TRACKED_COLUMNS)).over(
        cumulative_window
    )
    observations = (
        latest_per_key(visible_customers, ["customer_id", "observed_at"], LANDING_ORDER)
        .withColumn("newest", latest_record)
        .select(
            "customer_id", *(f"newest.{name}" for name in _ATTRIBUTES), "observed_at"
        )
    )
    return compute_version_changes(
        history, observations, "customer_id", TRACKED_COLUMNS
    )


def monthly_changes(
    history: DataFrame | None, staged_customers: DataFrame, store_keys: DataFrame
) -> DataFrame:
    """Return the versions opened or closed by all monthly snapshot runs after ``history``.

    Each month with ingested data has one run, at month end. The run treats that month's rows as a full extract, so
    missing customers are considered deleted and their current versions are closed.
    """
    month_end = utc_midnight(add_months(month_start(utc_date("ingested_at")), 1))
    pending_customers = staged_customers.withColumn("observed_at", month_end)
    if history is not None and (last_run := get_last_change_time(history)):
        pending_customers = pending_customers.filter(
            col("ingested_at") >= timestamp_literal(last_run)
        )

    month_ends = (
        pending_customers.select(unix_micros("observed_at")).distinct().collect()
    )
    run_times = [from_epoch_micros(micros) for (micros,) in month_ends]
    monthly_snapshots = latest_per_key(
        get_valid_rows(pending_customers, CUSTOMERS, {STORES.name: store_keys}),
        ["customer_id", "observed_at"],
        LANDING_ORDER,
    )
    observations = monthly_snapshots.select("customer_id", *_ATTRIBUTES, "observed_at")
    return compute_version_changes(
        history, observations, "customer_id", TRACKED_COLUMNS, complete_runs=run_times
    )
