"""SCD Type 2 history: one row per version of a key, valid over ``[valid_from, valid_to)``.

Any number of snapshot runs are merged in one pass. A key has at most one observation per run, so window partition
size is bounded by the number of runs, regardless of how many source rows the key had.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from tillstar.functions.labels import first_match
from tillstar.functions.times import from_epoch_micros, timestamp_literal


def compute_version_changes(
    history: DataFrame | None,
    observations: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    complete_runs: Sequence[datetime] = (),
) -> DataFrame:
    """Return the versions opened or closed by ``observations``, ready to be upserted into ``history``.

    An observation is a snapshot of a key's attributes at ``observed_at``, which must be later than anything in
    ``history``. It opens a version if the key has no current version or any of ``tracked_columns`` changed, using
    null-safe comparison. Untracked attributes keep the values they had when the version opened. ``complete_runs``
    holds the timestamps of full snapshots, so a key missing from one is treated as deleted and its version is closed.
    """
    attributes = [
        name for name in observations.columns if name not in (key, "observed_at")
    ]
    snapshots = observations.withColumn("_is_new", lit(True))
    if history is not None:
        current_versions = history.filter(col("valid_to").isNull()).withColumnRenamed(
            "valid_from", "observed_at"
        )
        snapshots = snapshots.unionByName(
            current_versions.select(*observations.columns, lit(False).alias("_is_new"))
        )
    window = Window.partitionBy(key).orderBy("observed_at")
    snapshots = (
        _with_deletion_markers(snapshots, window, complete_runs)
        if complete_runs
        else snapshots.withColumn("_present", lit(True))
    )

    state = struct("_present", *tracked_columns)
    return (
        snapshots.withColumn("_is_change", ~lag(state).over(window).eqNullSafe(state))
        .filter("_is_change")
        .withColumn("valid_to", lead("observed_at").over(window))
        .filter("_present AND (_is_new OR valid_to IS NOT NULL)")
        .select(key, *attributes, col("observed_at").alias("valid_from"), "valid_to")
    )


def roll_back_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``history`` with all changes from runs at or after ``cutoff`` reverted."""
    restored_valid_to = when(
        col("valid_to") < timestamp_literal(cutoff), col("valid_to")
    )
    return history.filter(col("valid_from") < timestamp_literal(cutoff)).withColumn(
        "valid_to", restored_valid_to
    )


def get_last_change_time(history: DataFrame) -> datetime | None:
    """Return the timestamp of the latest run that changed ``history``."""
    return from_epoch_micros(
        history.agg(unix_micros(F.max(greatest("valid_from", "valid_to")))).first()[0]
    )


def _with_deletion_markers(
    snapshots: DataFrame, window: WindowSpec, run_times: Sequence[datetime]
) -> DataFrame:
    """Add a ``_present`` flag, plus a tombstone row (flag false) at the first run missing a previously present key."""
    observed_at = col("observed_at")
    missed_at = col("_missed_at")
    next_run_time = first_match(
        (observed_at < timestamp_literal(run_time), timestamp_literal(run_time))
        for run_time in sorted(run_times)
    )
    return (
        snapshots.withColumn(
            "_missed_at",
            when(lead(observed_at).over(window) <= next_run_time, None).otherwise(
                next_run_time
            ),
        )
        .withColumn(
            "_present",
            explode(
                when(missed_at.isNull(), lit([True])).otherwise(lit([True, False]))
            ),
        )
        .withColumn(
            "observed_at", when(col("_present"), observed_at).otherwise(missed_at)
        )
    )
