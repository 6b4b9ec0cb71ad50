"""Task health (``good``, ``warn``, ``crit`` or ``unknown``) from the scheduler's ``task_log`` (one row per run)."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    map_values,
    struct,
    when,
)

from tillstar.functions.labels import translate
from tillstar.functions.times import truncated_time_diff, timestamp_literal, utc_date
from tillstar.operators.joins import drill_across
from tillstar.operators.ranking import top_n

#: Maps run state to health status. Any other state maps to ``warn``.
STATE_KINDS = {"SUCCEEDED": "good", "FAILED": "crit", "CANCELLED": "crit"}


def task_runs(
    task_log: DataFrame,
    task_names: Sequence[str],
    now: datetime,
    lookback_days: int = 90,
) -> DataFrame:
    """Return runs of the given tasks within the lookback window, with duration and health status."""
    is_recent = col("scheduled_time") >= timestamp_literal(
        now - timedelta(lookback_days)
    )
    return task_log.filter(col("task_name").isin(*task_names) & is_recent).select(
        "task_name",
        "state",
        _state_kind().alias("state_kind"),
        utc_date("scheduled_time").alias("run_date"),
        "scheduled_time",
        "query_start_time",
        "completed_time",
        truncated_time_diff(
            "query_start_time", "completed_time", timedelta(seconds=1)
        ).alias("duration_seconds"),
    )


def newest_runs(
    task_log: DataFrame, task_names: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest runs of the given tasks, regardless of age, with health status and error message."""
    order_by = [
        desc("scheduled_time"),
        desc("run_id"),
        *map(asc_nulls_last, ("state", "error_message")),
    ]
    return top_n(
        task_log.filter(col("task_name").isin(*task_names)), order_by, limit
    ).withColumn("state_kind", _state_kind())


def stage_health(
    task_log: DataFrame, manifests: DataFrame, ingest_task: str, build_task: str
) -> DataFrame:
    """Return the latest health of ``ingest``, ``transform`` and ``serve``, with the worst as the overall status.

    A manually loaded batch has a manifest but no task run, so ``ingest`` falls back to manifests before ``unknown``.
    """
    run_health = struct(
        _state_kind().alias("kind"),
        coalesce("completed_time", "scheduled_time").alias("last_run_at"),
    )

    def get_latest_run(task_name: str) -> DataFrame:
        runs = task_log.filter(col("task_name") == task_name)
        return (
            runs.orderBy(desc("scheduled_time"), desc("run_id"), "state")
            .limit(1)
            .agg(F.max(run_health))
        )

    def build_status(kind: str, last_run_at: Column | None = None) -> Column:
        return struct(
            lit(kind).alias("kind"),
            lit(last_run_at).cast("timestamp").alias("last_run_at"),
        )

    last_batch_at = F.max("captured_at")
    latest_runs = drill_across(
        [
            get_latest_run(ingest_task).toDF("ingest_run"),
            get_latest_run(build_task).toDF("build_run"),
            manifests.agg(
                when(
                    last_batch_at.isNotNull(), build_status("good", last_batch_at)
                ).alias("last_batch")
            ),
        ]
    )
    health_by_stage = create_map(
        *(lit("ingest"), coalesce("ingest_run", "last_batch", build_status("unknown"))),
        *(lit("transform"), coalesce("build_run", build_status("unknown"))),
        *(lit("serve"), build_status("good")),
    )
    statuses = map_values(health_by_stage)["kind"]
    overall = (
        when(array_contains(statuses, "crit"), "crit")
        .when(arrays_overlap(statuses, lit(["warn", "unknown"])), "warn")
        .otherwise("good")
    )
    exploded = latest_runs.select(
        explode(health_by_stage).alias("stage", "health"), overall.alias("overall_kind")
    )
    return exploded.select("stage", "health.kind", "health.last_run_at", "overall_kind")


def _state_kind() -> Column:
    return translate(col("state"), STATE_KINDS, "warn")
