"""Pipeline health dashboard: stage health, recent runs, recent batches and row counts per layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from tillstar.functions.labels import translate
from tillstar.operators.joins import union_with_labels
from tillstar.operators.ranking import top_n
from tillstar.plans.ingest.staged import Staging
from tillstar.plans.models.catalog import BRONZE, Models
from tillstar.plans.monitoring import batches, layers, tasks
from tillstar.sources.scratch import materialize

RUNS_SHOWN, BATCHES_SHOWN = 30, 20

_STAGE_POSITIONS = {"ingest": 1, "transform": 2, "serve": 3, "overall": 4}
_LINE_COLUMNS = (
    "section",
    "position",
    "item",
    "state",
    "kind",
    "happened_at",
    "row_count",
    "error_message",
)


def refresh(task_log: DataFrame, models: Models, staging: Staging) -> DataFrame:
    """Overwrite the four ``pipeline_health`` sections in the lake and return the union of their summary rows."""
    task_names = models.settings.ingest_task, models.settings.build_task
    manifests = materialize(batches.Batches(staging).manifests)
    sections = {
        "runs": tasks.newest_runs(task_log, task_names, RUNS_SHOWN),
        "stages": tasks.stage_health(task_log, manifests, *task_names),
        "batches": batches.newest_batches(manifests, BATCHES_SHOWN),
        "layers": layers.volumes(models.pin(*BRONZE, "dim_customer_scd")),
    }
    published = staging.lake.publish_together("pipeline_health", sections)
    formatters = {
        "runs": _run_lines,
        "stages": _stage_lines,
        "batches": _batch_lines,
        "layers": _layer_lines,
    }
    return union_with_labels(
        "section", {name: formatters[name](df) for name, df in published.items()}
    ).select(*_LINE_COLUMNS)


def _run_lines(runs: DataFrame) -> DataFrame:
    return runs.withColumnsRenamed(
        {"task_name": "item", "state_kind": "kind", "scheduled_time": "happened_at"}
    )


def _stage_lines(stages: DataFrame) -> DataFrame:
    overall = stages.limit(1).select(lit("overall"), "overall_kind", lit(None))
    summary = (
        stages.select("stage", "kind", "last_run_at")
        .union(overall)
        .toDF("item", "kind", "happened_at")
    )
    return summary.withColumn("position", translate(col("item"), _STAGE_POSITIONS))


def _batch_lines(datasets: DataFrame) -> DataFrame:
    batch_totals = datasets.groupBy("position", "batch_id", "captured_at").sum(
        "row_count"
    )
    return batch_totals.toDF("position", "item", "happened_at", "row_count")


def _layer_lines(volumes: DataFrame) -> DataFrame:
    item = regexp_replace("object_name", "^staging_.*", "staging").alias("item")
    table_count = sum(map(len, layers.COUNTED_TABLES.values()))
    return top_n(
        volumes.groupBy(item).agg(F.sum("row_count").alias("row_count")),
        ["item"],
        table_count,
    )
