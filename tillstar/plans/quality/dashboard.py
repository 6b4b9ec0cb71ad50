"""Data quality dashboard: the latest outcome of each check, recent runs, a summary and the current release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, count_if, lit

from tillstar.operators.joins import drill_across, union_with_labels
from tillstar.plans.monitoring import batches
from tillstar.plans.quality import ledger
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake

RUNS_SHOWN = 20

_SUMMARY_COLUMNS = (
    "section",
    "position",
    "item",
    "happened_at",
    "status",
    "failures",
    "test_count",
    "fail_count",
    "run_count",
)
#: Maps each section's column names to the combined summary schema.
_SUMMARY_COLUMN_MAPPINGS = {
    "tests": {"test_name": "item", "run_started_at": "happened_at"},
    "runs": {"invocation_id": "item", "run_started_at": "happened_at"},
    "summary": {"last_run_at": "happened_at"},
    "release": {"latest_batch_id": "item", "latest_batch_landed_at": "happened_at"},
}


def refresh(lake: Lake) -> DataFrame:
    """Overwrite the four ``quality_dashboard`` sections in the lake and return the union of their summary rows.

    Reads the check ledger (all suites) and the stored manifests without modifying either. Does not run checks or
    read staged data or models.
    """
    # Build the sections from one snapshot so they stay consistent if a run is recorded concurrently.
    outcomes = materialize(ledger.outcomes_of(lake))
    tests = ledger.latest_status(outcomes, "execution_time", "suite")
    first_position = lit(1).alias("position")
    totals = [
        tests.agg(
            first_position,
            count("*").alias("test_count"),
            count_if("is_failing").alias("fail_count"),
        ),
        outcomes.agg(
            countDistinct("invocation_id").alias("run_count"),
            F.max("run_started_at").alias("last_run_at"),
        ),
    ]
    sections = {
        "tests": tests,
        "runs": ledger.newest_runs(outcomes, RUNS_SHOWN),
        "summary": drill_across(totals),
        "release": batches.current_release(
            lake.table(batches.MANIFESTS).read(), outcomes
        ).select(first_position, "*"),
    }
    published = lake.publish_together("quality_dashboard", sections)
    renamed_sections = {
        name: df.withColumnsRenamed(_SUMMARY_COLUMN_MAPPINGS[name])
        for name, df in published.items()
    }
    return union_with_labels("section", renamed_sections).select(*_SUMMARY_COLUMNS)
