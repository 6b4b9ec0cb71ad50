"""Data quality jobs for staged data, grant history and the built models."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.operators import checks
from tillstar.operators.joins import union_all, union_with_labels
from tillstar.plans.ingest.staged import Staging
from tillstar.plans.models.catalog import Models
from tillstar.plans.monitoring import batches
from tillstar.plans.quality import (
    assertions,
    batch_checks,
    dashboard,
    ledger,
    staging_checks,
)
from tillstar.plans.security.access import GRANT_KEY
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake


def rejected_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the staged rows that the data contract excludes from bronze, with the columns that failed validation."""
    return staging_checks.find_rejected_rows(
        Models.from_staging(spark, data_dir, settings)
    )


def check_missing_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values in staging for each column required by the data contract."""
    return staging_checks.count_missing_values(
        Models.from_staging(spark, data_dir, settings)
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find staged values that are not among the data contract's accepted values."""
    return staging_checks.find_unaccepted_values(
        Models.from_staging(spark, data_dir, settings)
    )


def check_orphan_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find staged store and customer ids that have no valid parent record."""
    return staging_checks.find_orphan_keys(
        Models.from_staging(spark, data_dir, settings)
    )


def check_duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate transaction ids and duplicate (store, timestamp, customer) combinations."""
    return staging_checks.find_duplicate_transactions(
        Models.from_staging(spark, data_dir, settings)["staging_transactions"]
    )


def check_interval_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find grants that were reissued while an earlier grant with the same key was still active."""
    check = checks.no_overlap(GRANT_KEY, "created_on", "deleted_on")
    return check.violations(read_input(spark, data_dir, "access_grants"))


def check_one_current(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find grants with multiple active records, where revoking one would not remove access."""
    check = checks.one_current(GRANT_KEY, col("deleted_on").isNull())
    return check.violations(read_input(spark, data_dir, "access_grants"))


def batch_check_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a check suite on every landed batch and append any unrecorded outcomes to the check ledger.

    Reads only batches that are new or retried since the last run.
    """
    return batch_checks.record_outcomes(Staging(spark, data_dir, settings))


def latest_check_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest outcome of every check in ``settings.check_suites``, failures first."""
    return ledger.latest_status(_get_selected_suite_outcomes(spark, data_dir, settings))


def check_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise passes and failures for the most recent runs of ``settings.check_suites``."""
    return ledger.run_summary(
        _get_selected_suite_outcomes(spark, data_dir, settings), dashboard.RUNS_SHOWN
    )


def quality_dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the data quality dashboard and the current release using only the stored check ledger and manifests.

    Manifests, batch checks and build assertions are backfilled once if they have never been recorded in the lake.
    """
    staging = Staging(spark, data_dir, settings)
    lake = staging.lake
    if not lake.table(batches.MANIFESTS).exists():
        batches.store_manifests(staging)
    if not batch_checks.have_been_recorded(staging):
        batch_checks.record_outcomes(staging)
    if ledger.outcomes_of(lake, [ledger.BUILD_SUITE]).isEmpty():
        assertions.run_assertions(
            Models.for_reporting(spark, data_dir, settings).pin_all(),
            lake,
            "daily_build",
        )
    return dashboard.refresh(lake)


def reconcile_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile row counts and sales amounts between silver, the fact tables and the store mart.

    Sales dated outside the date dimension by a faulty till clock are missing from the mart and show up as a mismatch.
    """
    models = Models.for_reporting(spark, data_dir, settings)
    models.pin(
        "bronze_stores",
        "bronze_transactions",
        "bronze_loyalty_events",
        "dim_customer_scd",
    )
    models.pin("fact_sales_transaction", "fact_loyalty_event")
    return union_with_labels("check_name", assertions.reconciliations(models))


def build_assertions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all declared assertions over the built models, and record each outcome in the check ledger."""
    models = Models.for_reporting(spark, data_dir, settings).pin_all()
    outcomes = assertions.run_assertions(
        models, Lake(spark, settings.lake_dir), uuid4().hex
    )
    return outcomes.select("model_name", "kind", "column_name", "status", "failures")


def _get_selected_suite_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the selected suites' outcomes. Batches not in the ledger are checked on the fly; nothing is written."""
    staging = Staging(spark, data_dir, settings)
    non_batch_suites = [
        suite for suite in settings.check_suites if suite != ledger.BATCH_SUITE
    ]
    batch_outcomes = (
        [batch_checks.current_outcomes(staging)]
        if ledger.BATCH_SUITE in settings.check_suites
        else []
    )
    return union_all(
        [
            *batch_outcomes,
            ledger.outcomes_of(staging.lake, non_batch_suites).select(*ledger.COLUMNS),
        ]
    )
