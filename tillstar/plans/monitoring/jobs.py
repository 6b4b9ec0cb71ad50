"""Monitoring jobs for the pipeline's batches, its layers and the scheduler's ``task_log``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.contract import RETAIL
from tillstar.plans.ingest.staged import Staging
from tillstar.plans.models.catalog import Models
from tillstar.plans.monitoring import batches, dashboard, layers, tasks
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake


def batch_manifests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish an audit row for every landed batch, reading only batches that are new or retried since the last run."""
    return batches.with_count_columns(
        batches.store_manifests(Staging(spark, data_dir, settings))
    )


def recent_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most recent batches with their row counts per dataset."""
    landed_batches = batches.Batches(Staging(spark, data_dir, settings))
    return batches.newest_batches(landed_batches.manifests, dashboard.BATCHES_SHOWN)


def current_release(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest landed batch and the time of the latest check run."""
    landed_batches = batches.Batches(Staging(spark, data_dir, settings))
    return batches.current_release(landed_batches.manifests, landed_batches.check_runs)


def contract_rejections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the staged keys missing from bronze for each dataset."""
    models = Models.for_reporting(spark, data_dir, settings)
    accepted_keys = {dataset: models.accepted_keys(dataset) for dataset in RETAIL}
    return layers.contract_rejections(models.layer("staging"), accepted_keys)


def dataset_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each dataset's staging-to-bronze lag and whether it is stale."""
    models = Models.for_reporting(spark, data_dir, settings)
    return layers.freshness(
        models.layer("staging"), models.layer("bronze"), settings.now, RETAIL.max_age
    )


def watermark_ledger_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each monitored dataset's latest bronze ingestion time and row count into the watermark ledger.

    If the ledger does not exist yet, it is seeded from ``settings.watermark_baselines``.
    """
    lake = Lake(spark, settings.lake_dir)
    models = Models.for_reporting(spark, data_dir, settings)
    ledger = layers.watermark_ledger(lake)
    baselines = () if ledger.exists() else settings.watermark_baselines
    baseline_runs = [
        (models.landed_before(as_of), as_of, dataset_names)
        for as_of, dataset_names in baselines
    ]
    for snapshot, run_at, dataset_names in (
        *baseline_runs,
        (models, settings.now, settings.watermark_datasets),
    ):
        bronze = {
            RETAIL[name]: snapshot[RETAIL[name].table("bronze")]
            for name in dataset_names
        }
        ledger.upsert(layers.watermarks(bronze, run_at))
    return ledger.read()


def layer_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row counts for the twelve main staging, bronze and gold tables."""
    return layers.volumes(Models.for_reporting(spark, data_dir, settings))


def unknown_member_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the daily rate of fact rows with no matching customer dimension version."""
    return layers.unknown_member_rate(Models.for_reporting(spark, data_dir, settings))


def task_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the scheduled ingest and build runs from the last 90 days, with duration and health status."""
    task_names = settings.ingest_task, settings.build_task
    return tasks.task_runs(
        read_input(spark, data_dir, "task_log"), task_names, settings.now
    )


def stage_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the health of the ingest, transform and serve stages, and of the pipeline overall."""
    manifests = batches.Batches(Staging(spark, data_dir, settings)).manifests
    task_log = read_input(spark, data_dir, "task_log")
    return tasks.stage_health(
        task_log, manifests, settings.ingest_task, settings.build_task
    )


def pipeline_health_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the health dashboard: stage health, recent runs and their errors, recent batches and row counts."""
    models = Models.for_reporting(spark, data_dir, settings)
    return dashboard.refresh(
        read_input(spark, data_dir, "task_log"),
        models,
        Staging(spark, data_dir, settings),
    )
