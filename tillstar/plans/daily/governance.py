"""Curated cost, security and pipeline health reports for external reporting tools."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.contract import RETAIL
from tillstar.plans.cost import jobs as cost
from tillstar.plans.ingest.staged import Staging
from tillstar.plans.models.catalog import BRONZE, Models
from tillstar.plans.monitoring import batches, layers
from tillstar.plans.security import jobs as security
from tillstar.session import map_concurrently
from tillstar.settings import Settings
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake

Reports = dict[str, Callable[[], DataFrame]]

#: Reports built from the usage and audit logs. Each is published under its job name.
LOG_REPORTS = (
    cost.budget_status,
    cost.warehouse_credits_daily,
    cost.query_cost_by_user,
    security.open_findings,
    security.login_activity_daily,
    security.admin_role_holders,
)


def publish_reports(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    """Overwrite each report's table under ``governance`` in the lake, and return the published reports by name."""
    lake = Lake(spark, settings.lake_dir)

    def publish(name: str, report: DataFrame) -> DataFrame:
        view = (
            f"{settings.reporting_database}.{name}"
            if settings.reporting_database
            else None
        )
        return lake.publish(f"governance/{name}", report, view)

    def publish_group(
        prepare_reports: Callable[[SparkSession, str, Settings], Reports],
    ) -> dict[str, DataFrame]:
        reports = prepare_reports(spark, data_dir, settings)
        return dict(
            map_concurrently(
                spark, lambda name: (name, publish(name, reports[name]())), reports
            )
        )

    pipeline_reports, log_reports = map_concurrently(
        spark, publish_group, [_load_health, _cost_and_security]
    )
    return pipeline_reports | log_reports


def _cost_and_security(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Reports:
    return {
        job.__name__: partial(job, spark, data_dir, settings) for job in LOG_REPORTS
    }


def _load_health(spark: SparkSession, data_dir: str, settings: Settings) -> Reports:
    """Return the pipeline health report builders. They share one snapshot of bronze and manifests for consistency."""
    models = Models.for_reporting(spark, data_dir, settings).pin(
        *BRONZE, "customer_snapshot"
    )
    staging = models.layer("staging")
    bronze = models.layer("bronze")
    landed_batches = batches.Batches(Staging(spark, data_dir, settings))
    manifests = materialize(landed_batches.manifests)
    return {
        "layer_volumes": partial(layers.volumes, models),
        "contract_rejections": partial(layers.contract_rejections, staging, bronze),
        "dataset_freshness": partial(
            layers.freshness, staging, bronze, models.settings.now, RETAIL.max_age
        ),
        "batch_manifests": partial(batches.with_count_columns, manifests),
        "current_release": partial(
            batches.current_release, manifests, landed_batches.check_runs
        ),
    }
