"""Compaction of the small files produced by the daily runs.

Each merge writes only its incoming rows and each run adds a file to every ledger, so reads slow down over time.
Compaction rewrites existing rows, which the daily merge guarantees not to do, so it is scheduled separately.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.daily.build import MERGE_LOG, RUN_LOG
from tillstar.plans.ingest.landing import StagingArea
from tillstar.plans.models.catalog import FINISHED_BUILDS, MODELS, get_model_table
from tillstar.plans.quality.ledger import check_ledger
from tillstar.session import map_concurrently
from tillstar.settings import Settings
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.tables import MIN_FILES_TO_COMPACT, Lake, Table


def compact_lake(
    spark: SparkSession, settings: Settings, min_files: int = MIN_FILES_TO_COMPACT
) -> DataFrame:
    """Compact the incrementally merged models and the ledgers, and return each table's file count before and after.

    Run this between daily runs, as tables support only one writer at a time. Rows and merge cursors are unchanged.
    Each table is committed separately, so an interrupted run keeps its progress. Streaming jobs maintain their own
    tables, and staging is skipped because new files there would trigger revalidation of their batches.
    """
    if not settings.lake_dir:
        raise ValueError("Compaction needs a lake")
    lake = Lake(spark, settings.lake_dir)
    staging_area = StagingArea(lake, settings.time_zone)
    merged_models = (
        name
        for name, model in MODELS.items()
        if model.materialization == "incremental" or model.follows
    )
    tables = [
        *(get_model_table(lake, name) for name in merged_models),
        *map(lake.table, (RUN_LOG, MERGE_LOG, FINISHED_BUILDS)),
        check_ledger(lake),
        staging_area.manifests,
        staging_area.reports,
    ]

    def compact_table(table: Table) -> tuple[str, int, int]:
        return (
            table.name,
            len(table.read().inputFiles()),
            len(table.compact(min_files).read().inputFiles()),
        )

    file_counts = map_concurrently(spark, compact_table, filter(Table.exists, tables))
    return create_literal_df(
        spark, file_counts, "table_name string, files_before bigint, files_after bigint"
    )
