"""Streaming ingestion of CSV files as they arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.contract import Dataset
from tillstar.plans.ingest.landing import StagingArea
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.extracts import assemble_records, stream_lines
from tillstar.sources.tables import Lake
from tillstar.streaming.sink import start_stream


def watch_folder(
    staging: StagingArea, folder: str, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Ingest each new ``.csv`` file in a dataset's folder into staging exactly once.

    Each file is treated as a separate delivery and parsed using its own header. A file with an invalid value is
    rejected in full, logged and recorded in the staging area's reports. The other files are still ingested.
    """

    def ingest_batch(lines_df: DataFrame, txn: Lake) -> None:
        StagingArea(txn, staging.parser.zone, staging.contract).land(
            assemble_records(lines_df), once=None
        )

    stream_df = stream_lines(staging.lake.spark, folder, dataset)
    return start_stream(
        stream_df, staging.lake, f"land_{dataset.name}", ingest_batch, interval
    )


def land_new_files(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the new files in ``folder`` and return the staging table. With an ``interval``, run until stopped."""
    staging = StagingArea(Lake(spark, settings.lake_dir), settings.time_zone)
    watch_folder(staging, folder, dataset, interval).awaitTermination()
    return staging.read()[dataset.table("staging")]
