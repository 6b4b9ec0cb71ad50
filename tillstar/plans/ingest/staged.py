"""Read staged data from all locations and detect which batches have changed since a job last ran."""

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.contract import LANDING_ORDER, RETAIL, Dataset
from tillstar.functions.times import timestamp_literal
from tillstar.operators.joins import union_all, union_with_labels
from tillstar.plans.ingest.landing import StagingArea
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.filesystem import escape_glob, is_folder
from tillstar.sources.inputs import has_input, input_path, create_literal_df, read_input
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake

_DATASETS = {dataset.table("staging"): dataset for dataset in RETAIL}
#: Composite key identifying a file, so an overwritten file is treated as a new one.
_FILE_COLUMNS = ["dataset", "location", "path", "bytes", "modified_at"]


class Staging:
    """A combined view of the staging tables in ``data_dir`` and in the lake."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._settings = settings

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self._settings.lake_dir)

    def read(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a staging table. With ``after``, keep only rows ingested later and skip listing older lake batches."""
        dfs = []
        if self._is_input(name):
            df = read_input(self.spark, self._data_dir, name)
            dfs.append(
                df.filter(col("ingested_at") > timestamp_literal(after))
                if after
                else df
            )
        if self._area:
            dataset = _DATASETS[name]
            dfs.append(
                self._area.landed_after(dataset, after)
                if after
                else self._area.table(dataset).read()
            )
        return union_all(dfs)

    def locations(self, dataset: Dataset) -> list[str]:
        """Return the file and directory paths that contain a dataset's rows."""
        name = dataset.table("staging")
        lake_tables = [self._area.table(dataset)] if self._area else []
        input_paths = [input_path(self._data_dir, name)] if self._is_input(name) else []
        return input_paths + [table.path for table in lake_tables if table.exists()]

    @cached_property
    def _area(self) -> StagingArea | None:
        area = (
            StagingArea(self.lake, self._settings.time_zone)
            if self._settings.lake_dir
            else None
        )
        return area if area and area.manifests.exists() else None

    def _is_input(self, name: str) -> bool:
        return (
            not self._area
            or name not in _DATASETS
            or has_input(self.spark, self._data_dir, name)
        )


class BatchCursor:
    """Tracks batches with files added or removed since the cursor ``name`` in the lake was last advanced.

    The cursor is a table mapping staged files to their batches. Diffing it against a file listing opens no staged files
    and, unlike an ingestion-time watermark, also detects late-arriving rows. Initially all batches count as changed.
    """

    def __init__(
        self, staging: Staging, name: str, datasets: Iterable[Dataset] = RETAIL
    ):
        self._spark = staging.spark
        self._table = staging.lake.table(name)
        self._locations = {dataset: staging.locations(dataset) for dataset in datasets}
        #: The ``batch_id`` of each changed batch, or ``None`` if all batches count as changed.
        self._changed: DataFrame | None = None
        self.is_current = False
        if not self._table.exists():
            self._rows = self._read(None)
            #: One row per staged file and batch, including ``dataset``, ``batch_id`` and ``last_landing``.
            self.files = _list_file_batches(self._rows.values())
            return

        seen = self._table.read()
        combined = union_with_labels(
            "side", {"listed": self._listing(), "seen": seen.select(*_FILE_COLUMNS)}
        )
        file_presence = combined.groupBy(*_FILE_COLUMNS).agg(
            F.min("side").alias("side"), F.max("side").alias("other")
        )
        file_diff = materialize(file_presence.filter("side = other"))
        self.is_current = file_diff.isEmpty()
        if self.is_current:
            self.files, self._changed, self._rows = (
                seen,
                seen.select("batch_id").limit(0),
                self._read(seen.limit(0)),
            )
            return

        added = materialize(
            _list_file_batches(self._read(file_diff.filter("side = 'listed'")).values())
        )
        self.files = seen.join(file_diff, _FILE_COLUMNS, "left_anti").unionByName(added)
        self._changed = materialize(
            seen.join(file_diff, _FILE_COLUMNS, "left_semi")
            .unionByName(added)
            .select("batch_id")
        )
        self._rows = self._read(self.files.join(self._changed, "batch_id", "left_semi"))

    def rows(self, dataset: Dataset) -> DataFrame:
        """Return all staged rows of the changed batches, scanning only the files that contain them."""
        df = self._rows[dataset].drop(*_FILE_COLUMNS)
        return (
            df
            if self._changed is None
            else df.join(self._changed, "batch_id", "left_semi")
        )

    def completed(self, updates: DataFrame, table_name: str) -> DataFrame:
        """Combine ``updates`` for the changed batches with the rows stored in ``table_name`` for all other batches."""
        if self._changed is None:
            return updates
        existing = self._table.lake.table(table_name).read()
        return (
            existing
            if self.is_current
            else updates.unionByName(existing.join(self._changed, "batch_id", "anti"))
        )

    def advance(self, transaction: Lake) -> None:
        """Mark the current files as processed, atomically with the other writes in ``transaction``."""
        self._table.within(transaction).replace(self.files)

    def _listing(self) -> DataFrame:
        listings = [
            self._spark.read.load(
                location, "binaryFile", recursiveFileLookup=True
            ).select(*_file(dataset, location))
            for dataset, locations in self._locations.items()
            for location in locations
        ]
        return union_all(listings or [self._no_rows()])

    def _read(self, files: DataFrame | None) -> dict[Dataset, DataFrame]:
        """Read each dataset from ``files`` (all files if ``None``), adding source file metadata columns."""
        selected_files = (
            None
            if files is None
            else files.select("location", "path").distinct().collect()
        )

        def scan_locations(dataset: Dataset) -> Iterable[DataFrame]:
            for location in self._locations[dataset]:
                reader = self._spark.read.schema(dataset.staging_schema)
                paths = [location]
                if selected_files is not None:
                    paths = [
                        escape_glob(unquote(file.path))
                        for file in selected_files
                        if file.location == location
                    ]
                    reader = (
                        reader.option("basePath", location)
                        if is_folder(self._spark, location)
                        else reader
                    )
                if paths:
                    yield reader.parquet(*paths).select(
                        *dataset.columns, *LANDING_ORDER, *_file(dataset, location)
                    )

        return {
            dataset: union_all(
                [*scan_locations(dataset)] or [self._no_rows(dataset.staging_schema)]
            )
            for dataset in self._locations
        }

    def _no_rows(self, *schemas: str) -> DataFrame:
        file_schema = "dataset string, location string, path string, bytes bigint, modified_at timestamp"
        return create_literal_df(
            self._spark, [], ", ".join([*schemas, file_schema])
        ).limit(0)


def _file(dataset: Dataset, location: str) -> list[Column]:
    metadata = (
        col(f"_metadata.file_{field}")
        for field in ("path", "size", "modification_time")
    )
    values = lit(dataset.name), lit(location), *metadata
    return [
        value.alias(name) for value, name in zip(values, _FILE_COLUMNS, strict=True)
    ]


def _list_file_batches(staged_dfs: Iterable[DataFrame]) -> DataFrame:
    combined = union_all(
        df.select(*_FILE_COLUMNS, "batch_id", "ingested_at") for df in staged_dfs
    )
    return combined.groupBy(*_FILE_COLUMNS, "batch_id").agg(
        F.max("ingested_at").alias("last_landing")
    )
