"""Tables stored as plain Parquet folders that any reader can open, with crash-safe, incremental writes.

Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cache
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    log,
    regexp_replace,
    size,
    substring_index,
)
from pyspark.sql.types import StructType

from tillstar.functions.times import timestamp_literal
from tillstar.operators.counting import find_mismatched_groups
from tillstar.operators.joins import merge_upsert
from tillstar.operators.layout import (
    DEFAULT_LAYOUT,
    ROWS_PER_FILE,
    Layout,
    is_broadcastable,
    build_key_filter,
)
from tillstar.session import map_concurrently
from tillstar.sources.filesystem import (
    has_entry_with_prefix,
    path_exists,
    qualify_path,
    read_text,
    visible_names,
)
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.publishing import Publication, recover_interrupted_publications
from tillstar.sources.scratch import materialize, scratch_folder

MIN_FILES_TO_COMPACT = 16


class Lake:
    """A root folder of tables. Uses a new scratch folder if no ``path`` is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_folder(spark)
        self.publication: Publication | None = None
        #: Maps each table with uncommitted writes to a function that returns its rows with those writes applied.
        self.drafted: dict[str, Callable[[], DataFrame]] = {}
        #: Schemas of the tables written through this instance, cached to avoid inferring them from the files.
        self.schemas: dict[str, StructType] = {}
        if path:
            recover_interrupted_publications(spark, self.path)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        layout: Layout = DEFAULT_LAYOUT,
        schema: str | None = None,
    ) -> "Table":
        return Table(self, name, list(key), layout, schema)

    def holds(self, name: str) -> bool:
        """Return whether ``name`` is published, first completing any in-progress commit that may have hidden it."""
        if path_exists(self.spark, f"{self.path}/{name}"):
            return True
        recover_interrupted_publications(self.spark, self.path)
        return path_exists(self.spark, f"{self.path}/{name}")

    @contextmanager
    def all_or_nothing(self) -> Iterator["Lake"]:
        """Yield a transactional lake whose writes, one per table, are isolated until they commit atomically on exit."""
        if self.publication:
            yield self
            return
        recover_interrupted_publications(self.spark, self.path)
        txn = copy(self)
        txn.publication, txn.drafted = Publication(self.spark, self.path), {}
        yield txn
        txn.publication.publish()

    def publish(self, name: str, df: DataFrame, view: str | None = None) -> DataFrame:
        """Overwrite a table and return its new contents, optionally registering a catalog ``view`` over it."""
        table = self.table(name).replace(df)
        if view:
            table.create_view(view)
        return table.read()

    def publish_together(
        self, folder: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Atomically overwrite several tables in ``folder`` and return their new contents."""
        with self.all_or_nothing() as txn:
            map_concurrently(
                self.spark,
                lambda name: txn.table(f"{folder}/{name}").replace(tables[name]),
                tables,
            )
        return {name: self.table(f"{folder}/{name}").read() for name in tables}


@dataclass(frozen=True)
class Table:
    """A table that supports overwrite, append, upsert by ``key``, and syncing from another table.

    A table with a declared ``schema`` reads as empty until it is first written.
    """

    lake: Lake
    name: str
    key: list[str] = field(default_factory=list)
    layout: Layout = DEFAULT_LAYOUT
    schema: str | None = None
    #: The timestamp that a write assigns to the layout's ``stamp`` column, for both existing and new rows.
    written_at: datetime | None = None

    @property
    def path(self) -> str:
        return f"{self.lake.path}/{self.name}"

    def within(self, lake: Lake) -> "Table":
        """Return this table bound to a transactional lake from ``all_or_nothing``."""
        return replace(self, lake=lake)

    def suited_to(self, df: DataFrame, layout: Layout | None = None) -> "Table":
        """Return this table tuned for writing data like ``df``, skipping repartitioning if files would be full anyway.

        This scans ``df``. If it lacks the table's partition column, pass a ``layout`` that matches its columns.
        """
        if not (layout or self.layout).fills_files(df):
            return self
        return replace(
            self, layout=replace(self.layout, regroup=DEFAULT_LAYOUT.regroup)
        )

    def exists(self) -> bool:
        return self.name in self.lake.drafted or self.lake.holds(self.name)

    def read(self, partitions: Collection[int | str] | None = None) -> DataFrame:
        """Return a scan that is valid until the next write. Given ``partitions``, only their folders are listed."""
        if partitions is None:
            df = self._scan()
        elif self.name in self.lake.drafted:
            df = self._scan().filter(col(self.layout.partition).isin(list(partitions)))
        elif self.exists() and (
            (folders := self._partition_folders(partitions)) or self._is_patchable()
        ):
            df = self._open(folders)
        else:
            df = self.layout.with_partition(self.read()).filter(
                col(self.layout.partition).isin(list(partitions))
            )
        return df.drop(*self.layout.partition_columns)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the published rows whose key is in ``df``, pruning partitions and row groups that cannot match."""
        return self._matches(df).drop("_file", *self.layout.partition_columns)

    def replace(self, df: DataFrame) -> "Table":
        with self.lake.all_or_nothing() as txn:
            txn.drafted[self.name] = self._write(txn, df)
            folder = txn.publication.draft(f"{self.name}/{self._next_stamp()}")
            if self.layout.partition and not visible_names(txn.spark, folder):
                # Write an empty file so readers can still infer the schema.
                self.layout.without_stamp(df).limit(0).write.mode("append").parquet(
                    folder
                )
            txn.publication.replace(self.name)
        return self

    def append(self, df: DataFrame) -> "Table":
        """Append ``df`` as new files. Existing files are read only if the table does not match its declared layout."""
        if self._is_patchable():
            return self._patch(df)
        return self.replace(self._as_found(df).unionByName(df) if self.exists() else df)

    def upsert(self, df: DataFrame) -> "Table":
        self.merge(df)
        return self

    def merge(self, df: DataFrame) -> int:
        """Upsert ``df`` by key and return the number of existing rows replaced.

        Inserts rewrite no files. An update rewrites only the file containing the key, omitting the old row. All
        incoming rows go to new files, so recent rows, which are the most likely to be updated, stay in small files.

        Keys in ``df`` must be unique. A partitioned table evaluates ``df`` several times, so it should be cheap to read.
        """
        if not self.key:
            raise ValueError(f"{self.path} needs a key for upserts")
        if not self.exists():
            self.replace(df)
            return 0
        if not self._is_patchable():
            existing_df = self._as_found(df)
            replaced_count = existing_df.join(df, self.key, "left_semi").count()
            self.replace(merge_upsert(existing_df, df, self.key))
            return replaced_count
        df = df if self.layout.partition else materialize(df)
        matched_df, updates_df = self._matches(df), df
        if not is_broadcastable(df.select(*self.key)):
            # Most keys in a large batch are new. Excluding them lets the anti join below avoid a shuffle.
            matched_df = updates_df = materialize(matched_df.select(*self.key, "_file"))
        matches_per_file = dict(matched_df.groupBy("_file").count().collect())
        if matches_per_file:
            unchanged_df = self._open(matches_per_file).join(
                updates_df.select(*self.key), self.key, "left_anti"
            )
            self._patch(df, matches_per_file, unchanged_df)
        elif self.layout.partition or not df.isEmpty():
            self._patch(df)
        return sum(matches_per_file.values())

    def follow(
        self, source: "Table", transform: Callable[[DataFrame], DataFrame]
    ) -> "Table":
        """Sync this table to a row-wise ``transform`` of ``source``, which must have the same partitioning.

        Both tables are compared in full, so their prior state does not matter. Only differing partitions are rewritten.
        """
        expected_df = transform(source.read())
        layout = self.layout
        if (
            not self._is_patchable()
            or self.read().dtypes != expected_df.dtypes
            or expected_df.isEmpty()
        ):
            return self.replace(expected_df)
        comparison_dfs = (
            layout.without_stamp(layout.with_partition(df))
            for df in (expected_df, self._scan())
        )
        changed_partitions = [
            value
            for (value,) in find_mismatched_groups(
                *comparison_dfs, layout.partition
            ).collect()
        ]
        return self._patch(
            transform(source.read(changed_partitions)),
            self._partition_folders(changed_partitions),
        )

    def compact(self, min_files: int = MIN_FILES_TO_COMPACT) -> "Table":
        """Compact small files once a folder has ``min_files`` in one size tier, which limits write amplification."""
        if min_files < 2:
            raise ValueError("It takes two files or more to merge")
        if not self._is_patchable():
            return self
        sizes_df = (
            self._open()
            .groupBy(self._file_name().alias("file"))
            .count()
            .filter(col("count") < ROWS_PER_FILE / 2)
        )
        tier_keys = regexp_replace("file", "[^/]*$", ""), floor(
            log(float(min_files), "count")
        )
        tiers_df = sizes_df.groupBy(*tier_keys).agg(
            collect_list("file").alias("files"), F.sum("count").alias("rows")
        )
        if not (
            eligible_tiers := tiers_df.filter(size("files") >= min_files).collect()
        ):
            return self
        files = [file for tier in eligible_tiers for file in tier.files]
        compacted_df = self.layout.in_full_files(
            self._open(files), sum(tier.rows for tier in eligible_tiers)
        )
        return self._patch(
            compacted_df.drop(*self.layout.partition_columns).limit(0),
            files,
            carried=compacted_df,
        )

    def note(self, name: str) -> str | None:
        """Return the metadata saved under ``name`` for a writer to resume from. Overwriting the table clears it."""
        path = f"{self.name}/_{name}"
        return (
            read_text(self.lake.spark, f"{self.lake.path}/{path}")
            if self.lake.holds(path)
            else None
        )

    def set_note(self, name: str, text: str) -> None:
        with self.lake.all_or_nothing() as txn:
            txn.publication.put_text(self.name, f"_{name}", text)

    def bookmark(self) -> datetime | None:
        iso_timestamp = self.note("bookmark")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def set_bookmark(self, timestamp: datetime) -> None:
        self.set_note("bookmark", timestamp.isoformat())

    def create_view(self, view: str) -> None:
        folder = qualify_path(self.lake.spark, self.path).replace("`", "``")
        stamp_col = self.layout.stamp
        columns = (
            f"* EXCEPT ({stamp_col}), timestamp({stamp_col}) AS {stamp_col}"
            if stamp_col
            else "*"
        )
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{folder}`"
        )

    def _scan(self) -> DataFrame:
        """Read the table with its partition column, including this lake's uncommitted writes."""
        if self.name in self.lake.drafted:
            return self.lake.drafted[self.name]()
        if self.exists():
            return self._open()
        if self.schema:
            return self._open([])
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def _open(self, entries: Collection[str] = ("",)) -> DataFrame:
        """Read published rows from the given files or partition folders, or from the whole table by default."""
        spark = self.lake.spark
        schema = self.schema or self.lake.schemas.get(self.name)
        stamp = self._stamp()
        root = f"{self.path}/{stamp}"
        if not entries:
            return self._with_derived(
                create_literal_df(spark, [], schema) if self.schema else self._open(),
                stamp,
            ).limit(0)
        reader = spark.read.schema(self.layout.typed(schema)) if schema else spark.read
        return self._with_derived(
            reader.option("basePath", root).parquet(
                *(root + entry for entry in entries)
            ),
            stamp,
        )

    def _as_found(self, reference_df: DataFrame) -> DataFrame:
        """Read an empty or differently laid out table with the schema of ``reference_df``, for a full rewrite."""
        return (
            self.lake.spark.read.schema(reference_df.schema)
            .parquet(self.path)
            .select(*reference_df.columns)
        )

    def _matches(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return self._scan().withColumn("_file", lit(""))
        if self.layout.column not in self.key or not self._is_patchable():
            existing_df = self._open()
        elif folders := self._partition_folders(self.layout.partitions_of(df)):
            existing_df = self._open(folders)
        else:
            return self._open([]).withColumn("_file", lit(""))
        candidates_df = existing_df.filter(
            build_key_filter(df, self.key[0])
        ).withColumn("_file", self._file_name())
        return candidates_df.join(df.select(*self.key), self.key, "left_semi").select(
            *candidates_df.columns
        )

    def _patch(
        self,
        df: DataFrame,
        removed: Collection[str] = (),
        carried: DataFrame | None = None,
    ) -> "Table":
        """Add ``df`` and drop the ``removed`` files or partition folders, preserving the rows in ``carried``."""
        spark = self.lake.spark
        old_stamp = self._stamp()
        new_stamp = self._next_stamp()
        with self.lake.all_or_nothing() as txn:
            read_staged, added = self._write(txn, df, carried), []
            for entry in visible_names(
                spark, txn.publication.draft(f"{self.name}/{new_stamp}")
            ):
                if entry not in removed and path_exists(
                    spark, f"{self.path}/{old_stamp}{entry}"
                ):
                    files = visible_names(
                        spark, txn.publication.draft(f"{self.name}/{new_stamp}{entry}")
                    )
                    added += [f"{new_stamp}{entry}/{file}" for file in files]
                else:
                    added.append(f"{new_stamp}{entry}")
            stamp_renames = (
                [(old_stamp.rstrip("/"), new_stamp.rstrip("/"))]
                if old_stamp != new_stamp
                else []
            )
            txn.publication.patch(
                self.name,
                [f"{old_stamp}{entry}" for entry in removed],
                stamp_renames,
                added,
            )

            def read_patched() -> DataFrame:
                file_col = self._file_name()
                excluded = list(removed)
                retained_df = self._open().filter(
                    ~file_col.isin(excluded)
                    & ~substring_index(file_col, "/", 1).isin(excluded)
                )
                return self._with_derived(retained_df, new_stamp).unionByName(
                    read_staged()
                )

            txn.drafted[self.name] = cache(read_patched)
        return self

    def _write(
        self, txn: Lake, df: DataFrame, carried: DataFrame | None = None
    ) -> Callable[[], DataFrame]:
        """Stage ``df``, with any ``carried`` rows in separate files, and return a function that reads them back."""
        stamp, layout = self._next_stamp(), self.layout
        folder = txn.publication.draft(f"{self.name}/{stamp}")
        schema = layout.without_stamp(df).schema
        layout.writer(df, carried, self.key).parquet(folder)
        txn.schemas[self.name] = schema
        return cache(
            lambda: self._with_derived(
                txn.spark.read.schema(layout.typed(schema)).parquet(folder), stamp
            )
        )

    def _with_derived(self, df: DataFrame, stamp: str) -> DataFrame:
        if stamp:
            timestamp = datetime.fromisoformat(
                unquote(stamp.rstrip("/").partition("=")[2])
            )
            df = df.withColumn(self.layout.stamp, timestamp_literal(timestamp))
        return self.layout.with_partition(df)

    def _file_name(self) -> Column:
        """Return each row's source file name, including its partition folder."""
        return substring_index(
            "_metadata.file_path", "/", -1 - len(self.layout.partition_columns)
        )

    def _partition_folders(self, partitions: Iterable[int | str]) -> list[str]:
        root = f"{self.path}/{self._stamp()}"
        names = (f"{self.layout.partition}={value}" for value in partitions)
        return [name for name in names if path_exists(self.lake.spark, root + name)]

    def _is_patchable(self) -> bool:
        """Return whether the table exists and has the timestamp and partition folders that its layout declares."""
        if not self.exists() or self.layout.stamp and not self._stamp():
            return False
        partition = self.layout.partition
        return not partition or has_entry_with_prefix(
            self.lake.spark, f"{self.path}/{self._stamp()}", f"{partition}="
        )

    def _stamp(self) -> str:
        """Return the published timestamp folder, such as ``loaded_at=.../``, or an empty string if there is none."""
        names = visible_names(self.lake.spark, self.path) if self.layout.stamp else []
        return next(
            (f"{name}/" for name in names if name.startswith(f"{self.layout.stamp}=")),
            "",
        )

    def _next_stamp(self) -> str:
        if not self.layout.stamp or not self.written_at:
            return self._stamp()
        return f"{self.layout.stamp}={quote(self.written_at.astimezone(UTC).isoformat().replace('+00:00', 'Z'))}/"
