"""Raw archive that stores a byte-for-byte copy of every delivered file.

Files are stored at ``<root>/batch_id=<id>/received_at=<time>/<dataset>.csv`` and are never overwritten.
Checksums are computed sequentially, so each file is written by a single task. Its records are first sorted and
concatenated into chunks in parallel, so that task only has to stream them.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    url_encode,
)
from pyspark.sql.types import StructType

from tillstar.functions.times import timestamp_literal, format_timestamp
from tillstar.sources.extracts import FILE_KEY, list_delivery_paths
from tillstar.sources.filesystem import qualify_path
from tillstar.sources.raw_files import write_if_absent, read_chunks
from tillstar.sources.scratch import materialize

_CHUNK_BITS = 10
_STORED_FILE_SCHEMA = (
    StructType()
    .add("location", "string")
    .add("lines", "long")
    .add("size_bytes", "long")
    .add("sha256", "string")
)


def archive_records(records: DataFrame, root: str) -> DataFrame:
    """Archive ``records`` as files and return one row per file with ``line_count``, ``size_bytes`` and ``sha256``."""
    return write_files(records, root, _archive_path())


def archive_delivery(
    spark: SparkSession, folder: str, batch_id: str, received_at: datetime, root: str
) -> DataFrame:
    """Archive the CSV files in a delivery folder and return the same file metadata as ``archive_records``.

    The files are not parsed, so ``line_count`` includes line breaks inside quoted fields.
    """
    source_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(list_delivery_paths(spark, folder))
    )
    files = source_files.select(
        "path",
        lit(batch_id).alias("batch_id"),
        timestamp_literal(received_at).alias("received_at"),
        regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("dataset"),
    ).withColumn(
        "location", concat(lit(f"{qualify_path(spark, root)}/"), _archive_path())
    )

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                row = file["location"], *write_if_absent(
                    file["location"], read_chunks(file["path"])
                )
                yield pa.record_batch(
                    [[value] for value in row], _STORED_FILE_SCHEMA.names
                )

    file_stats = materialize(
        files.select("path", "location").mapInArrow(copy_files, _STORED_FILE_SCHEMA)
    )
    return files.join(file_stats, "location").select(
        *FILE_KEY, col("lines").alias("line_count"), "size_bytes", "sha256"
    )


def write_files(records: DataFrame, root: str, relative_path: Column) -> DataFrame:
    """Write each file in ``records`` to its ``relative_path`` under ``root``, ending every record with a line feed."""
    location = concat(
        lit(f"{qualify_path(records.sparkSession, root)}/"), relative_path
    ).alias("location")
    sorted_lines = sort_array(collect_list(struct("line_number", "line_text")))[
        "line_text"
    ]
    chunks = (
        records.groupBy(
            *FILE_KEY, shiftright("line_number", _CHUNK_BITS).alias("chunk")
        )
        .agg(
            concat(array_join(sorted_lines, "\n"), lit("\n"))
            .cast("binary")
            .alias("content")
        )
        .select(location, "chunk", "content")
        .repartition("location")
        .sortWithinPartitions("location", "chunk")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["location"].to_pylist(), batch["content"], strict=True)
        )
        for path, file_chunks in groupby(rows, key=itemgetter(0)):
            row = path, *write_if_absent(
                path, (content.as_py() for _, content in file_chunks)
            )
            yield pa.record_batch([[value] for value in row], _STORED_FILE_SCHEMA.names)

    file_stats = materialize(chunks.mapInArrow(write_partition, _STORED_FILE_SCHEMA))
    files = (
        records.groupBy(*FILE_KEY)
        .agg(count("*").alias("line_count"))
        .select("*", location)
    )
    return files.join(file_stats, "location").select(
        *FILE_KEY, "line_count", "size_bytes", "sha256"
    )


def _archive_path() -> Column:
    """Build the relative archive path. Names come from the data, so they are percent-encoded to prevent path traversal."""
    parts = [
        url_encode("batch_id"),
        format_timestamp("received_at"),
        url_encode("dataset"),
    ]
    return format_string("batch_id=%s/received_at=%s/%s.csv", *parts)
