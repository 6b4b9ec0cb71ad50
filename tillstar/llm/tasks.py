"""Shared utilities for operators that run Arrow and NumPy code inside Spark tasks."""

import io
from collections.abc import Iterable, Iterator
from contextvars import Context
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillstar.llm import files
from tillstar.sources.filesystem import qualify_path
from tillstar.sources.scratch import scratch_folder

_shipped_to: set[str] = set()
_ship_package_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor of the application, including executors added later."""
    app_id = spark.sparkContext.applicationId
    # Spark rejects a second file with the same name, so only one of several concurrent threads may add it.
    with _ship_package_lock:
        if app_id not in _shipped_to:
            _add_package(spark)
            _shipped_to.add(app_id)


def _add_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        # The package is only imported from an archive with ``--py-files``, which already distributes it to executors.
        return
    with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    # Use an empty context to keep the directory out of any scratch scope, as it must last as long as the application.
    path = qualify_path(
        spark, f"{Context().run(scratch_folder, spark)}/{package_dir.name}.zip"
    )
    with files.create(path) as file:
        file.write(archive.getvalue())
    spark.sparkContext.addPyFile(path)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Python workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def compute_block_layout(rows: DataFrame, column: str, size: int) -> tuple[int, float]:
    """Return the number of blocks to split ``column`` into and their average size in bytes.

    Uses enough blocks to keep the average within ``size`` bytes, and at least one per core.
    """
    total_bytes = rows.agg(F.sum(octet_length(column))).first()[0] or 0
    num_blocks = max(
        -(-total_bytes // size), rows.sparkSession.sparkContext.defaultParallelism
    )
    return num_blocks, total_bytes / num_blocks


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with up to ``size`` bytes of ``column``, or a single oversized row, preserving row order."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(lengths, size):
            yield batch[start:stop]


def split_ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split ``range(len(lengths))`` into ranges with a total length of at most ``size``, or a single oversized item."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, stop
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a flattened array, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and row offsets."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and row offsets. This is the inverse of ``flat``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
