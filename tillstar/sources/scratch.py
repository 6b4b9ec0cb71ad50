"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.filesystem import make_temporary_folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It lasts as long as its scope, or else the application."""
    path, remove = make_temporary_folder(spark, _get_shared_folder(spark))
    if cleanup := _scope.get():
        cleanup.callback(remove)
    return path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, optionally in a different session.

    This truncates lineage like a checkpoint, and also gives the optimizer column pruning and accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
