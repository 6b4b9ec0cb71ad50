"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re
from collections.abc import Callable
from contextlib import closing
from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically in every process."""
    filesystem, hadoop_path = _resolve(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toString()


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` if it exists, excluding those that Spark's readers treat as hidden."""
    filesystem, pattern = _resolve(spark, f"{escape_glob(folder)}/[^_.]*")
    return [
        status.getPath().getName() for status in filesystem.globStatus(pattern) or []
    ]


def has_entry_with_prefix(spark: SparkSession, folder: str, prefix: str) -> bool:
    filesystem, pattern = _resolve(spark, f"{escape_glob(f'{folder}/{prefix}')}*")
    return bool(filesystem.globStatus(pattern))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The file must not already exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def move_once(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` idempotently: do nothing if ``source`` is missing or ``target`` already exists."""
    (filesystem, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if filesystem.exists(source_path) and not filesystem.exists(target_path):
        filesystem.mkdirs(target_path.getParent())
        if not filesystem.rename(source_path, target_path) and filesystem.exists(
            source_path
        ):
            raise OSError(f"Could not move {source} to {target}")


def make_temporary_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a folder in ``parent`` that is deleted on exit. Return its path and a callback to delete it earlier."""
    path = f"{parent.rstrip('/')}/tillstar-{uuid4().hex}"
    filesystem, folder = _resolve(spark, path)
    filesystem.mkdirs(folder)
    filesystem.deleteOnExit(folder)

    def cleanup() -> None:
        filesystem.delete(folder, True)
        filesystem.cancelDeleteOnExit(folder)

    return path, cleanup


def _resolve(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
