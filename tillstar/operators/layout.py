"""Partitioning and file layout: how rows are distributed across tasks and files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    month,
    pmod,
    shiftright,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tillstar.functions.times import utc_date

#: Maximum rows per file in a keyed table, which caps how many rows a single update can cause to be rewritten.
ROWS_PER_FILE = 3_000_000

#: Maximum number of files (about 1 MB each) that a full-size task may write in order to avoid a shuffle.
_FILES_PER_TASK = 64

_ID_RANGE_BITS, _MAX_ID_RANGES = 24, 4096
_MAX_KEYS_IN_FILTER = 512
_MAX_SPANS_IN_FILTER = 128


@dataclass(frozen=True)
class Layout:
    """A table's physical layout, which lets filters skip data through partition pruning or Parquet statistics."""

    regroup: Callable[[DataFrame], DataFrame] = lambda rows: rows
    #: Sort order within each file.
    order: tuple[str, ...] = ()
    #: The partition column, its source ``column``, the expression that derives it, and its data type.
    partition: str | None = None
    column: str | None = None
    value: Callable[[DataFrame], Column] | None = None
    partition_type: str = "int"
    #: A timestamp column that is constant across rows. Stored in a directory name, so updating it rewrites no data.
    stamp: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition] if self.partition else []

    def with_partition(self, rows: DataFrame) -> DataFrame:
        if not self.partition or self.partition in rows.columns:
            return rows
        value, default = (
            expr.cast(self.partition_type) for expr in (self.value(rows), lit(0))
        )
        return rows.withColumn(self.partition, coalesce(value, default))

    def without_stamp(self, rows: DataFrame) -> DataFrame:
        return rows.drop(self.stamp) if self.stamp else rows

    def partitions_of(self, rows: DataFrame) -> set[int | str]:
        return {
            value
            for (value,) in self.with_partition(rows)
            .select(self.partition)
            .distinct()
            .collect()
        }

    def fills_files(self, rows: DataFrame) -> bool:
        """Return whether each task has enough data to write to every partition of ``rows`` without small files."""
        if not self.partition:
            return False
        spark = rows.sparkSession
        task_size_ratio = min(
            1,
            estimate_size_bytes(rows)
            / spark.sparkContext.defaultParallelism
            / _get_advisory_partition_bytes(spark),
        )
        max_files = int(task_size_ratio * _FILES_PER_TASK)
        return max_files > 0 and len(self.partitions_of(rows)) <= max_files

    def typed(self, schema: StructType | str) -> str:
        """Return the file schema as DDL, adding the partition column so that readers do not infer its type."""
        ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        return (
            f"{ddl}, {self.partition} {self.partition_type}" if self.partition else ddl
        )

    def in_full_files(self, rows: DataFrame, count: int) -> DataFrame:
        """Repartition ``count`` rows into one task per output file, regardless of the number of splits or cores."""
        num_files = ceil(count / ROWS_PER_FILE)
        return (
            rows.repartitionByRange(num_files, *self.order)
            if self.order
            else rows.repartition(num_files)
        )

    def writer(
        self, rows: DataFrame, carried: DataFrame | None, key: Sequence[str]
    ) -> DataFrameWriter:
        """Build a writer for ``rows``. Existing rows in ``carried`` skip the shuffle and are written to separate files."""
        rows = self.regroup(self.with_partition(self.without_stamp(rows)))
        rows = (
            rows if carried is None else rows.unionByName(self.without_stamp(carried))
        )
        writer = (
            rows.sortWithinPartitions(*self.order) if self.order else rows
        ).write.option("compression", "zstd")
        if key:
            writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
        if key and self.partition:
            writer = writer.options(**_bloom_filter_options(key[0]))
        return writer.partitionBy(*self.partition_columns)


DEFAULT_LAYOUT = Layout()


def by_range(*columns: str) -> Layout:
    """Range-partition into evenly sized files sorted by ``columns``. Sampling the range bounds costs an extra pass."""
    return Layout(lambda rows: rows.repartitionByRange(*columns), columns)


def by_month(column: str, regroup: bool = True) -> Layout:
    """Partition by the month of ``column`` (a date, date key, or timestamp in UTC), e.g. ``year_month=202610``.

    Adaptive query execution splits a large month into several files, each sorted by ``column``. Rows read from a table
    that already has this layout do not need the ``regroup`` shuffle.
    """

    def derive_year_month(rows: DataFrame) -> Column:
        dtype = dict(rows.dtypes)[column]
        if dtype not in ("date", "timestamp"):
            return F.expr(f"`{column}` div 100")
        date = utc_date(column) if dtype == "timestamp" else col(column)
        return year(date) * 100 + month(date)

    return _build_partitioned_layout("year_month", column, derive_year_month, regroup)


def by_id_range(column: str) -> Layout:
    """Partition by ranges of about 17 million IDs, so new IDs land in few partitions. Sparse IDs share at most 4,096."""
    return _build_partitioned_layout(
        "id_range",
        column,
        lambda _: pmod(shiftright(column, _ID_RANGE_BITS), _MAX_ID_RANGES),
    )


def by_hash(column: str, buckets: int = 16) -> Layout:
    """Partition by hash bucket, for keys with no useful ordering. A key always maps to the same partition."""
    return _build_partitioned_layout(
        "bucket", column, lambda _: pmod(xxhash64(column), buckets)
    )


def by_string_value(partition: str, column: str, then: str) -> Layout:
    """Partition by a string column and sort by ``then``. Values that are not safe directory names are hashed."""

    def derive_partition_value(_: DataFrame) -> Column:
        return when(
            col(column).rlike(r"\A[a-z0-9][a-z0-9_-]{0,99}\z"), col(column)
        ).otherwise(md5(column))

    return Layout(
        lambda rows: rows.hint("rebalance", partition),
        (partition, then),
        partition,
        column,
        derive_partition_value,
        "string",
    )


def _build_partitioned_layout(
    partition: str,
    column: str,
    value_fn: Callable[[DataFrame], Column],
    regroup: bool = True,
) -> Layout:
    def rebalance(rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", partition) if regroup else rows

    return Layout(rebalance, (partition, column), partition, column, value_fn)


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet options for an adaptive Bloom filter, sized to each row group's keys (bytes to megabytes)."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "14",
        "parquet.bloom.filter.max.bytes": str(4 * 2**20),
    }


def build_key_filter(rows: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every key in ``rows`` and lets a Parquet scan skip most others.

    A small key set becomes an IN list, so Bloom filters can prune row groups. A large set of integer IDs becomes range
    predicates, so min/max statistics can prune the gaps. In all other cases, filtering is left to the join.
    """
    dtype = dict(rows.dtypes)[column]
    if dtype not in ("int", "bigint", "string"):
        return lit(True)
    keys = [
        key for (key,) in rows.select(column).coalesce(1).take(_MAX_KEYS_IN_FILTER + 1)
    ]
    if len(keys) <= _MAX_KEYS_IN_FILTER:
        return col(column).isin(keys)
    if dtype == "string":
        return lit(True)
    ranges = rows.groupBy(shiftright(column, _ID_RANGE_BITS)).agg(
        F.min(column), F.max(column)
    )
    range_predicates = [
        col(column).between(low, high)
        for _, low, high in ranges.take(_MAX_SPANS_IN_FILTER + 1)
    ]
    return reduce(
        or_, range_predicates, lit(len(range_predicates) > _MAX_SPANS_IN_FILTER)
    )


def repartition_if_few_splits(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` if it has too few splits to parallelize expensive work across the cluster.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, key)
        if scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a plain scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's own estimate of the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size used by adaptive query execution."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
