"""Row counts and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    isnull,
    lit,
    shiftleft,
    shiftright,
    xxhash64,
)

from tillstar.operators.joins import union_with_labels


def row_counts(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name in ``label_column``."""
    return union_with_labels(
        label_column,
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()},
    )


def count_distinct_integers(
    df: DataFrame, column: str, by: Sequence[str] = (), *extra_aggregates: Column
) -> DataFrame:
    """Return partial distinct counts of non-null ``column`` values. Sum ``distinct_values`` per ``by`` for exact totals.

    Each range of 64 consecutive values shares one 64-bit bitmap. Sequential IDs and row numbers are therefore shuffled
    64 per row, and sparse values at worst one per row. ``extra_aggregates`` are also computed for each partial row.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col(column).bitwiseAND(63).cast("int")
    )
    buckets = df.groupBy(*by, shiftright(column, 6).alias("_word"))
    return buckets.agg(
        bit_count(bit_or(bit_mask)).alias("distinct_values"), *extra_aggregates
    ).drop("_word")


def find_mismatched_groups(left: DataFrame, right: DataFrame, by: str) -> DataFrame:
    """Return the ``by`` values whose rows differ between two tables. Only per-group checksums are shuffled."""
    # xxhash64 skips nulls, so hash the null flags too. Sum the 32-bit halves separately to avoid overflow.
    row_hash = xxhash64(*left.columns, *map(isnull, left.columns))
    checksum_parts = {
        "rows": lit(1),
        "high": shiftright(row_hash, 32),
        "low": shiftright(shiftleft(row_hash, 32), 32),
    }
    signed_left, signed_right = (
        df.select(
            by, *((sign * part).alias(name) for name, part in checksum_parts.items())
        )
        for df, sign in ((left, 1), (right, -1))
    )
    checksum_diffs = (
        signed_left.union(signed_right)
        .groupBy(by)
        .agg(*(F.sum(name).alias(name) for name in checksum_parts))
    )
    return checksum_diffs.filter("rows != 0 OR high != 0 OR low != 0").select(by)
