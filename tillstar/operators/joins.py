"""Operators for combining DataFrames: unions, joins, drill-across and upserts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` that holds each one's name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition).drop(
        *right_aliases.values()
    )


def drill_across(
    aggregates: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Combine the measures of DataFrames already aggregated to the grain of ``keys``, without join fan-out.

    Null keys match each other, and a measure is null where its DataFrame lacks the key. Without keys, each input
    has a single row, as does the result.
    """
    if len(aggregates) == 1:
        return aggregates[0]
    unioned = union_all(aggregates)
    measures = [
        expr(f"max(`{name}`) AS `{name}`")
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*measures)


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``source`` upserted: rows with matching keys are replaced and new ones inserted."""
    unchanged_df = target.join(source.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(source).select(*target.columns)
