"""Validation of staged rows against the data contract.

``parent_keys`` maps the name of each parent dataset to a single-column DataFrame of its published keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from tillstar.contract import LANDING_ORDER, Dataset, Field
from tillstar.operators.lookups import (
    enforce_foreign_key,
    find_broadcastable_orphan_keys,
    lookup,
)
from tillstar.operators.ranking import latest_per_key


def presence_rule(field: Field) -> str:
    """Return a SQL predicate checking that the field is non-null wherever the contract requires it."""
    if not field.nullable:
        return f"`{field.name}` IS NOT NULL"
    if field.required_if:
        condition_col, value = field.required_if
        return f"(`{field.name}` IS NOT NULL OR `{condition_col}` IS DISTINCT FROM {_quote_sql_string(value)})"
    return "true"


def field_rules(field: Field) -> str:
    """Return a SQL predicate for the field's constraints, excluding foreign keys. It never evaluates to null."""
    rules = []
    if field.max_length is not None:
        rules.append(f"length(`{field.name}`) <= {field.max_length}")
    if field.allowed:
        rules.append(
            f"`{field.name}` IN ({', '.join(map(_quote_sql_string, field.allowed))})"
        )
    if field.nullable:
        rules = [f"(`{field.name}` IS NULL OR {rule})" for rule in rules]
    return " AND ".join([presence_rule(field), *rules])


def enforce_columns(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the rows that satisfy the contract's column constraints. Foreign keys are not checked."""
    return staged_df.filter(" AND ".join(map(field_rules, dataset.fields)))


def get_valid_rows(
    staged_df: DataFrame, dataset: Dataset, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    valid_df = enforce_columns(staged_df, dataset)
    for field in dataset.foreign_keys:
        parent_df = parent_keys[field.parent]
        if orphans_df := find_broadcastable_orphan_keys(
            staged_df, field.name, parent_df, field.nullable
        ):
            valid_df = valid_df.join(orphans_df, field.name, "left_anti").select(
                *staged_df.columns
            )
        else:
            valid_df = enforce_foreign_key(
                valid_df,
                field.name,
                parent_df,
                "file_row_number",
                field.nullable,
                sample_from=staged_df,
            )
    return valid_df


def get_latest_valid_rows(
    staged_df: DataFrame, dataset: Dataset, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the latest valid row per key. Validation runs first, so an invalid update never replaces a valid row."""
    return latest_per_key(
        get_valid_rows(staged_df, dataset, parent_keys), [dataset.key], LANDING_ORDER
    )


def get_invalid_rows(
    staged_df: DataFrame, dataset: Dataset, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows that ``get_valid_rows`` drops, with a sorted, comma-separated list of ``failed_columns``."""
    df = staged_df
    violations = {field.name: ~expr(field_rules(field)) for field in dataset.fields}
    for field in dataset.foreign_keys:
        match_col = f"_known_{field.name}"
        parent_df = (
            parent_keys[field.parent].toDF(field.name).withColumn(match_col, lit(True))
        )
        df = lookup(df, parent_df, field.name, "file_row_number", sample_from=staged_df)
        violations[field.name] |= col(field.name).isNotNull() & col(match_col).isNull()
    failed_columns = concat_ws(
        ",", *(when(violations[name], name) for name in sorted(violations))
    )
    return df.select(*staged_df.columns, failed_columns.alias("failed_columns")).filter(
        col("failed_columns") != ""
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
