"""Staging checks that report issues for source owners to fix, since bronze drops invalid rows silently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from tillstar.contract import RETAIL, Dataset, Field
from tillstar.operators import checks
from tillstar.operators.joins import union_all, union_with_labels
from tillstar.operators.validation import get_invalid_rows, presence_rule
from tillstar.plans.models.catalog import Models


def find_rejected_rows(models: Models) -> DataFrame:
    return union_all(
        get_invalid_rows(staged_df, dataset, models.parent_keys(dataset)).select(
            lit(dataset.name).alias("dataset"),
            "batch_id",
            "file_row_number",
            "ingested_at",
            col(dataset.key).alias("record_id"),
            "failed_columns",
        )
        for dataset, staged_df in models.layer("staging").items()
    )


def count_missing_values(models: Models) -> DataFrame:
    """Count missing values in each required staging column, using a single scan per table."""

    def count_missing(dataset: Dataset, staged_df: DataFrame) -> DataFrame:
        required_fields = [
            field for field in dataset.fields if not field.nullable or field.required_if
        ]
        counts = staged_df.agg(
            *(
                count_if(~expr(presence_rule(field))).alias(field.name)
                for field in required_fields
            )
        )
        labelled = counts.withColumn("table_name", lit(dataset.table("staging")))
        return labelled.unpivot(
            "table_name", counts.columns, "column_name", "n_records"
        )

    return union_all(
        count_missing(dataset, staged_df)
        for dataset, staged_df in models.layer("staging").items()
    )


def find_unaccepted_values(models: Models) -> DataFrame:
    return union_all(
        _find_violating_values(
            models,
            dataset,
            field,
            checks.accepted_values(field.name, field.allowed),
            "bad_value",
        )
        for dataset in RETAIL
        for field in dataset.fields
        if field.allowed
    )


def find_orphan_keys(models: Models) -> DataFrame:
    def find_field_orphans(dataset: Dataset, field: Field) -> DataFrame:
        check = checks.relationships(
            field.name, models.parent_keys(dataset)[field.parent]
        )
        return _find_violating_values(models, dataset, field, check, "orphan_id")

    return union_all(
        find_field_orphans(dataset, field)
        for dataset in RETAIL
        for field in dataset.foreign_keys
    )


def find_duplicate_transactions(staged_df: DataFrame) -> DataFrame:
    """Find duplicate transaction ids, and sales with the same store, timestamp and customer regardless of id."""
    composite_key = ("store_id", "transaction_ts", "customer_id")
    suite = {
        "unique_id": checks.unique("transaction_id"),
        "unique_combination": checks.unique_combination(*composite_key),
    }
    duplicates = union_with_labels(
        "check_name",
        {name: check.violations(staged_df) for name, check in suite.items()},
    )
    return duplicates.select(
        "check_name", "transaction_id", *composite_key, "n_records"
    )


def _find_violating_values(
    models: Models,
    dataset: Dataset,
    field: Field,
    check: checks.Check,
    output_column: str,
) -> DataFrame:
    table_name = dataset.table("staging")
    return check.violations(models[table_name]).select(
        lit(table_name).alias("table_name"),
        lit(field.name).alias("column_name"),
        col(field.name).alias(output_column),
        "n_records",
    )
