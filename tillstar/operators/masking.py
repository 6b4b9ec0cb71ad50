"""Masking of columns that the data contract tags as PII."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.contract import Contract, Dataset
from tillstar.sources.inputs import create_literal_df


def mask_personal_data(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Set every PII column to null. Storage permissions control access to the masked and unmasked copies."""
    return df.withColumns(
        {
            field.name: lit(None).cast(field.sql_type)
            for field in dataset.personal_fields
        }
    )


def personal_columns(spark: SparkSession, contract: Contract, layer: str) -> DataFrame:
    """Build the registry of a layer's PII columns and their masking policy names."""
    entries = [
        (
            dataset.table(layer),
            field.name,
            dataset.name,
            field.pii_kind,
            f"mask_{field.pii_kind}_{field.type}".upper(),
        )
        for dataset in contract
        for field in dataset.personal_fields
    ]
    schema = "table_name string, column_name string, dataset_name string, pii_kind string, masking_policy_name string"
    return create_literal_df(spark, entries, schema)
