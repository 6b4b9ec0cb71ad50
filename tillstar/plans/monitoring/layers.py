"""Volume, rejection and freshness metrics across the pipeline's layers."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    zeroifnull,
)

from tillstar.contract import RETAIL, Dataset
from tillstar.functions.keys import NOT_APPLICABLE_KEY, UNKNOWN_KEY
from tillstar.functions.numbers import percent, ratio_or_null, sum_or_zero
from tillstar.functions.times import truncated_time_diff, timestamp_literal
from tillstar.operators.counting import count_distinct_integers, row_counts
from tillstar.operators.joins import drill_across, union_with_labels
from tillstar.plans.models.catalog import BRONZE, Models
from tillstar.sources.tables import Lake, Table

Layer = Mapping[Dataset, DataFrame]

#: Tables to report row counts for, keyed by layer name.
COUNTED_TABLES = {
    "Raw landing": tuple(dataset.table("staging") for dataset in RETAIL),
    "Bronze (contract-filtered)": BRONZE,
    "Transformed (Gold)": (
        "dim_store",
        "dim_customer_scd",
        "fact_sales_transaction",
        "fact_loyalty_event",
    ),
}
FACT_DATE_KEYS = {
    "fact_sales_transaction": "transaction_date_key",
    "fact_loyalty_event": "event_date_key",
}


def contract_rejections(staging: Layer, accepted: Layer) -> DataFrame:
    """Count staged keys missing from bronze, per dataset. Distinct keys are used so resent rows don't skew the rate.

    ``accepted`` is the bronze layer, or any DataFrames with the same keys.
    """

    def count_keys(layer: Layer, output_column: str) -> DataFrame:
        key_counts = {
            dataset: count_distinct_integers(df, dataset.key)
            for dataset, df in layer.items()
        }
        return _aggregate_layer(
            key_counts, sum_or_zero("distinct_values").alias(output_column)
        )

    staged = count_keys(staging, "staged_keys")
    published = count_keys(accepted, "published_keys")
    return (
        drill_across([staged, published], ["dataset"])
        .withColumn(
            "rejected_keys",
            greatest(col("staged_keys") - col("published_keys"), lit(0)),
        )
        .withColumn(
            "reject_rate_pct",
            zeroifnull(percent("rejected_keys", "staged_keys", 2)).cast("decimal(5,2)"),
        )
    )


def freshness(
    staging: Layer, bronze: Layer, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return each dataset's staging-to-bronze lag and whether its latest bronze row is older than ``max_age``."""
    staged = _aggregate_layer(staging, F.max("ingested_at").alias("latest_staged_at"))
    published = _aggregate_layer(
        bronze, F.max("ingested_at").alias("latest_published_at")
    )
    return (
        drill_across([staged, published], ["dataset"])
        .withColumn(
            "bronze_lag_minutes",
            truncated_time_diff(
                "latest_published_at", "latest_staged_at", timedelta(minutes=1)
            ),
        )
        .withColumn(
            "is_stale",
            coalesce(
                col("latest_published_at") < timestamp_literal(now - max_age), lit(True)
            ),
        )
    )


def watermarks(bronze: Layer, now: datetime) -> DataFrame:
    """Build watermark ledger rows with each dataset's latest ingestion time and row count."""
    return _aggregate_layer(
        bronze,
        lit("INGESTED_AT").alias("watermark_column"),
        F.max("ingested_at").alias("watermark_value"),
        count("*").alias("rows_at_watermark"),
        timestamp_literal(now).alias("updated_at"),
    )


def watermark_ledger(lake: Lake) -> Table:
    return lake.table("watermarks", key=["dataset"])


def volumes(models: Models) -> DataFrame:
    counts_by_layer = {
        layer: row_counts("object_name", {name: models[name] for name in table_names})
        for layer, table_names in COUNTED_TABLES.items()
    }
    return union_with_labels("layer", counts_by_layer).withColumn(
        "snapshot_at", timestamp_literal(models.settings.now)
    )


def unknown_member_rate(models: Models) -> DataFrame:
    """Return the share of identified-customer rows with no matching dimension version, per fact table and day."""
    facts = {
        fact_name: models[fact_name].select(
            col(date_key).alias("date_key"), "customer_key"
        )
        for fact_name, date_key in FACT_DATE_KEYS.items()
    }
    return (
        union_with_labels("fact_name", facts)
        .groupBy("fact_name", "date_key")
        .agg(
            count("*").alias("fact_rows"),
            count_if(col("customer_key") != NOT_APPLICABLE_KEY).alias(
                "identified_rows"
            ),
            count_if(col("customer_key") == UNKNOWN_KEY).alias("unknown_rows"),
        )
        .withColumn("unknown_rate", ratio_or_null("unknown_rows", "identified_rows"))
    )


def _aggregate_layer(layer: Layer, *measures: Column) -> DataFrame:
    return union_with_labels(
        "dataset",
        {dataset.name.upper(): df.agg(*measures) for dataset, df in layer.items()},
    )
