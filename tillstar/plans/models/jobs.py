"""Jobs that build a single model from staging. ``daily_build`` builds all models from their stored upstream tables."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillstar.contract import RETAIL, Dataset
from tillstar.functions.times import timestamp_literal
from tillstar.operators.joins import union_all
from tillstar.operators.masking import mask_personal_data, personal_columns
from tillstar.plans.models import customer_history, facts
from tillstar.plans.models.catalog import Models, get_model_table
from tillstar.session import map_concurrently
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.filesystem import visible_names
from tillstar.sources.tables import Lake

_PARENT_MODELS = ("bronze_stores", "bronze_customers")


def bronze_stores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the latest row per store that satisfies the data contract."""
    return _publish(spark, data_dir, settings, "bronze_stores")


def bronze_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the latest row per customer that satisfies the data contract and references no unknown home store."""
    return _publish(spark, data_dir, settings, "bronze_customers")


def bronze_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a full refresh of the validated transactions, partitioned by month.

    Rows with an unknown customer are rejected. Treating them as anonymous would hide the error and skew the scan rate.
    """
    return _publish(spark, data_dir, settings, "bronze_transactions")


def bronze_loyalty_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the latest valid row per loyalty event, partitioned by month. Redemptions require a reward ID."""
    return _publish(spark, data_dir, settings, "bronze_loyalty_events")


def incremental_bronze_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the transactions ingested since the last run into the bronze table.

    If the table does not exist yet, it is first backfilled with one run per cutoff in ``settings.backfill_steps``.
    """
    return _merge_transactions(spark, data_dir, settings, timedelta(0))


def incremental_bronze_lookback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new transactions with a lookback window to recover those with a late-arriving customer or store."""
    return _merge_transactions(spark, data_dir, settings, settings.lookback)


def silver_stores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validated stores with business column names."""
    return Models.for_reporting(spark, data_dir, settings)["silver_stores"]


def silver_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validated customers with the run's load timestamp."""
    return Models.for_reporting(spark, data_dir, settings)["silver_customers"]


def silver_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validated transactions with business column names and their date in the reporting time zone."""
    return Models.for_reporting(spark, data_dir, settings)["silver_transactions"]


def silver_loyalty_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validated loyalty events with their date in the reporting time zone."""
    return Models.for_reporting(spark, data_dir, settings)["silver_loyalty_events"]


def masked_bronze_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and audit a copy of each PII table per role, masked unless the role is authorized to read PII.

    Each role's directory holds only its current copies. Directories of roles that are no longer readers are removed.
    """
    lake = Lake(spark, settings.lake_dir)
    with lake.all_or_nothing() as txn:
        for revoked_role in set(visible_names(spark, f"{lake.path}/by_role")) - set(
            settings.reader_roles
        ):
            txn.publication.withdraw(f"by_role/{revoked_role}")
    pii_datasets = [dataset for dataset in RETAIL if dataset.personal_fields]
    models = Models.for_reporting(spark, data_dir, settings).pin(
        *(dataset.table("bronze") for dataset in pii_datasets)
    )

    def publish_and_audit(role_dataset: tuple[str, Dataset]) -> DataFrame:
        role, dataset = role_dataset
        name = dataset.table("bronze")
        df = (
            models[name]
            if role in settings.personal_data_roles
            else mask_personal_data(models[name], dataset)
        )
        published_df = lake.publish(f"by_role/{role}/{name}", df)
        return union_all(
            published_df.agg(
                lit(role).alias("role_name"),
                lit(name).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count(field.name).alias("visible_values"),
                count_distinct(field.name).alias("distinct_visible_values"),
            )
            for field in dataset.personal_fields
        )

    role_datasets = [
        (role, dataset) for role in settings.reader_roles for dataset in pii_datasets
    ]
    audit_df = union_all(map_concurrently(spark, publish_and_audit, role_datasets))
    pii_columns_df = personal_columns(spark, RETAIL, "bronze")
    registry_df = lake.publish(
        "personal_columns",
        pii_columns_df.withColumns(
            {
                "masking_enforced": lit(True),
                "loaded_at": timestamp_literal(settings.now),
            }
        ),
    )
    metadata_cols = [
        "role_name",
        "table_name",
        "column_name",
        "pii_kind",
        "masking_policy_name",
    ]
    count_cols = ["row_count", "visible_values", "distinct_visible_values"]
    return audit_df.join(registry_df, ["table_name", "column_name"]).select(
        *metadata_cols, *count_cols
    )


def customer_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the SCD Type 2 history of each customer's tier and home store from daily snapshots."""
    return Models.from_staging(spark, data_dir, settings).update_history(
        Lake(spark, settings.lake_dir)
    )


def customer_snapshot_with_deletes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge monthly full extracts into a customer history that tracks hard deletes and reinserts."""
    models = Models.from_staging(spark, data_dir, settings)
    table = Lake(spark, settings.lake_dir).table("customer_snapshot_with_deletes")
    staged_customers = models["staging_customers"]
    store_keys = models["bronze_stores"].select("store_id")
    compute_changes = partial(
        customer_history.monthly_changes,
        staged_customers=staged_customers,
        store_keys=store_keys,
    )
    return customer_history.update_stored_history(table, compute_changes, settings.now)


def dim_customer_scd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the customer dimension: a keyed row per version, and the Unknown and Not Applicable members."""
    return _publish(spark, data_dir, settings, "dim_customer_scd")


def dim_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the store dimension with current attributes, and the Unknown and Not Applicable members."""
    return _publish(spark, data_dir, settings, "dim_store")


def fact_sales_transaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the sales fact and its dimensions, and return the fact enriched with business IDs."""
    return _publish_fact(
        spark, data_dir, settings, "fact_sales_transaction", "transaction_id"
    )


def fact_loyalty_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the loyalty event fact and its dimensions, and return the fact enriched with business IDs."""
    return _publish_fact(spark, data_dir, settings, "fact_loyalty_event", "event_id")


def store_daily_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily sales and loyalty metrics for each store."""
    return _publish(
        spark,
        data_dir,
        settings,
        "store_daily_performance",
        _PARENT_MODELS,
        ["dim_customer_scd"],
    )


def customer_loyalty_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each customer's recent spend, visits and activity status under a pseudonymous key."""
    return _publish(
        spark, data_dir, settings, "customer_loyalty_activity", _PARENT_MODELS
    )


def reward_redemption_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the number of redemptions per day, store and reward."""
    return _publish(spark, data_dir, settings, "reward_redemption_daily")


def _publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    name: str,
    *shared: Sequence[str],
) -> DataFrame:
    """Publish a model, first materializing the ``shared`` upstream models that its plan would otherwise recompute.

    The groups in ``shared`` run concurrently and must be independent of each other.
    """
    models = Models.from_staging(spark, data_dir, settings)
    map_concurrently(spark, lambda group: models.pin(*group), shared)
    return models.publish(Lake(spark, settings.lake_dir), name)


def _publish_fact(
    spark: SparkSession, data_dir: str, settings: Settings, name: str, row_id: str
) -> DataFrame:
    models = Models.from_staging(spark, data_dir, settings)
    lake = Lake(spark, settings.lake_dir)
    tasks = lambda: models.pin(*_PARENT_MODELS).publish(
        lake, "dim_store"
    ), lambda: models.publish(lake, "dim_customer_scd")
    stores, customers = map_concurrently(spark, call, tasks)
    return facts.with_business_ids(
        models.publish(lake, name), stores, customers, row_id
    )


def _merge_transactions(
    spark: SparkSession, data_dir: str, settings: Settings, lookback: timedelta
) -> DataFrame:
    models = Models.from_staging(spark, data_dir, settings)
    target = get_model_table(
        lake := Lake(spark, settings.lake_dir), "bronze_transactions"
    )
    backfill_models = (
        []
        if target.exists()
        else [models.landed_before(cutoff) for cutoff in settings.backfill_steps]
    )
    for run_models in (*backfill_models, models):
        run_models.merge_transactions(lake, lookback)
    return target.read()
