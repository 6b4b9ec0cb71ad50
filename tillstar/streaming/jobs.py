"""Streaming jobs that process all available input and return their output table. Reruns resume from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.contract import TRANSACTIONS
from tillstar.plans.models.catalog import Models
from tillstar.plans.search.findings_index import FindingsIndex
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import stream_input
from tillstar.sources.tables import Lake
from tillstar.streaming import governance, transactions
from tillstar.streaming.transactions import ParentKeys


def stream_bronze_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate staged transactions as a restartable stream and upsert them into a live bronze table."""
    lake = Lake(spark, settings.lake_dir)
    staged_df = stream_input(spark, data_dir, "staging_transactions")
    transactions.start_transactions_stream(
        staged_df, lake, _make_parent_keys_loader(spark, data_dir, settings)
    ).awaitTermination()
    return transactions.transactions_table(lake).read().drop("file_row_number")


def stream_store_daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each store's daily sales from staged transactions, including late-arriving rows and corrections."""
    lake = Lake(spark, settings.lake_dir)
    staged_df = stream_input(spark, data_dir, "staging_transactions")
    load_parent_keys = _make_parent_keys_loader(spark, data_dir, settings)
    transactions.start_store_sales_stream(
        staged_df, lake, load_parent_keys, settings.time_zone
    ).awaitTermination()
    return transactions.store_sales_table(lake).read().filter("total_transactions > 0")


def stream_quota_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each warehouse's monthly spend and alert level from the metering stream."""
    lake = Lake(spark, settings.lake_dir)
    metering_df = stream_input(spark, data_dir, "warehouse_metering")
    governance.start_quotas_stream(
        metering_df, lake, settings.budget_rules
    ).awaitTermination()
    return governance.quota_alerts_table(lake).read()


def stream_conversation_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the conversation index from the chat message stream."""
    lake = Lake(spark, settings.lake_dir)
    governance.start_conversations_stream(
        stream_input(spark, data_dir, "chat_messages"), lake
    ).awaitTermination()
    return governance.conversations_table(lake).read()


def stream_search_index_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally add new security findings to the search index and return its term dictionary."""
    lake = Lake(spark, settings.lake_dir)
    governance.start_findings_stream(
        stream_input(spark, data_dir, "security_findings"), lake
    ).awaitTermination()
    return FindingsIndex(lake).read().dictionary


def _make_parent_keys_loader(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ParentKeys:
    return lambda: Models.from_staging(spark, data_dir, settings).parent_keys(
        TRANSACTIONS
    )
