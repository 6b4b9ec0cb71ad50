"""Test the physical plan properties required to scale to large datasets."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import create_dataframe
from tests.rows import make_customer, make_loyalty_event, make_transaction, store
from tillstar.operators import lookups
from tillstar.plans.chat import conversations
from tillstar.plans.models.catalog import MODELS, Models
from tillstar.registry import JOBS
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import materialize

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_physical_plan(df, execute: bool = False) -> str:
    query_execution = df._jdf.queryExecution()
    if execute:
        query_execution.toRdd().count()
    return query_execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def find_sort_merge_joins(join_key: str, plan: str) -> list[str]:
    return re.findall(rf"SortMergeJoin\S* \[(?:coalesce\()?{join_key}#", plan)


def test_models_avoid_cross_joins_python_udfs_and_single_partitions(spark, sample_root):
    models = Models.from_staging(spark, sample_root / "sf0.001")
    for name in MODELS:
        assert not re.search(
            "Cartesian|NestedLoop|Python|Arrow|SinglePartition",
            get_physical_plan(models[name]),
        ), name


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("credits_pivot", "GreaterThanOrEqual(start_time", "credits_used_compute"),
        ("query_cost_by_role", "StringStartsWith(warehouse_name", "query_id"),
        ("failed_logins_daily", "GreaterThanOrEqual(event_timestamp", "error_message"),
        ("access_review", "In(name", "table_catalog"),
        ("agent_usage", "EqualTo(log_name,agent)", "tool_name"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, spark_conf, sample_root, job, pushed, unread
):
    spark_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(JOBS[job](spark, sample_root / "sf0.001"))
    assert pushed in plan
    assert unread not in plan


def test_deduplication_prunes_unused_columns_before_shuffle(
    spark, spark_conf, sample_root
):
    spark_conf({"spark.sql.debug.maxToStringFields": "100"})
    timestamps_df = Models.from_staging(spark, sample_root / "sf0.001")[
        "bronze_transactions"
    ].select("transaction_ts")
    (shuffled_columns,) = re.findall(
        r"WindowGroupLimit \[transaction_id.*Partial\n.*\n.*Project (.*)",
        get_physical_plan(timestamps_df),
    )
    assert "transaction_ts" in shuffled_columns and not re.search(
        "basket_total|payment_type|item_count", shuffled_columns
    )


def test_store_mart_does_not_recompute_shared_upstream_models(
    spark, sample_root, monkeypatch
):
    monkeypatch.setattr(Models, "publish", lambda models, _, name: models[name])
    input_files = " ".join(
        JOBS["store_daily_performance"](spark, sample_root / "sf0.001").inputFiles()
    )
    assert set(re.findall(r"staging_\w+", input_files)) == {
        "staging_transactions",
        "staging_loyalty_events",
    }


def test_store_engagement_validates_events_once(spark, sample_root):
    assert "staging_loyalty_events" not in " ".join(
        JOBS["store_engagement"](spark, sample_root / "sf0.001").inputFiles()
    )


def test_prompt_audit_applies_window_group_limit_before_shuffle(spark, sample_root):
    audit_df = conversations.audit_prompts(
        read_input(spark, sample_root / "sf0.001", "chat_messages")
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(audit_df))


@pytest.fixture
def models_where_a_third_belongs_to(spark, spark_conf):
    def build_skewed_models(hot_customer_id: int | None) -> Models:
        def replicate_row(row: dict, table: str, count: int):
            range_df = (
                spark.range(count, numPartitions=8)
                .withColumnRenamed("id", "n")
                .withColumn("same", lit(1))
            )
            return range_df.join(
                create_dataframe(spark, [row], table).withColumn("same", lit(1)), "same"
            )

        row_id = col("n")
        customer_id = when(row_id % 3 == 0, lit(hot_customer_id)).otherwise(
            row_id % 1000
        )
        staging_tables = {
            "staging_stores": create_dataframe(spark, [store(1)], "staging_stores"),
            "staging_customers": replicate_row(
                make_customer(1), "staging_customers", 1000
            ).withColumn("customer_id", row_id),
            "staging_transactions": replicate_row(
                make_transaction(1), "staging_transactions", 60_000
            ).withColumns(
                {
                    "transaction_id": row_id,
                    "file_row_number": row_id,
                    "customer_id": customer_id,
                }
            ),
            "staging_loyalty_events": replicate_row(
                make_loyalty_event(1), "staging_loyalty_events", 60_000
            ).withColumns(
                {
                    "event_id": row_id,
                    "file_row_number": row_id,
                    "customer_id": customer_id,
                }
            ),
        }
        materialized_tables = {
            name: materialize(df.drop("n", "same"))
            for name, df in staging_tables.items()
        }
        spark_conf(LARGE_CLUSTER_CONF)
        return Models(spark, materialized_tables.__getitem__)

    return build_skewed_models


@pytest.mark.parametrize("fact", ["fact_sales_transaction", "fact_loyalty_event"])
def test_aqe_skew_join_handles_hot_key_missed_by_sampling(
    models_where_a_third_belongs_to, monkeypatch, fact
):
    monkeypatch.setattr(lookups, "hot_keys", lambda *_: [])
    joins = find_sort_merge_joins(
        "customer_id",
        get_physical_plan(models_where_a_third_belongs_to(1)[fact], execute=True),
    )
    assert ["skew=true" in join for join in joins] == [True, True]


@pytest.mark.parametrize("customer_id", [None, 1], ids=["walk-ins", "house card"])
def test_salting_hot_keys_avoids_skewed_partitions(
    models_where_a_third_belongs_to, customer_id
):
    sales_df = models_where_a_third_belongs_to(customer_id)["fact_sales_transaction"]
    plan = get_physical_plan(sales_df, execute=True)
    assert len(find_sort_merge_joins("customer_id", plan)) == 2
    assert "skew=true" not in plan
    assert sales_df.filter("NOT customer_lookup_unresolved").count() == 60_000
