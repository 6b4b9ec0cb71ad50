"""Test large-table optimisations using small tables and lowered size thresholds. All rows are synthetic."""

import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter, GroupedData
from pyspark.sql.functions import add_months, col, lit, when

from tests.helpers import at, create_dataframe, rows_of, write_input_tables
from tests.rows import make_customer, make_transaction, store
from tests.test_plans import find_sort_merge_joins, get_physical_plan
from tests.test_search import make_vector_corpus, cosine_similarities
from tillstar.operators import checks
from tillstar.operators.layout import by_month
from tillstar.operators.vector_cells import CellIndex
from tillstar.plans.models.catalog import Models, get_model_table
from tillstar.plans.quality.jobs import reconcile_layers
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table

LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def large_models(spark, spark_conf) -> Models:
    """Build models with customers 0-19,999 and sales 0-20,010. Every third sale is anonymous; sale 5 is corrected."""
    spark_conf(LOW_THRESHOLD_CONF)
    sales = [
        make_transaction(n, customer_id=n if n % 3 else None) for n in range(20_011)
    ]
    staging_rows = {
        "staging_stores": [store(1)],
        "staging_customers": [make_customer(n) for n in range(20_000)],
        "staging_transactions": [
            *sales,
            make_transaction(5, "2026-04-02", "2026-04-03", customer_id=5),
        ],
    }
    staging_dfs = {
        name: materialize(create_dataframe(spark, rows, name).coalesce(1))
        for name, rows in staging_rows.items()
    }
    return Models(spark, staging_dfs.__getitem__)


def test_unknown_customers_are_filtered_with_broadcast_anti_join(large_models):
    sales_df = large_models["bronze_transactions"]
    assert re.search(
        r"BroadcastHashJoin \[customer_id.*LeftAnti", get_physical_plan(sales_df)
    )
    assert not find_sort_merge_joins("customer_id", get_physical_plan(sales_df))
    assert rows_of(sales_df, "transaction_id") == [
        (n,) for n in range(20_011) if n < 20_000 or n % 3 == 0
    ]


def test_large_models_with_few_month_partitions_skip_rebalance_on_write(
    large_models, lake, written_plans
):
    large_models.pin("bronze_stores", "dim_store", "dim_customer_scd")
    for name in ("bronze_transactions", "fact_sales_transaction"):
        assert large_models.publish(lake, name).count() == 20_004
        assert "REBALANCE" not in written_plans[-1]
        assert rows_of(
            get_model_table(lake, name).read([202604]), "transaction_id"
        ) == [(5,)]
    anonymous_sales_df = large_models["fact_sales_transaction"].filter(
        "customer_key = '-2'"
    )
    assert rows_of(anonymous_sales_df, "transaction_id") == [
        (n,) for n in range(0, 20_011, 3)
    ]
    assert (
        not large_models["fact_sales_transaction"]
        .filter("customer_lookup_unresolved")
        .count()
    )


def test_many_month_partitions_still_require_rebalance(spark, spark_conf):
    spark_conf(LOW_THRESHOLD_CONF)
    for num_months, expected in ((3, True), (100, False)):
        day = add_months(
            lit(at("2020-01-15").date()), (col("id") % num_months).cast("int")
        )
        assert (
            by_month("day").fills_files(
                materialize(spark.range(50_000).withColumn("day", day))
            )
            == expected
        )


def test_uniqueness_check_scales_partitions_with_row_count(
    spark, spark_conf, monkeypatch
):
    spark_conf(LOW_THRESHOLD_CONF)
    monkeypatch.setattr(checks, "_VALUES_PER_TASK", 100, raising=False)
    id_col = col("id")
    df = spark.range(15_000).select(
        when(id_col % 3 > 0, id_col % 14_994).alias("a"),
        lit(None).cast("int").alias("b"),
    )
    violations_df = checks.unique_combination("a", "b").violations(df)
    assert re.search(
        r"hashpartitioning\(a#\w+, [^)]*, 150\), REPARTITION_BY_NUM",
        get_physical_plan(violations_df),
    )
    assert rows_of(violations_df) == [
        (None, None, 5000),
        *((value, None, 2) for value in (1, 2, 4, 5)),
    ]
    assert rows_of(checks.unique("a").violations(df)) == [
        (value, 2) for value in (1, 2, 4, 5)
    ]


def test_lookback_merge_compares_only_reprocessed_rows(models_of, lake, monkeypatch):
    compared_dfs = []
    original_matching = Table.matching
    monkeypatch.setattr(
        Table,
        "matching",
        lambda table, df: compared_dfs.append(df) or original_matching(table, df),
    )
    models = models_of(
        transactions=[
            make_transaction(1),
            make_transaction(2),
            make_transaction(2, landed="2026-03-13"),
            make_transaction(3, landed="2026-03-13"),
        ]
    )
    models.landed_before(at("2026-03-12")).merge_transactions(lake)
    merge_result = models.merge_transactions(lake, timedelta(days=3))
    assert [rows_of(df, "transaction_id") for df in compared_dfs] == [[(1,)]]
    assert (
        merge_result.inserted,
        merge_result.updated,
        models["bronze_transactions"].count(),
    ) == (1, 1, 3)


def test_reconciliation_joins_customer_scd_once_per_fact_table(
    spark, tmp_path, written_plans
):
    staging_rows = {
        "staging_stores": [store(1)],
        "staging_customers": [make_customer(1)],
        "staging_transactions": [make_transaction(1)],
    }
    reconciliation_df = reconcile_layers(
        spark, write_input_tables(tmp_path, **staging_rows)
    )
    assert "valid_from" not in get_physical_plan(reconciliation_df)
    assert (
        sum(len(re.findall(r"Join .*valid_from", plan)) for plan in written_plans) == 2
    )
    assert rows_of(reconciliation_df, "left_count", "right_count", "passed") == [
        (0, 0, True),
        (1, 1, True),
        (1, 1, True),
    ]


def test_large_merge_with_few_updates_does_not_shuffle_target(
    spark, spark_conf, lake, written_plans
):
    spark_conf(LOW_THRESHOLD_CONF)
    table = lake.table("numbers", ["id"]).replace(
        spark.range(20_000).withColumn("version", lit(1))
    )
    assert table.merge(spark.range(19_998, 40_000).withColumn("version", lit(2))) == 2
    assert (
        re.search("BroadcastHashJoin .*LeftAnti", written_plans[-1])
        and "SortMergeJoin" not in written_plans[-1]
    )
    assert rows_of(table.read()) == [(n, 1 if n < 19_998 else 2) for n in range(40_000)]


def test_query_is_shuffled_once_per_cell_group_and_searches_only_probed_cells(
    spark, monkeypatch
):
    query_dfs = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda left, right: query_dfs.append(left._df) or original_cogroup(left, right),
    )
    vectors = np.random.default_rng(7).normal(size=(600, 32))
    index = CellIndex(make_vector_corpus(spark, vectors), block_rows=64)
    actual = rows_of(index.neighbours(), "query_id", "position", "id")
    assert index.chosen.probes > 10 and query_dfs[-1].count() <= 2 * len(vectors)

    assigned_cells = np.array(
        [cell for _, cell in rows_of(index._members, "id", "_cell")]
    )
    probed_cells = np.array(
        rows_of(index._cells.nearest(index._corpus, index.chosen.probes), "id", "_cell")
    )
    expected = []
    for query_id, scores in enumerate(cosine_similarities(vectors, vectors)):
        candidates = np.setdiff1d(
            np.flatnonzero(
                np.isin(assigned_cells, probed_cells[probed_cells[:, 0] == query_id, 1])
            ),
            query_id,
        )
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(
                candidates[np.argsort(-scores[candidates])][:5], 1
            )
        ]
    assert actual == expected


def test_store_mart_counts_distinct_customers_by_binary_key(models_of):
    sales = [
        make_transaction(n, customer_id=customer_id)
        for n, customer_id in enumerate([1, 1, 2, None])
    ]
    mart_df = models_of(
        customers=[make_customer(1), make_customer(2)], transactions=sales
    )["store_daily_performance"]
    assert "unhex(customer_key" in get_physical_plan(mart_df)
    assert rows_of(mart_df, "total_transactions", "distinct_loyalty_customers") == [
        (4, 2)
    ]
