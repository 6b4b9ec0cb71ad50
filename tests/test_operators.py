"""Test the generic operators against brute-force reference results."""

import random
from datetime import timedelta
from itertools import accumulate, zip_longest

import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from tests.helpers import at, create_dataframe, rows_of
from tillstar.contract import Dataset, Field
from tillstar.operators import graph
from tillstar.operators.counting import count_distinct_integers
from tillstar.operators.history import compute_version_changes
from tillstar.operators.joins import drill_across, merge_upsert
from tillstar.operators.lookups import (
    enforce_foreign_key,
    hot_keys,
    point_in_time_lookup,
)
from tillstar.operators.running import with_position, with_running_totals
from tillstar.operators.validation import enforce_columns
from tillstar.plans.models.dimensions import MAX_VALID_TO

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_foreign_key_allows_null_only_when_nullable(spark):
    child_df = create_dataframe(
        spark, [(1, 0), (2, None), (3, 9)], "id bigint, parent bigint"
    )
    parent_df = create_dataframe(spark, [(0,), (0,), (None,)], "key bigint")
    assert rows_of(enforce_foreign_key(child_df, "parent", parent_df, "id")) == [(1, 0)]
    assert rows_of(
        enforce_foreign_key(child_df, "parent", parent_df, "id", nullable=True)
    ) == [(1, 0), (2, None)]
    with pytest.raises(TypeError, match="must be bigint"):
        enforce_foreign_key(
            child_df, "parent", create_dataframe(spark, [(0,)], "key int"), "id"
        )


def test_custom_contract_handles_special_characters_in_names_and_values(spark):
    sizes = ("Baker's dozen", "back\\slash")
    fields = (
        Field("order", "integer"),
        Field("box size", "string", nullable=True, allowed=sizes),
        Field(
            "note",
            "string",
            nullable=True,
            max_length=2,
            required_if=("box size", sizes[0]),
        ),
    )
    valid_rows = [(1, None, None), (2, sizes[0], "ok"), (3, sizes[1], None)]
    invalid_rows = [(4, sizes[0], None), (5, "other", ""), (6, None, "long")]
    staging_df = create_dataframe(
        spark, valid_rows + invalid_rows, "order bigint, `box size` string, note string"
    )
    assert (
        rows_of(
            enforce_columns(staging_df, Dataset("orders", "orders", "order", fields))
        )
        == valid_rows
    )


@pytest.mark.parametrize(
    "broadcast_threshold", ["10m", "-1"], ids=["broadcast", "salted"]
)
def test_point_in_time_lookup_uses_half_open_intervals(
    spark, spark_conf, broadcast_threshold
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rng = random.Random(4)
    timestamps = [
        at("1969-12-01") + timedelta(hours=hours)
        for hours in (*range(0, 3000, 7), 200_000, 400_000)
    ]
    versions = []
    for key in (1, 2):
        starts = sorted(rng.sample(timestamps[9:-2], 40))
        versions += [
            (key, start, end)
            for start, end in zip_longest(starts, starts[1:])
            if end != starts[7]
        ]
    facts = [
        (fact_id, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(timestamps))
        for fact_id in range(8000)
    ]

    def find_valid_from(key, ts):
        matches = (
            start
            for version_key, start, end in versions
            if version_key == key and start <= ts < (end or MAX_VALID_TO)
        )
        return next(matches, None)

    facts_df = create_dataframe(spark, facts, "id int, key bigint, moment timestamp")
    history_df = create_dataframe(
        spark, versions, "key bigint, valid_from timestamp, valid_to timestamp"
    )
    assert (1 in hot_keys(facts_df, "key", history_df)) == (broadcast_threshold == "-1")
    result_df = point_in_time_lookup(facts_df, history_df, "key", "moment", "id")
    assert rows_of(result_df, "id", "valid_from") == [
        (fact_id, find_valid_from(key, ts)) for fact_id, key, ts in facts
    ]


def test_drill_across_matches_null_keys(spark):
    left_df = create_dataframe(spark, [("a", 1), (None, 2)], "k string, x int")
    right_df = create_dataframe(spark, [(None, 3)], "k string, y int")
    assert rows_of(drill_across([left_df, right_df], ["k"])) == [
        (None, 2, 3),
        ("a", 1, None),
    ]


@pytest.mark.parametrize("blocks", ["declared", "sampled"])
def test_running_totals(spark, blocks):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), step, rng.choice([None, -3, 1, 7]))
        for step in range(500)
    ]
    block = floor(col("step") / 7) if blocks == "declared" else None
    amounts_df = create_dataframe(spark, rows, "k string, step int, x int")
    result_df = with_running_totals(amounts_df, ["k"], "step", {"sum": col("x")}, block)

    expected = {}
    for key in ("hot", "b", None):
        group_rows = [row for row in rows if row[0] == key]
        expected.update(
            zip(
                (step for _, step, _ in group_rows),
                accumulate(x or 0 for _, _, x in group_rows),
                strict=True,
            )
        )
    assert dict(rows_of(result_df, "step", "sum")) == expected


def test_global_and_per_group_row_numbers(spark):
    df = spark.range(1000).select("id", when(col("id") % 3 > 0, "hot").alias("k"))
    assert rows_of(with_position(df, [desc("id")]), "id", "position") == [
        (n, 1000 - n) for n in range(1000)
    ]
    expected = [(n, n - n // 3 if n % 3 else n // 3 + 1) for n in range(1000)]
    assert rows_of(with_position(df, ["id"], ["k"]), "id", "position") == expected


def test_count_distinct_integers(spark):
    values = [
        None,
        0,
        0,
        63,
        64,
        -1,
        -64,
        -65,
        2**63 - 1,
        -(2**63),
        *range(100, 300),
        *range(250, 400),
    ]
    partial_counts_df = count_distinct_integers(
        create_dataframe(spark, [(value,) for value in values], "x bigint"), "x"
    )
    assert sum(count for (count,) in rows_of(partial_counts_df.dropna())) == len(
        set(values) - {None}
    )


def breadth_first_paths(edges) -> list[tuple]:
    paths = []
    for source in {source for source, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while (
            frontier := {target for origin, target in edges if origin in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            paths += [(source, target, hops) for target in frontier]
    return sorted(paths)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("edge_count", [0, 45, 150])
def test_shortest_paths_in_random_graphs(
    spark, spark_conf, edge_count, broadcast_limit
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(edge_count)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(edge_count)]
    edges_df = create_dataframe(spark, edges, "source int, target int")
    paths_df = graph.shortest_paths(
        edges_df, edges_df.select("source").filter("source < 20")
    )
    assert rows_of(paths_df) == [
        path for path in breadth_first_paths(edges) if path[0] < 20
    ]


def test_shortest_paths_are_complete_around_first_stage_boundary(spark):
    edges = [
        *((node, node + 1) for node in range(20)),
        (2, 4),
        (18, 30),
        (30, 20),
        (19, 0),
    ]
    edges_df = create_dataframe(spark, edges, "source int, target int")
    assert rows_of(
        graph.shortest_paths(edges_df, edges_df.select("source"))
    ) == breadth_first_paths(edges)


def test_long_cycle_has_bounded_iterations_and_materialized_rows(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(result_df := original_materialize(df))
        or result_df,
    )
    edges_df = create_dataframe(
        spark,
        [(node, (node + 1) % 1000) for node in range(1000)],
        "source int, target int",
    )
    paths_df = graph.shortest_paths(
        edges_df, create_dataframe(spark, [(0,)], "role int")
    )
    assert rows_of(paths_df) == [(0, node, node) for node in range(1, 1000)]
    assert (
        len(materialized_dfs) <= 25
        and sum(df.count() for df in materialized_dfs) <= 13_000
    )


def test_paths_through_hub_node_are_distributed_across_partitions(spark, spark_conf):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inbound_df = spark.range(30_000).selectExpr(
        "id AS source", "-1L AS target", "1 AS hops"
    )
    outbound_df = spark.range(10).selectExpr(
        "-1L AS source", "id AS target", "1 AS hops"
    )
    paths_df = graph.follow(
        graph.materialize(inbound_df), graph.materialize(outbound_df)
    )
    partition_sizes = [
        count for _, count in rows_of(paths_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 100_000


def test_snapshot_opens_closes_and_reopens_versions(spark):
    days = [at(f"2026-03-0{day}") for day in (1, 2, 3)]
    snapshots = [
        [(1, "a", "first"), (2, None, "first"), (3, None, "first"), (4, "a", "first")],
        [(1, "b", "second"), (2, "a", "second"), (3, None, "second")],
        [(1, "b", "third"), (2, "a", "third"), (3, None, "third"), (4, "a", "third")],
    ]
    history_df = None
    for now, rows in zip(days, snapshots, strict=True):
        snapshot_df = create_dataframe(
            spark,
            [(*row, now) for row in rows],
            "id int, tier string, note string, observed_at timestamp",
        )
        changes_df = compute_version_changes(
            history_df, snapshot_df, "id", ["tier"], complete_runs=[now]
        )
        history_df = (
            changes_df
            if history_df is None
            else merge_upsert(history_df, changes_df, ["id", "valid_from"])
        )
    assert rows_of(history_df, "id", "valid_from", "valid_to", "tier", "note") == [
        (1, days[0], days[1], "a", "first"),
        (1, days[1], None, "b", "second"),
        (2, days[0], days[1], None, "first"),
        (2, days[1], None, "a", "second"),
        (3, days[0], None, None, "first"),
        (4, days[0], days[1], "a", "first"),
        (4, days[2], None, "a", "third"),
    ]
