import math
from itertools import permutations

import numpy as np
import pytest

from tests.helpers import create_dataframe, rows_of
from tests.llm.helpers import (
    read_sample_rows,
    brute_force_top_k,
    with_conflicting_columns,
)
from tillstar.llm import beam_search, link_pairs, nn_descent, queries
from tillstar.llm.graph_search import search_graph
from tillstar.llm.graph_shards import row_products
from tillstar.llm.nn_descent import build_graph

VECTORS_SCHEMA = "vec_id bigint, vector array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nn_descent_iterations_improve_graph_recall(spark):
    vectors = dict(enumerate(np.random.default_rng(9).normal(size=(4000, 12)).tolist()))
    expected = brute_force_top_k(vectors, range(0, 4000, 10), 12)

    def compute_graph_recall(iterations: int) -> float:
        graph = build_graph(
            create_dataframe(spark, vectors.items(), VECTORS_SCHEMA),
            degree=12,
            max_iterations=iterations,
        )
        node_rows = rows_of(graph.nodes, "node", "neighbours", "links")
        assert (
            len(node_rows) == 4000 and max(len(links) for *_, links in node_rows) <= 24
        )
        return recall(
            [
                (node, None, dst)
                for node, neighbours, _ in node_rows
                for dst in neighbours
            ],
            expected,
        )

    assert compute_graph_recall(0) < 0.8 and compute_graph_recall(8) > 0.9


def test_hub_adds_reverse_edges_to_nearest_in_neighbours(
    spark, spark_conf, many_partitions
):
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    matrix = np.random.default_rng(11).uniform(size=(300, 6))
    matrix[0] = 50
    graph = build_graph(
        create_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA),
        degree=4,
        max_iterations=0,
    )
    nodes = {row.node: row for row in graph.nodes.collect()}

    assert all(0 in row.neighbours for node, row in nodes.items() if node)
    for node, row in nodes.items():
        in_neighbours = [src for src in nodes if node in nodes[src].neighbours]
        nearest = sorted(in_neighbours, key=lambda src: -matrix[src] @ matrix[node])[:4]
        assert sorted(row.links) == sorted({*row.neighbours, *nearest})


def test_unindexed_queries_meet_recall_target_with_duplicates_and_clusters(spark):
    rng = np.random.default_rng(10)
    matrix = rng.integers(-500, 500, size=(1560, 24)).astype(float)
    matrix[:500] = matrix[0]
    matrix[500:800] = matrix[500] + rng.integers(-5, 5, size=(300, 24))
    matrix[1500:1502] = matrix[[0, 500]] + 1
    vectors = dict(enumerate(matrix.tolist()))
    df = create_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = search_graph(
        build_graph(df.filter("vec_id < 1500"), degree=8),
        df.filter("vec_id >= 1500"),
        5,
        beam=1,
    )

    indexed = {vec_id: vectors[vec_id] for vec_id in range(1500)}
    expected = [
        row
        for query_id in range(1500, 1560)
        for row in brute_force_top_k(
            indexed | {query_id: vectors[query_id]}, [query_id], 5
        )
    ]
    assert result_df.first().recall == pytest.approx(
        recall(rows_of(result_df), expected)
    )
    assert result_df.first().recall >= 0.93


def test_edge_case_rows_return_all_candidates_with_ties_broken_by_smallest_id(
    spark, many_partitions
):
    valid = {1: [1, 0], 2: [1, 0], 3: [1, 5], -4: [-2, 0]}
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (1, [1]),
        (1, [9, 9]),
        *valid.items(),
        (3, [1, 5]),
        (None, [8, 8]),
        *enumerate(invalid, 10),
    ]
    df = with_conflicting_columns(
        create_dataframe(spark, rows, VECTORS_SCHEMA), "node", "cell", "score"
    )
    assert rows_of(
        search_graph(build_graph(df), df, 20), *RESULT_COLUMNS
    ) == brute_force_top_k(valid, valid, 20)


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 1), (3, 0)])
def test_returns_empty_result_without_candidates_or_queries(spark, indexed, asked):
    rows = [(vec_id, [1.0, vec_id]) for vec_id in range(3)]
    graph = build_graph(create_dataframe(spark, rows[:indexed], VECTORS_SCHEMA))
    assert search_graph(
        graph, create_dataframe(spark, rows[:asked], VECTORS_SCHEMA), 5
    ).isEmpty()


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, sample_root):
    vectors = dict(
        read_sample_rows(sample_root / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = rows_of(
        queries.graph_neighbours(spark, sample_root / "sf0.1"), *RESULT_COLUMNS
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual], 1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_queries_probe_few_shards_and_dense_cluster_is_split_across_shards(spark):
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(40, 32))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.3, size=(3000, 32)
    )
    matrix[:1000] = matrix[0] + rng.normal(0, 1e-3, size=(1000, 32))
    vectors = dict(enumerate(matrix.tolist()))
    df = create_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    graph = build_graph(df, degree=8, max_iterations=1, shard_nodes=400)
    result_df = search_graph(graph, df.filter("vec_id % 5 = 0"), 5, beam=48)

    shards = rows_of(graph.shards.table, "cell", "size")
    assert sum(size for _, size in shards) == 3000 and graph.shards.largest < 500
    assert len(shards) > len({cell for cell, _ in shards}) > 1
    actual = rows_of(result_df, *RESULT_COLUMNS, "n_scored")
    assert (
        len(actual) == 600 * 5
        and recall(actual, brute_force_top_k(vectors, range(0, 3000, 5), 5)) >= 0.9
    )
    assert np.mean([row[-1] for row in actual]) < 1500


def test_shards_smaller_than_k_return_complete_results_at_extreme_magnitudes(spark):
    matrix = (
        np.random.default_rng(13).normal(size=(7, 3))
        * 10.0 ** np.arange(-90, 91, 30)[:, None]
    )
    vectors = dict(enumerate(matrix.tolist()))
    df = create_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    actual = rows_of(
        search_graph(build_graph(df, shard_nodes=2), df, 20, audited_queries=1),
        *RESULT_COLUMNS,
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_top_k(vectors, vectors, 20)
    ]


def test_sort_keys_order_edges_by_descending_score_then_slot():
    rng = np.random.default_rng(14)
    src_slots = rng.choice([0, 1, 40_000, 65_535], 500)
    dst_slots = rng.integers(65_500, 65_536, 500)
    scores = (dst_slots % 9 - 4) * np.float32(0.3)
    top_keys = link_pairs.select_top_keys(
        [
            link_pairs.pairs_to_sort_keys(
                link_pairs.pack_pairs(src_slots, dst_slots), scores
            )
        ],
        25,
    )

    edges = sorted(set(zip(src_slots, -scores, dst_slots, strict=True)))
    expected = [
        edge[::2]
        for src in np.unique(src_slots)
        for edge in [e for e in edges if e[0] == src][:25]
    ]
    assert (
        list(
            zip(*link_pairs.ends(link_pairs.sort_keys_to_pairs(top_keys)), strict=True)
        )
        == expected
    )


def test_local_join_skips_pairs_of_old_neighbours():
    slots = np.arange(5, dtype=np.uint32)
    vectors = np.ones((5, 2), np.float32)
    adjacency = link_pairs.to_adjacency_rows(
        link_pairs.pack_pairs(slots[0], slots[1:]), slots, 6
    )
    score_thresholds = np.array([0, 0, 0, 2, 0], np.float32)
    keys = np.concatenate(
        list(
            nn_descent._local_joins(
                vectors,
                adjacency,
                link_pairs.pack_pairs(slots[0], slots[4:]),
                score_thresholds,
            )
        )
    )
    expected = [
        (src, dst)
        for src, dst in permutations(range(1, 5), 2)
        if 4 in (src, dst) and src != 3
    ]
    assert (
        sorted(zip(*link_pairs.ends(link_pairs.sort_keys_to_pairs(keys)), strict=True))
        == expected
    )


def test_beam_search_finds_best_nodes_without_rescoring(monkeypatch):
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    scored_pairs = []
    circle = np.column_stack([np.cos(angles), np.sin(angles)])

    def spy_row_products(query_vectors, query_rows, vectors, slots):
        scored_pairs.extend(zip(query_rows, slots, strict=True))
        return row_products(query_vectors, query_rows, vectors, slots)

    monkeypatch.setattr(beam_search, "row_products", spy_row_products)
    beams, n_scored = beam_search.run_beam_search(
        circle, (np.arange(1000)[:, None] + [-9, -1, 1, 9]) % 1000, circle[[7, 450]], 3
    )
    assert np.sort(beams).tolist() == [[6, 7, 8], [449, 450, 451]]
    assert len(scored_pairs) == len(set(scored_pairs)) == n_scored.sum() < 200
