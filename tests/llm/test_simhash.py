import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import create_dataframe, rows_of
from tests.llm.helpers import (
    make_edge_case_documents,
    documents,
    generate_random_text,
    read_sample_rows,
)
from tillstar.llm import queries
from tillstar.llm.components import EDGES_SCHEMA, connected_components
from tillstar.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_roots(fingerprints, max_distance: int = 3) -> dict:
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) & UINT64_MASK).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def brute_force_groups(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = brute_force_roots({value for _, value in fingerprints})
    group_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        group_ids.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, value, group_ids.get(roots[value])) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(tile_size=4),
        SimHashConfig(segments=4),
        SimHashConfig(max_distance=6, segments=3),
    ],
)
def test_hamming_edge_components_match_brute_force(spark, simhash):
    rng, fingerprints = random.Random(3), {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), simhash.max_distance + rng.choice([-1, 0, 0, 1])
                )
            )
            fingerprints.add(to_signed_int64(value))
    fingerprints |= {7 << 32 | rng.getrandbits(18) for _ in range(200)}

    edges_df = find_hamming_edges(
        create_dataframe(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        simhash,
    )
    expected = brute_force_roots(fingerprints, simhash.max_distance)
    assert dict(rows_of(connected_components(edges_df))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_dense_near_duplicate_cluster_has_bounded_edge_count(spark):
    cluster = [
        (to_signed_int64(1 << first_bit | 1 << second_bit),)
        for first_bit, second_bit in combinations(range(64), 2)
    ]
    assert find_hamming_edges(
        create_dataframe(spark, cluster, "fingerprint bigint"), SimHashConfig()
    ).count() < 10 * len(cluster)


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    chain = random.Random(4).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (9000, 9000),
        (5000, 1000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows_of(
        connected_components(create_dataframe(spark, [*edges, (1, None)], EDGES_SCHEMA))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_random_text(random.Random(5), 40_000)
    rows = [
        *make_edge_case_documents(),
        (200, long_text),
        (199, f"{long_text} end"),
        (198, "ANOTHER\ttext"),
    ]
    actual = rows_of(
        find_near_duplicate_groups(
            documents(spark, rows, "fingerprint", "root", "minimum")
        )
    )
    assert Counter(
        (doc_id, value & UINT64_MASK, group) for doc_id, value, group in actual
    ) == brute_force_groups(rows)
    assert {(200, 199), (198, 5), (3, 0), (None, 0), (None, None)} <= {
        (doc_id, group) for doc_id, _, group in actual
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (2, "A B C"),
        (None, "a b c"),
        (2, "d e f"),
        (None, "g"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "identity", "row", "position")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "identity", "row", "position"]
    actual = [
        (doc_id, text and text.lower())
        for doc_id, text in rows_of(deduplicated_df, "doc_id", "text")
    ]
    assert actual == [(None, "g"), (2, "a b c"), (2, "d e f"), (8, None)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_root):
    expected = brute_force_groups(
        read_sample_rows(sample_root / "sf0.001", "documents", "doc_id", "text")
    )
    actual = rows_of(queries.simhash_groups(spark, sample_root / "sf0.001"))
    assert actual == sorted(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
