"""Tests for the Jaccard similarity join. The texts and near-duplicates defined here are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_table, rows_of, run_sql
from tests.llm.helpers import make_edge_case_documents, documents, generate_random_text
from tillstar.llm import jaccard_join, queries
from tillstar.llm.divide_skip import InvertedLists
from tillstar.llm.jaccard_join import (
    JaccardConfig,
    find_similar_groups,
    find_similar_pairs,
)
from tillstar.llm.tasks import lengths_to_offsets
from tillstar.llm.words import factorize_columns
from tillstar.specs import SqlSpecs


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(rows: list[tuple], config: JaccardConfig) -> list[tuple]:
    """Return both row indices, the intersection size and the union size for each pair that meets the threshold."""
    sets = [shingles(text, config.shingle_words) for _, text in rows]
    pairs = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(rows)), 2)
    )
    candidates = (
        (i, j, overlap, len(sets[i]) + len(sets[j]) - overlap)
        for i, j, overlap in pairs
        if overlap
    )
    return [pair for pair in candidates if 100 * pair[2] >= config.percent * pair[3]]


def expected_groups(rows: list[tuple], config: JaccardConfig) -> list[tuple]:
    labels = list(range(len(rows)))
    for i, j, *_ in brute_force_similar_pairs(rows, config):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]

    def get_component_id(label: int) -> int | None:
        return min(
            (
                doc_id
                for (doc_id, _), other in zip(rows, labels)
                if other == label and doc_id is not None
            ),
            default=None,
        )

    results = [
        (doc_id, len(shingles(text, config.shingle_words)), get_component_id(label))
        for (doc_id, text), label in zip(rows, labels)
    ]
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(len(words) == 1, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_documents(seed: int) -> list[tuple]:
    """Generate clusters of texts through small successive edits, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for n_words, cluster_size in [
        (2, 6),
        (6, 15),
        (25, 30),
        (60, 40),
        (150, 60),
        (400, 10),
    ]:
        cluster = [generate_random_text(rng, n_words)]
        while len(cluster) < cluster_size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 3))
            )
        texts += cluster
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = np.random.default_rng(1)
    for _ in range(200):
        universe_size = int(rng.integers(1, 400))
        membership = rng.random((rng.integers(1, 60), universe_size)) < rng.random(
            universe_size
        ) ** rng.uniform(0.05, 4)
        inverted_index = InvertedLists(
            np.nonzero(membership)[1],
            lengths_to_offsets(membership.sum(axis=1)),
            universe_size,
        )
        query = np.flatnonzero(rng.random(universe_size) < rng.random())
        overlaps = membership[:, query].sum(axis=1)
        min_overlaps = np.maximum(
            1,
            np.quantile(overlaps, 0.7).astype(int)
            + rng.choice([0, 1, 3, 999], len(membership)),
        )
        expected = [
            (set_id, overlaps[set_id])
            for set_id in np.flatnonzero(overlaps >= min_overlaps)
        ]
        assert list(inverted_index.search(query, min_overlaps)) == expected


def test_factorize_columns_handles_keys_that_overflow_a_single_integer():
    columns = np.random.default_rng(2).choice([0, 1, 2**30], (6, 3000))
    codes, unique_indices = factorize_columns(columns)
    assert len(unique_indices) == np.unique(columns, axis=1).shape[1]
    assert (columns[:, unique_indices[codes]] == columns).all()


@pytest.mark.parametrize(
    "jaccard",
    [
        JaccardConfig(3, 90, block_bytes=4000, tile_shingles=2000),
        JaccardConfig(5, 80),
        JaccardConfig(1, 50, tile_shingles=600),
    ],
    ids=["small tiles", "defaults", "single words"],
)
def test_groups_match_brute_force_on_edge_case_rows(spark, many_partitions, jaccard):
    rows = [
        *make_edge_case_documents(),
        *make_near_duplicate_documents(3),
        *enumerate(["ONE", " one\v", "no\tID", "É", "é"], 900),
    ]
    docs = documents(spark, rows, "block", "digest", "n_shingles", "component_id")
    assert rows_of(find_similar_groups(docs, jaccard)) == expected_groups(rows, jaccard)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, many_partitions):
    rows = [*make_near_duplicate_documents(4), (1, ""), (2, None)]
    config = JaccardConfig(3, 80, block_bytes=4000, tile_shingles=3000)
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    distinct = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), config)
    expected = [
        (distinct[i][0], distinct[j][0], *sizes)
        for i, j, *sizes in brute_force_similar_pairs(distinct, config)
    ]
    assert rows_of(pairs_df) == expected and len(expected) > len(rows)
    assert rows_of(members_df) == sorted(
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    rows = [
        (1, make_range_text(0, 102)),
        (2, make_range_text(0, 92)),
        (3, make_range_text(200, 302)),
        (4, make_range_text(200, 291)),
    ]
    rows += [
        (5, make_range_text(1000, 201_002)),
        (6, make_range_text(1000, 181_002)),
        (7, make_range_text(21_001, 201_002)),
    ]
    groups_df = find_similar_groups(documents(spark, rows), JaccardConfig(3, 90))
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
    ]


def test_large_near_duplicate_cluster_needs_about_one_tile_visit_per_document(
    spark, monkeypatch
):
    rng, visit_dfs = random.Random(5), []
    base_text = generate_random_text(rng, 300)
    rows = [(doc_id, f"{base_text} {doc_id}") for doc_id in range(1500)] + [
        (1500, base_text[:900])
    ]
    original_visits = jaccard_join._TiledIndex.visits

    def spy_visits(*args):
        visit_dfs.append(original_visits(*args))
        return visit_dfs[-1]

    monkeypatch.setattr(jaccard_join._TiledIndex, "visits", spy_visits)
    groups_df = find_similar_groups(
        documents(spark, rows), JaccardConfig(3, 90, tile_shingles=20_000)
    )
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 1500), (1500, 1)]
    assert sum(df.count() for df in visit_dfs) <= len(rows)


def test_handles_empty_input_and_null_or_blank_texts(spark):
    assert rows_of(find_similar_groups(documents(spark, []))) == []
    blank_docs = documents(spark, [(1, None), (2, " "), (3, " ")])
    assert rows_of(find_similar_groups(blank_docs)) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]


def test_sample_corpus_matches_reference_sql(spark, sample_root):
    sf_dir = sample_root / "sf0.01"
    assert_same_table(
        queries.jaccard_groups(spark, sf_dir).toArrow(),
        run_sql(SqlSpecs()["jaccard_groups"], sf_dir),
    )
