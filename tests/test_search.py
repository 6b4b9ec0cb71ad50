"""Test keyword, semantic and vector search. The inline findings are synthetic test data."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.helpers import list_parquet_files, create_dataframe, rows_of
from tillstar.operators import topics
from tillstar.operators.text_search import keyword_search
from tillstar.operators.topics import fit_topics, semantic_search
from tillstar.operators.vector_cells import CellIndex, approximate_neighbours
from tillstar.operators.vectors import exact_neighbours, is_valid_vector
from tillstar.plans.search import findings_index, jobs, requests
from tillstar.plans.search.findings_index import ATTRIBUTES, FindingsIndex
from tillstar.sources.inputs import read_input

QUERIES_SCHEMA = "query_id int, text string, state string"


def build_findings_index(lake, *texts):
    """Index one finding per text, with IDs starting at 0. Even IDs are Open and odd IDs are Resolved."""
    rows = [
        {
            "finding_id": finding_id,
            "risk_description": text,
            "state": "Resolved" if finding_id % 2 else "Open",
        }
        for finding_id, text in enumerate(texts)
    ]
    return FindingsIndex(lake).rebuild(
        create_dataframe(lake.spark, rows, "security_findings")
    )


def test_index_tokenizes_text_into_alphanumeric_terms(lake):
    index = build_findings_index(
        lake, "Sign-off: KEY_7 key, CAFÉ Ωμέγα", None, "", " -- "
    )
    expected_counts = {"sign": 1, "off": 1, "key": 2, "7": 1, "café": 1, "ωμέγα": 1}
    assert dict(rows_of(index.postings, "term", "term_count")) == expected_counts
    assert index.statistics() == (1, 7)


def test_keyword_search_scores_filters_and_breaks_ties(spark, lake):
    index = build_findings_index(
        lake, "old key", "key key", "old key", "new policy", None
    )
    query_rows = [
        (1, "KEY, key!", None),
        (2, "key", "Open"),
        (3, "absent", None),
        (4, None, None),
    ]
    queries_df = create_dataframe(spark, query_rows, QUERIES_SCHEMA)
    results = rows_of(keyword_search(index, queries_df, count=2))
    assert [row[:3] for row in results] == [(1, 1, 1), (1, 2, 0), (2, 1, 0), (2, 2, 2)]
    idf = math.log(1 + 1.5 / 3.5)
    assert [row[3] for row in results] == pytest.approx(
        [idf * 4.4 / 3.2, idf, idf, idf]
    )
    with pytest.raises(ValueError, match="no attribute colour"):
        keyword_search(index, queries_df.withColumnRenamed("state", "colour"))


def test_semantic_search_finds_documents_without_term_overlap(spark, lake):
    credential_texts = [
        "password secret expired",
        "password secret leaked",
        "secret expired leaked",
    ]
    network_texts = [
        "firewall port open",
        "firewall address blocked",
        "port address open",
    ]
    index = build_findings_index(lake, *credential_texts, *network_texts, None)
    queries_df = create_dataframe(
        spark,
        [(1, "password", None), (2, "firewall", "Resolved"), (3, "absent", None)],
        QUERIES_SCHEMA,
    )
    results_df = semantic_search(
        index, fit_topics(index, dimensions=2), queries_df, count=3
    ).filter("similarity > 0.9")
    assert rows_of(results_df, "query_id", "finding_id") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 3),
        (2, 5),
    ]


def test_held_out_findings_retrieve_findings_from_same_scanner(
    spark, lake, sample_root
):
    findings_df = read_input(spark, sample_root / "sf0.01", "security_findings")
    is_held_out = pmod(xxhash64("finding_id"), 5) == 0
    index = FindingsIndex(lake).rebuild(findings_df.filter(~is_held_out))
    held_out_df = findings_df.filter(is_held_out).select(
        "finding_id", "risk_description", "scanner_name"
    )
    queries_df = held_out_df.toDF("query_id", "text", "own")
    results_df = semantic_search(index, fit_topics(index), queries_df.drop("own"))
    joined_df = results_df.join(queries_df, "query_id").join(findings_df, "finding_id")
    scanner_pairs = rows_of(joined_df.select("own", "scanner_name").dropna())
    random_baseline = 1 / len({expected for expected, _ in scanner_pairs})
    assert (
        np.mean([expected == actual for expected, actual in scanner_pairs])
        > 3 * random_baseline
    )


def test_semantic_search_matches_rare_terms_in_large_vocabulary(spark, lake):
    common_texts = [
        " ".join(f"w{term_id}" for term_id in range(offset, 40_000, 20))
        for offset in range(20)
    ]
    index = build_findings_index(lake, *common_texts, *common_texts, "zebra exploit")
    results_df = semantic_search(
        index,
        fit_topics(index),
        create_dataframe(spark, [(1, "zebra exploit", None)], QUERIES_SCHEMA),
        count=1,
    )
    assert rows_of(results_df, "finding_id") == [(40,)]


def test_sample_query_results_respect_filters(spark, sample_root):
    sample_dir = sample_root / "sf0.01"
    results_df = jobs.findings_semantic_search(spark, sample_dir).join(
        read_input(spark, sample_dir, "security_findings"), "finding_id"
    )
    queries = {
        row.query_id: row
        for row in read_input(spark, sample_dir, "search_questions").collect()
    }
    results = results_df.collect()
    assert all(
        queries[row.query_id][name] in (None, row[name])
        for row in results
        for name in ATTRIBUTES
    )
    assert len({row.query_id for row in results}) > len(queries) / 2
    exact_match_scores = [
        row.similarity
        for row in results
        if row.risk_description == queries[row.query_id].question
    ]
    assert exact_match_scores and exact_match_scores == pytest.approx(
        [1] * len(exact_match_scores)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_semantic_search_result_count_exact_match_recall_and_scanner_precision(
    spark, sample_root, scale
):
    def tokenize(text: str | None) -> set[str]:
        return {word.lower() for word in re.findall(r"[^\W_]+", text or "")}

    findings = {
        row.finding_id: row
        for row in read_input(spark, sample_root / scale, "security_findings").collect()
    }
    tokenized = [
        (row, terms)
        for row in findings.values()
        if (terms := tokenize(row.risk_description))
    ]
    vocabulary = set().union(*(terms for _, terms in tokenized))
    descriptions = {row.risk_description for row, _ in tokenized}
    scanner_by_keyword = {
        keyword: Counter(
            row.scanner_name for row, terms in tokenized if keyword in terms
        ).most_common(1)[0][0]
        for keyword in (
            "mfa",
            "network",
            "privileges",
            "rotated",
            "masking",
            "session",
            "alert",
        )
    }
    results_by_query = defaultdict(list)
    exact_match_hits = []
    scanner_hits = []
    for query_id, _, finding_id, _ in rows_of(
        jobs.findings_semantic_search(spark, sample_root / scale)
    ):
        results_by_query[query_id].append(findings[finding_id])

    for query in read_input(spark, sample_root / scale, "search_questions").collect():
        filters, results = [
            name for name in ATTRIBUTES if query[name] is not None
        ], results_by_query[query.query_id]
        candidates = [
            row.risk_description
            for row, _ in tokenized
            if all(row[name] == query[name] for name in filters)
        ]
        assert len(set(results)) == (
            min(5, len(candidates)) if tokenize(query.question) & vocabulary else 0
        )
        keywords = tokenize(query.question) & set(scanner_by_keyword)
        if query.question in candidates:
            exact_match_hits.append(
                any(row.risk_description == query.question for row in results)
            )
        elif len(keywords) == 1 and not filters and query.question not in descriptions:
            scanner_hits += [
                row.scanner_name == scanner_by_keyword[min(keywords)] for row in results
            ]
    assert np.mean(exact_match_hits) >= 0.9 and np.mean(scanner_hits) >= 0.75


def test_semantic_search_returns_relevant_findings(spark, sample_root):
    expected_phrases = {
        "Which users can sign in without MFA?": "MFA",
        "Where is network policy coverage missing?": "network policy",
        "Who holds admin privileges that they do not need?": "admin privileges",
        "Which password or secret has not been rotated?": "rotated",
        "What exposes customer identifiers?": "customer identifiers",
        "Has any alert or monitor been switched off?": "switched off",
    }
    states = [None, "Open", "Open", None, "Open", None]
    severities = [None, None, "CRITICAL", None, None, "HIGH"]
    query_rows = zip(range(6), expected_phrases, states, severities, strict=True)
    queries_df = create_dataframe(
        spark, query_rows, f"{QUERIES_SCHEMA}, severity string"
    )
    findings_df = read_input(spark, sample_root / "sf0.1", "security_findings")
    results_df = requests.findings_by_meaning(queries_df, sample_root / "sf0.1").join(
        findings_df, "finding_id"
    )
    results = rows_of(results_df, "query_id", "risk_description")
    assert len(results) == 30 and all(
        list(expected_phrases.values())[query_id] in text for query_id, text in results
    )


def test_topic_model_is_refit_only_when_index_changes(lake):
    index_store = FindingsIndex(lake)
    for texts in (["old key", "new key"], ["open port"]):
        build_findings_index(lake, *texts)
        first_df = index_store.topics().documents
        second_df = index_store.topics().documents
        assert (first_df.count(), first_df.inputFiles()) == (
            len(texts),
            second_df.inputFiles(),
        )


def test_topic_model_updates_incrementally_until_new_findings_outnumber_originals(
    spark, lake, monkeypatch
):
    def add_findings(texts_by_id: dict[int, str]) -> None:
        rows = [
            {"finding_id": finding_id, "risk_description": text}
            for finding_id, text in texts_by_id.items()
        ]
        index_store.add(create_dataframe(spark, rows, "security_findings"))

    fit_calls, index_store = [], FindingsIndex(lake)
    monkeypatch.setattr(
        findings_index,
        "fit_topics",
        lambda index: fit_calls.append(index) or fit_topics(index, 2),
    )
    credential_texts = [
        "password secret expired",
        "password secret leaked",
        "secret expired leaked",
    ]
    build_findings_index(
        lake,
        *credential_texts,
        "firewall port open",
        "firewall address blocked",
        "port address open",
    )
    index_store.topics()
    initial_files = set(list_parquet_files(f"{lake.path}/{index_store.name}"))

    add_findings({10: "passphrase expired", 11: "zebra", 12: None})
    queries_df = create_dataframe(
        spark, [(1, "passphrase", None), (2, "zebra", None)], QUERIES_SCHEMA
    )
    results = rows_of(
        semantic_search(index_store.read(), index_store.topics(), queries_df, count=4)
    )
    assert {finding_id for query_id, _, finding_id, _ in results if query_id == 1} == {
        0,
        1,
        2,
        10,
    }
    assert (2, 1, 11, pytest.approx(1)) in results
    assert len(fit_calls) == 1 and initial_files < set(
        list_parquet_files(f"{lake.path}/{index_store.name}")
    )

    add_findings(dict.fromkeys(range(20, 25), "port blocked"))
    assert (index_store.topics().documents.count(), len(fit_calls)) == (13, 2)


def test_tree_aggregated_gram_product_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(topics, "_FAN_IN", 2)
    monkeypatch.setattr(topics, "_SLAB_VALUES", 7)
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(20, 6))
    basis = rng.normal(size=(6, 3))
    df = create_dataframe(
        spark,
        [(list(enumerate(row)),) for row in matrix],
        "terms array<struct<feature: bigint, w: double>>",
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert topics._gram_product(
        df.repartition(5), np.arange(6), basis
    ) == pytest.approx(normalized.T @ normalized @ basis)


def test_empty_index_returns_no_results(spark, lake):
    index = build_findings_index(lake)
    queries_df = create_dataframe(spark, [(1, "key", None)], QUERIES_SCHEMA)
    assert keyword_search(index, queries_df).isEmpty()
    assert semantic_search(index, fit_topics(index), queries_df).isEmpty()


def test_valid_vectors_are_finite_nonzero_and_of_expected_length(spark):
    vectors = [
        [0, -1],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
        [1],
        [1, 2, 3],
        [],
        None,
    ]
    df = create_dataframe(
        spark, list(enumerate(vectors)), "id int, vector array<float>"
    )
    assert rows_of(df.filter(is_valid_vector("vector", 2)), "id") == [(0,)]


def make_vector_corpus(spark, vectors: np.ndarray):
    rows = [
        (vector_id, vector.tolist(), vector_id % 3 or None)
        for vector_id, vector in enumerate(vectors)
    ]
    return create_dataframe(
        spark, rows, "id bigint, vector array<double>, label int"
    ).repartition(4)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize("block_rows", [1000, 16], ids=["broadcast", "tiled"])
def test_exact_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(40, 8)), (3, 1))
    query_vectors = rng.normal(size=(40, 8))
    label_filters = [(None, 1, 2, 9)[i % 4] for i in range(len(query_vectors))]
    query_rows = zip(
        range(len(query_vectors)), query_vectors.tolist(), label_filters, strict=True
    )
    queries_df = create_dataframe(
        spark, query_rows, "query_id int, vector array<double>, label int"
    )

    expected = []
    for query_id, scores in enumerate(cosine_similarities(query_vectors, vectors)):
        candidate_ids = [
            i for i in range(len(vectors)) if label_filters[query_id] in (None, i % 3)
        ]
        top_ids = sorted(candidate_ids, key=scores.round(6).__getitem__, reverse=True)[
            :5
        ]
        expected += [
            (query_id, rank, i, pytest.approx(scores[i]))
            for rank, i in enumerate(top_ids, 1)
        ]
    assert (
        rows_of(
            exact_neighbours(
                make_vector_corpus(spark, vectors), queries_df, block_rows=block_rows
            )
        )
        == expected
    )


def assert_min_recall(results, vectors: np.ndarray, share: float) -> None:
    query_ids, ranks, neighbour_ids, similarities = (
        np.array(column).reshape(-1, 5) for column in zip(*results, strict=True)
    )
    ground_truth = cosine_similarities(vectors, vectors)
    np.fill_diagonal(ground_truth, -np.inf)
    assert (query_ids.T == np.arange(len(vectors))).all() and (
        ranks == np.arange(1, 6)
    ).all()
    assert (np.diff(np.sort(neighbour_ids)) > 0).all() and (
        np.diff(similarities) <= 1e-6
    ).all()
    assert similarities == pytest.approx(
        ground_truth[query_ids, neighbour_ids], abs=1e-9
    )
    assert similarities.sum() >= share * np.sort(ground_truth)[:, -5:].sum()
    assert (similarities >= np.sort(ground_truth)[:, [-5]] - 1e-6).mean() >= 0.9


@pytest.mark.parametrize(
    "shape", ["scattered", "clustered", "copies", "near copies", "one direction"]
)
def test_approximate_neighbours_meet_recall_target(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 64))
    if shape == "clustered":
        vectors += 2 * vectors[rng.integers(10, size=len(vectors))]
    elif shape == "copies":
        vectors[::3] = vectors[0]
    elif shape == "near copies":
        vectors[::3] = vectors[1] + vectors[::3] / 10_000
    elif shape == "one direction":
        vectors[::3] = np.outer(np.arange(1, 1001), vectors[0])
    results_df = approximate_neighbours(
        make_vector_corpus(spark, vectors), block_rows=256
    )
    assert_min_recall(rows_of(results_df), vectors, share=0.92)


def test_tiled_and_broadcast_centroids_return_same_neighbours(spark):
    corpus_df = make_vector_corpus(
        spark, np.random.default_rng(3).normal(size=(120, 4))
    )
    broadcast_results, tiled_results = (
        rows_of(
            approximate_neighbours(corpus_df, block_rows=block_rows).drop("similarity")
        )
        for block_rows in (500, 2)
    )
    assert broadcast_results == tiled_results


def test_near_duplicates_remain_distinct_neighbour_candidates(spark):
    vectors = 1 + np.random.default_rng(4).normal(size=(600, 64)) / 300
    assert (
        approximate_neighbours(make_vector_corpus(spark, vectors))
        .select("id")
        .distinct()
        .count()
        > 300
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_small_corpus_returns_all_other_vectors(spark, size):
    assert approximate_neighbours(
        make_vector_corpus(spark, np.ones((size, 3)))
    ).count() == size * (size - 1)


def test_clustered_vectors_meet_recall_target_with_few_probes(spark):
    rng = np.random.default_rng(6)
    vectors = (
        rng.normal(size=(3000, 64))
        + 3 * rng.normal(size=(60, 64))[rng.integers(60, size=3000)]
    )
    index = CellIndex(make_vector_corpus(spark, vectors))
    assert index.chosen.recall >= 0.9 and index.chosen.probes <= index.cell_count / 20
    assert index.curve == sorted(index.curve) and index.curve[-1].recall == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approximate_search_meets_recall_target_on_sample_data(
    spark, sample_root, scale
):
    corpus = rows_of(requests.document_vectors(spark, sample_root / scale))
    results = rows_of(jobs.vector_search_approx(spark, sample_root / scale))
    assert_min_recall(
        results, np.array([vector for _, vector, _ in corpus]), share=0.92
    )
