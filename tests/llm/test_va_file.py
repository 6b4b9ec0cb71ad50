import math

import numpy as np
import pytest

from tests.helpers import assert_same_table, create_dataframe, rows_of, run_sql
from tests.llm.helpers import brute_force_top_k, with_conflicting_columns, write_tables
from tillstar.llm import queries, va_file
from tillstar.llm.va_file import build_va_file, search_va_file
from tillstar.specs import SqlSpecs

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def search(spark, rows, k: int, every: int = 1, **options) -> list[tuple]:
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, rows, VECTORS_SCHEMA), "page", "score", "query_id"
    )
    return rows_of(
        search_va_file(
            build_va_file(vectors_df, **options),
            vectors_df.filter(f"vec_id % {every} = 0"),
            k,
        )
    )


@pytest.mark.parametrize(
    ("largest", "bits"),
    [(2, 1), (200, 3), (2**29, 8)],
    ids=["ties", "coarse", "beyond doubles"],
)
def test_search_matches_brute_force_with_near_duplicate_vectors(
    spark, monkeypatch, largest, bits
):
    monkeypatch.setattr(va_file, "_QUERIES_PER_BLOCK", 16)
    rng = np.random.default_rng(8)
    matrix = rng.integers(-largest, largest, (600, 8))
    matrix[::3] = matrix[0] + rng.integers(0, 2, (200, 8))
    vectors = dict(enumerate(matrix.tolist(), -100))
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 5
    )
    assert (
        search(spark, vectors.items(), 5, every=10, bits=bits, page_size=50) == expected
    )


def test_page_scan_terminates_early_once_top_k_is_final():
    scores = np.array([[9], [8], [7], [1]])
    ids = np.arange(100)
    lower_bounds = np.array([-10, -10, -8, -8, *[-7] * 96], float)
    # Only four exact vectors exist, so reading any further would fail.
    top_k = va_file._merge_page_top_k(
        scores, ids, np.array([1]), lower_bounds, np.inf, 1, np.empty((2, 0), int)
    )
    assert top_k.tolist() == [[0], [9]]


def test_search_does_not_shuffle_pages(spark):
    vectors_df = create_dataframe(
        spark, [(vec_id, [vec_id, 1]) for vec_id in range(50)], VECTORS_SCHEMA
    )
    result_df = search_va_file(
        build_va_file(vectors_df, page_size=5), vectors_df.limit(1), 1
    )
    assert len(result_df.inputFiles()) == 1 and rows_of(result_df) == [(0, 1, 1, 1)]


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7, 7]),
    ]
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert search(spark, rows, 5, page_size=1) == expected
    assert search(spark, rows[:1], 5) == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(Exception, match="64 bits"):
        search(spark, [(1, [2**40]), (2, [2**40])], 1)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_exact_neighbours_match_sql_spec(spark, sample_root, tmp_path, data):
    edge_case_vectors = [
        [0.5, -0.001],
        [0, 0],
        None,
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [0.5, -0.001],
        [-0.25, 3],
    ]
    rows = (
        [(50 * index, vector) for index, vector in enumerate(edge_case_vectors)]
        if data == "awkward"
        else []
    )
    folder = (
        sample_root / "sf0.1"
        if data == "sample"
        else write_tables(tmp_path, embeddings=rows)
    )
    assert_same_table(
        queries.exact_neighbours(spark, folder).toArrow(),
        run_sql(SqlSpecs()["exact_neighbours"], folder),
    )
