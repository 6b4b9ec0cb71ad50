"""Executor-side matrix operations for vector search, applied to one bounded block of rows at a time."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = pa.Table | pa.RecordBatch

#: Similarities are ranked at six decimal places, with ties broken by the smaller id.
_RANK_SCALE = 1e6
_MAX_SCORES_IN_MEMORY = 2**18


class SparseRows:
    """An L2-row-normalized sparse matrix over sorted ``features``, built from non-empty ``(feature, weight)`` lists."""

    def __init__(self, lists: pa.ListArray, features: np.ndarray):
        lengths = pc.list_value_length(lists).to_numpy()
        self.starts = np.cumsum(lengths) - lengths
        self.rows = np.repeat(np.arange(len(lists)), lengths)
        entry_features, weights = (
            field.to_numpy() for field in lists.flatten().flatten()
        )
        self.columns = np.searchsorted(features, entry_features)
        self.weights = (
            weights / np.sqrt(np.add.reduceat(weights**2, self.starts))[self.rows]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        products = [
            np.add.reduceat(self.weights * column[self.columns], self.starts)
            for column in dense.T
        ]
        return np.column_stack(products)

    def transposed_times(self, dense: np.ndarray, num_features: int) -> np.ndarray:
        products = [
            np.bincount(self.columns, self.weights * column[self.rows], num_features)
            for column in dense.T
        ]
        return np.column_stack(products)


def to_normalized_matrix(block: Block) -> np.ndarray:
    """Convert the ``vector`` column of a non-empty block to a matrix with L2-normalized rows."""
    values = pc.list_flatten(block["vector"]).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(block.num_rows, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(values: np.ndarray | pa.Array, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )


def find_nearest_indices(
    vectors: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` most similar ``targets`` for each row of ``vectors``, most similar first."""
    nearest = []
    for chunk in _chunk_rows(len(vectors), len(targets)):
        distance = -(vectors[chunk] @ targets.T)
        top_k = np.argpartition(distance, k - 1, axis=1)[:, :k]
        nearest.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distance, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(nearest).astype(np.int32)


def find_top_matches(
    queries: Block,
    candidates: Block,
    k: int,
    filter_cols: Sequence[str] = (),
    skip_self: bool = False,
) -> pa.Table:
    """Return the top ``k`` candidates per query: ``query_id``, ``id``, ``similarity`` and ``rank_score``."""
    query_rows = [np.empty(0, int)]
    candidate_rows = [np.empty(0, int)]
    similarities = [np.empty(0)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.take(pc.sort_indices(candidates["id"]))
        query_matrix = to_normalized_matrix(queries)
        candidate_matrix = to_normalized_matrix(candidates)
        self_idx = (
            _lookup_indices(queries["query_id"], candidates["id"])
            if skip_self
            else np.full(len(query_matrix), -1)
        )
        for query_idx, candidate_idx in _group_by_filter_values(
            queries, candidates, filter_cols
        ):
            targets = candidate_matrix[candidate_idx].T
            for rows in (
                query_idx[chunk]
                for chunk in _chunk_rows(len(query_idx), len(candidate_idx))
            ):
                scores = query_matrix[rows] @ targets
                scores[self_idx[rows, None] == candidate_idx] = -np.inf
                row_idx, col_idx = _top_k_indices(scores, k)
                query_rows.append(rows[row_idx])
                candidate_rows.append(candidate_idx[col_idx])
                similarities.append(scores[row_idx, col_idx])
    similarity = np.concatenate(similarities)
    return pa.table(
        {
            "query_id": queries["query_id"].take(np.concatenate(query_rows)),
            "id": candidates["id"].take(np.concatenate(candidate_rows)),
            "similarity": similarity,
            "rank_score": np.rint(similarity * _RANK_SCALE),
        }
    )


def find_top_matches_in_cells(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Like ``find_top_matches``, but skip self-matches and require the ``_home`` cell to be in a query's ``_probed``."""
    rank_scores = np.full((len(queries), k), -np.inf)
    match_idx = np.zeros(rank_scores.shape, int)
    similarities = np.zeros(rank_scores.shape)
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.take(pc.sort_indices(candidates["id"]))
        query_matrix = to_normalized_matrix(queries)
        candidate_matrix = to_normalized_matrix(candidates)
        self_idx = _lookup_indices(queries["query_id"], candidates["id"])
        cells = pc.unique(candidates["_home"])
        probed_cells = queries["_probed"].combine_chunks()
        query_idx = pc.list_parent_indices(probed_cells).to_numpy()
        for probe_idx, candidate_idx in zip(
            *(
                _group_indices_by_value(cells, cell_ids)
                for cell_ids in (probed_cells.flatten(), candidates["_home"])
            ),
            strict=True,
        ):
            targets = candidate_matrix[candidate_idx].T
            for rows in (
                query_idx[probe_idx[chunk]]
                for chunk in _chunk_rows(len(probe_idx), len(candidate_idx))
            ):
                scores = query_matrix[rows] @ targets
                scores[self_idx[rows, None] == candidate_idx] = -np.inf
                can_improve = (
                    np.rint(scores.max(axis=1) * _RANK_SCALE) >= rank_scores[rows, -1]
                )
                rows = rows[can_improve]
                scores = scores[can_improve]
                row_idx, col_idx = _top_k_indices(scores, k)
                existing_row_idx = np.repeat(np.arange(len(rows)), k)
                merged_rows = np.r_[existing_row_idx, row_idx]
                merged_matches = np.r_[match_idx[rows].ravel(), candidate_idx[col_idx]]
                merged_similarities = np.r_[
                    similarities[rows].ravel(), scores[row_idx, col_idx]
                ]
                merged_scores = np.r_[
                    rank_scores[rows].ravel(),
                    np.rint(scores[row_idx, col_idx] * _RANK_SCALE),
                ]
                order = np.lexsort((merged_matches, -merged_scores, merged_rows))
                top_k = order[
                    np.searchsorted(merged_rows[order], np.arange(len(rows)))[:, None]
                    + np.arange(k)
                ]
                rank_scores[rows], match_idx[rows], similarities[rows] = (
                    merged_scores[top_k],
                    merged_matches[top_k],
                    merged_similarities[top_k],
                )
    valid_idx = np.nonzero(np.isfinite(rank_scores))
    return pa.table(
        {
            "query_id": queries["query_id"].take(valid_idx[0]),
            "id": candidates["id"].take(match_idx[valid_idx]),
            "similarity": similarities[valid_idx],
            "rank_score": rank_scores[valid_idx],
        }
    )


def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query once per distinct value in its ``_groups``, with only the ``_cells`` in that group."""
    for batch in batches:
        cells = batch["_cells"].flatten()
        groups = batch["_groups"].flatten()
        query_idx = pc.list_parent_indices(batch["_cells"]).to_numpy()
        distinct_groups = pc.unique(groups)
        for group, probe_idx in zip(
            distinct_groups.to_pylist(),
            _group_indices_by_value(distinct_groups, groups),
            strict=True,
        ):
            rows, starts = np.unique(query_idx[probe_idx], return_index=True)
            probed_cells = pa.ListArray.from_arrays(
                np.r_[starts, len(probe_idx)].astype(np.int32), cells.take(probe_idx)
            )
            group_batch = (
                batch.select(["query_id", "vector"])
                .take(rows)
                .append_column("_probed", probed_cells)
            )
            yield group_batch.append_column(
                "_cell", pa.array(np.full(len(rows), group, np.int64))
            )


def _group_indices_by_value(
    distinct_values: pa.Array, values: pa.Array
) -> list[np.ndarray]:
    """Return the indices at which each of ``distinct_values`` occurs in ``values``, in ascending order."""
    codes = _lookup_indices(values, distinct_values)
    order = np.argsort(codes, kind="stable")
    return np.split(
        order, np.searchsorted(codes[order], np.arange(len(distinct_values)))
    )[1:]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` finite scores per row. Ties go to the lowest column index."""
    remaining = np.rint(scores * _RANK_SCALE)
    row_idx = np.arange(len(scores))
    rows, columns = [], []
    for _ in range(min(k, scores.shape[1])):
        col_idx = remaining.argmax(axis=1)
        is_finite = np.isfinite(remaining[row_idx, col_idx])
        rows.append(row_idx[is_finite])
        columns.append(col_idx[is_finite])
        remaining[row_idx, col_idx] = -np.inf
    return np.concatenate(rows), np.concatenate(columns)


def _group_by_filter_values(
    queries: Block, candidates: Block, filter_cols: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and matching candidate indices for each combination of filter values that has a match."""
    query_codes = np.full((len(queries), len(filter_cols) + 1), -1)
    candidate_codes = np.full((len(candidates), len(filter_cols) + 1), -1)
    for col_idx, name in enumerate(filter_cols):
        values = pc.unique(queries[name]).drop_null()
        query_codes[:, col_idx], candidate_codes[:, col_idx] = _lookup_indices(
            queries[name], values
        ), _lookup_indices(candidates[name], values)
    combinations, group_ids = np.unique(query_codes, axis=0, return_inverse=True)
    for group_id, values in enumerate(combinations):
        if (
            candidate_idx := np.flatnonzero(
                ((values < 0) | (values == candidate_codes)).all(axis=1)
            )
        ).size:
            yield np.flatnonzero(group_ids == group_id), candidate_idx


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy(zero_copy_only=False)
    )


def _chunk_rows(num_rows: int, num_columns: int) -> list[slice]:
    chunk_size = max(1, _MAX_SCORES_IN_MEMORY // num_columns)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
