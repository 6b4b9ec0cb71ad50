"""Greedy beam search on one shard of a neighbour graph, vectorised across queries.

Each query keeps a *beam* of its highest-scoring visited nodes. Each step expands the best few unexpanded nodes by
scoring their neighbours, until the whole beam is expanded. Visited nodes are tracked so that none is scored twice.
"""

import numpy as np

from tillstar.llm.graph_shards import row_products

_EXPANSIONS_PER_STEP = 8


def run_beam_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam of shard-local node indices and the number of vectors it scored.

    The initial beam is evenly spaced over the nodes, so a beam as wide as the shard makes the search exact.
    """
    n_nodes, n_queries = len(vectors), len(queries)
    width = min(width, n_nodes)
    beams = np.tile(np.arange(width) * n_nodes // width, (n_queries, 1))
    scores = row_products(
        queries, np.repeat(np.arange(n_queries), width), vectors, beams.ravel()
    ).reshape(beams.shape)
    is_expanded = np.zeros(beams.shape, bool)
    is_visited = np.zeros((n_queries, n_nodes), bool)
    is_visited[:, beams[0]] = True

    while (active := np.flatnonzero(~is_expanded.all(axis=1))).size:
        # Queries with too few unexpanded nodes are padded with expanded ones, whose neighbours are already visited.
        to_expand = np.argsort(np.where(is_expanded[active], np.inf, -scores[active]))[
            :, :_EXPANSIONS_PER_STEP
        ]
        is_expanded[active[:, None], to_expand] = True
        neighbours = np.sort(
            links[beams[active[:, None], to_expand]]
            .reshape(len(active), -1)
            .astype(np.int32)
        )
        row, column = np.nonzero(
            (np.diff(neighbours, prepend=-1) > 0)
            & ~is_visited[active[:, None], neighbours]
        )
        query_indices = active[row]
        node_indices = neighbours[row, column]
        is_visited[query_indices, node_indices] = True
        new_scores = np.full(neighbours.shape, -np.inf, scores.dtype)
        new_scores[row, column] = row_products(
            queries, query_indices, vectors, node_indices
        )

        top_indices = np.argpartition(
            -np.hstack([scores[active], new_scores]), width - 1
        )[:, :width]
        for current, new in (
            (beams, neighbours),
            (scores, new_scores),
            (is_expanded, np.zeros(neighbours.shape, bool)),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), top_indices, 1
            )
    return beams, np.count_nonzero(is_visited, axis=1)
