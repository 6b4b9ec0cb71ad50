"""Distributed connected components for graphs too large for a single machine.

Each iteration alternates the two operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
linking a node to its grandparent, and merging a node's parents. Both preserve the components and never add edges.
The merge runs on a whole partition at once, so a graph that fits in one partition converges in a single iteration.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, stack

from tillstar.llm.tasks import ship_package
from tillstar.operators.lookups import lookup
from tillstar.sources.scratch import materialize

EDGES_SCHEMA = "node bigint, parent bigint"
_EDGES_PER_BATCH = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected (node, parent) edges, return each node with its component's minimum node as ``parent``.

    The minimum nodes have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    ship_package(edges.sparkSession)
    edges = edges.select("node", "parent").dropna()
    while True:
        forest = materialize(
            edges.hint("rebalance", "node").mapInArrow(
                _contract_partition, EDGES_SCHEMA
            )
        )
        if _is_star_forest(forest):
            return forest
        grandparents = forest.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        with_grandparents = lookup(forest, grandparents, "parent", row_id="node")
        edges = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def contract(edges: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape (2, n) into stars rooted at their minimum node, preserving connectivity."""
    pending = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for batch in edges:
        pending.append(batch)
        n_pending += batch.shape[1]
        if n_pending >= _EDGES_PER_BATCH:
            stars = _contract_to_stars(np.hstack(pending))
            if stars.shape[1] >= _EDGES_PER_BATCH // 2:
                yield pa.record_batch(list(stars), ["node", "parent"])
                stars = stars[:, :0]
            pending, n_pending = [stars], stars.shape[1]
    yield pa.record_batch(
        list(_contract_to_stars(np.hstack(pending))), ["node", "parent"]
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[roots[is_child]]])


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias("id", "as_child")
    )
    node_stats = endpoints.groupBy("id").agg(
        bool_or("as_child").alias("has_parent"), count("*").alias("edges")
    )
    return node_stats.filter("has_parent AND edges > 1").isEmpty()
