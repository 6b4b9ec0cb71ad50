"""Reachability in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tillstar.operators.joins import union_all
from tillstar.operators.layout import is_broadcastable
from tillstar.operators.lookups import join_many_to_many
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize

#: Number of hops traversed in a single stage when the edges are small enough to broadcast. Affects performance only.
_MAX_LOCAL_HOPS = 16


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``target`` reachable via ``edges`` from each node in ``sources``, with the minimum ``hops``.

    ``sources`` has a single column. Path length is unbounded. Cycles add no rows, and paths from a node to itself are
    excluded.
    """
    distinct_edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    weighted_edges = materialize(distinct_edges.withColumn("hops", lit(1)))
    initial_paths = weighted_edges.join(sources.toDF("source"), "source", "left_semi")
    if is_broadcastable(weighted_edges):
        return _expand_paths_until_converged(
            materialize(_expand_paths_locally(initial_paths, weighted_edges)),
            weighted_edges,
            _MAX_LOCAL_HOPS,
        )
    return _expand_paths_until_converged(materialize(initial_paths), weighted_edges, 1)


def follow(left: DataFrame, right: DataFrame) -> DataFrame:
    """Extend each ``left`` path with each connecting ``right`` path. High-degree nodes are spread across tasks."""
    incoming = left.toDF("source", "_via", "hops")
    outgoing = right.toDF("_via", "target", "_more")
    joined = join_many_to_many(incoming, outgoing, "_via", "source", "target")
    return joined.selectExpr("source", "target", "hops + _more AS hops")


def keep_shortest(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))


def _expand_paths_locally(initial_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest paths of up to ``_MAX_LOCAL_HOPS`` hops.

    Paths stay partitioned by source, so no hop needs a shuffle. Each source has at most one path per broadcast edge.
    """
    broadcast_edges = broadcast(edges.selectExpr("source AS _via", "target AS _next"))
    paths = initial_paths.repartition(
        edges.sparkSession.sparkContext.defaultParallelism, "source"
    )
    for hops in range(1, _MAX_LOCAL_HOPS):
        joined = paths.join(
            broadcast_edges, expr(f"target = _via AND hops = {hops}"), "left"
        )
        candidates = joined.selectExpr(
            "source", "stack(2, target, hops, _next, hops + 1) AS (target, hops)"
        )
        paths = keep_shortest(candidates.filter("source != target"))
    return paths


def _expand_paths_until_converged(
    known_paths: DataFrame, edges: DataFrame, explored_hops: int
) -> DataFrame:
    """Compute all shortest paths, starting from ``known_paths`` of up to ``explored_hops`` hops.

    Each iteration extends the frontier (the paths found or shortened by the previous one) and writes only the new
    frontier. Pointer jumping speeds up convergence: besides its edges, every node has one shortcut that doubles in
    length each iteration, so a 1,000-hop chain takes about a dozen iterations.
    """
    spark = known_paths.sparkSession
    frontier = known_paths.filter(col("hops") == explored_hops)
    if frontier.isEmpty():
        return known_paths
    non_terminal_edges = edges.join(
        edges.select(col("source").alias("target")), "target", "left_semi"
    )
    shortcuts = materialize(
        non_terminal_edges.groupBy("source").agg(
            F.min("target").alias("target"), lit(1).alias("hops")
        )
    )

    remaining_doublings = shortcuts.count().bit_length()
    while not frontier.isEmpty():
        candidates = follow(frontier, edges)
        next_shortcuts = []
        if remaining_doublings:
            candidates = candidates.unionByName(follow(known_paths, shortcuts))
            next_shortcuts = [follow(shortcuts, shortcuts)]
            edges = edges.unionByName(shortcuts)
            remaining_doublings = remaining_doublings - 1
        frontier, *next_shortcuts = map_concurrently(
            spark,
            materialize,
            [_filter_improved_paths(candidates, known_paths), *next_shortcuts],
        )
        known_paths = known_paths.unionByName(frontier)
        shortcuts = next(iter(next_shortcuts), shortcuts)
    return keep_shortest(known_paths)


def _filter_improved_paths(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    all_paths = union_all(
        [
            candidates.filter("source != target"),
            known_paths.withColumnRenamed("hops", "known_hops"),
        ]
    )
    min_hops = all_paths.groupBy("source", "target").agg(
        *(F.min(name).alias(name) for name in ("hops", "known_hops"))
    )
    return min_hops.filter("known_hops IS NULL OR hops < known_hops").drop("known_hops")
