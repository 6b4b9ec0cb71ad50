"""Batch approximate nearest neighbour (ANN) search using greedy beam search on a neighbour graph.

Each query is routed to the shards of its nearest cells, where a task searches the graph for a batch of queries and
returns only their top nodes. The graph is never shuffled, broadcast or collected. The number of cells to probe and the
beam width are tuned first, on a sample of the queries with brute-force ground truth.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from tillstar.llm.beam_search import run_beam_search
from tillstar.llm.graph_shards import Shard, Shards, normalize_vectors, nearest_cells
from tillstar.llm.nn_descent import NeighbourGraph, drop_zero_vectors
from tillstar.llm.tasks import to_list_array, release_memory
from tillstar.llm.vectors import VectorTable, to_matrix
from tillstar.operators.lookups import join_many_to_many, lookup
from tillstar.operators.ranking import top_n_per_key
from tillstar.operators.vector_blocks import find_nearest_indices
from tillstar.sources.scratch import materialize

_SHARD_RESULTS_SCHEMA = (
    "query_id bigint, n_scored bigint, nodes array<bigint>, scores array<double>"
)
_QUERIES_PER_BATCH = 4096
#: Memory budget for the visited flags and beam vectors of the queries in one beam search call.
_BYTES_PER_BATCH = 2**24
_BEAM_GROWTH = 1.5


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    min_recall: float = 0.93,
    audited_queries: int = 200,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each (vec_id, vector) query, excluding its own ID.

    Returns query_id, a 1-based ``rank``, vec_id, the exact ``score``, the number of vectors scored for the query as
    ``n_scored``, and ``recall``. Recall is measured against brute force on a sample of ``audited_queries`` queries.
    The ``beam`` is widened until the sample reaches ``min_recall`` or the beam covers the largest shard.

    Ties go to the smaller vec_id, and other columns are ignored. Queries are cleaned like the graph's vectors, so null,
    zero and non-finite queries return no rows. An empty graph produces empty output.
    """
    if min(k, audited_queries) < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "A search needs a positive k, a query to audit, and a recall from 0 to 1"
        )
    valid_queries = VectorTable.of(drop_zero_vectors(queries), graph.vectors.dimensions)
    shards = graph.shards
    sample_df = materialize(
        valid_queries.rows.orderBy(xxhash64("vec_id"), "vec_id").limit(audited_queries)
    )
    sample = sample_df.toArrow().sort_by("vec_id")
    ground_truth = _brute_force_neighbours(graph.vectors.rows, sample, k)
    duplicates = _get_duplicate_ids(graph.vectors.rows, k)
    # Split the allowed recall loss evenly between cell selection and beam search.
    n_probes = max(
        _min_probes_for_recall(shards, sample, ground_truth, (1 + min_recall) / 2),
        _min_probes_for_count(shards, k + 1),
    )

    beam = max(beam, 4 * (k + 1))
    while True:
        results = _merge_shard_results(
            _probe_shards(shards, sample_df, n_probes, beam, k + 1), duplicates, k
        )
        recall = _compute_recall(results.toArrow(), ground_truth)
        if recall >= min_recall or beam >= shards.largest:
            break
        beam = ceil(beam * _BEAM_GROWTH)
    if valid_queries.count > len(sample):
        results = _merge_shard_results(
            _probe_shards(shards, valid_queries.rows, n_probes, beam, k + 1),
            duplicates,
            k,
        )
    return results.withColumn("recall", lit(recall))


def _probe_shards(
    shards: Shards, queries: DataFrame, n_probes: int, beam: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` nodes from each shard that a query probes. Queries are batched per shard."""
    folder = shards.folder
    parallelism = queries.sparkSession.sparkContext.defaultParallelism

    def search_batch(query_batch: pa.Table) -> pa.Table:
        release_memory()
        return _search_shard(
            Shard(folder, query_batch["shard"][0].as_py()), query_batch, beam, top_n
        )

    routed = materialize(
        queries.withColumn("cells", nearest_cells("vector", shards.centres, n_probes))
    )
    query_cells = routed.select("vec_id", "vector", explode("cells").alias("cell"))
    # Use smaller batches when there are too few shards to keep every core busy.
    n_batches = greatest(
        F.ceil(count("*") / _QUERIES_PER_BATCH),
        lit(ceil(parallelism / max(shards.count, 1))),
    )
    probed_shards = materialize(
        shards.table.join(
            query_cells.groupBy("cell").agg(n_batches.alias("parties")), "cell"
        )
    )
    query_shards = join_many_to_many(
        query_cells, probed_shards, "cell", "vec_id", "shard"
    )
    batched = query_shards.select(
        "shard", pmod(xxhash64("vec_id"), "parties").alias("party"), "vec_id", "vector"
    )
    repartitioned = batched.repartition(
        probed_shards.agg(F.sum("parties")).first()[0] or 1, "shard", "party"
    )
    return materialize(
        repartitioned.groupBy("shard", "party").applyInArrow(
            search_batch, _SHARD_RESULTS_SCHEMA
        )
    )


def _search_shard(
    shard: Shard, query_batch: pa.Table, beam: int, top_n: int
) -> pa.Table:
    """Search the approximate vectors, then rescore the final beams exactly, summing the components in order."""
    links, results = shard.read_links(), []
    chunk_size = ceil(
        _BYTES_PER_BATCH / (len(shard.nodes) + 8 * shard.exact[:beam].size)
    )
    for chunk in query_batch.combine_chunks().to_batches(chunk_size):
        queries = to_matrix(chunk["vector"])
        beams, n_scored = run_beam_search(
            shard.rough, links, normalize_vectors(queries), beam
        )
        scores = np.cumsum(shard.exact[beams] * queries[:, None, :], axis=2)[:, :, -1]
        top_indices = np.lexsort((beams, -scores))[:, :top_n]
        offsets = np.arange(len(chunk) + 1) * top_indices.shape[1]
        columns = (
            to_list_array(np.take_along_axis(values, top_indices, 1).ravel(), offsets)
            for values in (shard.nodes[beams], scores)
        )
        results.append(
            pa.table(
                [chunk["vec_id"], n_scored, *columns],
                ["query_id", "n_scored", "nodes", "scores"],
            )
        )
    return pa.concat_tables(results)


def _get_duplicate_ids(vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``ids`` of each ``node`` that represents duplicate vectors.

    Only the first k + 1 are needed, since a query returns at most k after excluding its own ID.
    """
    first_ids = top_n_per_key(vectors, ["vector"], ["vec_id"], k + 1)
    nodes = first_ids.groupBy("vector").agg(
        F.min("vec_id").alias("node"), collect_list("vec_id").alias("ids")
    )
    return materialize(nodes.filter(size("ids") > 1).drop("vector"))


def _merge_shard_results(
    shard_results: DataFrame, duplicates: DataFrame, k: int
) -> DataFrame:
    nodes = shard_results.select(
        "query_id", inline(arrays_zip("nodes", "scores"))
    ).toDF("query_id", "node", "score")
    ids = explode(coalesce("ids", array("node"))).alias("vec_id")
    ranked = _rank_top_k(
        lookup(nodes, duplicates, "node", row_id="query_id").select(
            "query_id", "score", ids
        ),
        k,
    )
    return ranked.join(
        shard_results.groupBy("query_id").agg(F.sum("n_scored").alias("n_scored")),
        "query_id",
    )


def _rank_top_k(scored: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    top_k = top_n_per_key(
        scored.filter("vec_id != query_id"), ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_k.select(
        "query_id", col("position").alias("rank"), "vec_id", "score", *extra_cols
    )


def _brute_force_neighbours(vectors: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Return the exact top ``k`` neighbours of each query in ``sample``, with their vectors, using one full scan."""
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample)

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(broadcast_sample.value):
                scores = (
                    to_matrix(broadcast_sample.value["vector"])
                    @ to_matrix(batch["vector"]).T
                )
                top_indices = np.argpartition(-scores, min(k, len(batch) - 1))[
                    :, : k + 1
                ]
                query_ids = pa.array(
                    np.repeat(
                        broadcast_sample.value["vec_id"].to_numpy(),
                        top_indices.shape[1],
                    )
                )
                candidates = batch.take(top_indices.ravel()).append_column(
                    "query_id", query_ids
                )
                yield candidates.append_column(
                    "score",
                    pa.array(np.take_along_axis(scores, top_indices, 1).ravel()),
                )

    scored = vectors.mapInArrow(
        select_top_per_batch, f"{vectors.schema.toDDL()}, query_id bigint, score double"
    )
    return _rank_top_k(scored, k, "vector").toArrow()


def _min_probes_for_recall(
    shards: Shards, sample: pa.Table, ground_truth: pa.Table, target_recall: float
) -> int:
    """Return the number of nearest cells to probe to cover a ``target_recall`` fraction of the true neighbours."""
    if not len(ground_truth):
        return 1
    probe_order = find_nearest_indices(
        normalize_vectors(to_matrix(sample["vector"])),
        shards.centres,
        len(shards.centres),
    )
    cells = find_nearest_indices(
        normalize_vectors(to_matrix(ground_truth["vector"])), shards.centres, 1
    )[:, 0]
    query_indices = (
        sample["vec_id"].to_numpy().searchsorted(ground_truth["query_id"].to_numpy())
    )
    return (
        int(
            np.quantile(
                np.argsort(probe_order)[query_indices, cells],
                target_recall,
                method="higher",
            )
        )
        + 1
    )


def _min_probes_for_count(shards: Shards, min_nodes: int) -> int:
    """Return the number of cells to probe to reach ``min_nodes`` nodes in the worst case, counting empty cells."""
    cell_sizes = (
        shards.table.groupBy("cell")
        .agg(F.sum("size").alias("size"))
        .toArrow()["size"]
        .to_numpy()
    )
    n_empty_cells = len(shards.centres) - len(cell_sizes)
    return min(
        n_empty_cells + int(np.sort(cell_sizes).cumsum().searchsorted(min_nodes)) + 1,
        len(shards.centres),
    )


def _compute_recall(results: pa.Table, ground_truth: pa.Table) -> float:
    """Return the fraction of true neighbours found. A result that ties with the last true neighbour counts as a hit."""
    min_scores = ground_truth.group_by("query_id").aggregate([("score", "min")])
    joined = results.select(["query_id", "score"]).join(min_scores, "query_id")
    scores = joined["score"].to_numpy()
    cutoffs = joined["score_min"].to_numpy()
    return (
        float(
            np.count_nonzero(scores >= cutoffs - 1e-12 * np.abs(cutoffs))
            / len(ground_truth)
        )
        if len(ground_truth)
        else 1.0
    )
