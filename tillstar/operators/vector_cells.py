"""Approximate nearest neighbour search with an IVF index (Jégou, Douze and Schmid, 2011), tuned to a target recall.

K-means clusters the n vectors into about 2 * sqrt(n) cells, and each query probes its nearest few cells. Every vector
is indexed in exactly one cell. A large set of duplicate vectors gets centroids in proportion to its size, and a small
jitter distributes the duplicates evenly across them to avoid skew.

Cells are searched in task-sized groups. A query is shuffled once per group, however many of its cells it probes.
"""

import logging
import math
from collections.abc import Iterator
from operator import call
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tillstar.operators.ranking import top_n_per_key
from tillstar.operators.vector_blocks import (
    to_list_array,
    find_top_matches_in_cells,
    find_nearest_indices,
    split_by_group,
    to_normalized_matrix,
)
from tillstar.operators.vectors import BLOCK_ROWS, exact_neighbours, search_tiles
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize

log = logging.getLogger(__name__)

#: Centroids are broadcast if they fit in this many blocks.
_BROADCAST_CENTRE_BLOCKS = 8
#: Maximum vector blocks per task, and the target fill factor of a cell group. Group sizes vary, so leave headroom.
_BLOCKS_PER_TILE, _GROUP_FILL = 8, 0.8
#: Approximate training sample size per centroid, and k-means iterations before a final pass over all vectors.
_TRAINING_VECTORS_PER_CELL = 64
_TRAINING_STEPS = 2
#: Number of queries sampled to measure recall, and the required margin over the target in standard errors.
_TUNING_QUERIES, _STANDARD_ERRORS = 256, 3
#: Similarities within this tolerance are treated as ties.
_TIE_BREAK_EPSILON = 1e-6
_JITTER_DIMENSIONS, _JITTER = 8, 1e-4


class Recall(NamedTuple):
    """Recall measured on sampled queries when probing their nearest ``probes`` cells."""

    probes: int
    recall: float
    standard_error: float


def approximate_neighbours(
    corpus: DataFrame,
    count: int = 5,
    target_recall: float = 0.9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each vector's ``count`` approximate nearest neighbours, excluding itself, meeting ``target_recall``."""
    return CellIndex(corpus, count, target_recall, block_rows).neighbours()


class CellIndex:
    """An IVF index, with its recall ``curve`` against exact search and the ``chosen`` operating point."""

    def __init__(
        self,
        corpus: DataFrame,
        count: int = 5,
        target_recall: float = 0.9,
        block_rows: int = BLOCK_ROWS,
    ):
        self._corpus = corpus.select("id", "vector")
        self._count = count
        self._block_rows = block_rows
        size, dimensions = corpus.agg(
            F.count("*"), zeroifnull(F.max(F.size("vector")))
        ).first()
        self._size = size
        self.cell_count = max(count + 1, 2 * math.isqrt(size))

        initial_centroids = self._corpus.orderBy(xxhash64("id")).limit(self.cell_count)
        cells = _Cells(_add_jitter(initial_centroids), self.cell_count, block_rows)
        sample_modulus = max(1, size // (_TRAINING_VECTORS_PER_CELL * self.cell_count))
        training_sample = self._corpus.filter(pmod(F.hash("id"), sample_modulus) == 0)
        for _ in range(_TRAINING_STEPS):
            cells = cells.around(cells.nearest(training_sample, 1), dimensions)

        sample = self._corpus.orderBy(xxhash64("id").desc()).limit(_TUNING_QUERIES)
        spark = corpus.sparkSession
        self._members, sample = map_concurrently(
            spark, materialize, [cells.nearest(self._corpus, 1), sample]
        )
        steps = lambda: cells.around(
            self._members, dimensions
        ), lambda: self._true_neighbours(sample)
        self._cells, ground_truth = map_concurrently(spark, call, steps)

        self.curve = self._recall_curve(sample, ground_truth)
        eligible_points = (
            p
            for p in self.curve
            if p.recall - _STANDARD_ERRORS * p.standard_error >= target_recall
        )
        self.chosen = next(eligible_points, Recall(self.cell_count, 1.0, 0.0))
        log.info("Tuned a search of %d cells to %s", self.cell_count, self.chosen)

    def neighbours(self) -> DataFrame:
        # No cell is empty, so probing count + 1 cells always yields enough candidates for a query.
        count = self._count
        tile_rows = _BLOCKS_PER_TILE * self._block_rows
        probe_lists = materialize(
            self._cells.listed(self._corpus, max(count + 1, self.chosen.probes))
        )
        num_groups = max(1, math.ceil(self._size / (_GROUP_FILL * tile_rows)))

        def hash_to_group(cell: Column) -> Column:
            return pmod(xxhash64(cell), num_groups)

        def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
            return find_top_matches_in_cells(query_block, corpus_block, count)

        queries = probe_lists.toDF("query_id", "vector", "_cells")
        schema = f"{probe_lists.toDF('query_id', 'vector', '_probed').schema.toDDL()}, _cell bigint"
        probes = queries.withColumn(
            "_groups", transform("_cells", hash_to_group)
        ).mapInArrow(split_by_group, schema)
        assignments = self._members.select("id", "vector", col("_cell").alias("_home"))
        members = assignments.withColumn("_cell", hash_to_group(col("_home")))
        rows_per_core = math.ceil(
            self._size
            * num_groups
            / probe_lists.sparkSession.sparkContext.defaultParallelism
        )
        matches = search_tiles(
            members,
            probes,
            search,
            count,
            tile_rows,
            min(tile_rows, max(1, rows_per_core)),
        )
        return top_n_per_key(
            matches, ["query_id"], [desc("similarity"), "id"], self._count
        )

    def _true_neighbours(self, sample: DataFrame) -> DataFrame:
        """Count the exact top-k neighbours, including ties, as ``hits`` per sampled query and ``_cell``."""
        sample_queries = sample.toDF("query_id", "vector")
        exact = exact_neighbours(
            self._members, sample_queries, self._count, skip_self=True
        )
        thresholds = sample_queries.join(
            exact.groupBy("query_id").agg(
                (F.min("similarity") - _TIE_BREAK_EPSILON).alias("bar")
            ),
            "query_id",
        )
        broadcast_queries = sample.sparkSession.sparkContext.broadcast(
            thresholds.toArrow()
        )

        def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = broadcast_queries.value
            for batch in batches if len(queries) else ():
                is_hit = (
                    to_normalized_matrix(queries) @ to_normalized_matrix(batch).T
                    >= queries["bar"].to_numpy()[:, None]
                )
                query_idx, member_idx = np.nonzero(
                    is_hit
                    & (queries["query_id"].to_numpy()[:, None] != np.array(batch["id"]))
                )
                hits = pa.table(
                    {
                        "query_id": queries["query_id"].take(query_idx),
                        "_cell": batch["_cell"].take(member_idx),
                    }
                )
                hit_counts = hits.group_by(hits.column_names).aggregate(
                    [([], "count_all")]
                )
                yield from hit_counts.rename_columns({"count_all": "hits"}).to_batches()

        id_type = dict(sample.dtypes)["id"]
        return self._members.mapInArrow(
            count_hits, f"query_id {id_type}, _cell {id_type}, hits bigint"
        )

    def _recall_curve(self, sample: DataFrame, ground_truth: DataFrame) -> list[Recall]:
        """Return the recall at each probe count where it increases."""
        ranked_cells = self._cells.nearest(sample, self.cell_count).select(
            col("id").alias("query_id"), "_cell", "_place"
        )
        by_rank = ground_truth.join(ranked_cells, ["query_id", "_cell"]).groupBy(
            "query_id", "_place"
        )
        hit_counts = top_n_per_key(
            by_rank.agg(F.sum("hits").alias("hits")),
            ["query_id"],
            ["_place"],
            self._count,
        ).toArrow()
        query_idx = np.unique(hit_counts["query_id"].to_numpy(), return_inverse=True)[1]
        ranks = hit_counts["_place"].to_numpy()
        hits = hit_counts["hits"].to_numpy()

        def count_hits(probes: int) -> np.ndarray:
            return np.minimum(
                np.bincount(query_idx, hits * (ranks <= probes)), self._count
            )

        recalls = {
            probes: count_hits(probes) / count_hits(self.cell_count)
            for probes in np.unique(ranks).tolist()
        }
        return [
            Recall(probes, float(r.mean()), math.sqrt(r.var() / len(r)))
            for probes, r in recalls.items()
        ]


class _Cells:
    """A coarse quantizer with at most ``size`` jittered ``centroids``. Each cell uses its centroid's ``id``."""

    def __init__(self, centroids: DataFrame, size: int, block_rows: int):
        self.size, self._block_rows = size, block_rows
        can_broadcast = size <= _BROADCAST_CENTRE_BLOCKS * block_rows
        self._centres = centroids if can_broadcast else materialize(centroids)
        self._shared = (
            centroids.sparkSession.sparkContext.broadcast(centroids.toArrow())
            if can_broadcast
            else None
        )

    def nearest(self, vectors: DataFrame, count: int) -> DataFrame:
        """Return a row for each of a vector's ``count`` nearest cells, with ``_cell`` and 1-based rank ``_place``."""
        with_cells = self.listed(vectors, count)
        exploded = with_cells.select("id", "vector", posexplode("_cells")).toDF(
            "id", "vector", "_place", "_cell"
        )
        return exploded.withColumn("_place", col("_place") + 1)

    def listed(self, vectors: DataFrame, count: int) -> DataFrame:
        """Return each vector with a ``_cells`` array of its ``count`` nearest cells, nearest first."""
        broadcast_centroids = self._shared
        if broadcast_centroids is None:
            queries = _add_jitter(vectors).toDF("query_id", "vector")
            matches = exact_neighbours(
                self._centres, queries, count, block_rows=self._block_rows
            )
            cell_ids = matches.groupBy("query_id").agg(
                sort_array(collect_list(struct("position", "id")))["id"]
            )
            return vectors.join(materialize(cell_ids.toDF("id", "_cells")), "id")

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centroids = broadcast_centroids.value
                nearest_idx = find_nearest_indices(
                    to_normalized_matrix(batch),
                    to_normalized_matrix(centroids),
                    min(count, len(centroids)),
                )
                ids = centroids["id"].take(nearest_idx.ravel()).combine_chunks()
                yield batch.drop_columns("vector").append_column(
                    "_cells", to_list_array(ids, nearest_idx.shape[1])
                )

        originals = vectors.select("id", col("vector").alias("_original"))
        schema = (
            f"{originals.schema.toDDL()}, _cells array<{dict(vectors.dtypes)['id']}>"
        )
        assigned = _add_jitter(
            originals.withColumn("vector", col("_original"))
        ).mapInArrow(assign_cells, schema)
        return assigned.withColumnRenamed("_original", "vector")

    def around(self, members: DataFrame, dimensions: int) -> "_Cells":
        """Update each centroid to the mean direction of its ``members`` (one Lloyd iteration), dropping empty cells."""
        norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        sums_sql = ", ".join(
            f"sum(vector[{i}] / _length)"
            for i in range(dimensions + _JITTER_DIMENSIONS)
        )
        by_cell = (
            _add_jitter(members)
            .withColumn("_length", norm)
            .groupBy(col("_cell").alias("id"))
        )
        return _Cells(
            by_cell.agg(expr(f"array({sums_sql}) AS vector")),
            self.size,
            self._block_rows,
        )


def _add_jitter(vectors: DataFrame) -> DataFrame:
    """Append jitter dimensions hashed from each vector's id, small enough to only break ties."""
    scale_sql = (
        f"{_JITTER}D * greatest(array_max(vector), -array_min(vector)) / {2**31}"
    )
    jitter_sql = ", ".join(f"hash(id, {i}) * _scale" for i in range(_JITTER_DIMENSIONS))
    vector_sql = f"concat(vector, transform(array({scale_sql}), _scale -> array({jitter_sql}))[0])"
    return vectors.withColumn("vector", expr(vector_sql))
