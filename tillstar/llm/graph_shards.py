"""Shard the vectors of a nearest-neighbour graph into files on shared storage, each small enough for one task.

Spherical k-means clusters the vectors into *cells* of roughly one shard each, so similar vectors tend to be co-located.
An oversized cell, such as a cluster of near-duplicates, is hash-partitioned across several shards. Within a shard, a
node is addressed by its *slot*: its index when the nodes are sorted by id.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64, zeroifnull

from tillstar.llm import files
from tillstar.llm.tasks import to_list_array
from tillstar.llm.vectors import VectorTable, to_matrix
from tillstar.operators.lookups import lookup
from tillstar.operators.vector_blocks import find_nearest_indices
from tillstar.sources.filesystem import qualify_path
from tillstar.sources.scratch import materialize, scratch_folder

SLOT_BITS = 16
#: Nodes are hash-partitioned, so the target size leaves over twenty standard deviations of headroom to the slot limit.
MAX_SHARD_NODES = 60_000

#: Maximum number of vector components in a shard, and in the centroid training sample.
_MAX_VALUES = 2**23
_TRAINING_VECTORS_PER_CELL = 32
_TRAINING_STEPS = 8
_VALUES_PER_BATCH = 2**17
#: Components are clipped to this magnitude so that dot products cannot overflow float32.
_MAX_APPROX_MAGNITUDE = 1e15


@dataclass(frozen=True)
class Shards:
    folder: str
    #: One unit-length centroid per cell.
    centres: np.ndarray
    #: One row per ``shard``, with its ``cell`` and ``size``.
    table: DataFrame
    count: int
    node_count: int
    largest: int


class Shard:
    """A shard loaded in a task: its ``nodes``, their ``exact`` vectors, and ``rough`` approximations for traversal."""

    def __init__(self, folder: str, shard_id: int):
        self.number = shard_id
        self._path = f"{folder}/{shard_id}"
        self.nodes, flat_vectors = files.read_arrays(f"{self._path}.vectors")
        self.exact = flat_vectors.reshape(len(self.nodes), -1)
        with np.errstate(over="ignore"):
            scaled = self.exact / np.median(np.abs(self.exact).max(axis=1))
        self.rough = scaled.clip(-_MAX_APPROX_MAGNITUDE, _MAX_APPROX_MAGNITUDE).astype(
            np.float32, copy=False
        )
        self.slots = np.arange(len(self.nodes), dtype=np.uint32)

    def write_links(self, adjacency: np.ndarray) -> None:
        files.write_arrays(f"{self._path}.links", links=adjacency.astype(np.uint16))

    def read_links(self) -> np.ndarray:
        """Read one adjacency row per node, padded with the node's own slot.

        The first half of a row holds the slots of its neighbours, and the second half those of its reverse neighbours.
        """
        return files.read_arrays(f"{self._path}.links")[0].reshape(len(self.nodes), -1)


def write_shards(vectors: VectorTable, shard_nodes: int) -> Shards:
    """Deduplicate vectors, keeping the smallest id as the node id, and write shards of about ``shard_nodes`` nodes."""
    if not 1 <= shard_nodes <= MAX_SHARD_NODES:
        raise ValueError(f"A shard takes 1 to {MAX_SHARD_NODES} nodes")
    spark = vectors.rows.sparkSession
    folder = qualify_path(spark, scratch_folder(spark))
    capacity = min(shard_nodes, ceil(_MAX_VALUES / vectors.dimensions))
    centroids = _train_centroids(vectors, ceil(vectors.count / capacity))

    def write_shard(shard_rows: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by("node")
        matrix = to_matrix(
            shard_rows["vector"],
            (
                np.float32
                if shard_rows["vector"].type.value_type == pa.float32()
                else float
            ),
        )
        files.write_arrays(
            f"{folder}/{shard_rows['shard'][0]}.vectors",
            nodes=shard_rows["node"].to_numpy(),
            exact=matrix,
        )
        return shard_rows.select(["shard", "cell"])[:1].append_column(
            "size", [[len(shard_rows)]]
        )

    nodes_df = vectors.rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    clustered_df = materialize(
        nodes_df.withColumn("cell", nearest_cells("vector", centroids, 1)[0])
    )
    shard_counts_df = clustered_df.groupBy("cell").agg(
        F.ceil(F.count("*") / capacity).alias("parts")
    )
    shard_id = pmod(xxhash64("node", "cell"), "parts") * len(centroids) + col("cell")
    sharded_df = lookup(
        clustered_df, shard_counts_df, "cell", row_id="node"
    ).withColumn("shard", shard_id)
    manifest_df = materialize(
        sharded_df.groupBy("shard").applyInArrow(
            write_shard, "shard bigint, cell bigint, size bigint"
        )
    )
    stats = manifest_df.agg(
        F.count("*"), zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    shards = Shards(folder, centroids, manifest_df, *stats)
    if shards.largest > 2**SLOT_BITS:
        raise OverflowError(
            f"The ids hash so unevenly that a shard has {shards.largest} nodes. Lower shard_nodes"
        )
    return shards


def nearest_cells(vector_col: str, centroids: np.ndarray, k: int) -> Column:
    """Return the ``k`` cells whose centroids are nearest to each vector, nearest first."""

    @arrow_udf("array<bigint>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        nearest = find_nearest_indices(
            normalize_vectors(to_matrix(vectors)), centroids, k
        ).astype(np.int64)
        return to_list_array(nearest.ravel(), np.arange(len(vectors) + 1) * k)

    return nearest_cells_udf(vector_col)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors of any non-zero magnitude and return them as float32."""
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def row_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each indexed pair of rows, in batches small enough to fit in the CPU cache."""
    products = np.empty(len(left_indices), left.dtype)
    batch_size = ceil(_VALUES_PER_BATCH / left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[batch], 0),
            right.take(right_indices[batch], 0),
        )
    return products


def _train_centroids(vectors: VectorTable, num_centroids: int) -> np.ndarray:
    """Train up to ``num_centroids`` centroids on a sample of the vectors.

    If the sample size limit allows fewer centroids, each cell is split across more shards.
    """
    num_centroids = min(
        num_centroids, _MAX_VALUES // (_TRAINING_VECTORS_PER_CELL * vectors.dimensions)
    )
    if num_centroids <= 1:
        return normalize_vectors(np.ones((1, vectors.dimensions)))
    sample_size = num_centroids * _TRAINING_VECTORS_PER_CELL
    id_hash = xxhash64("vec_id")
    sampled_df = vectors.rows.filter(
        pmod(id_hash, max(1, vectors.count // (2 * sample_size))) == 0
    )
    sample = np.unique(
        normalize_vectors(
            to_matrix(
                sampled_df.orderBy(id_hash).limit(sample_size).toArrow()["vector"]
            )
        ),
        axis=0,
    )

    centroids = np.random.default_rng(0).permutation(sample)[:num_centroids]
    for _ in range(_TRAINING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_indices(sample, centroids, 1)[:, 0], sample)
        has_members = sums.any(axis=1)
        centroids[has_members] = normalize_vectors(sums[has_members])
    return centroids
