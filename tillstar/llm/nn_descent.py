"""Build an approximate nearest-neighbour graph by inner product, using NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each iteration runs two joins. The first
cogroups each node's forward and reverse links and pairs their endpoints as candidates (the local join), skipping pairs
whose links both existed in the previous iteration. The second merges the candidates that outscore a node's worst
neighbour into its neighbour list. The lists are initialized from the leaves of random projection trees.

Links never cross shards, so each task reads a single vector file and the joins shuffle only four bytes per link.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    length,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.llm import link_pairs
from tillstar.llm.graph_shards import MAX_SHARD_NODES, Shard, Shards, write_shards
from tillstar.llm.link_pairs import (
    EMPTY_PAIRS,
    isin_sorted,
    to_adjacency_rows,
    select_top_pairs,
    distinct,
    ends,
    pack_pairs,
    reverse_pairs,
)
from tillstar.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    release_memory,
    ship_package,
)
from tillstar.llm.vectors import VectorTable
from tillstar.sources.scratch import materialize

#: Links are shuffled in packets, keyed by the source node's block. Each shard's slots are split into this many blocks.
_PACKETS = "shard bigint, block bigint, role string, pairs binary"
_BLOCKS = 4
#: Link roles. Links are old or new; the worst link of each full list also goes to every block as a candidate threshold.
_OLD = "old"
_NEW = "new"
_WORST = "worst"
_PROPOSED = "proposed"
_PAIRS_PER_PACKET = 2**14
_PAIRS_AT_ONCE = 2**18
_PAIRS_WAITING = 2**21
_LEAF_SIZE, _TREES = 384, 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. Identical vectors share a node with their smallest id, so duplicates don't fill neighbour lists."""

    vectors: VectorTable
    shards: Shards
    #: The fraction of links replaced in each iteration.
    gains: tuple[float, ...]

    @property
    def nodes(self) -> DataFrame:
        """One row per ``node``, with its ``neighbours`` (nearest first) and its ``links`` (forward and reverse)."""
        folder = self.shards.folder

        def read_shard_nodes(shard_rows: pa.Table) -> pa.Table:
            shard = Shard(folder, shard_rows["shard"][0].as_py())
            links = shard.read_links()
            columns = {"node": shard.nodes}
            for name, adjacency in (
                ("neighbours", np.hsplit(links, 2)[0]),
                ("links", links),
            ):
                is_valid = adjacency != shard.slots[:, None]
                columns[name] = to_list_array(
                    shard.nodes[adjacency[is_valid]],
                    lengths_to_offsets(is_valid.sum(axis=1)),
                )
            return pa.table(columns)

        schema = "node bigint, neighbours array<bigint>, links array<bigint>"
        return self.shards.table.groupBy("shard").applyInArrow(read_shard_nodes, schema)


def build_graph(
    df: DataFrame,
    degree: int = 32,
    max_iterations: int = 8,
    min_gain: float = 0.02,
    shard_nodes: int = MAX_SHARD_NODES,
) -> NeighbourGraph:
    """Link each (vec_id, vector) row to ``degree`` near neighbours, in shards of about ``shard_nodes`` nodes.

    Stops early once the fraction of links replaced in an iteration is at most ``min_gain``. Ties go to the smaller id.
    Zero and empty vectors are dropped; see ``VectorTable.of`` for nulls, duplicate ids and mismatched dimensions.
    Other columns are ignored, and empty input produces an empty graph.
    """
    if degree < 1:
        raise ValueError("A node needs at least one neighbour")
    ship_package(df.sparkSession)
    vectors = VectorTable.of(drop_zero_vectors(df))
    shards = write_shards(vectors, shard_nodes)
    processor = _BlockProcessor(shards.folder, degree)
    gains = []

    blocks = shards.table.select(
        "shard", explode(sequence(lit(0), lit(_BLOCKS - 1))).alias("block")
    )
    # Repartition explicitly: these rows are tiny, so AQE would coalesce them into a single task.
    partitioned = blocks.repartitionByRange(
        max(1, shards.count * _BLOCKS), "shard", "block"
    )
    links = materialize(
        partitioned.groupBy("shard", "block").applyInArrow(
            lambda block: processor.start(block), _PACKETS
        )
    )
    while len(gains) < max_iterations and min(gains, default=1) > min_gain:
        candidates = _cogroup_blocks(
            links, links.mapInArrow(_reverse_links, _PACKETS), processor.introduce
        )
        links = materialize(_cogroup_blocks(links, candidates, processor.merge))
        gains.append(_new_link_fraction(links))

    links.groupBy("shard").applyInArrow(
        lambda packets: processor.store(packets), "shard bigint"
    ).count()
    return NeighbourGraph(vectors, shards, tuple(gains))


def drop_zero_vectors(df: DataFrame) -> DataFrame:
    return df.filter(exists("vector", lambda x: x != 0))


def _cogroup_blocks(
    links: DataFrame,
    incoming: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    def process_block(left: pa.Table, right: pa.Table) -> pa.Table:
        release_memory()
        return func(left, right)

    return (
        links.groupBy("shard", "block")
        .cogroup(incoming.groupBy("shard", "block"))
        .applyInArrow(process_block, _PACKETS)
    )


def _new_link_fraction(links: DataFrame) -> float:
    size = length("pairs")
    fraction = try_divide(F.sum(when(col("role") == _NEW, size)), F.sum(size))
    return links.filter(col("role") != _WORST).agg(zeroifnull(fraction)).first()[0]


@dataclass(frozen=True)
class _BlockProcessor:
    """Executor-side NN-descent steps, applied to the packets of a block."""

    folder: str
    degree: int

    def start(self, block: pa.Table) -> pa.Table:
        """Initialize the neighbour list of each node in a block from the best nodes that share a leaf with it."""
        shard = self._open(block)
        rng = np.random.default_rng(0)
        candidates = []
        for _ in range(_TREES):
            for leaf in _random_projection_leaves(shard.rough, shard.slots, rng):
                sources = leaf[leaf % _BLOCKS == block["block"][0].as_py(), None]
                scores = np.where(
                    sources == leaf,
                    -np.inf,
                    shard.rough[sources.ravel()] @ shard.rough[leaf].T,
                )
                top_indices = np.argsort(-scores, axis=1)[
                    :, : min(self.degree, len(leaf) - 1)
                ]
                candidates.append(pack_pairs(sources, leaf[top_indices]).ravel())
        return self._keep_best(shard, EMPTY_PAIRS, np.concatenate(candidates))

    def introduce(self, links: pa.Table, reverse_links: pa.Table) -> pa.Table:
        """Generate a block's candidate links by local join. Hub nodes use only their nearest reverse neighbours."""
        shard = self._open(links)
        top_reverse = select_top_pairs(
            _unpack(reverse_links, _OLD, _NEW), shard.rough, self.degree
        )
        adjacency = to_adjacency_rows(
            distinct(_unpack(links, _OLD, _NEW), top_reverse),
            shard.slots,
            2 * self.degree,
        )
        worst_pairs = _unpack(links, _WORST)
        thresholds = np.full(len(shard.slots), -np.inf, np.float32)
        thresholds[ends(worst_pairs)[0]] = link_pairs.score_pairs(
            worst_pairs, shard.rough
        )
        new_pairs = distinct(_unpack(links, _NEW), _unpack(reverse_links, _NEW))

        key_buffer = [np.empty(0, np.uint64)]
        pending_count = 0
        for keys in _local_joins(shard.rough, adjacency, new_pairs, thresholds):
            key_buffer = [*key_buffer, keys]
            pending_count = pending_count + len(keys)
            if pending_count >= _PAIRS_WAITING:
                key_buffer = [link_pairs.select_top_keys(key_buffer, self.degree)]
                pending_count = 0
        return _pack(
            shard.number,
            _PROPOSED,
            link_pairs.sort_keys_to_pairs(
                link_pairs.select_top_keys(key_buffer, self.degree)
            ),
        )

    def merge(self, links: pa.Table, candidates: pa.Table) -> pa.Table:
        return self._keep_best(
            self._open(links),
            _unpack(links, _OLD, _NEW),
            _unpack(candidates, _PROPOSED),
        )

    def store(self, links: pa.Table) -> pa.Table:
        """Write a shard's forward and reverse links alongside its vectors."""
        shard = self._open(links)
        sorted_pairs = np.sort(_unpack(links, _OLD, _NEW))
        forward, reverse = (
            select_top_pairs(pairs, shard.rough, self.degree)
            for pairs in (sorted_pairs, reverse_pairs(sorted_pairs))
        )
        pairs_by_direction = forward, reverse[~isin_sorted(reverse, sorted_pairs)]
        shard.write_links(
            np.hstack(
                [
                    to_adjacency_rows(pairs, shard.slots, self.degree)
                    for pairs in pairs_by_direction
                ]
            )
        )
        return links.select(["shard"])[:1]

    def _open(self, table: pa.Table) -> Shard:
        return Shard(self.folder, table["shard"][0].as_py())

    def _keep_best(
        self, shard: Shard, existing: np.ndarray, candidates: np.ndarray
    ) -> pa.Table:
        top_pairs = select_top_pairs(
            distinct(existing, candidates), shard.rough, self.degree
        )
        is_old = isin_sorted(top_pairs, np.sort(existing))
        role_masks = {
            _OLD: is_old,
            _NEW: ~is_old,
            _WORST: link_pairs.rank_within_source(top_pairs) == self.degree - 1,
        }
        return pa.concat_tables(
            _pack(shard.number, role, top_pairs[mask])
            for role, mask in role_masks.items()
        )


def _random_projection_leaves(
    vectors: np.ndarray, slots: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the leaves of a random projection tree. Median splits keep it balanced even for tightly clustered data."""
    if len(slots) <= _LEAF_SIZE:
        yield slots
        return
    point_a, point_b = vectors[rng.choice(slots, 2, replace=False)]
    for half in np.array_split(
        slots[np.argsort(vectors[slots] @ (point_a - point_b))], 2
    ):
        yield from _random_projection_leaves(vectors, half, rng)


def _local_joins(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    new_pairs: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield sort keys for pairs of a node's neighbours that involve a new link and exceed their source's threshold."""
    pivots = distinct(ends(new_pairs)[0])
    width = adjacency.shape[1]
    batch_size = ceil(_PAIRS_AT_ONCE / (width * max(width, vectors.shape[1])))
    off_diagonal = ~np.eye(width, dtype=bool)
    for start in range(0, len(pivots), batch_size):
        batch = pivots[start : start + batch_size]
        neighbours = adjacency[batch]
        is_valid = neighbours != batch[:, None]
        is_new = isin_sorted(pack_pairs(batch[:, None], neighbours), new_pairs)
        neighbour_vectors = vectors.take(neighbours, 0)
        scores = neighbour_vectors @ neighbour_vectors.transpose(0, 2, 1).copy()
        above_threshold = (
            scores > np.where(is_valid, thresholds[neighbours], np.inf)[:, :, None]
        )
        indices = np.flatnonzero(
            above_threshold
            & is_valid[:, None, :]
            & (is_new[:, :, None] | is_new[:, None, :])
            & off_diagonal
        )
        yield link_pairs.pairs_to_sort_keys(
            pack_pairs(neighbours[:, :, None], neighbours[:, None, :]).take(indices),
            scores.take(indices),
        )


def _reverse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packet in batch.filter(pc.field("role") != _WORST).to_pylist():
            pairs = reverse_pairs(np.frombuffer(packet["pairs"], np.uint32))
            yield from _pack(packet["shard"], packet["role"], pairs).to_batches()


def _pack(shard: int, role: str, pairs: np.ndarray) -> pa.Table:
    """Serialize ``pairs`` into packets. Every block gets one, even if empty, so unlinked nodes are still processed."""
    blocks, packets = ends(pairs)[0] % _BLOCKS, []
    for block in range(_BLOCKS):
        block_pairs = pairs if role == _WORST else pairs[blocks == block]
        chunks = np.array_split(
            block_pairs, max(1, ceil(len(block_pairs) / _PAIRS_PER_PACKET))
        )
        packets += [
            {"shard": shard, "block": block, "role": role, "pairs": chunk.tobytes()}
            for chunk in chunks
        ]
    return pa.Table.from_pylist(packets)


def _unpack(packets: pa.Table, *roles: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(packets.filter(pc.field("role").isin(roles))["pairs"].to_pylist()),
        np.uint32,
    )
