"""Edges within one shard of a nearest-neighbour graph, stored as arrays of bit-packed *pairs*.

A pair is 32 bits: the source slot in the high bits and the target slot in the low bits. For ranking, the edge's score
is packed between the two to form a 64-bit *sort key*, so a single sort orders edges by source, then descending score.
"""

import numpy as np

from tillstar.llm.graph_shards import SLOT_BITS, row_products
from tillstar.llm.tasks import lengths_to_offsets

EMPTY_PAIRS = np.empty(0, np.uint32)

_SLOT_MASK, _SCORE_BITS = 2**SLOT_BITS - 1, 32


def pack_pairs(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (sources << SLOT_BITS | targets).astype(np.uint32, copy=False)


def ends(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> SLOT_BITS, pairs & _SLOT_MASK


def reverse_pairs(pairs: np.ndarray) -> np.ndarray:
    return pack_pairs(*reversed(ends(pairs)))


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated values of all the arrays."""
    values = np.sort(np.concatenate(arrays))
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def isin_sorted(pairs: np.ndarray, sorted_pairs: np.ndarray) -> np.ndarray:
    return sorted_pairs.searchsorted(pairs) < sorted_pairs.searchsorted(pairs, "right")


def score_pairs(pairs: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    sources, targets = ends(pairs)
    return row_products(vectors, sources, vectors, targets)


def pairs_to_sort_keys(pairs: np.ndarray, scores: np.ndarray) -> np.ndarray:
    sources, targets = ends(pairs.astype(np.uint64))
    # As unsigned integers, negative floats already sort in descending order. Positive ones need their non-sign bits
    # flipped.
    bits = scores.astype(np.float32, copy=False).view(np.int32)
    descending_bits = (bits ^ (~bits >> 31 & 0x7FFFFFFF)).view(np.uint32)
    return (sources << _SCORE_BITS | descending_bits) << SLOT_BITS | targets


def sort_keys_to_pairs(keys: np.ndarray) -> np.ndarray:
    return pack_pairs(keys >> (_SCORE_BITS + SLOT_BITS), keys & _SLOT_MASK)


def select_top_keys(key_arrays: list[np.ndarray], degree: int) -> np.ndarray:
    """Return the ``degree`` highest-scoring distinct keys per source, sorted. Ties go to the smaller target slot."""
    keys = distinct(*key_arrays)
    return keys[rank_within_source(sort_keys_to_pairs(keys)) < degree]


def select_top_pairs(pairs: np.ndarray, vectors: np.ndarray, degree: int) -> np.ndarray:
    return sort_keys_to_pairs(
        select_top_keys(
            [pairs_to_sort_keys(pairs, score_pairs(pairs, vectors))], degree
        )
    )


def rank_within_source(pairs: np.ndarray) -> np.ndarray:
    """Return each pair's zero-based position among pairs with the same source. ``pairs`` must be sorted by source."""
    sources = pairs >> SLOT_BITS
    return np.arange(len(pairs)) - lengths_to_offsets(np.bincount(sources))[sources]


def to_adjacency_rows(pairs: np.ndarray, slots: np.ndarray, width: int) -> np.ndarray:
    """Build one row of target slots for each of a shard's ``slots``, padded with the source slot."""
    rows, (sources, targets) = np.repeat(slots[:, None], width, axis=1), ends(pairs)
    rows[sources, rank_within_source(pairs)] = targets
    return rows
