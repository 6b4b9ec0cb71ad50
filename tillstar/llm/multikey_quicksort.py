"""Count the frequent prefixes of suffixes using multikey quicksort (Bentley and Sedgewick, 1997).

Suffix pointers are partitioned three ways around a pivot key. The less-than and greater-than partitions are split again
on the same key, and the equal partition on the next key. An equal partition holds all suffixes that share a prefix, so
its size is that prefix's count. Partitions too small to contain a frequent prefix are pruned. All partitions at one
recursion level are split in the same vectorized operations.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillstar.llm.tasks import lengths_to_offsets
from tillstar.llm.words import END


class _Partitions(NamedTuple):
    #: The concatenated pointers of all partitions, the number of pointers in each, and each one's weighted count.
    pointers: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    keys: Sequence[np.ndarray], weights: np.ndarray, min_counts: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield pointers to the prefixes that meet that depth's minimum count, along with their counts.

    ``keys`` has one row per depth and one column per suffix, and ``weights`` gives each suffix's occurrence count. The
    key ``END`` terminates a suffix. ``min_counts`` must be positive and non-decreasing.
    """
    rng = np.random.default_rng(0)
    sizes = np.array([len(weights)] if len(weights) else [], np.int64)
    partitions = _Partitions(
        np.arange(len(weights)), sizes, np.full_like(sizes, weights.sum())
    )
    for depth_keys, min_count in zip(keys, min_counts, strict=True):
        equal_partitions = [_Partitions(*(values[:0] for values in partitions))]
        while partitions.sizes.size:
            less, equal, greater = _partition_by_pivot(
                partitions, depth_keys, weights, min_count, rng
            )
            equal_partitions.append(equal)
            partitions = _concat_partitions([less, greater])
        partitions = _concat_partitions(equal_partitions)
        yield partitions.pointers[
            lengths_to_offsets(partitions.sizes)[:-1]
        ], partitions.counts


def _partition_by_pivot(
    partitions: _Partitions,
    depth_keys: np.ndarray,
    weights: np.ndarray,
    min_count: int,
    rng: np.random.Generator,
) -> Iterator[_Partitions]:
    """Split each partition three ways around a median-of-three pivot, dropping subpartitions below ``min_count``."""
    keys = depth_keys[partitions.pointers]
    suffix_weights = weights[partitions.pointers]
    starts = lengths_to_offsets(partitions.sizes)[:-1]
    sample_indices = starts + rng.integers(partitions.sizes, size=(3, len(starts)))
    pivots = np.repeat(np.sort(keys[sample_indices], axis=0)[1], partitions.sizes)
    for mask in (keys < pivots, (keys == pivots) & (keys != END), keys > pivots):
        counts = np.add.reduceat(suffix_weights * mask, starts, dtype=np.int64)
        is_frequent = counts >= min_count
        selected_indices = np.flatnonzero(
            mask & np.repeat(is_frequent, partitions.sizes)
        )
        sizes = np.diff(
            np.searchsorted(selected_indices, starts[is_frequent]),
            append=len(selected_indices),
        )
        yield _Partitions(
            partitions.pointers[selected_indices], sizes, counts[is_frequent]
        )


def _concat_partitions(partition_groups: list[_Partitions]) -> _Partitions:
    return _Partitions(*map(np.concatenate, zip(*partition_groups, strict=True)))
