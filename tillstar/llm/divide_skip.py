"""DivideSkip T-occurrence search (Li, Lu and Lu, 2008): find the sets in at least T of a query's posting lists.

The L longest lists are excluded from the merge. A match must appear in at least T - L of the remaining short lists, so
only those are heap-merged, skipping sets that cannot qualify. The long lists are then probed by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from tillstar.llm.shingles import LOW_BITS, LOW_MASK
from tillstar.llm.tasks import lengths_to_offsets, offsets_to_parent_indices

#: Coefficient from the paper that trades off merge cost against probe cost.
_MU = 0.0085


class InvertedLists:
    """Inverted index from each integer below ``universe_size`` to the sorted IDs of the sets that contain it.

    The sets are concatenated in ``members`` and delimited by ``offsets``.
    """

    def __init__(self, members: np.ndarray, offsets: np.ndarray, universe_size: int):
        self._entries = np.sort(
            members << LOW_BITS | offsets_to_parent_indices(offsets)
        )
        self._sets = memoryview(self._entries & LOW_MASK)
        self._lengths = np.bincount(members, minlength=universe_size)
        self._starts = lengths_to_offsets(self._lengths)

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) in ID order for each set whose overlap with ``query`` meets its minimum.

        All ``min_overlaps`` must be positive. The caller may raise them between results to skip unneeded sets.
        """
        list_ids = query[self._lengths[query] > 0]
        candidates = np.flatnonzero(min_overlaps <= len(list_ids)).tolist()
        if not candidates:
            return
        threshold = int(min_overlaps.min())
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        long_count = min(
            int(threshold / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
            threshold - 1,
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - long_count])
        probes = np.sort(long_lists) << LOW_BITS
        for set_id, overlap in self._merge_skip(
            short_lists, threshold - long_count, candidates
        ):
            if overlap + long_count >= min_overlaps[set_id]:
                overlap += self._count_present(probes | set_id)
                if overlap >= min_overlaps[set_id]:
                    yield set_id, overlap
                    candidates[:] = np.flatnonzero(
                        min_overlaps <= len(list_ids)
                    ).tolist()

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, list count) for the ``candidates`` that appear in at least ``threshold`` posting lists."""
        set_ids, heap, target = self._sets, [], 0
        to_advance = list(
            zip(
                self._starts[list_ids].tolist(),
                self._starts[list_ids + 1].tolist(),
                strict=True,
            )
        )
        while (candidate_index := bisect_left(candidates, target)) < len(candidates):
            target = candidates[candidate_index]
            for position, end in to_advance:
                if (position := bisect_left(set_ids, target, position, end)) < end:
                    heappush(heap, (set_ids[position], position, end))
            if len(heap) < threshold:
                return
            # A set ID smaller than the head of the threshold-th list cannot appear in enough lists.
            popped = [heappop(heap) for _ in range(threshold)]
            head = max(popped[-1][0], target)
            while heap and heap[0][0] <= head:
                popped.append(heappop(heap))
            if popped[0][0] == head:
                yield head, len(popped)
                head += 1
            to_advance = [cursor[1:] for cursor in popped]
            target = head

    def _count_present(self, entries: np.ndarray) -> int:
        return int(
            np.count_nonzero(
                self._entries.take(self._entries.searchsorted(entries), mode="clip")
                == entries
            )
        )
