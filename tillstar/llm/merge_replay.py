"""Apply byte-pair encoding (BPE) merges to a whole table of words at once.

The words are concatenated into a doubly linked list of tokens. An inverted index maps the rank of each mergeable pair
to the positions where it occurs. Merges are applied in rank order: all occurrences of a pair are merged in a single
step, and only the adjacent pairs are reindexed.
"""

import base64
from collections import defaultdict
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.tasks import to_list_array, lengths_to_offsets

_NONE = -1


class Vocabulary:
    """BPE tokens in rank order. Adjacent tokens merge if their concatenation is a token. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel larger than any pair so that searchsorted always returns a valid index.
        self._pairs, self._ranks = np.array(
            [*merges, (2**62, _NONE)], np.int64
        ).T.copy()

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


def replay_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word. When occurrences of a pair overlap, the leftmost is merged.

    Ranks must follow the order in which the merges were learnt. Raises ``ValueError`` if a merge enables an earlier one.
    """
    words = words.cast(pa.binary())
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    buffer = pc.binary_join(to_list_array(words, np.array([0, len(words)])), b"")[
        0
    ].as_buffer()
    table = _WordTable(np.frombuffer(buffer, np.uint8), offsets, vocabulary)
    table.merge_all()
    is_token_start = table.token != _NONE
    return to_list_array(
        table.token[is_token_start], lengths_to_offsets(is_token_start)[offsets]
    )


class _WordTable:
    """Merge state for a batch of words. A token's position is that of its first byte, and a pair's is its left token's."""

    def __init__(self, text: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.token = vocabulary.byte_ids[text]
        positions = np.arange(len(text), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        boundaries = np.unique(offsets)
        self._before[boundaries[:-1]] = self._after[boundaries[1:] - 1] = _NONE
        self._rank_at = np.full(len(text), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = defaultdict(list)
        self._due: list[int] = []
        for batch in np.array_split(
            positions[self._after != _NONE], len(text) // 2**20 + 1
        ):
            self._post(batch)

    def merge_all(self) -> None:
        while self._due:
            rank = heappop(self._due)
            postings = np.concatenate(self._index.pop(rank))
            # Postings are invalidated lazily, so skip stale ones whose position no longer holds this pair.
            left = np.sort(postings[self._rank_at[postings] == rank])
            if left.size:
                self._merge(self._without_overlaps(left), rank)
            if self._due and self._due[0] < rank:
                raise ValueError(
                    f"Token {self._due[0]} is ranked before its own part, token {rank}"
                )

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair in a run of identical tokens, such as "aaaaa"."""
        overlaps = np.concatenate([[False], self._after[left[:-1]] == left[1:]])
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        return left[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._after[left]
        self.token[left], self.token[right] = rank, _NONE
        self._rank_at[left] = self._rank_at[right] = _NONE
        self._after[left] = self._after[right]
        with_successor = left[self._after[left] != _NONE]
        self._before[self._after[with_successor]] = with_successor
        previous = self._before[left]
        # Skip predecessors that were also just merged, as they are already in with_successor.
        self._post(
            np.concatenate(
                [
                    with_successor,
                    previous[(previous != _NONE) & (self.token[previous] != rank)],
                ]
            )
        )

    def _post(self, left: np.ndarray) -> None:
        ranks = self._rank_at[left] = self._vocabulary.ranks_of(
            self.token[left], self.token[self._after[left]]
        )
        postings = np.sort((ranks << 32 | left)[ranks != _NONE])
        ranks = postings >> 32
        positions = postings.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._index:
                heappush(self._due, rank)
            self._index[rank].append(positions[start:stop])
