"""Dictionary-encode a batch of texts as word IDs, so n-grams can be counted and compared without building strings."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillstar.llm.tasks import lengths_to_offsets

#: ID of the empty word, used as padding past the end of a text.
END = 0

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    vocabulary: pa.Array
    #: The concatenated word IDs (vocabulary indices) of all texts, and each text's offset into that array.
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and tokenize on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        vocabulary, word_ids = dictionary_encode_words(tokens.flatten())
        is_word = word_ids != END
        return cls(
            vocabulary,
            word_ids[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def suffixes(self, width: int) -> np.ndarray:
        """Return one column per word, holding the ``width`` word IDs starting there, padded at the end of its text."""
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.numbers)
        )
        return np.stack(
            [
                np.where(remaining > shift, np.roll(self.numbers, -shift), END)
                for shift in range(width)
            ]
        )

    def leading_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Hash every prefix of each column of word IDs. The hashes are consistent across batches."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        hashes = np.empty(ngrams.shape, np.int64)
        prefix_hash = np.uint64(0)
        for row, word_ids in zip(hashes, ngrams, strict=True):
            prefix_hash = (prefix_hash ^ word_hashes[word_ids]) * _GOLDEN_RATIO
            prefix_hash ^= prefix_hash >> np.uint64(32)
            row[:] = prefix_hash >> np.uint64(1)
        return hashes


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary, with the empty word first, and each word's index in it."""
    encoded = pc.dictionary_encode(
        pa.concat_arrays([pa.array([""], words.type), words])
    )
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def factorize_columns(rows: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Assign an ID to each distinct column of a matrix of small non-negative integers.

    Returns each column's ID and the index of one representative column per ID.
    """
    codes, code_limit = np.int64(0), 1
    for row in rows:
        radix = int(row.max(initial=0)) + 1
        if code_limit * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
            code_limit = len(row)
        codes = codes * radix + row
        code_limit = code_limit * radix
    encoded = pc.dictionary_encode(codes)
    column_ids = encoded.indices.to_numpy()
    representative_indices = np.empty(len(encoded.dictionary), np.int64)
    representative_indices[column_ids] = np.arange(len(column_ids))
    return column_ids, representative_indices
