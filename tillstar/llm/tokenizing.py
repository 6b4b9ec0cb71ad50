"""Batch tokenization of documents using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstar.llm.tasks import (
    flat,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    ship_package,
    slice_batches_by_size,
)

#: The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 6 * 2**20
_BYTES_PER_CALL, _WORDS_PER_LINE = 2**17, 64
_REMEMBERED_WORDS = 1_500_000
_REMEMBERED_BYTES = 32 * 2**20

#: A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
#: Probes for whether a tokenizer encodes words independently, and whether it ignores case and splits off punctuation.
_SPACING_PROBE = "It's 1 2,  a - b .\tNew\nYork\r\n( é )\v x\f 's"
_PLAIN_PROBE = f"The end. {_LETTERS}{_PUNCTUATION}"


class Encoder:
    """Broadcast tokenizer for Spark tasks. Appends ``end_id`` to each document and adds no other special tokens."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        ship_package(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        self.end_id = end_id

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id,
            *Tokenizer.from_str(self._definition.value).get_vocab().values(),
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the doc_ids, flattened token ids and document offsets for each slice of (doc_id, text) rows."""
        tokenizer = _load_tokenizer(self._definition.value)
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            ids, offsets = tokenizer.encode(batch["text"].fill_null(""))
            ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], self.end_id)
            release_memory()
            yield batch["doc_id"], ids, offsets + np.arange(len(offsets))


class _WordCachingTokenizer:
    """Tokenizer wrapper that returns the same ids but caches them per distinct word where possible.

    If the tokenizer discards whitespace, texts can be encoded word by word. If it also folds case, splits off
    punctuation and has an end-of-word suffix, "The" and "the," share the stem "the", and stems are encoded in bulk.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._by_word = self._agree(_SPACING_PROBE, pa.array(_SPACING_PROBE.split()))
        self._by_stem = bool(suffix) and self._agree(
            _PLAIN_PROBE, _split_trailing_punctuation(pa.array(_PLAIN_PROBE.split()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return flat(self._call(texts))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids, word_offsets = _encode_deduplicated(
            words.flatten(), self._look_up_parts if self._by_stem else self._look_up
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _agree(self, text: str, parts: pa.Array) -> bool:
        return (
            self._call(pa.array([text])).flatten().equals(self._call(parts).flatten())
        )

    def _look_up_parts(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = _encode_deduplicated(
            _split_trailing_punctuation(words), self._look_up
        )
        return to_list_array(ids, offsets[::2])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table from the slice's words, since there are fewer of them than cached words.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_stem = (
            _is_alphabetic(words.take(misses)).to_numpy(zero_copy_only=False)
            & self._by_stem
        )
        for miss_indices, encode in (
            (misses[is_stem], self._call_on_stems),
            (misses[~is_stem], self._call),
        ):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, encode(words.take(miss_indices))]
            )
        ids = self._word_ids.take(cache_indices[:-1])
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _REMEMBERED_BYTES
        ):
            self._words, self._word_ids = words, ids
        return ids

    def _call_on_stems(self, stems: pa.Array) -> pa.ListArray:
        lines = to_list_array(
            stems, np.append(np.arange(0, len(stems), _WORDS_PER_LINE), len(stems))
        )
        ids, _ = flat(self._call(pc.binary_join(lines, " ")))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_list_array(ids, np.append(0, word_ends))
            if len(word_ends) == len(stems)
            else self._call(stems)
        )

    def _call(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch in slice_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(chunks)


def _encode_deduplicated(
    words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    dict_array = pc.dictionary_encode(words)
    return flat(encode(dict_array.dictionary).take(dict_array.indices))


def _is_alphabetic(words: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$")


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two entries per word: (lowercase stem, trailing punctuation) for plain words, otherwise (word, "")."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_plain = _is_alphabetic(stems)
    parts = pc.if_else(is_plain, pc.utf8_lower(stems), words), pc.if_else(
        is_plain, pc.utf8_ltrim(words, _LETTERS), ""
    )
    return pa.concat_arrays(parts).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _WordCachingTokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordCachingTokenizer(definition)
