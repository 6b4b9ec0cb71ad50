"""Tokenizer wrappers whose tokens decode byte for byte to the space-prefixed text, so their outputs can be aligned."""

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstar.llm.tasks import (
    flat,
    to_list_array,
    lengths_to_offsets,
    slice_batches_by_size,
)

_BYTES_PER_CALL = 2**16
_REMEMBERED_BYTES = 20 * 2**20
#: The probe text tests whether a tokenizer encodes words independently. The pattern detects tokens that span words.
_WHITESPACE_PROBE_TEXT = " It's 1 2,  a - b .\tNew\nYork\r\n ( é )\v x\xa0  's of the  "
_CROSS_WORD_PATTERN = re.compile(rb"[!-~] ")


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer: a SentencePiece ``.model`` or a byte-level tokenizer from the ``tokenizers`` library."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        return cls(Path(path).read_bytes(), Path(path).suffix == ".model")


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens for a batch of texts: token IDs, each token's end byte offset, and each text's token offset."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class _ByteLevelTokenizer:
    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        # The vocabulary stores printable bytes as is and maps the rest to code points starting at U+0100.
        escaped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 256))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class _SentencePieceTokenizer:
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.spellings = pa.array(
            [self._spelling(token_id) for token_id in range(len(self._model))]
        )

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        # Strip the leading space because SentencePiece adds its own.
        return self._model.encode([text[1:] for text in prefixed_texts], num_threads=1)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


class TokenizerPair:
    """Encodes text with two tokenizers. If neither merges across words, each distinct word is encoded only once."""

    def __init__(self, *files: TokenizerFile):
        self._sides = [
            (_SentencePieceTokenizer if file.is_sentencepiece else _ByteLevelTokenizer)(
                file.content
            )
            for file in files
        ]
        self._lengths = [
            pc.binary_length(tokenizer.spellings).to_numpy()
            for tokenizer in self._sides
        ]
        self._known = self._call(pa.array([], pa.string()))

        probe = pa.array([_WHITESPACE_PROBE_TEXT])
        full_text_ids, per_word_ids = (
            self._call(texts).columns[1:]
            for texts in (probe, _split_before_spaces(probe).flatten())
        )
        token_bytes = chain.from_iterable(
            tokenizer.spellings.to_pylist() for tokenizer in self._sides
        )
        ids_match = all(
            len(left.values) and left.values == right.values
            for left, right in zip(full_text_ids, per_word_ids, strict=True)
        )
        self.by_word = ids_match and not any(
            map(_CROSS_WORD_PATTERN.search, token_bytes)
        )

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Prefix each text with a space and return one token batch per tokenizer.

        A text gets no tokens if it is null, is empty, or fails to round-trip through either tokenizer.
        """
        texts = texts.cast(pa.string()).fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        words = (
            _split_before_spaces(prefixed_texts)
            if self.by_word
            else to_list_array(prefixed_texts, np.arange(len(prefixed_texts) + 1))
        )
        dict_encoded, word_offsets = (
            pc.dictionary_encode(words.flatten()),
            words.offsets.to_numpy(),
        )
        encodings, word_ids = (
            self._look_up(dict_encoded.dictionary).columns[1:],
            dict_encoded.indices.to_numpy(),
        )

        is_invalid_word = np.logical_or.reduce(
            [pc.list_value_length(ids).to_numpy() == 0 for ids in encodings]
        )
        is_valid_text = (
            np.diff(lengths_to_offsets(is_invalid_word[word_ids])[word_offsets]) == 0
        )
        word_ids = word_ids[np.repeat(is_valid_text, np.diff(word_offsets))]
        word_offsets = lengths_to_offsets(np.diff(word_offsets) * is_valid_text)
        return [
            TokenBatch(
                ids, np.cumsum(lengths[ids], dtype=np.int32), offsets[word_offsets]
            )
            for (ids, offsets), lengths in zip(
                (flat(ids.take(word_ids)) for ids in encodings),
                self._lengths,
                strict=True,
            )
        ]

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        # Build the hash table from the requested words, since a slice has fewer words than the cache.
        request_indices = (
            pc.index_in(self._known["text"], words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[request_indices] = np.arange(len(request_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(request_indices) + np.arange(
            len(cache_misses)
        )
        cache = pa.concat_batches([self._known, self._call(words.take(cache_misses))])
        # Frequent words tend to be cached first, so evict the newer half when the cache exceeds its size limit.
        self._known = (
            cache if cache.nbytes <= _REMEMBERED_BYTES else cache[: len(cache) // 2]
        )
        return cache.take(cache_indices[:-1])

    def _call(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the texts with each tokenizer's token IDs, or an empty list where the IDs do not round-trip."""
        columns = [texts]
        for tokenizer in self._sides:
            chunks = [pa.array([], pa.list_(pa.int32()))]
            for batch in slice_batches_by_size(
                [pa.record_batch({"text": texts})], "text", _BYTES_PER_CALL
            ):
                encoded = tokenizer.encode(
                    batch["text"].to_numpy(zero_copy_only=False).tolist()
                )
                ids = np.fromiter(chain.from_iterable(encoded), np.int32)
                counts = np.fromiter(map(len, encoded), int)
                decoded = pc.binary_join(
                    to_list_array(
                        tokenizer.spellings.take(ids), lengths_to_offsets(counts)
                    ),
                    b"",
                )
                is_valid = pc.equal(decoded, batch["text"].cast(pa.binary())).to_numpy(
                    zero_copy_only=False
                )
                chunks.append(
                    to_list_array(
                        ids[np.repeat(is_valid, counts)],
                        lengths_to_offsets(counts * is_valid),
                    )
                )
            columns.append(pa.concat_arrays(chunks))
        return pa.record_batch(columns, ["text", "a", "b"])


@lru_cache(maxsize=1)
def load_pair(a: TokenizerFile, b: TokenizerFile) -> TokenizerPair:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerPair(a, b)


def _split_before_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every space that ends a word, unless that space is the text's last byte.

    A space ends a word if it follows a visible ASCII character or a character from U+00C0 to U+07FF, which is always
    two bytes long and never whitespace. Words ending in any other character are left unsplit.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = pc.binary_join(to_list_array(texts, np.array([0, len(texts)])), "")[
        0
    ].as_buffer()
    data = np.frombuffer(buffer, np.uint8)
    is_nonempty = np.diff(offsets) > 0
    prev, prev2 = np.roll(data, 1), np.roll(data, 2)
    is_boundary = (data == ord(" ")) & (
        (prev > 0x20) & (prev < 0x7F) | (prev2 > 0xC2) & (prev2 < 0xE0)
    )
    is_boundary[offsets[1:][is_nonempty] - 1] = False
    is_boundary[offsets[:-1][is_nonempty]] = True
    boundaries = np.append(np.flatnonzero(is_boundary), len(data)).astype(np.int32)
    return to_list_array(
        pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        ),
        boundaries.searchsorted(offsets),
    )
