"""Byte-level BPE that encodes the distinct words of a corpus instead of each document separately.

1. Each task pre-tokenises its documents into words. A *block* of documents is dictionary-encoded and its indices are
   spilled to shared storage, so only its distinct words are passed downstream.
2. The words from all blocks are hash-partitioned to co-locate duplicates. Each partition is deduplicated before the
   BPE merges are applied, so a word is encoded once regardless of its frequency.
3. The token IDs are shuffled back to their blocks, where they replace the dictionary indices.

The most frequent words occur in every block. To avoid skew, blocks are split into groups that run step 2 independently.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from math import ceil
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from tillstar.llm import files
from tillstar.llm.merge_replay import Vocabulary, replay_merges
from tillstar.llm.tasks import (
    flat,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    ship_package,
    slice_batches_by_size,
    split_ranges_by_size,
)
from tillstar.sources.filesystem import qualify_path
from tillstar.sources.scratch import materialize, scratch_folder

#: Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES, _SLICES_PER_BLOCK = 2**20, 16
_BLOCKS_PER_GROUP, _BUCKETS = 128, 64
_WORDS_PER_BATCH = 2**18
_IPC_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)


def encode_corpus(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode (doc_id, text) rows as (doc_id, ids). Each match of ``pattern`` is encoded as a separate word.

    No special tokens are added. Null or empty text yields an empty array, and texts and words are never truncated.
    Every row is encoded, including duplicates and rows with a null doc_id. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode_words(partition: pa.Table) -> pa.Table:
        id_lists = _encode_word_lists(partition, broadcast_vocabulary.value)
        release_memory()
        return id_lists

    spill = partial(
        _spill_blocks,
        folder=qualify_path(spark, scratch_folder(spark)),
        pattern=pattern,
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    word_lists = materialize(
        texts.mapInArrow(spill, "block string, bucket int, words binary")
    )

    n_blocks = word_lists.count() // _BUCKETS
    n_groups = max(1, ceil(n_blocks / _BLOCKS_PER_GROUP))
    # A partially filled group has fewer words, so it needs fewer tasks.
    tasks_per_group = min(
        _BUCKETS,
        max(
            spark.sparkContext.defaultParallelism,
            ceil(_BUCKETS * n_blocks / _BLOCKS_PER_GROUP),
        ),
    )
    partition_key = (
        pmod(xxhash64("block"), n_groups) * tasks_per_group
        + col("bucket") % tasks_per_group
    )
    id_lists = (
        word_lists.withColumn("share", partition_key)
        .groupBy("share")
        .applyInArrow(encode_words, "block string, bucket int, ids binary")
    )
    # Repartition explicitly: a block's workload is in its spill file, which adaptive query execution cannot see.
    by_block = id_lists.repartition(max(1, 2 * n_blocks), "block").groupBy("block")
    return by_block.applyInArrow(_assemble_block, "doc_id bigint, ids array<int>")


def with_decoded(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if the array is null or has a null or unknown ID.

    An existing ``decoded`` column is replaced, and other columns are preserved. Empty input produces empty output.
    """
    ship_package(encoded_df.sparkSession)
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = [
            _decode(id_lists[start:stop], broadcast_tokens.value)
            for start, stop in split_ranges_by_size(lengths, _WORDS_PER_BATCH)
        ]
        release_memory()
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = pc.list_flatten(id_lists)
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(to_list_array(tokens.take(valid_ids), offsets), b""),
        None,
    )


def _spill_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    splitter = regex.compile(pattern)
    word_batches = (
        pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": pa.array(
                    map(splitter.findall, batch["text"].fill_null("").to_pylist()),
                    pa.list_(pa.string()),
                ),
            }
        )
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES)
    )
    while slices := list(islice(word_batches, _SLICES_PER_BLOCK)):
        yield _spill_block(pa.concat_batches(slices), f"{folder}/{uuid4().hex}.arrow")
        release_memory()


def _spill_block(block: pa.RecordBatch, path: str) -> pa.RecordBatch:
    """Write the block's dictionary indices to ``path`` and return its distinct words, one row per hash bucket."""
    dict_encoded = pc.dictionary_encode(block["words"].flatten())
    words = dict_encoded.dictionary.cast(pa.binary())
    buckets = (np.fromiter(map(crc32, words.to_pylist()), np.uint32) % _BUCKETS).astype(
        np.uint8
    )
    spill_data = {
        "doc_ids": block["doc_id"],
        "offsets": block["words"].offsets,
        "references": dict_encoded.indices,
    }
    with files.create(path) as file:
        file.write(_pack(**spill_data, buckets=buckets))
    return pa.record_batch(
        {
            "block": [path] * _BUCKETS,
            "bucket": np.arange(_BUCKETS, dtype=np.int32),
            "words": [
                _pack_words(words.filter(buckets == bucket))
                for bucket in range(_BUCKETS)
            ],
        }
    )


def _encode_word_lists(partition: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    word_lists = [_unpack_words(packed.as_buffer()) for packed in partition["words"]]
    dict_encoded = pc.dictionary_encode(pa.concat_arrays(word_lists))
    ids_by_word = replay_merges(dict_encoded.dictionary, vocabulary)
    packed_ids = []
    for indices in np.split(
        dict_encoded.indices.to_numpy(),
        lengths_to_offsets(list(map(len, word_lists)))[1:-1],
    ):
        ids, offsets = flat(ids_by_word.take(indices))
        packed_ids.append(
            _pack(ids=_downcast_counts(ids), lengths=_downcast_counts(np.diff(offsets)))
        )
    return partition.select(["block", "bucket"]).append_column(
        "ids", pa.array(packed_ids, pa.binary())
    )


def _assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_lists = pa.Table.from_batches(batches).sort_by("bucket")
    with files.open_seekable(id_lists["block"][0].as_py()) as file:
        block = _unpack(file.read())
    buckets = [_unpack(packed.as_buffer()) for packed in id_lists["ids"]]
    ids, lengths = (
        np.concatenate([bucket[name].to_numpy() for bucket in buckets])
        for name in ("ids", "lengths")
    )
    bucket_order = np.argsort(block["buckets"].to_numpy(), kind="stable")
    ids_by_word = to_list_array(ids.astype(np.int32), lengths_to_offsets(lengths)).take(
        np.argsort(bucket_order)
    )

    offsets = block["offsets"].to_numpy()
    for start, stop in split_ranges_by_size(np.diff(offsets), _WORDS_PER_BATCH):
        ids, word_offsets = flat(
            ids_by_word.take(block["references"][offsets[start] : offsets[stop]])
        )
        doc_offsets = word_offsets[offsets[start : stop + 1] - offsets[start]]
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"][start:stop],
                "ids": to_list_array(ids, doc_offsets),
            }
        )
    release_memory()


def _pack_words(words: pa.Array) -> bytes:
    text = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    return _pack(
        text=text, lengths=_downcast_counts(pc.binary_length(words).to_numpy())
    )


def _unpack_words(packed: pa.Buffer) -> pa.Array:
    arrays = _unpack(packed)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(arrays["lengths"].to_numpy())),
        pa.py_buffer(arrays["text"].to_numpy()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(arrays["lengths"]), buffers)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _pack(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialise arrays of any length into one compressed blob. Spark arrays would triple the shuffle size."""
    row = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=_IPC_WRITE_OPTIONS) as stream:
        stream.write(row)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes | pa.Buffer) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: row[name].values for name in row.schema.names}
