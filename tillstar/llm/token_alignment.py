"""Align the tokens that two tokenizers produce for the same corpus, for cross-vocabulary distillation.

Token boundaries (byte offsets) shared by both tokenizers split a text into *groups*. Two tokens whose bytes overlap
are *linked*, and the document frequency of each linked id pair determines the best match in B for each id in A.

Texts are tokenized once and never shuffled. Each block of documents stores a dictionary of its distinct pairs, and each
document stores its links as compressed indices into it. Only the dictionaries are aggregated and joined back.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    substring_index,
    transform,
)

from tillstar.llm.shared_cuts import find_shared_boundaries
from tillstar.llm.spelled_tokens import TokenizerFile, TokenBatch, load_pair
from tillstar.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    ship_package,
    slice_batches_by_size,
)
from tillstar.llm.words import factorize_columns
from tillstar.sources.scratch import materialize

_SIZE_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
#: A block is identified by the serial number of its first row, which also stores the block's pair dictionary.
_ALIGNMENT_SCHEMA = """
    doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, _block bigint,
    _links binary, _pairs array<struct<a_id: int, b_id: int, documents: bigint>>"""
_SLICE_BYTES = 2**20
#: Delimiters after an id in ``groups``: within a side, between sides, between groups, and at the end of the document.
_SEPARATORS = (",", "|", ";", "")
_CODEC = "zstd"


class CorpusAlignment(NamedTuple):
    documents: DataFrame
    pairs: DataFrame


def align_corpus_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    keep: Sequence[Column | str] = ("groups",),
) -> CorpusAlignment:
    """Align the tokens of (doc_id, text) rows, prefixing each text with a space. Special tokens are read as plain text.

    Each path is a byte-level tokenizer's ``.json`` or a SentencePiece ``.model`` that adds the prefix space itself.

    ``pairs`` contains every linked ``a_id`` and ``b_id``, their document frequency as ``documents``, and ``is_best``,
    which flags the highest count per ``a_id``, including ties. ``documents`` contains doc_id, the counts ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``, the ``keep`` columns, the number of best-match links as ``n_best``, and the
    sum of pair counts over all links as ``count_sum``. ``keep`` is derived from ``groups``, which serializes the ids as
    ``1,2|3;4|5``. That column is four times the size of the text, so callers should select only what they need from it.

    A text that is null, empty or not exactly reproduced by either tokenizer gets zero counts and empty ``groups``.
    Texts are never truncated. Every row is treated as a document, even with a duplicate or null id. Other columns are
    ignored, and empty input returns empty results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast(
        (TokenizerFile.read(a_path), TokenizerFile.read(b_path))
    )
    numbered = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        monotonically_increasing_id().alias("serial"),
    )
    aligned = numbered.mapInArrow(
        partial(_align_batches, files=files), _ALIGNMENT_SCHEMA
    )
    aligned = materialize(
        aligned.select(*_SIZE_COLUMNS, *keep, "_block", "_links", "_pairs")
    )

    block_pairs = aligned.select(
        "_block", posexplode("_pairs").alias("place", "pair")
    ).select("_block", "place", "pair.*")
    # Skew is bounded: a window partition has at most one row per B id, and a pair appears at most once per block.
    is_best = col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    pair_counts = block_pairs.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    pairs = materialize(pair_counts.withColumn("is_best", is_best))
    pair_stats = block_pairs.drop("documents").join(pairs, ["a_id", "b_id"])
    pair_stats = pair_stats.select(
        col("_block").alias("block"), "place", "documents", "is_best"
    )

    documents = aligned.drop("_pairs")
    schema = f"{documents.drop('_block', '_links').schema.toDDL()}, n_best bigint, count_sum bigint"
    scored = (
        documents.groupBy("_block")
        .cogroup(pair_stats.groupBy("block"))
        .applyInArrow(_score_links, schema)
    )
    return CorpusAlignment(scored, pairs)


def parse_token_groups(groups: Column | str) -> Column:
    """Parse ``groups`` into an array of structs holding the ``a`` and ``b`` token ids of each group."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _align_batches(
    batches: Iterator[pa.RecordBatch], files: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        a, b = load_pair(*files.value).encode(batch["text"])
        a_boundaries, b_boundaries = find_shared_boundaries(a.ends, b.ends, a.offsets)
        group_offsets = a_boundaries.searchsorted(a.offsets, "right")
        # Each token boundary ends one link, so subtract the shared boundaries to avoid counting them twice.
        link_offsets = a.offsets + b.offsets - group_offsets
        links, pairs = _encode_links(*_get_overlapping_token_ids(a, b), link_offsets)
        sizes = map(np.diff, (a.offsets, b.offsets, group_offsets, link_offsets))
        yield pa.record_batch(
            {
                **dict(zip(_SIZE_COLUMNS, [batch["doc_id"], *sizes], strict=True)),
                "groups": _serialize_groups(a, b, a_boundaries, b_boundaries),
                "_block": pa.repeat(batch["serial"][0], len(batch)),
                "_links": links,
                "_pairs": to_list_array(
                    pairs, np.append(0, np.full(len(batch), len(pairs)))
                ),
            }
        )
        release_memory()


def _get_overlapping_token_ids(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of every pair of overlapping tokens, in text order."""
    boundary_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    boundary_flags[a.ends] = 1
    boundary_flags[b.ends] |= 2
    boundary_flags = boundary_flags[np.flatnonzero(boundary_flags)]
    a_link_counts, b_link_counts = (
        np.diff(np.flatnonzero(boundary_flags & mask), prepend=-1) for mask in (1, 2)
    )
    return np.repeat(a.ids, a_link_counts), np.repeat(b.ids, b_link_counts)


def _encode_links(
    a_ids: np.ndarray, b_ids: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.StructArray]:
    """Return each document's links as sorted, delta-encoded, compressed indices, and the pair dictionary they index."""
    pair_indices, unique_rows = factorize_columns([a_ids, b_ids])
    doc_key_offsets = offsets_to_parent_indices(offsets) * len(unique_rows)
    sorted_keys = np.sort(doc_key_offsets + pair_indices)
    pair_indices = sorted_keys - doc_key_offsets
    doc_counts = np.bincount(
        pair_indices[np.flatnonzero(np.diff(sorted_keys, prepend=-1))],
        minlength=len(unique_rows),
    )

    deltas = np.diff(pair_indices, prepend=0).astype("<i4")
    starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[starts] = pair_indices[starts]
    links = [
        pa.compress(deltas[start:stop], _CODEC, asbytes=True)
        for start, stop in pairwise(offsets.tolist())
    ]
    pairs = pa.StructArray.from_arrays(
        [a_ids[unique_rows], b_ids[unique_rows], doc_counts],
        ["a_id", "b_id", "documents"],
    )
    return pa.array(links, pa.binary()), pairs


def _serialize_groups(
    a: TokenBatch, b: TokenBatch, a_boundaries: np.ndarray, b_boundaries: np.ndarray
) -> pa.Array:
    run_lengths = np.column_stack(
        [np.diff(a_boundaries, prepend=0), np.diff(b_boundaries, prepend=0)]
    ).ravel()
    is_b_token = np.repeat(np.tile([False, True], len(a_boundaries)), run_lengths)
    codes = np.empty(len(is_b_token), np.int32)
    codes[np.flatnonzero(~is_b_token)], codes[np.flatnonzero(is_b_token)] = a.ids, b.ids
    id_strings = _build_id_strings(int(codes.max(initial=0)).bit_length())

    run_ends = np.cumsum(run_lengths) - 1
    offsets = a.offsets + b.offsets
    codes *= len(_SEPARATORS)
    codes[run_ends[0::2]] += _SEPARATORS.index("|")
    codes[run_ends[1::2]] += _SEPARATORS.index(";")
    codes[offsets[1:][np.diff(offsets) > 0] - 1] += _SEPARATORS.index(
        ""
    ) - _SEPARATORS.index(";")
    return pc.binary_join(to_list_array(id_strings.take(codes), offsets), "")


@cache
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(2**bits)
            for separator in _SEPARATORS
        ]
    )


def _score_links(documents: pa.Table, answers: pa.Table) -> pa.Table:
    link_counts = documents["n_links"].to_numpy()
    compressed = zip(documents["_links"].to_pylist(), link_counts.tolist(), strict=True)
    deltas = (
        np.frombuffer(pa.decompress(links, 4 * count, _CODEC), "<i4")
        for links, count in compressed
    )
    pair_indices = np.concatenate(list(map(np.cumsum, deltas)))
    offsets = lengths_to_offsets(link_counts)
    answers = answers.sort_by("place")
    scored = documents.drop_columns(["_block", "_links"])
    for output_col, input_col in (("n_best", "is_best"), ("count_sum", "documents")):
        scored = scored.append_column(
            output_col,
            [
                np.diff(
                    lengths_to_offsets(answers[input_col].to_numpy()[pair_indices])[
                        offsets
                    ]
                )
            ],
        )
    return scored
