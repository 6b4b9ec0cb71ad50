"""Build word shingle sets and find each document's rarest shingles by corpus-wide document frequency.

Frequencies are computed without building an inverted index. Each block of documents sends its distinct shingles, as
sorted four-byte keys, to the hash buckets that count them, and receives one byte per key in the same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tillstar.llm.tasks import (
    compute_block_layout,
    flat,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    ship_package,
)
from tillstar.llm.words import END, Words, factorize_columns

#: Two non-negative integers are packed into one sortable integer, with the second in the low bits.
LOW_BITS, LOW_MASK = 32, 2**32 - 1

_FREQUENCY_REQUESTS_SCHEMA = (
    "block bigint, bucket bigint, keys array<int>, holders array<tinyint>"
)
_FREQUENCY_RESPONSES_SCHEMA = "block bigint, bucket bigint, grades array<tinyint>"
_PROFILES_SCHEMA = "doc_id bigint, n_shingles bigint, n_shared bigint, text string, min_hash bigint, rarest array<bigint>"
_BLOCKS_PER_BUCKET = 4
#: Document frequency is quantized to a log-scale grade that fits in a byte. Grade 0 means a single document.
_GRADES_PER_DOUBLING, _BYTE_LIMIT = 4, 127


@dataclass(frozen=True)
class ShingleSets:
    #: The flattened sets as shingle IDs (equal if and only if the shingles are equal), and the offsets of each set.
    members: np.ndarray
    offsets: np.ndarray
    words: Words
    #: Word IDs, with one column per distinct shingle.
    shingles: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, shingle_size: int) -> "ShingleSets":
        """Build each text's set of ``shingle_size``-word shingles.

        A shorter text yields a single shingle, and a text with no words yields none.
        """
        words = Words.of(texts.combine_chunks())
        ngrams = words.suffixes(shingle_size)
        doc_indices = offsets_to_parent_indices(words.offsets)
        starts = np.flatnonzero(
            (ngrams[-1] != END) | (np.diff(doc_indices, prepend=-1) > 0)
        )
        shingle_ids, unique_indices = factorize_columns(row[starts] for row in ngrams)
        packed = np.sort(doc_indices[starts] << LOW_BITS | shingle_ids)
        packed = packed[np.diff(packed, prepend=-1) > 0]
        offsets = np.searchsorted(packed, np.arange(len(texts) + 1) << LOW_BITS)
        return cls(packed & LOW_MASK, offsets, words, ngrams[:, starts[unique_indices]])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def keys(self, buckets: int) -> np.ndarray:
        """Return a hash key for each distinct shingle, with the bucket ID in the high bits."""
        return self.words.leading_hashes(self.shingles)[-1] % (buckets << LOW_BITS)


def build_shingle_profiles(
    docs_df: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    prefix_overlap: int,
    block_bytes: int,
) -> DataFrame:
    """Count each (doc_id, text) row's shingles (``n_shingles``) and those that may occur in other rows (``n_shared``).

    A row can reach the similarity threshold only if it shares at least ``threshold_pct`` percent of its shingles. Only
    these candidates also get their ``text``, a ``min_hash`` that near-duplicates are likely to share, and the keys of
    their ``rarest`` shared shingles for prefix filtering. The prefix length is the maximum number of shingles that a
    similar text may lack, plus ``prefix_overlap``. All rows use the same shingle order, so two similar texts share at
    least ``prefix_overlap`` of these keys, or one per common shingle if that is fewer. Hash collisions only
    overestimate a shingle's frequency, so they cannot cause false negatives.
    """
    ship_package(docs_df.sparkSession)
    num_blocks, _ = compute_block_layout(docs_df, "text", block_bytes)
    buckets = max(
        -(-num_blocks // _BLOCKS_PER_BUCKET),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, shingle_size, buckets)

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_profiles(
            block,
            flat(responses.sort_by("bucket")["grades"])[0],
            shingle_size,
            buckets,
            threshold_pct,
            prefix_overlap,
        )

    # Spread duplicate texts across all blocks. Both passes over the blocks reuse the same shuffle.
    block_id = pmod(xxhash64("doc_id", "text"), num_blocks).alias("block")
    docs_by_block = docs_df.select(
        col("doc_id").cast("bigint"), "text", block_id
    ).groupBy("block")
    responses_df = (
        docs_by_block.applyInArrow(build_requests, _FREQUENCY_REQUESTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_build_frequency_responses, _FREQUENCY_RESPONSES_SCHEMA)
    )
    return docs_by_block.cogroup(responses_df.groupBy("block")).applyInArrow(
        build_profiles, _PROFILES_SCHEMA
    )


def _build_frequency_requests(
    block: pa.Table, shingle_size: int, buckets: int
) -> pa.Table:
    sets = ShingleSets.of(block["text"], shingle_size)
    keys = sets.keys(buckets)
    order = np.argsort(keys)
    keys = keys[order]
    doc_counts = np.minimum(np.bincount(sets.members), _BYTE_LIMIT)[order]
    starts = np.flatnonzero(np.diff(keys >> LOW_BITS, prepend=-1))
    offsets = np.append(starts, len(keys))
    release_memory()
    return pa.table(
        {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "bucket": keys[starts] >> LOW_BITS,
            "keys": to_list_array(keys.astype(np.int32), offsets),
            "holders": to_list_array(doc_counts.astype(np.int8), offsets),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    (keys, offsets), (doc_counts, _) = flat(questions["keys"]), flat(
        questions["holders"]
    )
    packed = np.sort(keys.astype(np.int64) << LOW_BITS | np.arange(len(keys)))
    order = packed & LOW_MASK
    starts = np.flatnonzero(np.diff(packed >> LOW_BITS, prepend=LOW_MASK))
    doc_freqs = np.add.reduceat(doc_counts[order], starts, dtype=np.int64)
    key_grades = np.minimum(
        np.ceil(_GRADES_PER_DOUBLING * np.log2(doc_freqs)), _BYTE_LIMIT
    ).astype(np.int8)
    grades = np.empty(len(keys), np.int8)
    grades[order] = np.repeat(key_grades, np.diff(starts, append=len(keys)))
    return questions.select(["block", "bucket"]).append_column(
        "grades", to_list_array(grades, offsets)
    )


def _build_block_profiles(
    block: pa.Table,
    grades: np.ndarray,
    shingle_size: int,
    buckets: int,
    threshold_pct: int,
    prefix_overlap: int,
) -> pa.Table:
    """Build the profiles for one block. ``grades`` holds the frequency grade of each distinct shingle, in key order."""
    sets = ShingleSets.of(block["text"], shingle_size)
    keys = sets.keys(buckets)
    sizes = sets.sizes
    doc_indices = offsets_to_parent_indices(sets.offsets)
    frequency_order = np.argsort(keys)[np.argsort(grades, kind="stable")]
    rank_by_shingle = np.empty(len(keys), np.int64)
    rank_by_shingle[frequency_order] = np.arange(len(keys))
    ranks = np.sort(doc_indices << LOW_BITS | rank_by_shingle[sets.members]) & LOW_MASK

    is_shared = ranks >= np.count_nonzero(grades == 0)
    shared_counts = np.diff(lengths_to_offsets(is_shared)[sets.offsets])
    min_overlap = -(-sizes * threshold_pct // 100)
    is_candidate = (shared_counts >= min_overlap) & (sizes > 0)
    shared_indices = np.flatnonzero(is_shared & is_candidate[doc_indices])
    keys = keys[frequency_order[ranks[shared_indices]]]
    doc_indices = doc_indices[shared_indices]
    in_prefix = (
        shared_indices < (sets.offsets[1:] - min_overlap + prefix_overlap)[doc_indices]
    )
    min_hashes = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, doc_indices, keys)
    release_memory()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "n_shared": shared_counts,
            "text": pc.if_else(is_candidate, block["text"], None),
            "min_hash": min_hashes,
            "rarest": to_list_array(
                keys[in_prefix],
                np.searchsorted(doc_indices[in_prefix], np.arange(len(sizes) + 1)),
            ),
        }
    )
