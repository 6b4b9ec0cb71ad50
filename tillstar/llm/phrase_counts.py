"""Compute exact counts of all frequent phrases (n-grams) in a corpus, shuffling its suffixes only once.

Every word starts a suffix, truncated to the maximum phrase length. Suffixes are partitioned by their first word, so
all occurrences of a phrase end up in one bucket, where a multikey quicksort counts the frequent phrases and prunes the
rest. To handle skew, a prefix that would overload a bucket is extended by the next word, repeatedly if needed. The
count of a skewed prefix is then split across buckets, so its partial counts are never pruned and are summed afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillstar.llm.multikey_quicksort import find_frequent_prefixes
from tillstar.llm.tasks import (
    compute_block_layout,
    flat,
    to_list_array,
    offsets_to_parent_indices,
    release_memory,
    ship_package,
    slice_batches_by_size,
)
from tillstar.llm.words import Words, factorize_columns, dictionary_encode_words

#: Phrases never span these characters.
PHRASE_BOUNDARY_PATTERN = r"[.,;:!?\x0A-\x0D]"
UNKNOWN_LANGUAGE = "und"

_SUFFIXES_SCHEMA = (
    "bucket bigint, routed_by bigint, lang string, words string, weights array<int>"
)
_PHRASES_SCHEMA = "lang string, phrase string, length int, count bigint"
_SLICE_BYTES = 4 * 2**20
#: A prefix is skewed if its suffixes would fill this fraction of a bucket, assuming this many bytes of text each.
_CROWDED_SHARE, _BYTES_PER_WORD = 1 / 8, 6


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings for partitioning suffixes across tasks. They affect performance only, not results."""

    #: The approximate size of the input text whose suffixes go into one bucket.
    bucket_bytes: int = 12 * 2**20
    #: The fraction of documents sampled to detect skewed prefixes.
    sample_fraction: float = 0.02


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return each ``phrase`` that occurs at least ``min_count`` times in a ``lang``, with its ``length`` and ``count``.

    Takes (lang, text) rows. Texts are ASCII-lowercased, split into segments at ``PHRASE_BOUNDARY_PATTERN``, and then
    into words at spaces and tabs. A phrase is up to ``max_words`` consecutive words of a segment, joined by spaces.
    Overlapping occurrences all count. The count of the empty phrase is the total word count of its language.

    A null lang is treated as ``und`` and a null text as empty. Texts are never truncated, duplicate rows are each
    counted, other columns are ignored, and empty input produces no phrases.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    buckets, bucket_bytes = compute_block_layout(
        docs, "text", partitioning.bucket_bytes
    )
    skewed_prefixes = spark.sparkContext.broadcast(
        _find_skewed_prefixes(
            docs, max_words, bucket_bytes, partitioning.sample_fraction
        )
    )

    def count_phrases(suffixes: pa.Table) -> pa.Table:
        return _count_bucket(suffixes, max_words, min_count)

    bucketed = docs.mapInArrow(
        partial(
            _partition_suffixes,
            depth=max_words,
            buckets=buckets,
            crowded=skewed_prefixes,
        ),
        _SUFFIXES_SCHEMA,
    )
    partial_counts = bucketed.groupBy("bucket", "routed_by").applyInArrow(
        count_phrases, _PHRASES_SCHEMA
    )
    totals = partial_counts.groupBy("lang", "phrase", "length").agg(
        F.sum("count").alias("count")
    )
    return totals.filter(col("count") >= min_count)


class _Suffixes:
    """The distinct suffixes in a batch of documents, each with its language and occurrence count."""

    def __init__(self, docs: pa.RecordBatch, depth: int):
        segments = pc.split_pattern_regex(
            docs["text"].fill_null(""), PHRASE_BOUNDARY_PATTERN
        )
        words = Words.of(segments.flatten())
        languages = pc.dictionary_encode(docs["lang"])
        language_ids = languages.indices.to_numpy()[
            offsets_to_parent_indices(words.offsets[segments.offsets.to_numpy()])
        ]
        suffixes = words.suffixes(depth)
        suffix_ids, unique_indices = factorize_columns([language_ids, *suffixes])

        self.vocabulary = words.vocabulary
        self.languages = languages.dictionary
        self.runs = suffixes[:, unique_indices]
        self.language = language_ids[unique_indices]
        self.weights = np.bincount(suffix_ids)
        self.leads = words.leading_hashes(self.runs)


def _find_skewed_prefixes(
    docs: DataFrame, depth: int, bucket_bytes: float, fraction: float
) -> np.ndarray:
    """Return the hashes of prefixes that would overload a bucket. There are at most a few dozen per bucket."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            suffixes = _Suffixes(batch, depth)
            for prefix_hashes in suffixes.leads[:-1]:
                yield pa.record_batch(
                    {"lead": prefix_hashes, "count": suffixes.weights}
                )

    counts = docs.sample(fraction, seed=0).mapInArrow(
        count_prefixes, "lead bigint, count bigint"
    )
    threshold = fraction * _CROWDED_SHARE * bucket_bytes / _BYTES_PER_WORD
    skewed_prefixes = (
        counts.groupBy("lead")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > threshold)
    )
    return skewed_prefixes.toArrow()["lead"].to_numpy()


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int, buckets: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Pack the suffixes of each batch slice into one row per bucket, partitioning prefix length and language."""
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        suffixes = _Suffixes(batch, depth)
        prefix_lengths = np.ones(len(suffixes.weights), np.int64)
        prefix_hashes = suffixes.leads[0]
        for words, extended_hashes in enumerate(suffixes.leads[1:], 1):
            is_skewed = (prefix_lengths == words) & pc.is_in(
                prefix_hashes, pa.array(crowded.value)
            ).to_numpy(zero_copy_only=False)
            prefix_lengths = prefix_lengths + is_skewed
            prefix_hashes = np.where(is_skewed, extended_hashes, prefix_hashes)

        bucket_ids = prefix_hashes % buckets
        packet_ids, unique_indices = factorize_columns(
            [bucket_ids, prefix_lengths, suffixes.language]
        )
        order = np.argsort(packet_ids)
        offsets = np.searchsorted(packet_ids[order], np.arange(len(unique_indices) + 1))
        words = suffixes.vocabulary.take(suffixes.runs[:, order].T.ravel())
        yield pa.record_batch(
            {
                "bucket": bucket_ids[unique_indices],
                "routed_by": prefix_lengths[unique_indices],
                "lang": suffixes.languages.take(suffixes.language[unique_indices]),
                "words": pc.binary_join(
                    to_list_array(words, offsets * depth), pa.scalar(" ", words.type)
                ),
                "weights": to_list_array(
                    suffixes.weights[order].astype(np.int32), offsets
                ),
            }
        )
        release_memory()


def _count_bucket(packets: pa.Table, depth: int, min_count: int) -> pa.Table:
    weights, offsets = flat(packets["weights"])
    vocabulary, word_ids = dictionary_encode_words(
        pc.split_pattern(packets["words"].combine_chunks(), " ").flatten()
    )
    suffixes = word_ids.reshape(-1, depth)
    packet_ids = offsets_to_parent_indices(offsets)
    release_memory()

    # Language is the first sort key, so the empty phrase is counted like any other prefix.
    language_ids = (
        pc.dictionary_encode(packets["lang"].combine_chunks()).indices.to_numpy()[
            packet_ids
        ]
        + 1
    )
    min_counts = [
        1 if length < packets["routed_by"][0].as_py() else min_count
        for length in range(depth + 1)
    ]
    tables = []
    for length, (indices, counts) in enumerate(
        find_frequent_prefixes([language_ids, *suffixes.T], weights, min_counts)
    ):
        words = vocabulary.take(suffixes[indices, :length].ravel())
        phrases = pc.binary_join(
            to_list_array(words, np.arange(len(counts) + 1) * length),
            pa.scalar(" ", words.type),
        )
        columns = (
            packets["lang"].take(packet_ids[indices]),
            phrases,
            np.full(len(counts), length, np.int32),
            counts,
        )
        tables.append(pa.table(list(columns), ["lang", "phrase", "length", "count"]))
    return pa.concat_tables(tables)
