"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, and each segment is the key of a separate hash table. If two fingerprints
differ in at most ``r`` bits, at least one of their ``m`` segments differs in at most ``r // m`` bits. Each bucket
therefore probes a small Hamming ball around its key, and the candidates are verified by their full Hamming distance.
The search has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tillstar.llm.components import EDGES_SCHEMA, connected_components, contract
from tillstar.llm.tasks import (
    flat,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ship_package,
    split_ranges_by_size,
)
from tillstar.operators.lookups import lookup
from tillstar.operators.ranking import top_n_per_key
from tillstar.sources.scratch import materialize

_BITS, _SEGMENT_BITS = 64, 32
_SHINGLES_PER_BATCH = 2**17
#: Lookup table from each byte value to its bits.
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters.

    ``segments`` and ``tile_size`` affect only performance. The optimal segment width is about log2(documents) bits.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    #: Buckets with more fingerprints than this are split into tiles, which are compared in separate tasks.
    tile_size: int = 256

    def __post_init__(self):
        if (
            not 2 <= self.segments <= _BITS
            or self.max_distance < 0
            or min(self.shingle_words, self.tile_size) < 1
        ):
            raise ValueError(
                f"{self} needs 2 to {_BITS} segments, positive sizes and no negative distance"
            )


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each (doc_id, text) row's doc_id, ``fingerprint`` and ``component_id`` (the smallest connected doc_id).

    Text is split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, so ties resolve to 0. A text shorter than the shingle size is a single
    shingle, and long texts are never truncated. A text that is null or has no words gets fingerprint 0, which is
    matched like any other.

    Every input row produces one output row, including duplicates. A row with a null doc_id can connect other rows but
    never supplies the group ID, so ``component_id`` is null only if every doc_id in the group is null. Other columns
    are ignored. Empty input produces empty output.
    """
    ship_package(docs_df.sparkSession)
    fingerprints_df = _compute_fingerprints(docs_df, col("doc_id"), config).toDF(
        "doc_id", "fingerprint"
    )
    return _with_group_minimum(fingerprints_df, "doc_id", config).withColumnRenamed(
        "minimum", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by text hash, then arbitrarily.
    All columns pass through unchanged regardless of their names. Empty input produces empty output.
    """
    ship_package(docs_df.sparkSession)
    identity = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    fingerprints_df = _compute_fingerprints(docs_df, identity, config).toDF(
        "identity", "fingerprint"
    )
    canonical_df = _with_group_minimum(fingerprints_df, "identity", config).filter(
        "identity = minimum"
    )

    # Deduplicate and join on the same scalar key so that the texts are shuffled only once.
    def build_join_key(identity_col: Column) -> Column:
        return concat_ws(" ", identity_col["doc_id"], identity_col["text_hash"]).alias(
            "key"
        )

    deduped_df = top_n_per_key(
        docs_df.select(build_join_key(identity), struct("*").alias("row")),
        ["key"],
        ["key"],
        1,
    )
    return deduped_df.join(
        canonical_df.select(build_join_key(col("identity"))).distinct(), "key"
    ).select("row.*")


def find_hamming_edges(fingerprints_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values, with the connectivity of all pairs within ``max_distance``.

    Each task contracts its verified pairs to star graphs, so a large cluster of near-duplicates produces only slightly
    more edges than it has members.
    """
    ship_package(fingerprints_df.sparkSession)
    # A bucket key holds the segment value in its low bits and the segment index in its high bits.
    bounds = list(
        pairwise(_BITS * i // config.segments for i in range(config.segments + 1))
    )
    buckets = [
        shiftrightunsigned("fingerprint", low)
        .bitwiseAND((1 << high - low) - 1)
        .bitwiseOR(i << _SEGMENT_BITS)
        for i, (low, high) in enumerate(bounds)
    ]
    bucketed_df = fingerprints_df.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )

    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        ceil(F.count("*") / config.tile_size).alias("tiles")
    )
    skewed_buckets_df = materialize(tile_counts_df.filter("tiles > 1"))
    tiles_df = materialize(
        lookup(bucketed_df, skewed_buckets_df, "bucket", row_id="fingerprint")
        .groupBy(
            "bucket",
            pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias("tile"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    radius = config.max_distance // config.segments
    probe_masks = array(
        *(lit(_hamming_ball_masks(high - low, radius)) for low, high in bounds)
    )
    probes_df = (
        tiles_df.select(
            "*",
            explode(get(probe_masks, shiftright("bucket", _SEGMENT_BITS).cast("int"))),
        )
        .toDF("own_bucket", "own_tile", "own_members", "flips")
        .withColumn("bucket", col("own_bucket").bitwiseXOR(col("flips")))
        # Edges are undirected, so probe only from the higher bucket key or, within a bucket, the higher tile index.
        .filter(
            "bucket < own_bucket OR (flips = 0 AND (own_tile > 0 OR size(own_members) > 1))"
        )
    )
    # Include the tile index in the join key to spread the pairs of a skewed bucket over one task per tile.
    last_tile = expr("if(flips = 0, own_tile, coalesce(tiles, 1) - 1)")
    probes_df = lookup(probes_df, skewed_buckets_df, "bucket", row_id="own_members")
    tile_pairs_df = probes_df.withColumn(
        "tile", explode(sequence(lit(0), last_tile))
    ).join(tiles_df, ["bucket", "tile"])
    verify_pairs = partial(_verify_candidate_pairs, max_distance=config.max_distance)
    return (
        tile_pairs_df.select("own_members", "members")
        .hint("rebalance")
        .mapInArrow(verify_pairs, EDGES_SCHEMA)
    )


def _with_group_minimum(
    fingerprints_df: DataFrame, id_col: str, config: SimHashConfig
) -> DataFrame:
    """Add the ``minimum`` of ``id_col`` over each row's group. Fingerprints are deduplicated before the search."""
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(id_col).alias("own"))
    )
    roots_df = connected_components(find_hamming_edges(distinct_df, config)).toDF(
        "fingerprint", "root"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = materialize(components_df)
    minimums_df = components_df.groupBy("root").agg(F.min("own").alias("minimum"))
    labels_df = lookup(components_df, minimums_df, "root", row_id="fingerprint").select(
        "fingerprint", "minimum"
    )
    return lookup(fingerprints_df, labels_df, "fingerprint", row_id=id_col)


def _compute_fingerprints(
    docs_df: DataFrame, label: Column, config: SimHashConfig
) -> DataFrame:
    """Return each row's ``label`` and the SimHash fingerprint of its text."""

    @arrow_udf("bigint")
    def majority_bits_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*flat(hashes)))

    normalized_text = translate(
        "text", ascii_uppercase + whitespace, ascii_lowercase + " " * len(whitespace)
    )
    words_df = docs_df.select(
        label.alias("label"),
        array_remove(split(normalized_text, " "), "").alias("words"),
    )
    words_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(config.shingle_words)
    )
    starts_sql = f"sequence(0, greatest(size(words) - {config.shingle_words}, 0))"
    hashes = when(
        size("words") > 0,
        expr(
            f"transform({starts_sql}, start -> xxhash64(concat_ws(' ', {words_sql})))"
        ),
    )
    return words_df.select("label", majority_bits_udf(hashes))


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each list of hashes, return the bits set in more than half of them. Bits are counted one byte at a time."""
    counts = np.diff(offsets)
    num_bins = len(_BYTE_TO_BITS)
    majority_bytes = np.empty((len(counts), _BITS // 8), np.uint8)
    for start, stop in split_ranges_by_size(counts + num_bins, _SHINGLES_PER_BATCH):
        hash_bytes = (
            hashes[offsets[start] : offsets[stop]]
            .view(np.uint8)
            .reshape(-1, _BITS // 8)
        )
        bin_offsets = offsets_to_parent_indices(offsets[start : stop + 1]) * num_bins
        for byte_idx, byte_values in enumerate(hash_bytes.T):
            histograms = np.bincount(
                bin_offsets + byte_values, minlength=(stop - start) * num_bins
            ).reshape(-1, num_bins)
            majority_bytes[start:stop, byte_idx] = np.packbits(
                2 * (histograms @ _BYTE_TO_BITS) > counts[start:stop, None]
            )
    return majority_bytes.view(np.int64).ravel()


def _hamming_ball_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return every mask of width ``num_bits`` with at most ``radius`` bits set."""
    bit_combinations = (
        set_bits
        for count in range(radius + 1)
        for set_bits in combinations(range(num_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in set_bits) for set_bits in bit_combinations], np.int64
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    candidates = (
        pairs for batch in batches for pairs in _generate_candidate_pairs(batch)
    )
    return contract(
        pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]
        for pairs in candidates
    )


def _generate_candidate_pairs(tile_pairs: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of the fingerprints in each pair of tiles, in batches of bounded size."""
    (left, left_offsets), (right, right_offsets) = map(flat, tile_pairs.columns)
    right_sizes = np.diff(right_offsets)
    counts = np.diff(left_offsets) * right_sizes
    for start, stop in split_ranges_by_size(counts, _PAIRS_PER_BATCH):
        row_idx = np.repeat(np.arange(start, stop), counts[start:stop])
        left_idx, right_idx = np.divmod(
            np.arange(len(row_idx))
            - lengths_to_offsets(counts[start:stop])[row_idx - start],
            right_sizes[row_idx],
        )
        yield np.stack(
            [
                left[left_offsets[row_idx] + left_idx],
                right[right_offsets[row_idx] + right_idx],
            ]
        )
