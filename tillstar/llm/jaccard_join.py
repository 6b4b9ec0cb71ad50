"""Exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

Distinct texts that share enough shingles with others are sorted to co-locate near-duplicates, then split into *tiles*.
A tile is a shard of the inverted index, small enough for one task. Each text is run as a DivideSkip query against its
own tile and each tile referenced by its shortest posting lists. Long posting lists stay local to their tile.

Tiles compare the actual shingles. Hashes are only used to find candidates and cannot cause false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftleft,
    size,
    sort_array,
    xxhash64,
)

from tillstar.llm.components import connected_components
from tillstar.llm.divide_skip import InvertedLists
from tillstar.llm.shingles import ShingleSets, build_shingle_profiles
from tillstar.llm.tasks import release_memory, split_ranges_by_size
from tillstar.operators.joins import union_all
from tillstar.operators.lookups import join_many_to_many, lookup
from tillstar.operators.ranking import top_n_per_key
from tillstar.sources.scratch import materialize

_LINKS_SCHEMA = "node bigint, parent bigint, intersection bigint, union bigint"
#: A text probes a tile only if this many of its shortest posting lists reference it. More lists are kept to compensate.
_LISTS_PER_PROBE = 3
#: Fixed cost added to each text's shingle count when sizing tiles. Bounds the number of short texts per tile.
_TEXT_WEIGHT = 256
#: A component's priority is the log2 of its size shifted left by this many bits, plus its smallest text id.
_SIZE_SHIFT = 56
_UNREACHABLE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity join settings.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. The block and tile sizes
    only affect performance.
    """

    shingle_words: int = 5
    percent: int = 80
    block_bytes: int = 6 * 2**20
    tile_shingles: int = 2**18

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_bytes, self.tile_shingles) < 1
        ):
            raise ValueError(f"{self} needs a percentage above 0, and positive sizes")


def find_similar_groups(
    docs_df: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Group (doc_id, text) rows into connected components of near-duplicates.

    Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id in the row's component.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle,
    and long texts are never truncated. The threshold is inclusive. Null or blank texts match nothing. Texts already
    known to be connected are not compared, so the cost of a cluster of near-duplicates is roughly linear in its size
    rather than quadratic.

    The output has one row per input row, including duplicates, and is empty for empty input. A row with a null doc_id
    can connect other rows but never supplies the component id, so ``component_id`` is null only if every doc_id in the
    component is null. Other columns are ignored.
    """
    index = _TiledIndex(docs_df, config)
    roots_df = connected_components(index.search_own_tiles(every_link=False))
    # Probing one tile per posting list merges clusters that span tiles, which leaves few probes for the full pass.
    for tiles_per_list in (1, None):
        boundary_df = _with_priority(index.border, roots_df)
        probes_df = index.visits(boundary_df, tiles_per_list)
        if not probes_df.isEmpty():
            roots_df = connected_components(
                union_all(
                    [
                        roots_df,
                        index.search_visited(boundary_df, probes_df, every_link=False),
                    ]
                )
            )

    text_roots_df = materialize(
        _with_root(index.texts.select("text_id", "digest", "doc_id"), roots_df)
    )
    component_ids_df = text_roots_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    text_components_df = lookup(
        text_roots_df, component_ids_df, "root", row_id="text_id"
    ).select("digest", "component_id")
    doc_components_df = lookup(
        index.rows, text_components_df, "digest", row_id="doc_id"
    )
    return doc_components_df.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs_df: DataFrame, config: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and the mapping from documents to texts.

    A text is identified by its smallest doc_id. The pairs have ``left_id`` <= ``right_id``, ``intersection`` and
    ``union``. The mapping has one row per input row: doc_id and ``text_id``. Blank documents map to their own doc_id.
    Nulls, duplicates and other edge cases are handled as in ``find_similar_groups``.
    """
    index = _TiledIndex(docs_df, config)
    boundary_df = index.border.withColumn("standing", col("text_id"))
    cross_tile_edges_df = index.search_visited(
        boundary_df, index.visits(boundary_df, None), every_link=True
    )
    edges_df = materialize(
        union_all([index.search_own_tiles(every_link=True), cross_tile_edges_df])
    )
    for endpoint, other_endpoint in (("node", "parent"), ("parent", "node")):
        edges_df = lookup(
            edges_df,
            index.texts.select("text_id", "doc_id").toDF(endpoint, f"{endpoint}_doc"),
            endpoint,
            row_id=other_endpoint,
        )
    sorted_ids = sort_array(array("node_doc", "parent_doc"))

    doc_mapping_df = lookup(
        index.rows,
        index.texts.select("digest", col("doc_id").alias("first")),
        "digest",
        "doc_id",
    )
    return (
        edges_df.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "intersection",
            "union",
        ),
        doc_mapping_df.select("doc_id", coalesce("first", "doc_id").alias("text_id")),
    )


class _TiledIndex:
    """An inverted index over a corpus, partitioned into tiles.

    ``rows`` has one row per input row, ``texts`` holds the distinct texts that may have a match, and ``border`` holds
    the boundary texts: those that may have a match in another tile.

    In each pair, only the text with the lower priority (the ``standing`` column) queries for the other. Texts with
    equal priority are already known to be connected.
    """

    def __init__(self, docs_df: DataFrame, config: JaccardConfig):
        self._jaccard = config
        profiles_df = build_shingle_profiles(
            docs_df,
            config.shingle_words,
            config.percent,
            _LISTS_PER_PROBE,
            config.block_bytes,
        )
        profiles_df = materialize(profiles_df.withColumn("digest", sha2("text", 256)))
        self.rows = profiles_df.select("doc_id", "n_shingles", "digest")

        sort_cols = ["min_hash", "n_shingles", "digest"]
        text_aggs = (first(name).alias(name) for name in ("n_shared", "rarest", "text"))
        deduplicated_df = (
            profiles_df.filter("digest IS NOT NULL")
            .groupBy(*sort_cols)
            .agg(F.min("doc_id").alias("doc_id"), *text_aggs)
        )
        sorted_df = deduplicated_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        with_ids_df = sorted_df.withColumn("text_id", monotonically_increasing_id())
        assign_tiles = partial(_split_into_tiles, capacity=config.tile_shingles)
        self.texts = materialize(
            with_ids_df.mapInArrow(
                assign_tiles, f"{with_ids_df.schema.toNullable().toDDL()}, tile bigint"
            )
        )

        postings_df = self.texts.select(
            "text_id", "tile", explode("rarest").alias("list")
        )
        cross_tile_lists_df = (
            postings_df.groupBy("list")
            .agg((F.min("tile") < F.max("tile")).alias("spans_tiles"))
            .filter("spans_tiles")
        )
        cross_tile_postings_df = lookup(
            postings_df, materialize(cross_tile_lists_df), "list", row_id="text_id"
        ).filter("spans_tiles")
        text_lists_df = cross_tile_postings_df.groupBy("text_id").agg(
            collect_list("list").alias("lists")
        )
        boundary_df = self.texts.select(
            "text_id", "tile", "n_shingles", "n_shared", "text"
        ).join(text_lists_df, "text_id")
        self.border = materialize(boundary_df.filter(self._are_enough(size("lists"))))

    def visits(self, boundary_df: DataFrame, tiles_per_list: int | None) -> DataFrame:
        """Return the probes to run: each text paired with the other tiles that may contain a match for it.

        If ``tiles_per_list`` is set, each posting list contributes only that many of its highest-priority tiles.
        """
        n_shingles = col("n_shingles")
        percent = self._jaccard.percent
        is_candidate = (
            (col("standing") < col("highest"))
            & (percent * n_shingles <= 100 * col("largest"))
            & (
                percent * (n_shingles + col("smallest"))
                <= (100 + percent) * col("n_shared")
            )
        )
        bounds = (
            F.max("standing").alias("highest"),
            F.min(n_shingles).alias("smallest"),
            F.max(n_shingles).alias("largest"),
        )
        postings_df = boundary_df.withColumn("list", explode("lists")).drop(
            "text", "lists"
        )

        # Prune on the bounds of the whole posting list first, to avoid checking each of its tiles.
        queries_df = lookup(
            postings_df,
            postings_df.groupBy("list").agg(*bounds),
            "list",
            row_id="text_id",
        ).filter(is_candidate)
        queries_df = materialize(
            queries_df.select(*postings_df.columns).withColumnRenamed(
                "tile", "own_tile"
            )
        )
        tile_bounds_df = postings_df.groupBy("list", "tile").agg(*bounds)
        if tiles_per_list:
            tile_bounds_df = top_n_per_key(
                tile_bounds_df, ["list"], [desc("highest"), "tile"], tiles_per_list
            )
        candidates_df = (
            join_many_to_many(queries_df, tile_bounds_df, "list", "text_id", "tile")
            .filter(is_candidate)
            .filter("tile != own_tile")
        )
        list_counts_df = candidates_df.groupBy("text_id", "tile", "n_shingles").count()
        return materialize(
            list_counts_df.filter(self._are_enough(col("count"))).drop("count")
        )

    def search_own_tiles(self, every_link: bool) -> DataFrame:
        search_cols = {
            "party": lit(0),
            "standing": col("text_id"),
            "is_listed": lit(True),
            "asks": lit(True),
        }
        return self._search(self.texts.withColumns(search_cols), every_link)

    def search_visited(
        self, boundary_df: DataFrame, probes_df: DataFrame, every_link: bool
    ) -> DataFrame:
        """Run the cross-tile probes.

        Each tile's queries are salted into buckets of about one tile's size (the ``party`` column), and the tile's
        boundary texts are replicated to each bucket.
        """
        total_weight = F.sum(col("n_shingles") + _TEXT_WEIGHT)
        bucket_counts_df = probes_df.groupBy("tile").agg(
            ceil(total_weight / self._jaccard.tile_shingles).alias("parties")
        )
        queries_df = lookup(
            probes_df, bucket_counts_df, "tile", row_id="text_id"
        ).select(
            "text_id",
            "tile",
            pmod(xxhash64("text_id"), "parties").alias("party"),
            lit(True).alias("asks"),
        )
        queries_df = materialize(queries_df)
        indexed_df = boundary_df.join(
            queries_df.select("tile", "party").distinct(), "tile"
        ).withColumn("asks", lit(False))
        combined_df = union_all(
            [indexed_df, queries_df.join(boundary_df.drop("tile"), "text_id")]
        )
        return self._search(
            combined_df.withColumn("is_listed", ~col("asks")), every_link
        )

    def _search(self, texts_df: DataFrame, every_link: bool) -> DataFrame:
        config = self._jaccard

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, config, every_link)

        projected_df = texts_df.select(
            "tile",
            "party",
            "text_id",
            "standing",
            "n_shared",
            "text",
            "is_listed",
            "asks",
        )
        return projected_df.groupBy("tile", "party").applyInArrow(search, _LINKS_SCHEMA)

    def _are_enough(self, list_count: Column) -> Column:
        """Check whether a text could have a match that appears in only ``list_count`` of its shortest posting lists."""
        return (list_count >= _LISTS_PER_PROBE) | (
            100 * list_count >= self._jaccard.percent * col("n_shingles")
        )


def _with_root(texts_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = texts_df.join(roots_df.toDF("text_id", "root"), "text_id", "left")
    return joined_df.withColumn("root", coalesce("root", "text_id"))


def _with_priority(boundary_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``standing`` priority. Larger components rank higher, so the few outlying texts issue the queries."""
    text_roots_df = _with_root(boundary_df.select("text_id"), roots_df)
    priority = shiftleft(floor(log2(count("*"))), _SIZE_SHIFT) + col("root")
    priorities_df = lookup(
        text_roots_df,
        text_roots_df.groupBy("root").agg(priority.alias("standing")),
        "root",
        row_id="text_id",
    )
    return materialize(boundary_df.join(priorities_df.drop("root"), "text_id"))


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_ranges_by_size(
            batch["n_shingles"].to_numpy() + _TEXT_WEIGHT, capacity
        ):
            yield batch[start:stop].append_column(
                "tile", pa.repeat(batch["text_id"][start], stop - start)
            )


def _search_tile(texts: pa.Table, config: JaccardConfig, every_link: bool) -> pa.Table:
    """Return edges from query texts to matching indexed texts of higher priority.

    Unless ``every_link`` is set, only edges that merge two separate components are returned.
    """
    texts = texts.sort_by([("is_listed", "descending"), ("text_id", "ascending")])
    ids, priorities, shared_counts = (
        texts[name].to_numpy() for name in ("text_id", "standing", "n_shared")
    )
    sets = ShingleSets.of(texts["text"], config.shingle_words)
    num_indexed = pc.sum(texts["is_listed"]).as_py()
    index = InvertedLists(
        sets.members[: sets.offsets[num_indexed]],
        sets.offsets[: num_indexed + 1],
        sets.shingles.shape[1],
    )

    sizes = sets.sizes
    components = priorities.copy()
    edges = []
    for query_idx in np.flatnonzero(texts["asks"].to_numpy()):
        min_overlap = -(
            -config.percent
            * (sizes[query_idx] + sizes[:num_indexed])
            // (100 + config.percent)
        )
        should_skip = (priorities[:num_indexed] <= priorities[query_idx]) | (
            components[:num_indexed] == components[query_idx]
        )
        min_overlap[
            should_skip
            | (
                min_overlap
                > np.minimum(shared_counts[query_idx], shared_counts[:num_indexed])
            )
        ] = _UNREACHABLE
        for match_idx, overlap in index.search(
            sets.members[sets.offsets[query_idx] : sets.offsets[query_idx + 1]],
            min_overlap,
        ):
            edges.append(
                (
                    ids[query_idx],
                    ids[match_idx],
                    overlap,
                    sizes[query_idx] + sizes[match_idx] - overlap,
                )
            )
            if not every_link:
                merge_mask = components == components[match_idx]
                components[merge_mask], min_overlap[merge_mask[:num_indexed]] = (
                    components[query_idx],
                    _UNREACHABLE,
                )
    release_memory()
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 4).T),
        ["node", "parent", "intersection", "union"],
    )
