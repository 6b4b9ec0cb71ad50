"""Nearest neighbour search by cosine similarity.

A corpus has the columns ``id`` and ``vector``; a query table has ``query_id`` and ``vector``. Results have
``query_id``, a 1-based ``position``, ``id`` and ``similarity``. Tasks score blocks of vectors as matrices and emit
only each block's top matches, so the cross join is never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillstar.operators.ranking import top_n_per_key
from tillstar.operators.text_search import get_filter_columns
from tillstar.operators.vector_blocks import find_top_matches
from tillstar.sources.scratch import materialize

#: Maximum number of query vectors to broadcast, and the approximate row limit for each side of a tile.
BLOCK_ROWS = 8192


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector has ``dimensions`` finite, non-null values that are not all zero."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # With no match, array_contains returns null instead of false if the array contains a null.
    has_no_missing = array_contains(vector, float("nan")).eqNullSafe(False)
    return (
        (size(vector) == dimensions)
        & has_no_missing
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def exact_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    count: int = 5,
    skip_self: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``count`` most similar vectors for each query.

    Extra columns in ``queries`` are equality filters on the corpus; a null value disables that filter.
    Up to ``block_rows`` queries are broadcast and the corpus is scanned without a shuffle. Above that, both sides are
    shuffled by their filter values, so each query is scored only against matching rows. The result is the same.
    """
    filters = get_filter_columns(queries, corpus, "vector")
    corpus = corpus.select("id", "vector", *filters)
    first_block = queries.limit(block_rows + 1).toArrow()
    if first_block.num_rows > block_rows:
        return search_cells(
            *_assign_filter_cells(corpus, queries, filters),
            count,
            filters,
            skip_self,
            block_rows,
        )

    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(first_block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_matches(
                broadcast_queries.value, batch, count, filters, skip_self
            ).to_batches()

    return _rank_matches(
        corpus.mapInArrow(search_partition, _match_schema(corpus, queries)), count
    )


def _assign_filter_cells(
    corpus: DataFrame, queries: DataFrame, filters: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Hash filter values into a ``_cell`` key on both sides, replicating corpus rows per set of active filters."""

    def hash_filters(is_set: Sequence[Column | bool]) -> Column:
        filter_flags = zip(filters, map(lit, is_set), strict=True)
        return xxhash64(
            lit(0),
            *(xxhash64(flag, when(flag, col(name))) for name, flag in filter_flags),
        )

    queries = queries.withColumns(
        {name: col(name).cast(corpus.schema[name].dataType) for name in filters}
    )
    active_flags = [isnotnull(name) for name in filters]
    cell_keys = array(
        *map(hash_filters, queries.select(*active_flags).distinct().collect())
    )
    return corpus.withColumn("_cell", explode(cell_keys)), queries.withColumn(
        "_cell", hash_filters(active_flags)
    )


def search_cells(
    corpus: DataFrame,
    queries: DataFrame,
    count: int,
    filters: Sequence[str],
    skip_self: bool,
    block_rows: int,
) -> DataFrame:
    """Search within each ``_cell``, splitting large cells into tiles of about ``block_rows`` rows per side."""

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return find_top_matches(query_block, corpus_block, count, filters, skip_self)

    corpus = corpus.select("_cell", "id", "vector", *filters)
    queries = queries.select("_cell", "query_id", "vector", *filters)
    return search_tiles(corpus, queries, search, count, block_rows, block_rows)


def search_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    count: int,
    corpus_rows: int,
    query_rows: int,
) -> DataFrame:
    """Run ``search_fn`` per ``_cell`` in tiles of up to about ``query_rows`` by ``corpus_rows``, then rank matches."""

    def count_shards(df: DataFrame, side: str, shard_size: int) -> DataFrame:
        return df.groupBy("_cell").agg(
            ceil(F.count("*") / shard_size).cast("int").alias(f"_{side}_shards")
        )

    shard_counts = materialize(
        count_shards(corpus, "corpus", corpus_rows).join(
            count_shards(queries, "query", query_rows), "_cell"
        )
    )

    def group_by_tile(
        df: DataFrame, key: str, side: str, other_side: str
    ) -> GroupedData:
        return (
            df.join(shard_counts, "_cell")
            .withColumn(
                f"_{side}_shard", pmod(xxhash64(key), f"_{side}_shards").cast("int")
            )
            .withColumn(
                f"_{other_side}_shard",
                explode(sequence(lit(0), col(f"_{other_side}_shards") - 1)),
            )
            .select("_cell", "_query_shard", "_corpus_shard", *df.drop("_cell").columns)
            .groupBy("_cell", "_query_shard", "_corpus_shard")
        )

    cogrouped = group_by_tile(queries, "query_id", "query", "corpus").cogroup(
        group_by_tile(corpus, "id", "corpus", "query")
    )
    return _rank_matches(
        cogrouped.applyInArrow(search_fn, _match_schema(corpus, queries)), count
    )


def _match_schema(corpus: DataFrame, queries: DataFrame) -> str:
    query_id_type = dict(queries.dtypes)["query_id"]
    corpus_id_type = dict(corpus.dtypes)["id"]
    return f"query_id {query_id_type}, id {corpus_id_type}, similarity double, rank_score double"


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    top_matches = top_n_per_key(
        matches, ["query_id"], [desc("rank_score"), "id"], count
    )
    return top_matches.select("query_id", "position", "id", "similarity")
