"""Exact top-k search by inner product with a vector-approximation file (Weber, Schek and Blott, 1998).

The index is a folder of pages on shared storage. Each page stores its vectors in two files: exact, and quantized to the
cells of a coarse grid. A cell bounds the distance to any vector in it, where distance is the negated inner product.

Each block of queries scans the quantized vectors page by page. The k smallest upper bounds and the current results give
an upper bound on a query's kth distance, its *pruning threshold*. Exact vectors are read only if their lower bound is
within the threshold, in lower-bound order, until the next bound exceeds the kth distance and cannot change the result.

Pages are never shuffled, and each task emits only the top k rows per query, regardless of near-duplicates.
"""

from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from tillstar.llm import files
from tillstar.llm.tasks import ship_package
from tillstar.llm.vectors import VectorTable, to_matrix
from tillstar.operators.ranking import top_n_per_key
from tillstar.sources.filesystem import qualify_path
from tillstar.sources.scratch import scratch_folder

_QUERIES_PER_BLOCK, _BOUNDS_AT_ONCE = 4096, 2**20


@dataclass(frozen=True)
class ApproximationFile:
    folder: str
    page_count: int
    #: Pages that no row hashed to. These are unlikely unless the page size is very small.
    empty_pages: frozenset[int]
    dimensions: int


def build_va_file(
    rows: DataFrame, bits: int = 6, page_size: int = 8192
) -> ApproximationFile:
    """Index (vec_id, vector) rows of integers, with up to ``2 ** bits`` cells per dimension on each page.

    ``bits`` and ``page_size`` affect only search cost. See ``VectorTable.of`` for handling of nulls, duplicate ids and
    mixed lengths. Zero and empty vectors are indexed, other columns are ignored, and empty input gives an empty index.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")
    spark = rows.sparkSession
    ship_package(spark)
    vectors = VectorTable.of(rows)
    folder = qualify_path(spark, scratch_folder(spark))
    page_count = max(1, ceil(vectors.count / page_size))

    def write_page(page_rows: pa.Table) -> pa.Table:
        page = page_rows["page"][0].as_py()
        exact = to_matrix(page_rows["vector"], np.int64)
        # Per-dimension origin and cell width of the page's quantization grid.
        mins = exact.min(axis=0)
        widths = ((exact.max(axis=0) - mins) >> bits) + 1
        cells = ((exact - mins) // widths).astype(np.uint8)
        ids = page_rows["vec_id"].to_numpy()
        files.write_arrays(
            f"{folder}/{page}.cells", ids=ids, lows=mins, widths=widths, cells=cells
        )
        files.write_arrays(f"{folder}/{page}.exact", exact=exact)
        return page_rows.select(["page"])[:1]

    by_page = vectors.rows.withColumn(
        "page", _hash_bucket("vec_id", page_count)
    ).groupBy("page")
    empty_pages = spark.range(page_count).subtract(
        by_page.applyInArrow(write_page, "page bigint")
    )
    return ApproximationFile(
        folder,
        page_count,
        frozenset(page for (page,) in empty_pages.collect()),
        vectors.dimensions,
    )


def search_va_file(file: ApproximationFile, queries: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` rows with the largest inner product for each (vec_id, vector) query, excluding its own id.

    Returns query_id, 1-based ``rank``, vec_id and ``score``. Ties are broken by ascending vec_id. Queries are cleaned
    in the same way as indexed rows. The job fails if components are large enough that a score could overflow 64 bits.
    """
    query_table = VectorTable.of(queries, file.dimensions)
    block_count = max(1, ceil(query_table.count / _QUERIES_PER_BLOCK))
    # If there are too few query blocks to use every core, split the pages into stripes and search them in parallel.
    stripe_count = min(
        file.page_count,
        ceil(2 * queries.sparkSession.sparkContext.defaultParallelism / block_count),
    )

    def search_block(block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        vectors = to_matrix(block["vector"], np.int64)
        top_k = [np.empty((2, 0), np.int64)] * len(block)
        for page in range(block["stripe"][0].as_py(), file.page_count, stripe_count):
            if page not in file.empty_pages:
                _search_page(f"{file.folder}/{page}", query_ids, vectors, top_k, k)
        result_query_ids = np.repeat(query_ids, [matches.shape[1] for matches in top_k])
        return pa.table(
            [result_query_ids, *np.hstack(top_k)], ["query_id", "vec_id", "score"]
        )

    stripe_col = explode(sequence(lit(0), lit(stripe_count - 1))).alias("stripe")
    replicated_queries = query_table.rows.select(
        "*", _hash_bucket("vec_id", block_count).alias("block"), stripe_col
    )
    grouped_queries = replicated_queries.repartition(
        block_count * stripe_count, "block", "stripe"
    ).groupBy("block", "stripe")
    candidates = grouped_queries.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _hash_bucket(key: str, groups: int) -> Column:
    return pmod(xxhash64(key), groups)


def _search_page(
    page_path: str,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_k: list[np.ndarray],
    k: int,
) -> None:
    """Search one page and update each query's ids and scores in ``top_k`` in place."""
    ids, mins, widths, cells = files.read_arrays(f"{page_path}.cells")
    load_exact = cache(
        lambda: files.read_arrays(f"{page_path}.exact")[0].reshape(len(ids), -1)
    )
    half_widths = (widths - 1) / 2
    centres = (
        cells.reshape(len(ids), -1) * widths.astype(np.float64) + mins + half_widths
    )
    abs_queries = np.abs(queries.astype(np.float64))
    max_abs_scores = abs_queries @ (np.abs(centres).max(axis=0) + half_widths)
    if max_abs_scores.max() >= 2.0**63:
        raise OverflowError(
            "The components are too large for their inner products to fit in 64 bits"
        )
    # Add a margin for floating-point rounding error so the bounds hold for integers of any size.
    radius = abs_queries @ half_widths + max_abs_scores * len(mins) * 2.0**-50
    kth_distances = np.array(
        [-matches[1, -1] if matches.shape[1] == k else np.inf for matches in top_k],
        np.float64,
    )

    for chunk in np.array_split(
        np.arange(len(queries)), ceil(len(queries) * len(ids) / _BOUNDS_AT_ONCE)
    ):
        chunk_lower_bounds = -(queries[chunk] @ centres.T) - radius[chunk, None]
        chunk_lower_bounds[query_ids[chunk, None] == ids] = np.inf
        for row in np.flatnonzero(
            chunk_lower_bounds.min(axis=1) <= kth_distances[chunk]
        ):
            query_index = chunk[row]
            lower_bounds = chunk_lower_bounds[row]
            kth_upper_bound = (
                np.partition(lower_bounds, k - 1)[k - 1] + 2 * radius[query_index]
                if k <= len(ids)
                else np.inf
            )
            threshold = min(kth_upper_bound, kth_distances[query_index])
            top_k[query_index] = _merge_page_top_k(
                load_exact(),
                ids,
                queries[query_index],
                lower_bounds,
                threshold,
                k,
                top_k[query_index],
            )


def _merge_page_top_k(
    exact: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    lower_bounds: np.ndarray,
    threshold: float,
    k: int,
    top_k: np.ndarray,
) -> np.ndarray:
    """Merge a page's candidates into a query's ``top_k``, scoring them in doubling batches by ascending lower bound."""
    candidates = np.flatnonzero((lower_bounds <= threshold) & (lower_bounds < np.inf))
    remaining = candidates[np.argsort(lower_bounds[candidates])]
    batch_size = k
    while remaining.size and (
        top_k.shape[1] < k or lower_bounds[remaining[0]] <= -top_k[1, -1]
    ):
        rows = remaining[:batch_size]
        remaining = remaining[batch_size:]
        batch_size = 2 * batch_size
        merged = np.hstack([top_k, [ids[rows], exact[rows] @ query]])
        top_k = merged[:, np.lexsort((merged[0], -merged[1]))[:k]]
    return top_k
