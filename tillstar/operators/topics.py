"""Semantic search using latent semantic analysis (Deerwester et al., 1990).

Terms that co-occur in documents get similar vectors, so a query can match documents on the same topic even when
they have no words in common. The model is trained on the index alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    log,
    log1p,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillstar.operators.joins import union_all
from tillstar.operators.lookups import lookup
from tillstar.operators.text_search import SearchIndex, get_filter_columns, term_counts
from tillstar.operators.vector_blocks import SparseRows, to_list_array
from tillstar.operators.vectors import exact_neighbours, is_valid_vector
from tillstar.sources.scratch import materialize

_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 8
#: Chunk size (in values) and fan-in of the tree aggregation that sums the per-task products.
_SLAB_VALUES, _FAN_IN = 2**16, 64
#: Scale of the hash-based noise added to a new term's vector, so it is non-zero even with no known terms in context.
_OWN_SHARE = 1e-4


@dataclass(frozen=True)
class TopicModel:
    #: Every indexed ``term`` with its signed IDF (``rarity``) and its ``vector``.
    terms: DataFrame
    #: The indexed documents as ``id`` and ``vector``.
    documents: DataFrame


def fit_topics(
    index: SearchIndex, dimensions: int = 32, num_features: int = 2**17
) -> TopicModel:
    """Fit a topic model from the leading singular vectors of the TF-IDF matrix.

    No terms are dropped. Signed feature hashing (Weinberger et al., 2009) maps each to one of ``num_features``, which
    bounds the model size regardless of the vocabulary. The SVD uses randomized subspace iteration (Halko, Martinsson
    and Tropp, 2011): each pass multiplies by the matrix and its transpose on the executors, and collects one vector
    per feature to the driver.
    """
    document_count, _ = index.statistics()
    vocabulary_df = materialize(
        index.dictionary.select(
            "term",
            pmod(xxhash64("term"), num_features).alias("feature"),
            (
                log((document_count + 1) / col("doc_freq"))
                * (pmod(F.hash("term"), 2) * 2 - 1)
            ).alias("rarity"),
        )
    )
    # Each document's collected list is bounded by the number of features.
    tfidf_df = materialize(
        _compute_tfidf(index.postings, vocabulary_df, index.key)
        .groupBy(index.key, "feature")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
        .groupBy(index.key)
        .agg(collect_list(struct("feature", "weight")).alias("terms"))
    )

    feature_ids = np.union1d(
        vocabulary_df.select("feature").distinct().toArrow()["feature"].to_numpy(), [0]
    )
    sketch = np.random.default_rng(0).standard_normal(
        (len(feature_ids), min(len(feature_ids), dimensions + _OVERSAMPLING_DIMENSIONS))
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(tfidf_df, feature_ids, basis)
    components = basis @ np.linalg.eigh(basis.T @ sketch).eigenvectors[:, -dimensions:]

    vectors = pa.table(
        {
            "feature": feature_ids,
            "vector": to_list_array(components.ravel(), components.shape[1]),
        }
    )
    terms_df = materialize(
        vocabulary_df.join(
            tfidf_df.sparkSession.createDataFrame(vectors), "feature"
        ).drop("feature")
    )
    return TopicModel(
        terms_df,
        _embed(index.postings, terms_df, [index.key]).withColumnRenamed(
            index.key, "id"
        ),
    )


def fold_in(
    terms: DataFrame, postings: DataFrame, key: str, document_count: int
) -> TopicModel:
    """Return vectors for the new terms and documents in ``postings``, for a model fit on ``document_count`` documents.

    The topics are not refit, so stored vectors do not change (Berry, Dumais and O'Brien, 1995). A new term gets the
    mean vector of the known ``terms`` it co-occurs with. Documents are then embedded in the same way as queries.
    """
    dimensions = range(_get_vector_size(terms))
    weighted_df = materialize(_with_tfidf_weights(postings, terms, key))
    means_sql = ", ".join(
        f"sum(weight * vector[{dim}]) / sum(abs(weight))" for dim in dimensions
    )
    context_df = weighted_df.groupBy(key).agg(expr(f"array({means_sql}) AS around"))

    noise_scale = f"{_OWN_SHARE}D / {2**31}"
    elements_sql = ", ".join(
        f"zeroifnull(avg(around[{dim}])) + hash(term, {dim}) * {noise_scale}"
        for dim in dimensions
    )
    idf = log1p((document_count + 1) / F.count("*")).alias("rarity")
    unknown_terms_df = (
        weighted_df.filter("rarity IS NULL").select(key, "term").join(context_df, key)
    )
    new_terms_df = materialize(
        unknown_terms_df.groupBy("term").agg(
            idf, expr(f"array({elements_sql}) AS vector")
        )
    )
    return TopicModel(
        new_terms_df,
        _embed(postings, union_all([terms, new_terms_df]), [key]).withColumnRenamed(
            key, "id"
        ),
    )


def semantic_search(
    index: SearchIndex, model: TopicModel, queries: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` most similar documents per query, with their ``position`` and ``similarity``.

    ``queries`` has the same schema as in ``keyword_search``. A query with no known terms returns no results.
    """
    filter_cols = get_filter_columns(queries, index.corpus, "text")
    query_vectors_df = _embed(
        term_counts(queries, "query_id", "text", filter_cols),
        model.terms,
        ["query_id", *filter_cols],
    )
    documents_df = model.documents
    if filter_cols:
        documents_df = documents_df.join(
            index.corpus.select(col(index.key).alias("id"), *filter_cols), "id"
        )
    return exact_neighbours(documents_df, query_vectors_df, count).withColumnRenamed(
        "id", index.key
    )


def _compute_tfidf(postings: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Return the postings of in-vocabulary terms with their TF-IDF ``weight``."""
    return _with_tfidf_weights(postings, vocabulary, key).filter("rarity IS NOT NULL")


def _with_tfidf_weights(
    postings: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    joined_df = lookup(postings, vocabulary, "term", row_id=key)
    return joined_df.withColumn("weight", (1 + log("term_count")) * col("rarity"))


def _get_vector_size(terms: DataFrame) -> int:
    return next((size for (size,) in terms.select(F.size("vector")).take(1)), 1)


def _gram_product(
    matrix: DataFrame, features: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``matrix.T @ matrix @ basis``, where ``matrix`` has a row per document and ``basis`` a row per feature.

    Partial products are summed by tree aggregation, so no task or the driver receives more than a few of them.
    """
    broadcast = matrix.sparkSession.sparkContext.broadcast((features, basis))
    chunk_size = _SLAB_VALUES

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_ids, local_basis = broadcast.value
        product = np.zeros_like(local_basis)
        for batch in batches:
            documents = SparseRows(batch["terms"], feature_ids)
            product += documents.transposed_times(
                documents.times(local_basis), len(product)
            )
        for start in range(0, product.size, chunk_size):
            chunk = product.flat[start : start + chunk_size]
            yield pa.record_batch(
                {"start": [start], "values": to_list_array(chunk, len(chunk))}
            )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = np.sum(chunks["values"].to_numpy())
        return chunks[:1].set_column(1, "values", to_list_array(total, len(total)))

    chunks_df = matrix.select("terms").mapInArrow(
        multiply_partition, "start bigint, values array<double>"
    )
    chunks_df = chunks_df.withColumn("part", spark_partition_id().cast("bigint"))
    num_partials = matrix.rdd.getNumPartitions()
    while num_partials > 1:
        grouped = chunks_df.withColumn("part", expr(f"part div {_FAN_IN}")).groupBy(
            "start", "part"
        )
        chunks_df = grouped.applyInArrow(sum_chunks, chunks_df.schema.toNullable())
        num_partials = -(-num_partials // _FAN_IN)
    sums = chunks_df.toArrow().sort_by("start")["values"].to_numpy()
    return (
        np.concatenate(sums).reshape(basis.shape) if len(sums) else np.zeros_like(basis)
    )


def _embed(postings: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each text's ``vector`` as the TF-IDF weighted sum of its term vectors."""
    dimensions = _get_vector_size(terms)
    sums_sql = ", ".join(f"sum(weight * vector[{dim}])" for dim in range(dimensions))
    embeddings_df = (
        _compute_tfidf(postings, terms, keys[0])
        .groupBy(*keys)
        .agg(expr(f"array({sums_sql}) AS vector"))
    )
    return embeddings_df.filter(is_valid_vector("vector", dimensions))
