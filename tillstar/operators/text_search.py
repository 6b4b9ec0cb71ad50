"""An inverted index with BM25 ranking (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    lit,
    log1p,
    lower,
    size,
    struct,
)

from tillstar.functions.text import words
from tillstar.operators.joins import drill_across
from tillstar.operators.ranking import top_n_per_key

#: BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
#: Scores are ranked at this many decimal places, so floating-point summation order cannot change a ranking.
SCORE_PLACES = 6

_MAX_TERMS_IN_SCAN_FILTER = 1000


def term_counts(
    documents: DataFrame, key: str, text_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build postings for ``documents``: ``key``, ``term``, ``term_count``, ``doc_length`` and the ``keep`` columns.

    A term is a lowercased sequence of letters and numbers. No stemming or stop word removal is applied.
    """
    # With a plain explode, Spark would add a filter for empty arrays that tokenizes each text a second time.
    tokenized_df = documents.select(key, *keep, words(text_col).alias("_words"))
    return (
        tokenized_df.select(
            key, *keep, size("_words").cast("bigint").alias("doc_length"), "_words"
        )
        .select(key, *keep, "doc_length", explode_outer("_words").alias("_word"))
        .filter(col("_word").isNotNull())
        .groupBy(key, lower("_word").alias("term"), "doc_length", *keep)
        .agg(F.count("*").alias("term_count"))
        .select(key, "term", "term_count", "doc_length", *keep)
    )


@dataclass(frozen=True)
class SearchIndex:
    #: The document ID column.
    key: str
    #: One row per document, with its filterable attributes and a ``has_terms`` flag.
    corpus: DataFrame
    #: The ``term_counts`` of the corpus.
    postings: DataFrame
    #: One row per ``term``, with its document frequency (``doc_freq``) and total occurrences (``total_count``).
    dictionary: DataFrame

    def statistics(self) -> tuple[int, float]:
        """Return the number of documents with at least one term, and their average length."""
        totals = [
            self.corpus.agg(count_if("has_terms").alias("documents")),
            self.dictionary.agg(F.sum("total_count").alias("occurrences")),
        ]
        document_count, token_count = drill_across(totals).first()
        return document_count, token_count / document_count if document_count else 1.0


def get_filter_columns(
    queries: DataFrame, corpus: DataFrame, query_col: str
) -> list[str]:
    """Return the columns of ``queries`` other than ``query_id`` and ``query_col``. Each must exist in ``corpus``."""
    filter_cols = [
        name for name in queries.columns if name not in ("query_id", query_col)
    ]
    if unknown_cols := [name for name in filter_cols if name not in corpus.columns]:
        raise ValueError(
            f"The corpus has no attribute {', '.join(unknown_cols)} to filter on"
        )
    return filter_cols


def keyword_search(index: SearchIndex, queries: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` documents per query: ``query_id``, ``position``, the document key and BM25 ``score``.

    ``queries`` has ``query_id``, ``text`` and optionally attributes of the corpus. Each non-null attribute acts as an
    exact-match filter. Filters do not affect the corpus statistics used for scoring.
    """
    filter_cols = get_filter_columns(queries, index.corpus, "text")
    document_count, avg_doc_length = index.statistics()

    doc_freq = col("doc_freq")
    term_count = col("term_count")
    idf = log1p((document_count - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_weight = (
        term_count
        * (K1 + 1)
        / (term_count + K1 * (1 - B + B * col("doc_length") / avg_doc_length))
    )

    query_terms_df = term_counts(queries, "query_id", "text", filter_cols)
    term_filter = _scan_filter(query_terms_df)
    weighted_terms_df = query_terms_df.join(
        index.dictionary.filter(term_filter), "term"
    )
    scored_df = (
        index.postings.filter(term_filter)
        .join(
            weighted_terms_df.select(
                "query_id", *filter_cols, "term", idf.alias("_rarity")
            ),
            "term",
        )
        .groupBy("query_id", *filter_cols, index.key)
        .agg(F.sum(col("_rarity") * tf_weight).alias("score"))
    )
    if filter_cols:
        scored_df = scored_df.join(
            index.corpus.select(index.key, struct(*filter_cols).alias("_document")),
            index.key,
        )
        for name in filter_cols:
            scored_df = scored_df.filter(
                col(name).isNull() | (col(name) == col("_document")[name])
            )

    order_by = [F.round("score", SCORE_PLACES).desc(), col(index.key)]
    return top_n_per_key(scored_df, ["query_id"], order_by, count).select(
        "query_id", "position", index.key, "score"
    )


def _scan_filter(query_terms: DataFrame) -> Column:
    """Build a pushdown predicate that skips most of the index. With too many terms, leave filtering to the join."""
    terms = [
        term
        for (term,) in query_terms.select("term")
        .distinct()
        .take(_MAX_TERMS_IN_SCAN_FILTER + 1)
    ]
    return (
        col("term").isin(terms)
        if len(terms) <= _MAX_TERMS_IN_SCAN_FILTER
        else lit(True)
    )
