"""Search jobs over ``security_findings`` and ``embeddings``. For ad hoc queries, see ``requests``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.lookups import lookup
from tillstar.operators.vector_cells import CellIndex, approximate_neighbours
from tillstar.plans.search.findings_index import KEY, FindingsIndex
from tillstar.plans.search.requests import (
    RESULTS_SHOWN,
    document_vectors,
    findings_by_meaning,
)
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import create_literal_df, read_input
from tillstar.sources.tables import Lake


def findings_search_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reload the security findings corpus, index the descriptions and return the postings."""
    index = FindingsIndex(Lake(spark, settings.lake_dir)).rebuild(
        read_input(spark, data_dir, "security_findings")
    )
    postings = index.postings.select(KEY, "term", "term_count", "doc_length")
    return lookup(postings, index.dictionary.select("term", "doc_freq"), "term", KEY)


def findings_semantic_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a semantic search over the findings for each query in ``search_questions``, applying its filters."""
    questions = read_input(spark, data_dir, "search_questions").withColumnRenamed(
        "question", "text"
    )
    return findings_by_meaning(questions, data_dir, settings)


def vector_search_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the approximate nearest neighbours of every document without an all-pairs comparison."""
    return approximate_neighbours(
        document_vectors(spark, data_dir), RESULTS_SHOWN
    ).withColumnRenamed("id", "vec_id")


def vector_search_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure approximate search recall against exact search by probe count, and flag the chosen operating point."""
    index = CellIndex(document_vectors(spark, data_dir), RESULTS_SHOWN)
    points = [
        (index.cell_count, *point, point == index.chosen) for point in index.curve
    ]
    return create_literal_df(
        spark,
        points,
        "cells int, probes int, recall double, standard_error double, is_chosen boolean",
    )
