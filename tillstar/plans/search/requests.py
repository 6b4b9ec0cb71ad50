"""Search functions that take a DataFrame of queries.

Each query has a ``query_id``, a ``text`` or ``vector``, and optional filter columns named after the corpus
attributes. A null filter matches every value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.operators.text_search import keyword_search
from tillstar.operators.topics import semantic_search
from tillstar.operators.vectors import exact_neighbours, is_valid_vector
from tillstar.plans.search.findings_index import FindingsIndex
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake

RESULTS_SHOWN = 5
EMBEDDING_DIMENSIONS = 64


def findings_by_keyword(
    questions: DataFrame, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top security findings for each keyword query, ranked by BM25."""
    return keyword_search(
        _get_or_build_findings_index(questions.sparkSession, data_dir, settings).read(),
        questions,
        RESULTS_SHOWN,
    )


def findings_by_meaning(
    questions: DataFrame, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most semantically similar findings for each query, using a topic model trained on the findings."""
    index = _get_or_build_findings_index(questions.sparkSession, data_dir, settings)
    return semantic_search(index.read(), index.topics(), questions, RESULTS_SHOWN)


def search_documents_by_vector(questions: DataFrame, data_dir: str) -> DataFrame:
    """Return the exact nearest neighbours in ``embeddings`` for each query vector."""
    corpus = document_vectors(questions.sparkSession, data_dir)
    valid_queries = questions.filter(is_valid_vector("vector", EMBEDDING_DIMENSIONS))
    return exact_neighbours(corpus, valid_queries, RESULTS_SHOWN).withColumnRenamed(
        "id", "vec_id"
    )


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of ``embeddings`` as ``id``, ``vector`` and ``label``."""
    valid_embeddings = read_input(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding", EMBEDDING_DIMENSIONS)
    )
    return valid_embeddings.select(
        col("vec_id").alias("id"), col("embedding").alias("vector"), "label"
    )


def _get_or_build_findings_index(
    spark: SparkSession, data_dir: str, settings: Settings
) -> FindingsIndex:
    """Return the lake's findings index, building it first if it does not exist."""
    index = FindingsIndex(Lake(spark, settings.lake_dir))
    if not index.exists():
        index.rebuild(read_input(spark, data_dir, "security_findings"))
    return index
