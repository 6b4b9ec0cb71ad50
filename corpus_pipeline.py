"""Build training sequences from raw documents: filter toxic text, remove near-duplicates, redact PII and pack.

Each stage is a function of (spark, docs, sf_dir). It processes the full output of the previous stage, and every stage
except the last preserves its input columns. Null and empty texts pass the toxicity filter, form a single duplicate
group, and are packed as a single EOS token. Duplicate rows are reduced to one. Empty input produces empty output.

No stage truncates text, and packing splits a document across as many sequences as needed. A toxicity score of
exactly 0.5 counts as toxic, and deduplication keeps the smallest doc_id in each group. Extra columns pass through
unchanged, regardless of their names, until packing drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillstar.llm.inputs import read_table
from tillstar.llm.pii import redact_personal_data
from tillstar.llm.queries import pack_and_list_pieces, train_toxicity
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.toxicity import drop_toxic
from tillstar.operators.layout import repartition_if_few_splits
from tillstar.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and filter out toxic documents."""
    docs = repartition_if_few_splits(docs, "doc_id")
    return drop_toxic(docs, train_toxicity(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. Adjust ``n_chars`` by the length difference, so rows without PII are unchanged."""
    n_chars = col("n_chars")
    length = zeroifnull(F.length("text"))
    return redact_personal_data(
        docs.withColumn("n_chars", n_chars - length)
    ).withColumn("n_chars", n_chars + length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each piece."""
    return pack_and_list_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
