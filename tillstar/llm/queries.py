"""Queries that run each operator over its full table with production settings and return auditable metrics and digests.

Operators write their files to a scratch folder, which exists for the lifetime of the Spark application.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tillstar.llm import pii
from tillstar.llm.bpe import encode_corpus, with_decoded
from tillstar.llm.collocations import get_top_collocations, mine_collocations
from tillstar.llm.graph_search import search_graph
from tillstar.llm.inputs import read_table, tokenizer_file
from tillstar.llm.jaccard_join import JaccardConfig, find_similar_groups
from tillstar.llm.merge_replay import Vocabulary
from tillstar.llm.nn_descent import build_graph
from tillstar.llm.packing import pack_documents, explode_pieces
from tillstar.llm.secret_scan import GENERIC_RULES, scan_for_secrets
from tillstar.llm.simhash import find_near_duplicate_groups
from tillstar.llm.token_alignment import align_corpus_tokens
from tillstar.llm.token_shards import read_token_documents, write_token_shards
from tillstar.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, with_toxicity
from tillstar.llm.va_file import build_va_file, search_va_file
from tillstar.llm.vectors import is_finite
from tillstar.llm.warc import read_warc, write_warc
from tillstar.operators.layout import repartition_if_few_splits
from tillstar.settings import DEFAULTS
from tillstar.sources.scratch import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the location of each piece."""
    return pack_and_list_pieces(_read_documents(spark, data_dir))


def pack_and_list_pieces(docs: DataFrame) -> DataFrame:
    pieces = explode_pieces(
        pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    docs = _read_documents(spark, data_dir)
    scored = with_toxicity(docs, train_toxicity(spark, docs, data_dir))
    predicted = (col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def train_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow token shards, then read them back and summarize each document."""
    folder = scratch_folder(spark)
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_file(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the neighbour graph for the 20 approximate nearest neighbours of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "vector"
    )
    return search_graph(build_graph(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII, plus all spans, including obfuscated ones."""
    scanned = pii.with_personal_data(_read_documents(spark, data_dir))
    plain_spans = F.filter("personal_data", lambda span: ~span["disguised"])
    return scanned.select(
        "doc_id",
        *_span_summary_columns(col("personal_data"), plain_spans, pii.PII_KINDS),
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded bytes."""
    vocabulary = Vocabulary.from_file(tokenizer_file(BYTE_RANKS))
    return with_decoded(
        encode_corpus(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the generic secret rules' findings, plus the spans from all rules."""
    scanned = scan_for_secrets(
        read_table(spark, data_dir, "documents"),
        ["doc_id"],
        f"{scratch_folder(spark)}/ledger",
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("findings", lambda span: span["kind"].isin(kinds))
    return scanned.select(
        "doc_id", *_span_summary_columns(col("findings"), generic_spans, kinds)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, then read them back and summarize each record."""
    records = read_warc(
        write_warc(
            read_table(spark, data_dir, "pages"), scratch_folder(spark), DEFAULTS.now
        )
    )
    fields = col("fields")
    is_response = col("record_type") == "response"
    # Revisit records have no payload, so take the length and digest from their headers.
    content_length = regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    header_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 by inner product for every 50th embedding, with components quantized as floor(256 * x)."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = finite_embeddings.withColumn(
        "vector", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    return search_va_file(
        build_va_file(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and its group at a Jaccard similarity threshold of 0.9."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"),
        JaccardConfig(shingle_words=3, percent=90),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations for each language."""
    return get_top_collocations(
        mine_collocations(_read_documents(spark, data_dir, "lang")).drop("cut"), 2000
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return alignment and link frequency statistics."""
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    tokenizer_paths = map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = align_corpus_tokens(
        _read_documents(spark, data_dir), *tokenizer_paths, keep=[digest]
    ).documents
    return aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _read_documents(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return repartition_if_few_splits(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *also),
        "doc_id",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _span_summary_columns(
    all_spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
    ]
