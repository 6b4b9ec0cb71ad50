"""Small test corpora and single-machine reference implementations for validating the operators."""

import random
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import arrow_table, create_dataframe, rows_of
from tillstar.llm.inputs import SCHEMAS, tokenizer_file

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic texts that tend to break tokenization, offset calculation and splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "It's  THEIR's,\n\n\nisn't it?  ",
    "Ünïcödé İstanbul ΟΔΟΣ straße J̌ é ́",
    "日本語のテキスト 🙂🙂 no\xa0break wide\x85next\x1cfile",
    "a\x00b <|endoftext|> 12345 3.14",
    "a" * 301,
]


def generate_random_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tu", "bel", "zo", "né", "shi", "par"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents(long_words: int = 3000) -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, long_words),
        *(generate_random_text(rng, rng.randint(1, 40)) for _ in range(40)),
    ]
    return [
        *enumerate(texts),
        (4, texts[4]),
        (5, "another text"),
        (None, "no id"),
        (None, None),
        (-7, "negative id"),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in names})


def documents(spark, rows, *conflicting_columns: str, partitions: int = 3) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, rows, DOCS_SCHEMA), *conflicting_columns
    ).repartition(partitions)


def write_tables(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sample_rows(folder, table_name: str, *columns: str) -> list[tuple]:
    return rows_of(pq.read_table(folder / f"{table_name}.parquet"), *columns)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_token_ids(
    text: str | None, eos_id: int = 2, name: str = "word_bpe_49k.json"
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    """Return each query's exact top-k neighbours by inner product as (query_id, rank, vec_id, score) tuples."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in sorted(query_ids):
        scores = matrix @ np.array(vectors[query_id])
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return results
