import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_dataframe, rows_of
from tests.llm.helpers import make_edge_case_documents, documents, read_sample_rows
from tillstar.llm import bpe, queries
from tillstar.llm.bpe import SPLIT_PATTERN, encode_corpus, with_decoded
from tillstar.llm.inputs import tokenizer_file
from tillstar.llm.merge_replay import Vocabulary, replay_merges

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(tokenizer_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_apply_in_rank_order_left_to_right():
    vocabulary = Vocabulary(
        SINGLE_BYTE_RANKS
        | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259, b"abab": 260}
    )
    words = pa.array([b"abc", b"aaaaa", b"", b"aab", b"ababab", b"a", b"a"])
    assert replay_merges(words, vocabulary).to_pylist() == [
        [97, 256],
        [259, 97],
        [],
        [97, 257],
        [260, 257],
        [97],
        [97],
    ]


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="ranked before"):
        replay_merges(
            pa.array([b"abcd"]),
            Vocabulary(SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257}),
        )


def test_every_vocabulary_token_encodes_to_its_own_id(vocabulary):
    assert replay_merges(vocabulary.tokens, vocabulary).to_pylist() == [
        [rank] for rank in range(len(vocabulary.tokens))
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.text("aeh t.-é0", min_size=1).map(str.encode) | st.binary(min_size=1))
)
def test_replay_merges_matches_tiktoken_per_word(vocabulary, library, words):
    actual = replay_merges(pa.array(words, pa.binary()), vocabulary)
    assert actual.to_pylist() == [library._encode_single_piece(word) for word in words]


def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_BLOCKS_PER_GROUP", 2)
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab'sdl \n\t1٣!é日🙂\xa0\x1f", k=200)) for _ in range(30)
    ]
    rows = [
        *make_edge_case_documents(long_words=300_000),
        *enumerate(["z" * 5001, *random_texts], 100),
    ]
    encoded_df = encode_corpus(
        documents(spark, rows, "ids", "block", "words", partitions=5), vocabulary
    )
    actual = Counter(
        (i, tuple(ids), text)
        for i, ids, text in rows_of(with_decoded(encoded_df, vocabulary))
    )
    assert actual == Counter(
        (i, tuple(library.encode_ordinary(t or "")), (t or "").encode())
        for i, t in rows
    )


def test_handles_empty_corpus_and_null_or_empty_texts(spark, vocabulary):
    assert with_decoded(
        encode_corpus(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert rows_of(
        encode_corpus(documents(spark, [(1, None), (2, "")]), vocabulary)
    ) == [(1, []), (2, [])]


def test_null_and_unknown_ids_decode_to_null(spark):
    df = create_dataframe(
        spark,
        enumerate([[104, 105], [], None, [104, None], [256], [-1]]),
        "n int, ids array<int>",
    )
    decoded = rows_of(with_decoded(df, Vocabulary(SINGLE_BYTE_RANKS)), "n", "decoded")
    assert [text for _, text in decoded] == [b"hi", b"", None, None, None, None]


def test_sample_corpus_matches_tiktoken(spark, sample_root, library):
    expected = []
    for doc_id, text in read_sample_rows(
        sample_root / "sf0.01", "documents", "doc_id", "text"
    ):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.bpe_round_trips(spark, sample_root / "sf0.01")) == expected
