"""The texts in these tests are synthetic."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import rows_of
from tests.llm.helpers import (
    make_edge_case_documents,
    documents,
    generate_random_text,
    read_sample_rows,
)
from tillstar.llm import queries, spelled_tokens
from tillstar.llm.inputs import tokenizer_file
from tillstar.llm.shared_cuts import find_shared_boundaries
from tillstar.llm.spelled_tokens import TokenizerFile, TokenizerPair
from tillstar.llm.token_alignment import align_corpus_tokens, parse_token_groups


def get_tokenizer_paths() -> list[str]:
    return [
        tokenizer_file(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


@cache
def pair() -> TokenizerPair:
    return TokenizerPair(*map(TokenizerFile.read, get_tokenizer_paths()))


def tokenize_whole_text(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return each tokenizer's token IDs and end byte offsets, encoding the full text in one library call."""
    byte_tokenizer, piece_tokenizer = libraries()
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = piece_tokenizer.encode(text or "")
    pieces = [
        (piece_tokenizer.is_byte(token_id), piece_tokenizer.id_to_piece(token_id))
        for token_id in b_ids
    ]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [([], []), ([], [])]
    return [
        (encoded.ids, [*accumulate(map(len, encoded.tokens))]),
        (b_ids, [*accumulate(map(len, piece_bytes))]),
    ]


def expected_groups_and_links(text: str | None) -> tuple[list, list]:
    (a_ids, a_ends), (b_ids, b_ends) = tokenizations = tokenize_whole_text(text)
    boundaries = [0, *sorted(set(a_ends) & set(b_ends))]
    groups = [
        [
            ids[bisect_right(ends, i) : bisect_right(ends, j)]
            for ids, ends in tokenizations
        ]
        for i, j in pairwise(boundaries)
    ]
    links = [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    return groups, links


def expected_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    aligned = [(doc_id, *expected_groups_and_links(text)) for doc_id, text in rows]
    link_counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = Counter()
    document_rows = []
    for (a_id, _), count in link_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, groups, links in aligned:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(link_counts[link] == max_counts[link[0]] for link in links)
        document_rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                serialized_groups,
                n_best,
                sum(map(link_counts.get, links)),
            )
        )
    return document_rows, sorted(
        (*link, count, count == max_counts[link[0]])
        for link, count in link_counts.items()
    )


def test_shared_boundaries_match_intersection_of_end_offsets():
    rng = np.random.default_rng(1)
    for _ in range(300):
        doc_ends = np.cumsum(rng.integers(0, 60, 8))
        density = rng.random((2, 1)) ** 2
        a_ends, b_ends = (
            np.union1d(np.flatnonzero(row) + 1, doc_ends[doc_ends > 0])
            for row in rng.random((2, doc_ends[-1])) < density
        )
        a_boundaries, b_boundaries = find_shared_boundaries(
            a_ends, b_ends, a_ends.searchsorted([0, *doc_ends], "right")
        )
        assert (
            a_ends[a_boundaries - 1].tolist()
            == b_ends[b_boundaries - 1].tolist()
            == np.intersect1d(a_ends, b_ends).tolist()
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text("ab1's.é×Ж日🙂▁   \t\n\r\x1c\x85\xa0 ́", max_size=30),
        max_size=6,
    )
)
def test_cached_word_encoding_matches_whole_text_encoding(texts):
    assert pair().by_word
    for side, tokens in enumerate(pair().encode(pa.array(texts, pa.string()))):
        ids = [
            tokens.ids[start:stop].tolist() for start, stop in pairwise(tokens.offsets)
        ]
        assert ids == [tokenize_whole_text(text)[side][0] for text in texts]


def test_tokens_are_unchanged_by_cache_eviction_or_disabling_word_splitting(
    monkeypatch,
):
    monkeypatch.setattr(spelled_tokens, "_REMEMBERED_BYTES", 3000)
    rng = random.Random(2)
    for by_word in (True, True, True, False):
        monkeypatch.setattr(pair(), "by_word", by_word)
        texts = [
            generate_random_text(rng, 200),
            "",
            "a ▁ b",
            None,
            generate_random_text(rng, 30),
        ]
        for side, tokens in enumerate(pair().encode(pa.array(texts))):
            assert tokens.ids.tolist() == [
                token_id
                for text in texts
                for token_id in tokenize_whole_text(text)[side][0]
            ]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(400_000),
        (900, "a ▁ b"),
        (901, "<s> <0x41> </s><unk>"),
        (902, "end  "),
    ]
    aligned = align_corpus_tokens(
        documents(spark, rows, "groups", "_block", "serial", "n_a"),
        *get_tokenizer_paths(),
    )
    expected_documents, expected_pairs = expected_alignment(rows)
    assert Counter(rows_of(aligned.documents)) == Counter(expected_documents)
    assert rows_of(aligned.pairs) == expected_pairs


def test_groups_parse_as_lists_with_tokenizers_swapped(spark):
    rows = [(1, "Tokenizers disagree 🙂"), (2, None)]
    aligned = align_corpus_tokens(
        documents(spark, rows),
        *get_tokenizer_paths()[::-1],
        keep=[parse_token_groups("groups").alias("lists")],
    )
    expected = [
        (doc_id, [{"a": b, "b": a} for a, b in expected_groups_and_links(text)[0]])
        for doc_id, text in rows
    ]
    assert rows_of(aligned.documents, "doc_id", "lists") == expected


def test_empty_input_returns_empty_results(spark):
    assert [
        rows_of(result)
        for result in align_corpus_tokens(documents(spark, []), *get_tokenizer_paths())
    ] == [[], []]


def test_sample_corpus_matches_brute_force(spark, sample_root):
    expected, _ = expected_alignment(
        read_sample_rows(sample_root / "sf0.001", "documents", "doc_id", "text")
    )
    expected_with_digests = [
        (*row[:5], *row[6:], row[5] and sha256(row[5].encode()).hexdigest())
        for row in expected
    ]
    assert (
        rows_of(queries.tokenizer_alignments(spark, sample_root / "sf0.001"))
        == expected_with_digests
    )
