import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows_of
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ids_to_bytes,
    make_edge_case_documents,
    documents,
    generate_random_text,
    read_sample_rows,
    encode_token_ids,
)
from tillstar.llm import packing, queries, tokenizing
from tillstar.llm.inputs import tokenizer_file
from tillstar.llm.packing import PackingConfig, pack_documents, explode_pieces


def pack(docs, **options):
    return pack_documents(
        docs, tokenizer_file(queries.WORD_TOKENIZER), 2, PackingConfig(**options)
    )


def test_packs_by_best_fit_and_emits_fullest_window(spark):
    rows = [
        (doc_id, "a " * (size - 1)) for doc_id, size in enumerate([5, 7, 2, 6, 4, 3])
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    sequences = rows_of(
        pack(docs, length=10, open_windows=2, max_padding=10),
        "sequence_id",
        "used",
        "pieces.doc_id",
    )
    assert [sequence[1:] for sequence in sequences] == [
        (9, [1, 2]),
        (10, [3, 4]),
        (8, [0, 5]),
    ]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark):
    rows = make_edge_case_documents()
    sequences_df = pack(
        documents(spark, rows, "ids", "pieces", "open", "used"),
        length=64,
        open_windows=3,
        pad_id=9,
    )

    packed_tokens = Counter()
    for doc_id, start, doc_tokens, ids in rows_of(
        explode_pieces(sequences_df), "doc_id", "start", "doc_tokens", "ids"
    ):
        packed_tokens.update(
            (doc_id, doc_tokens, *token)
            for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )
    encoded = [(doc_id, encode_token_ids(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )

    for used, ids, pieces in rows_of(sequences_df, "used", "ids", "pieces"):
        assert [*(piece["offset"] for piece in pieces), used] == [
            0,
            *np.cumsum([piece["length"] for piece in pieces]),
        ]
        assert ids[4 * used :] == ids_to_bytes([9] * (64 - used))


def test_partial_sequences_merge_across_tasks_until_at_most_one_is_underfilled(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_FAN_IN", 2)
    over_half_length_rows = [(doc_id, "a " * 32) for doc_id in range(101)]
    sequences = rows_of(
        pack(
            documents(spark, over_half_length_rows, partitions=9),
            length=64,
            open_windows=2,
            max_padding=2,
        )
    )
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    assert sum(sequence[1] for sequence in sequences) == 101 * 33
    assert sum(sequence[1] < 62 for sequence in sequences) <= 1


def test_empty_input_returns_no_sequences_and_zero_open_windows_is_rejected(spark):
    assert explode_pieces(pack(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="open window"):
        PackingConfig(open_windows=0)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 150)
    with open(tokenizer_file(name), encoding="utf-8") as file:
        tokenizer = tokenizing._WordCachingTokenizer(file.read())
    for seed in range(5):
        rng = random.Random(seed)
        texts = [
            *EDGE_CASE_TEXTS[1:],
            generate_random_text(rng, 80),
            "".join(rng.choices("aBsÉßÿİΣ×'.,!\u0301 1  ", k=3000)),
        ]
        ids, offsets = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encode_token_ids(t, name=name)[:-1] for t in texts
        ]


def test_sample_corpus_packs_within_padding_limit(spark, sample_root):
    tokens_by_doc = {
        doc_id: encode_token_ids(text)
        for doc_id, text in read_sample_rows(
            sample_root / "sf0.001", "documents", "doc_id", "text"
        )
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = Counter()
    pieces = rows_of(queries.packed_pieces(spark, sample_root / "sf0.001"))
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in pieces:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == crc32(
            ids_to_bytes(tokens_by_doc[doc_id][start : start + length])
        )
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert all(4080 <= size <= 4096 for size in sorted(sequence_lengths.values())[1:])
