import shutil
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows_of
from tests.llm.helpers import (
    ids_to_bytes,
    make_edge_case_documents,
    documents,
    read_sample_rows,
    encode_token_ids,
)
from tillstar.llm import queries
from tillstar.llm.inputs import tokenizer_file
from tillstar.llm.token_shards import (
    TokenShard,
    list_shards,
    read_token_documents,
    write_token_shards,
)


def write(docs_df, folder, end_id=2, sequence_length=16) -> None:
    write_token_shards(
        docs_df,
        str(folder),
        tokenizer_file(queries.WORD_TOKENIZER),
        end_id,
        sequence_length,
    )


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, pa.uint16()), (70_000, pa.uint32())]
)
def test_edge_case_rows_round_trip_in_order(
    spark, many_partitions, tmp_path, end_id, id_type
):
    rows = make_edge_case_documents()
    folder = tmp_path / "token shards"
    write(documents(spark, rows, "origin", "text_hash", "start"), folder, end_id)

    actual = rows_of(
        read_token_documents(spark, str(folder)), "start", "doc_id", "n_tokens", "ids"
    )
    assert Counter((row[1], row[3]) for row in actual) == Counter(
        (doc_id, ids_to_bytes(encode_token_ids(text, end_id))) for doc_id, text in rows
    )
    assert [row[1] for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[0] for row in actual] == [
        0,
        *np.cumsum([row[2] for row in actual])[:-1],
    ]

    shards = [
        TokenShard(path)
        for _, path in rows_of(list_shards(spark, str(folder)), "shard", "path")
    ]
    unmasked = [
        ids[mask.to_numpy(zero_copy_only=False)]
        for shard in shards
        for ids, mask in shard
    ]
    assert len(shards) > 1 and ids_to_bytes(np.concatenate(unmasked)) == b"".join(
        row[3] for row in actual
    )
    schema = pa.ipc.open_file(next(folder.glob("*.arrow"))).schema
    assert schema.types == [pa.list_(id_type, 16), pa.list_(pa.bool_(), 16)]


def test_multi_batch_shard_supports_zero_copy_random_access(spark, tmp_path):
    write(
        documents(spark, [(1, "a b c d e f g " * 200_000)]),
        tmp_path,
        sequence_length=1000,
    )
    expected = np.array([*encode_token_ids("a b c d e f g")[:-1] * 200_000, 2])
    shard = TokenShard(str(next(tmp_path.glob("*.arrow"))))
    allocated_before = pa.total_allocated_bytes()
    sequences = {index: shard[index] for index in (0, 1047, 1048, 1399, -1)}
    assert pa.total_allocated_bytes() - allocated_before < 1000 and len(shard) == 1401
    assert sequences.pop(-1)[1].to_pylist() == [True] + [False] * 999
    for index, (ids, _) in sequences.items():
        assert np.array_equal(ids, expected[1000 * index :][:1000])
    assert rows_of(read_token_documents(spark, str(tmp_path))) == [
        (1, 0, len(expected), ids_to_bytes(expected))
    ]


def test_orphan_shard_is_ignored_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write(documents(spark, [(1, "kept")]), tmp_path)
    shutil.copy(next(tmp_path.glob("*.arrow")), tmp_path / "shard-000000-lost.arrow")
    with pytest.raises(Exception, match="already exists"):
        write(documents(spark, [(2, "refused")]), tmp_path)
    assert rows_of(read_token_documents(spark, str(tmp_path)), "doc_id") == [(1,)]


def test_empty_input_round_trips(spark, tmp_path):
    write(documents(spark, []), tmp_path)
    assert read_token_documents(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_matches_tokenizer_output(spark, sample_root):
    expected, start = [], 0
    for doc_id, text in read_sample_rows(
        sample_root / "sf0.001", "documents", "doc_id", "text"
    ):
        ids = encode_token_ids(text)
        expected.append((doc_id, start, len(ids), crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert (
        rows_of(queries.token_shard_contents(spark, sample_root / "sf0.001"))
        == expected
    )
