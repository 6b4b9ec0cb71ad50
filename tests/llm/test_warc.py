import gzip
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_table, at, create_dataframe, rows_of, run_sql
from tests.llm.helpers import with_conflicting_columns, write_tables
from tillstar.llm import queries
from tillstar.llm.inputs import SCHEMAS
from tillstar.llm.warc import list_archives, read_warc, write_warc
from tillstar.llm.warc_members import CorruptArchiveError, read_records_in_range
from tillstar.specs import SqlSpecs

PAGE = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10
EDGE_CASE_PAGES = [
    (5, "http://example.org/a", PAGE),
    (3, "http://example.org/b c\r\nWARC-Type: forged", PAGE),
    (3, None, PAGE),
    (None, "http://example.org/d", PAGE),
    *((page_id, None, "x" * 99) for page_id in (10, 11)),
    *((page_id, None, "é" * 50) for page_id in (12, 13, 13)),
    (20, None, None),
    (21, "", ""),
    (22, "http://example.org/long", random.Random(7).randbytes(1_500_000).hex()),
]


def make_gzip_member(block: bytes, level: int = 6, fields: str = "") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\n{fields}content-length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_blocks_by_range(path, split_bytes: int) -> list[bytes]:
    starts = range(0, path.stat().st_size, split_bytes)
    return [
        record.block
        for start in starts
        for record in read_records_in_range(str(path), start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 64, 1000, 10**6])
def test_each_record_is_read_by_exactly_one_split_regardless_of_payload(
    tmp_path, split
):
    adversarial_payloads = [
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no archive"),
        make_gzip_member(b"nested") * 3,
        b"",
        b"WARC/1.0\r\n\r\n",
    ]
    (path := tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            make_gzip_member(block, level)
            for level in (0, 6, 0)
            for block in adversarial_payloads
        )
    )
    assert read_blocks_by_range(path, split) == adversarial_payloads * 3


@pytest.mark.parametrize("split", [5, 90, 10**6])
@pytest.mark.parametrize("damaged", [0, 2, 4])
def test_corrupt_member_raises_with_byte_offset(tmp_path, split, damaged):
    members = [make_gzip_member(b"record %d" % index) for index in range(5)]
    # Truncate one gzip member to simulate corruption.
    members[damaged] = members[damaged][:-6]
    (path := tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(
        CorruptArchiveError, match=f"at byte {sum(map(len, members[:damaged]))}"
    ):
        read_blocks_by_range(path, split)


def test_reads_third_party_archives_by_byte_range(spark, tmp_path):
    fields = "WARC-Concurrent-To: <urn:a>\r\nwarc-concurrent-to: <urn:b>\r\nNote: Folded\r\n\tline\r\n"
    blocks = [random.Random(seed).randbytes(200) for seed in range(20)]
    (tmp_path / "crawl 1.warc.gz").write_bytes(
        b"".join(make_gzip_member(block, fields=fields) for block in blocks)
    )
    (tmp_path / "empty.warc.gz").touch()
    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_warc(archives_df.union(archives_df), split_bytes=1000)
    actual = rows_of(
        records_df,
        "offset",
        "record_type",
        "fields.`warc-concurrent-to`",
        "fields.note",
        "http_header",
        "payload",
    )
    assert [row[1:] for row in actual] == [
        ("resource", "<urn:a>", "Folded line", None, block) for block in blocks
    ]


def test_revisit_record_has_no_payload_and_references_original_response(
    spark, tmp_path
):
    pages_df = with_conflicting_columns(
        create_dataframe(spark, EDGE_CASE_PAGES[:2], SCHEMAS["pages"]),
        "digest",
        "original",
        "payload",
    )
    records_df = read_warc(
        write_warc(pages_df.repartition(2), str(tmp_path), at("2026-10-21 07:00")),
        split_bytes=300,
    )
    response, revisit = records_df.orderBy(col("fields")["page-id"]).collect()
    assert (response.record_type, bytes(response.payload)) == (
        "response",
        PAGE.encode(),
    )
    assert (revisit.record_type, bytes(revisit.payload)) == ("revisit", b"")
    assert (
        revisit.fields["warc-refers-to"]
        == response.fields["warc-record-id"]
        != revisit.fields["warc-record-id"]
    )
    assert (
        revisit.fields["warc-payload-digest"]
        == f"sha256:{sha256(PAGE.encode()).hexdigest()}"
    )
    assert response.fields["warc-date"] == "2026-10-21T07:00:00Z"
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.warc.gz")
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_archived_pages_match_sql_spec(spark, sample_root, tmp_path, data):
    pages = EDGE_CASE_PAGES if data == "awkward" else []
    folder = (
        sample_root / "sf0.01"
        if data == "sample"
        else write_tables(tmp_path, pages=pages)
    )
    assert_same_table(
        queries.archived_pages(spark, folder).toArrow(),
        run_sql(SqlSpecs()["archived_pages"], folder),
    )
