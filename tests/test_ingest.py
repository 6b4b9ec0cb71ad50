"""Tests for parsing, landing and archiving. All CSV data, including the malformed values, is synthetic."""

import csv
import hashlib
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import at, create_dataframe, rows_of
from tillstar.contract import RETAIL, STORES, TRANSACTIONS
from tillstar.plans.ingest.landing import DeduplicationScope, StagingArea
from tillstar.settings import Settings
from tillstar.sources import extracts, raw_files
from tillstar.sources.extracts import RecordParser

MORNING = at("2026-10-22 06:00")
NOON = at("2026-10-22 12:00")
EVENING = at("2026-10-22 18:00")
PARSER = RecordParser(RETAIL, "Europe/London")


def make_file_rows(
    dataset: str, *lines: str, batch_id="feed_20261022", received_at=MORNING
) -> list[tuple]:
    return [
        (batch_id, received_at, dataset, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


@pytest.fixture
def parse(spark):
    return lambda records: PARSER.parse(
        create_dataframe(spark, records, "extract_lines")
    )


@pytest.fixture
def area(lake) -> StagingArea:
    return StagingArea(lake, "Europe/London")


@pytest.fixture
def settings(lake) -> Settings:
    return Settings(now=MORNING, lake_dir=lake.path)


def test_columns_are_mapped_by_exact_header_name(parse):
    lines = [
        "",
        'store_name,extra,"store_id",Region,store_name,format',
        'old,x,1,North,"The ""Old"" Mill, Level 1\nBack \\ door", Travel',
        "",
        ',,"2",,""',
        "old,x,3,North,,Travel,more,fields",
        " ",
    ]
    stores_df = PARSER.rows_of(
        parse(
            make_file_rows("stores", *lines)
            + make_file_rows("unknown", "store_id", "x")
        ),
        STORES,
    )
    assert rows_of(stores_df, "file_row_number", *STORES.columns) == [
        (1, 1, 'The "Old" Mill, Level 1\nBack \\ door', None, " Travel", None),
        (2, 2, None, None, None, None),
        (3, 3, None, None, "Travel", None),
        (4, None, None, None, None, None),
    ]


def test_values_are_cast_and_timestamps_parsed_in_london_timezone(parse):
    lines = [
        "transaction_id,basket_total,transaction_ts",
        "+007,1.005,2026-03-29 01:30:00",
        "-9223372036854775808,-1.005,2026-10-25 01:30:00",
        "9223372036854775807,999999.994,2026-06-15 00:30:00",
    ]
    transactions_df = PARSER.rows_of(
        parse(make_file_rows("transactions", *lines)), TRANSACTIONS
    )
    assert rows_of(
        transactions_df, "transaction_id", "basket_total", "transaction_ts"
    ) == [
        (-(2**63), Decimal("-1.01"), at("2026-10-25 00:30")),
        (7, Decimal("1.01"), at("2026-03-29 01:30")),
        (2**63 - 1, Decimal("999999.99"), at("2026-06-14 23:30")),
    ]


def test_all_invalid_values_are_reported(parse):
    invalid_values = {
        ("transactions", "item_count"): [
            "1.0",
            " 1",
            "1 ",
            "1\n",
            "1e3",
            "9223372036854775808",
            "-",
            "NULL",
            "١",
        ],
        ("transactions", "basket_total"): [
            "1000000.00",
            "999999.995",
            "1e2",
            "NaN",
            "£5",
            "1,5",
            ".",
        ],
        ("transactions", "transaction_ts"): [
            "2026-10-22",
            "2026-10-22T10:00:00",
            "2026-10-22 24:00:00",
        ],
        ("loyalty_events", "event_ts"): [
            "2026-10-22 10:00:60",
            "2026-02-30 10:00:00",
            "2026-10-22 10:00:00Z",
        ],
        ("stores", "opened_date"): [
            "2026-02-30",
            "2026-2-3",
            "2026",
            "22/10/2026",
            "2026-10-22 10:00:00",
        ],
    }
    records = [
        record
        for (dataset, column), values in invalid_values.items()
        for record in make_file_rows(
            dataset, column, *(f'"{value}"' for value in values), batch_id=column
        )
    ]
    expected = sorted(
        (*dataset_column, value)
        for dataset_column, values in invalid_values.items()
        for value in values
    )
    assert (
        rows_of(
            PARSER.bad_values(parse(records)), "dataset", "column_name", "raw_value"
        )
        == expected
    )


def test_rows_are_numbered_across_blocks_and_gaps(parse, monkeypatch):
    monkeypatch.setattr(extracts, "BLOCK_BITS", 2)
    lines = [
        "",
        "",
        "",
        "store_id",
        *("" if n % 5 == 0 else str(n) for n in range(1, 60)),
    ]
    records = [
        (*record[:3], 3 * record[3] - 20, record[4])
        for record in make_file_rows("stores", *lines)
    ]
    stores_df = PARSER.rows_of(parse(records[::-1]), STORES)
    assert rows_of(stores_df, "file_row_number", "store_id") == list(
        enumerate((n for n in range(60) if n % 5), 1)
    )


def test_large_multiline_record_is_not_split(spark, tmp_path):
    record = '1,"' + 'a ""line""\n' * 100_010 + '","and\nanother"'
    (tmp_path / "stores.csv").write_text(
        f"store_id,store_name,region\n{record}\n2,Next,North\n"
    )
    records = rows_of(
        extracts.read_records(spark, tmp_path, "b_1", MORNING),
        "line_number",
        "line_text",
    )
    assert [text for _, text in records[1:]] == [record, "2,Next,North"]


def test_unclosed_quotes_do_not_merge_rows(spark, tmp_path):
    lines = [
        "store_id,store_name",
        '1,"Open',
        "2,Next",
        '3,"Also open',
        '4,"To the end',
        "5,Last",
    ]
    (tmp_path / "stores.csv").write_text("\n".join(lines))
    records_df = extracts.read_records(spark, tmp_path, "b_1", MORNING)
    assert rows_of(records_df, "line_number", "line_text") == list(enumerate(lines, 1))


def test_invalid_value_fails_entire_delivery_and_is_reported(spark, area, caplog):
    records = [
        *make_file_rows("stores", "store_id", "1"),
        *make_file_rows("transactions", "transaction_id", "1", "two", "3.0"),
        *make_file_rows("stores", "store_id", "2", batch_id="other_1"),
        *make_file_rows("transactions", "transaction_id", batch_id="other_1"),
    ]
    report_df = area.land(
        create_dataframe(spark, records, "extract_lines"),
        DeduplicationScope.PER_DELIVERY,
    )
    expected_error = "transactions line 3: transaction_id cannot be 'two'"
    assert rows_of(
        report_df, "batch_id", "status", "stores_rows", "bad_records", "problem"
    ) == [
        ("feed_20261022", "FAILED", 0, 2, expected_error),
        ("other_1", "LANDED", 1, 0, None),
    ]
    assert expected_error in caplog.text
    assert rows_of(area.read()["staging_stores"], "store_id") == [(2,)]
    assert not area.table(TRANSACTIONS).exists()
    manifest_columns = [
        "batch_id",
        "contract_version",
        "source_system",
        "datasets.stores.row_count",
    ]
    assert rows_of(area.manifests.read(), *manifest_columns) == [
        ("other_1", 7, "other", 1)
    ]


def test_only_first_valid_delivery_per_batch_is_landed(spark, area):
    deliveries = [
        *make_file_rows("stores", "store_id", "bad", received_at=MORNING),
        *make_file_rows("stores", "store_id", "1", received_at=NOON),
        *make_file_rows("stores", "store_id", "bad", received_at=EVENING),
    ]
    records_df = create_dataframe(spark, deliveries, "extract_lines")
    statuses = [
        status
        for _, status in rows_of(
            area.land(records_df, DeduplicationScope.PER_BATCH), "received_at", "status"
        )
    ]
    assert statuses == ["FAILED", "LANDED", "ALREADY_LANDED_TODAY"]

    assert rows_of(
        area.land(records_df, DeduplicationScope.PER_BATCH).select("status").distinct()
    ) == [("ALREADY_LANDED_TODAY",)]
    assert rows_of(area.read()["staging_stores"], "store_id", "ingested_at") == [
        (1, NOON)
    ]
    assert area.manifests.read().count() == 1


def test_retry_after_interrupted_write_produces_complete_file(tmp_path):
    def failing_chunks():
        yield b"first half, "
        raise ConnectionError("executor lost")

    uri = f"file:{tmp_path}/stores.csv"
    with pytest.raises(ConnectionError):
        raw_files.write_if_absent(uri, failing_chunks())
    assert raw_files.write_if_absent(uri, [b"first half, ", b"second half"])[:2] == (
        1,
        23,
    )
    assert (tmp_path / "stores.csv").read_bytes() == b"first half, second half"
