"""Tests that each streaming job matches its SQL spec, regardless of arrival order or interruptions."""

import os
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    assert_same_table,
    at,
    list_parquet_files,
    create_dataframe,
    count_parquet_rows,
    rows_of,
    run_sql,
    stop_before_writing,
    write_input_tables,
)
from tests.rows import make_transaction, store
from tillstar.contract import TRANSACTIONS
from tillstar.plans.ingest.landing import StagingArea
from tillstar.plans.search.findings_index import FindingsIndex
from tillstar.sources.inputs import read_input
from tillstar.sources.publishing import Publication
from tillstar.sources.tables import Table
from tillstar.specs import SqlSpecs
from tillstar.streaming import jobs, sink
from tillstar.streaming.landing import land_new_files
from tillstar.streaming.transactions import upsert_latest_records, transactions_table


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (
            jobs.stream_bronze_transactions,
            "staging_transactions",
            "bronze_transactions",
        ),
        (jobs.stream_store_daily_sales, "staging_transactions", "store_daily_sales"),
        (jobs.stream_quota_alerts, "warehouse_metering", "quota_alerts"),
        (jobs.stream_conversation_index, "chat_messages", "conversations"),
        (jobs.stream_search_index_refresh, "security_findings", "dictionary"),
    ],
)
def test_stream_matches_sql_after_out_of_order_input_and_restart(
    spark, sample_root, tmp_path, settings, job, source, last_table
):
    sample_dir = sample_root / "sf0.001"
    for parent_file in ("staging_stores.parquet", "staging_customers.parquet"):
        pq.write_table(pq.read_table(sample_dir / parent_file), tmp_path / parent_file)
    (source_dir := tmp_path / f"{source}.parquet").mkdir()
    source_table = pq.read_table(sample_dir / f"{source}.parquet")

    for batch_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(source_table.num_rows), 3)
    ):
        pq.write_table(
            source_table.take(row_indices), source_dir / f"{batch_index}.parquet"
        )
        if batch_index == 1:
            with stop_before_writing(last_table):
                job(spark, tmp_path, settings)
        else:
            result_df = job(spark, tmp_path, settings)
    assert_same_table(
        result_df.toArrow(), run_sql(SqlSpecs()[job.__name__], sample_dir)
    )


def test_correction_reassigns_sale_and_removes_empty_daily_aggregate(
    spark, tmp_path, settings
):
    data_dir = write_input_tables(tmp_path, staging_stores=[store(1), store(2)])
    (tmp_path / "staging_transactions.parquet").unlink()
    (source_dir := tmp_path / "staging_transactions.parquet").mkdir()
    versions = [
        make_transaction(1, "2026-03-10 12:00", landed="2026-03-12"),
        make_transaction(1, "2026-03-11 12:00", landed="2026-03-13", store_id=2),
        make_transaction(1, "2026-03-09 12:00", landed="2026-03-11"),
        make_transaction(
            1, "2026-03-09 12:00", landed="2026-03-14", payment_type="Cheque"
        ),
    ]
    for batch_index, version in enumerate(versions):
        pq.write_table(
            arrow_table([version], "staging_transactions"),
            source_dir / f"{batch_index}.parquet",
        )
        sales_df = jobs.stream_store_daily_sales(spark, data_dir, settings)
    assert rows_of(sales_df) == [(2, at("2026-03-11").date(), 1, 5, 0)]


def test_micro_batch_reads_only_affected_id_range_partitions(spark, lake):
    def make_staging_df(*id_ranges: int, landed: str):
        return create_dataframe(
            spark,
            [make_transaction(id_range << 24, landed=landed) for id_range in id_ranges],
            "staging_transactions",
        )

    table = transactions_table(lake)
    upsert_latest_records(table, make_staging_df(0, 1, 2, landed="2026-03-11"))
    # Corrupt the partitions between the existing ID and the new one so that scanning them fails the test.
    for file in Path(table.path).glob("id_range=[12]/*.parquet"):
        file.write_bytes(b"unreadable")
    added_df, replaced_df = upsert_latest_records(
        table, make_staging_df(0, 3, landed="2026-03-12")
    )
    assert (added_df.count(), rows_of(replaced_df, "transaction_id")) == (2, [(0,)])
    assert rows_of(table.read([0, 3]), "ingested_at") == [(at("2026-03-12"),)] * 2


def test_micro_batch_with_sequential_ids_limits_write_amplification(spark, lake):
    table, row_counts = transactions_table(lake), []
    for day, ids in enumerate([range(5000), range(5000, 5003), range(5002, 5005)], 11):
        upsert_latest_records(
            table,
            create_dataframe(
                spark,
                [make_transaction(n, landed=f"2026-03-{day}") for n in ids],
                "staging_transactions",
            ),
        )
        row_counts.append(count_parquet_rows(list_parquet_files(lake.path).values()))
    assert (row_counts, table.read().count()) == ([5000, 5000 + 3, 5003 + 3 + 2], 5005)


def test_new_conversations_are_appended_and_small_files_compacted(
    spark, tmp_path, settings, monkeypatch
):
    original_compact, row_counts = Table.compact, []
    monkeypatch.setattr(sink, "_BATCHES_PER_COMPACTION", 3)
    monkeypatch.setattr(
        Table, "compact", lambda table: original_compact(table, min_files=2)
    )
    (source_dir := tmp_path / "chat_messages.parquet").mkdir()
    for batch_index, ids in enumerate(
        [range(2000), range(2000, 2020), range(2020, 2040)]
    ):
        # Synthetic test messages.
        messages = [
            (f"m{n}", f"c{n}", "someone", "user", "How are sales?", at("2026-03-01"))
            for n in ids
        ]
        pq.write_table(
            arrow_table(messages, "chat_messages"),
            source_dir / f"{batch_index}.parquet",
        )
        conversations_df = jobs.stream_conversation_index(spark, tmp_path, settings)
        row_counts.append(
            count_parquet_rows(list_parquet_files(settings.lake_dir).values())
        )
    assert row_counts[:2] == [2000, 2020] and 2040 < row_counts[2] <= 2080
    assert rows_of(conversations_df, "conversation_id") == sorted(
        (f"c{n}",) for n in range(2040)
    )


def test_replaying_published_micro_batch_is_idempotent(spark, tmp_path, settings):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "feed_1.csv").write_text("transaction_id\n1\n")
    original_publish = Publication.publish

    def publish_then_fail(publication: Publication) -> None:
        original_publish(publication)
        raise ConnectionError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Publication, "publish", publish_then_fail)
        land_new_files(spark, inbox, TRANSACTIONS, settings)
    assert rows_of(
        land_new_files(spark, inbox, TRANSACTIONS, settings), "transaction_id"
    ) == [(1,)]


def test_incremental_index_does_not_depend_on_expirable_work_files(spark, lake):
    index = FindingsIndex(lake)
    for finding_id in (0, 1, 1, 2):
        index.add(
            create_dataframe(
                spark,
                [{"finding_id": finding_id, "risk_description": "old key"}],
                "security_findings",
            )
        )
    stored_index = index.read()
    assert not any(
        "/_work/" in file
        for df in (stored_index.corpus, stored_index.postings)
        for file in df.inputFiles()
    )
    assert rows_of(stored_index.dictionary, "term", "doc_freq") == [
        ("key", 3),
        ("old", 3),
    ]


def test_stream_adds_only_findings_missing_from_rebuilt_index(
    spark, sample_root, lake, settings
):
    sample_dir = sample_root / "sf0.001"
    findings_df = read_input(spark, sample_dir, "security_findings")
    full_index = FindingsIndex(lake, "whole").rebuild(findings_df)
    FindingsIndex(lake).rebuild(findings_df.orderBy("finding_id").limit(20))
    dictionary_df = jobs.stream_search_index_refresh(spark, sample_dir, settings)
    assert rows_of(dictionary_df) == rows_of(full_index.dictionary)
    assert rows_of(FindingsIndex(lake).read().postings) == rows_of(full_index.postings)


def test_watched_files_are_ingested_exactly_once_with_per_file_headers(
    spark, tmp_path, lake, settings
):
    (inbox := tmp_path / "inbox").mkdir()
    timestamped_file = inbox / "till%2Fa+b 1@20261022T060000.000001Z.csv"
    timestamped_file.write_text(
        'transaction_id,payment_type\n1,"Two\nlines"\n\n2,App\n'
    )
    (inbox / "notes.txt").write_text("transaction_id\n99\n")
    land_new_files(spark, inbox, TRANSACTIONS, settings)

    (inbox / "broken_1.csv").write_text("transaction_id\n3\nfour\n")
    (inbox / "plain_1.csv").write_text("payment_type,transaction_id\nCash,5\n")
    os.utime(inbox / "plain_1.csv", (0, at("2020-01-01").timestamp()))
    before_failure = datetime.now(UTC)
    with stop_before_writing("landing_manifests"):
        land_new_files(spark, inbox, TRANSACTIONS, settings)
    after_failure = datetime.now(UTC)
    staged_df = land_new_files(spark, inbox, TRANSACTIONS, settings)

    assert rows_of(
        staged_df, "transaction_id", "payment_type", "batch_id", "file_row_number"
    ) == [
        (1, "Two\nlines", "till/a+b 1", 1),
        (2, "App", "till/a+b 1", 2),
        (5, "Cash", "plain_1", 1),
    ]
    ingested_at_by_id = dict(rows_of(staged_df, "transaction_id", "ingested_at"))
    assert ingested_at_by_id[1] == at("2026-10-22 06:00:00.000001")
    assert before_failure <= ingested_at_by_id[5] <= after_failure
    reports_df = StagingArea(lake, settings.time_zone).reports.read()
    assert rows_of(reports_df.filter("status = 'FAILED'"), "batch_id") == [
        ("broken_1",)
    ]
