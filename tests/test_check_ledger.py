"""Tests for the check ledger in a lake persisted across runs, and for suites with checks that cannot run."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.helpers import arrow_table, at, list_parquet_files, rows_of, unreadable
from tests.rows import make_customer, make_loyalty_event, make_transaction, store
from tillstar.operators import checks
from tillstar.plans.monitoring.jobs import (
    batch_manifests,
    current_release,
    recent_batches,
    stage_health,
)
from tillstar.plans.quality.jobs import (
    batch_check_ledger,
    check_run_summary,
    latest_check_status,
    quality_dashboard_refresh,
)
from tillstar.session import map_concurrently

REPORTS = (
    latest_check_status,
    check_run_summary,
    recent_batches,
    current_release,
    stage_health,
)


@pytest.fixture
def stage(tmp_path):
    """Seed staging with batches ``a`` and ``b``, and return a function that appends a file to each given table."""

    def append_files(**tables) -> None:
        for name, rows in tables.items():
            (folder := tmp_path / f"data/{name}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                arrow_table(rows, name), folder / f"part 100% [{uuid4().hex}].parquet"
            )

    append_files(
        staging_stores=[store(1, batch_id="a")],
        staging_customers=[make_customer(1, batch_id="a")],
        task_log=[],
    )
    append_files(
        staging_transactions=[
            make_transaction(1, batch_id="a"),
            make_transaction(2, batch_id="a", store_id=2),
        ]
    )
    append_files(
        staging_transactions=[make_transaction(3, batch_id="b")],
        staging_loyalty_events=[make_loyalty_event(1, batch_id="b")],
    )
    return append_files


def list_staging_files(tmp_path) -> list[Path]:
    return [
        file
        for name, file in list_parquet_files(tmp_path / "data").items()
        if name.startswith("staging")
    ]


def collect_reports(spark, tmp_path, *settings) -> list:
    return map_concurrently(
        spark,
        lambda report: rows_of(report(spark, tmp_path / "data", *settings)),
        REPORTS,
    )


def test_incremental_reports_match_full_recompute_without_reading_old_files_or_writing_to_lake(
    spark, tmp_path, settings, stage
):
    for job in (batch_manifests, batch_check_ledger):
        job(spark, tmp_path / "data", settings)
    lake_paths_before = set(Path(settings.lake_dir).rglob("*"))
    with unreadable(list_staging_files(tmp_path)):
        assert len(collect_reports(spark, tmp_path, settings)[0]) == 6
        # The new batch has an earlier ingestion timestamp than all existing batches.
        stage(
            staging_transactions=[
                make_transaction(
                    4, landed="2026-02-01", batch_id="c", basket_total=None, store_id=3
                )
            ]
        )
        stage(staging_stores=[store(2, "2026-03-20", batch_id="d")])
        incremental_reports = collect_reports(spark, tmp_path, settings)
    assert incremental_reports == collect_reports(spark, tmp_path)
    assert set(Path(settings.lake_dir).rglob("*")) == lake_paths_before
