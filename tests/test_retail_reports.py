"""Test the sales, loyalty and pipeline reports against hand-computed results for a small synthetic retail chain."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import at, rows_of, write_input_tables
from tests.rows import make_customer, make_loyalty_event, make_transaction, store
from tillstar.cli import main
from tillstar.registry import JOBS
from tillstar.settings import DEFAULTS

MARCH = at("2026-03-01 06:00")
OCTOBER = at("2026-10-02 06:00")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the retail input tables and return their directory.

    Customer 1 is upgraded to Gold on 2 October. Customer 2 is a late-arriving record ingested that day,
    after a purchase made just past midnight London time on 1 October.
    """
    october_batch = {"landed": "2026-10-02 06:00", "batch_id": "till_2"}
    return write_input_tables(
        tmp_path_factory.mktemp("retail"),
        staging_stores=[
            store(1),
            store(2, region="East", format="Drive-thru"),
            store(3, region=None),
        ],
        staging_customers=[
            make_customer(1),
            make_customer(1, tier="Gold", **october_batch),
            make_customer(2, tier="Silver", **october_batch),
        ],
        staging_transactions=[
            make_transaction(1, "2026-09-19 12:00", customer_id=1, **october_batch),
            make_transaction(2, "2026-09-30 23:30", customer_id=2, **october_batch),
            make_transaction(3, "2026-10-03 12:00", customer_id=1, **october_batch),
            make_transaction(
                4,
                "2026-10-03 12:00",
                store_id=2,
                basket_total=Decimal(15),
                **october_batch
            ),
            make_transaction(5, basket_total=None, **october_batch),
        ],
        staging_loyalty_events=[
            make_loyalty_event(1, "redeem", when="2019-01-01", **october_batch),
            make_loyalty_event(2, "redeem", reward_id=None, **october_batch),
        ],
        task_log=[
            (1, "INGEST_TASK", "SUCCEEDED", MARCH, MARCH, MARCH, None),
            (
                2,
                "REFRESH_TASK",
                "FAILED",
                OCTOBER,
                OCTOBER,
                at("2026-10-02 06:01"),
                "out of memory",
            ),
            (3, "OTHER_TASK", "FAILED", OCTOBER, None, None, "not ours"),
        ],
        tool_servers=[(1, "tools", False), (2, "old tools", True)],
    )


@pytest.fixture
def answer(spark, data_dir):
    return lambda job, *columns: rows_of(JOBS[job](spark, data_dir), *columns)


def test_silver_sets_loaded_at_to_run_timestamp(answer):
    expected_stores = [(1, "Travel", DEFAULTS.now), (2, "Drive-thru", DEFAULTS.now)]
    assert (
        answer("silver_stores", "store_id", "store_format", "loaded_at")
        == expected_stores
    )
    assert answer("silver_customers", "tier", "loaded_at") == [
        ("Gold", DEFAULTS.now),
        ("Silver", DEFAULTS.now),
    ]


def test_programme_redemption_rate_is_zero_without_earn_events(answer):
    timestamps = (
        at("2026-09-19 12:00"),
        at("2026-10-03 12:00"),
        at("2019-01-01"),
        at("2019-01-01"),
    )
    assert answer("programme_summary") == [
        (2, 2, 4, 1, *timestamps, 2, 0, 1, 0, 0.75, 1, 7.5)
    ]


def test_segments_use_current_tier_over_fifteen_day_period(answer):
    assert answer("segment_behaviour") == [
        ("Gold", 2, 5, 1, 4),
        ("Silver", 1, 5, 1, 2),
        ("Walk-in", 1, 15, 0, None),
    ]
    metrics = {row[:3]: row[3] for row in answer("loyalty_dashboard_refresh")}
    assert (
        metrics["summary", "all", "n_transactions"],
        metrics["segments", "Gold", "transactions"],
    ) == (4, 2)
    assert (
        metrics["segments", "Walk-in", "visits_per_30d"]
        is metrics["stores", "2", "rr"]
        is None
    )


def test_sales_by_tier_at_purchase_groups_by_month_in_london_time(answer):
    assert answer("sales_by_tier_at_purchase") == [
        (date(2026, 9, 1), "Bronze", "Gold", 1, 5, 1),
        (date(2026, 10, 1), "Gold", "Gold", 1, 5, 1),
        (date(2026, 10, 1), "Unknown", "Silver", 1, 5, 1),
        (date(2026, 10, 1), "Walk-in", "Walk-in", 1, 15, 1),
    ]


def test_metric_leaders_break_ties_by_ascending_label(answer):
    expected = [
        ("format_basket", "Drive-thru", 15),
        ("region_sales", "East", 15),
        ("tier_basket", "Gold", 5),
    ]
    assert answer("metric_leaders") == expected


def test_coverage_and_trading_hours_use_london_time(answer):
    assert answer("data_coverage") == [
        (2, date(2026, 9, 19), date(2026, 10, 3), 14, 18)
    ]
    assert answer("trading_pattern") == [
        ("Drive-thru", 6, "Sat", 13, 1, 15, 15),
        ("Travel", 4, "Thu", 0, 1, 5, 5),
        ("Travel", 6, "Sat", 13, 2, 10, 5),
    ]


def test_missing_values_and_unknown_members(answer):
    assert [row for row in answer("check_missing_values") if row[2]] == [
        ("staging_loyalty_events", "reward_id", 1),
        ("staging_stores", "region", 1),
        ("staging_transactions", "basket_total", 1),
    ]
    assert answer("unknown_member_rate") == [
        ("fact_loyalty_event", -1, 1, 1, 1, 1),
        ("fact_sales_transaction", 20260919, 1, 1, 0, 0),
        ("fact_sales_transaction", 20261001, 1, 1, 1, 1),
        ("fact_sales_transaction", 20261003, 2, 1, 0, 0),
    ]


def test_upsert_preserves_watermarks_absent_from_current_run(answer):
    assert answer(
        "watermark_ledger_upsert",
        "dataset",
        "watermark_value",
        "rows_at_watermark",
        "updated_at",
    ) == [
        ("LOYALTY_CUSTOMERS", OCTOBER, 2, DEFAULTS.now),
        ("LOYALTY_EVENTS", OCTOBER, 1, DEFAULTS.now),
        ("STORES", MARCH, 2, at("2026-07-01")),
        ("TRANSACTIONS", OCTOBER, 4, DEFAULTS.now),
    ]


def test_recent_batches_include_datasets_with_no_rows(answer):
    latest_batch = [
        row[1:]
        for row in answer("recent_batches", "position", "dataset", "row_count")
        if row[0] == 1
    ]
    assert latest_batch == [
        ("loyalty_customers", 2),
        ("loyalty_events", 2),
        ("stores", 0),
        ("transactions", 5),
    ]


def test_pipeline_health_dashboard(spark, data_dir, lake, settings):
    rows = rows_of(JOBS["pipeline_health_refresh"](spark, data_dir, settings))
    assert [row for row in rows if row[0] != "layers"] == [
        ("batches", 1, "till_2", None, None, OCTOBER, 9, None),
        ("batches", 2, "feed_1", None, None, MARCH, 4, None),
        ("runs", 1, "REFRESH_TASK", "FAILED", "crit", OCTOBER, None, "out of memory"),
        ("runs", 2, "INGEST_TASK", "SUCCEEDED", "good", MARCH, None, None),
        ("stages", 1, "ingest", None, "good", MARCH, None, None),
        ("stages", 2, "transform", None, "crit", at("2026-10-02 06:01"), None, None),
        ("stages", 3, "serve", None, "good", None, None, None),
        ("stages", 4, "overall", None, "crit", None, None, None),
    ]
    assert [(row[2], row[6]) for row in rows if row[0] == "layers"] == [
        ("bronze_customers", 2),
        ("bronze_loyalty_events", 1),
        ("bronze_stores", 2),
        ("bronze_transactions", 4),
        ("dim_customer_scd", 5),
        ("dim_store", 4),
        ("fact_loyalty_event", 1),
        ("fact_sales_transaction", 4),
        ("staging", 13),
    ]
    assert {"query_start_time", "completed_time"} <= set(
        lake.table("pipeline_health/runs").read().columns
    )


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        ("task_runs", "duration_seconds", [60]),
        ("stage_health", "kind", ["crit", "good", "good"]),
        ("enabled_tool_servers", "server_name", ["tools"]),
    ],
)
def test_cli_jobs_read_task_log_and_tool_server_registry(
    data_dir, lake, job, column, values
):
    assert (
        main(
            [
                "run",
                job,
                "--data",
                data_dir,
                "--lake",
                lake.path,
                "--now",
                "2026-10-21",
                "--save-as",
                "saved",
            ]
        )
        == 0
    )
    assert rows_of(lake.table("saved").read(), column) == [(value,) for value in values]
