"""Test cost reports on synthetic rows with hand-computed results: null groups, similar names and window bounds."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import at, rows_of, write_input_tables
from tillstar.plans.cost import jobs

SEP_20, SEP_21, SEP_30 = (date(2026, 9, day) for day in (20, 21, 30))
OCT_1, OCT_13, OCT_14 = (date(2026, 10, day) for day in (1, 13, 14))
CLI = "Cortex Code CLI"
FUNCTIONS = "LLM function (COMPLETE etc.)"
ANALYST = "Cortex Analyst"
SEARCH = "Cortex Search"
BI_WAREHOUSE = "RETAIL_BI_WH"


def make_usage_record(timestamp: str, **values) -> dict:
    credits = {
        name: Decimal(value)
        for name, value in values.items()
        if name.startswith("credits")
    }
    return {"start_time": at(f"2026-{timestamp}"), **values, **credits}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    metering = [
        make_usage_record("09-30 23:59", warehouse_name=BI_WAREHOUSE, credits_used=100),
        make_usage_record("10-01 00:00", warehouse_name=BI_WAREHOUSE, credits_used=3),
        make_usage_record("10-13 23:59", warehouse_name="RETAIL_BI_2", credits_used=2),
        *[
            make_usage_record(
                "10-14 00:00", warehouse_name="RETAIL_CI_WH", credits_used=4
            )
        ]
        * 2,
        make_usage_record("10-14 05:00", warehouse_name="RETAIL_ADHOC", credits_used=8),
        make_usage_record(
            "10-14 05:00", warehouse_name="RETAILER_WH", credits_used=999
        ),
    ]
    queries = [
        make_usage_record(
            "09-20 23:59",
            warehouse_name=BI_WAREHOUSE,
            execution_time=1_800_000,
            credits_attributed_compute=1,
        ),
        make_usage_record(
            "09-21 00:00",
            warehouse_name=BI_WAREHOUSE,
            execution_time=900_000,
            credits_used_cloud_services=2,
        ),
        make_usage_record(
            "09-21 01:00",
            warehouse_name=BI_WAREHOUSE,
            credits_attributed_compute=3,
            credits_used_query_acceleration=4,
        ),
        make_usage_record(
            "09-21 02:00", warehouse_name=BI_WAREHOUSE, role_name="R", user_name="U"
        ),
        make_usage_record(
            "09-21 02:00", warehouse_name="retail_bi_wh", credits_attributed_compute=999
        ),
    ]
    services = [
        *[
            make_usage_record(
                "10-01 00:00",
                log_name="cli",
                user_name="U",
                model_name="m",
                credits=5,
                tokens=10,
            )
        ]
        * 2,
        make_usage_record(
            "10-01 00:00", log_name="functions", user_name="U", model_name="m"
        ),
        make_usage_record(
            "10-01 00:00", log_name="analyst", credits=4, tokens=99, request_count=6
        ),
        make_usage_record(
            "10-01 00:00",
            log_name="search",
            database_name="D",
            schema_name="S",
            service_name="F",
            credits=1,
        ),
        make_usage_record(
            "10-01 00:00",
            log_name="search",
            database_name="D",
            service_name="F",
            credits=6,
            request_count=9,
        ),
        make_usage_record("09-30 23:59", log_name="agent", user_name="U"),
        *[make_usage_record("10-01 00:00", log_name="agent", credits=21, tokens=7)] * 2,
    ]
    tables = {
        "warehouse_metering": metering,
        "query_history": queries,
        "ai_service_log": services,
    }
    data_dir = write_input_tables(tmp_path_factory.mktemp("cost"), **tables)
    return lambda job, *columns: rows_of(job(spark, data_dir), *columns)


def usd(credits: float):
    return pytest.approx(credits * 2.85)


def test_cost_by_role(answer):
    assert answer(jobs.query_cost_by_role) == [
        ("day", BI_WAREHOUSE, None, SEP_20, 1, 0.5, None),
        ("day", BI_WAREHOUSE, None, SEP_21, 2, 0.25, 2),
        ("day", BI_WAREHOUSE, "R", SEP_21, 1, None, None),
        ("last_30_days", BI_WAREHOUSE, None, None, 2, 0.25, 2),
        ("last_30_days", BI_WAREHOUSE, "R", None, 1, None, None),
    ]


def test_cost_by_user_counts_only_attributed_queries(answer):
    assert answer(jobs.query_cost_by_user) == [
        ("day", BI_WAREHOUSE, None, SEP_20, 1, 1, None),
        ("day", BI_WAREHOUSE, None, SEP_21, 1, 3, 4),
        ("last_30_days", BI_WAREHOUSE, None, None, 1, 3, 4),
    ]


def test_ai_usage_populates_source_specific_columns(answer):
    assert answer(jobs.ai_credits_daily) == [
        (ANALYST, None, None, OCT_1, 4, None, 6),
        (CLI, "U", None, OCT_1, 10, 20, 2),
        (SEARCH, None, None, OCT_1, 6, None, None),
        (SEARCH, "D.S.F", None, OCT_1, 1, None, None),
        (FUNCTIONS, None, "m", OCT_1, None, None, 1),
    ]
    totals = [
        (ANALYST, 4, 0, 6, True),
        (CLI, 10, 20, 2, False),
        (SEARCH, 7, 0, 0, True),
        (FUNCTIONS, 0, 0, 1, False),
    ]
    assert answer(jobs.ai_usage_by_source) == totals


def test_all_compute_unions_sources_without_reaggregating(answer):
    assert [row[1:] for row in answer(jobs.all_compute_daily) if row[0] == OCT_1] == [
        (f"Cortex: {ANALYST}", 4),
        (f"Cortex: {CLI}", 10),
        (f"Cortex: {SEARCH}", 1),
        (f"Cortex: {SEARCH}", 6),
        (f"Cortex: {FUNCTIONS}", None),
        (f"Warehouse: {BI_WAREHOUSE}", 3),
    ]


def test_only_the_current_month_is_projected(answer):
    assert answer(jobs.spend_summary) == [
        (SEP_30, OCT_14, Decimal("2.85"), 121, usd(121), 21, usd(21), 31, usd(31))
    ]
    september = (date(2026, 9, 1), "September 2026", False)
    october = (OCT_1, "October 2026", True)
    assert answer(jobs.monthly_spend) == [
        ("chatbot", *september, 0, 0, 0, 0, 1),
        ("chatbot", *october, 42, usd(42), 62, usd(62), 2),
        ("platform", *september, 100, usd(100), 100, usd(100), None),
        ("platform", *october, 42, usd(42), 62, usd(62), None),
    ]


def test_credits_pivot_uses_seven_day_lookback_and_leaves_empty_cells_null(answer):
    assert answer(jobs.credits_pivot) == [(OCT_14, None, None, None, 8, 8)]


def test_agent_usage_counts_null_as_distinct_user(answer):
    assert answer(jobs.agent_usage) == [
        ("total", None, None, 3, 2, 42, 14, usd(14)),
        ("user", None, None, 2, 1, 42, 14, usd(21)),
        ("user", "U", None, 1, 1, 0, 0, 0),
        ("user_day", None, OCT_1, 2, 1, 42, 14, usd(21)),
        ("user_day", "U", SEP_30, 1, 1, None, None, None),
    ]


def test_workload_metrics_count_each_warehouse_quota_once(answer):
    assert answer(jobs.workload_credit_metrics) == [
        ("All", 3, 40, 113, 13, Decimal("32.5")),
        ("CI/CD", 1, 10, 8, 8, 80),
        ("Reporting / BI", 2, 30, 105, 5, Decimal("16.7")),
    ]
    reporting = [
        ("Reporting / BI", *usage) for usage in ((SEP_30, 100), (OCT_1, 3), (OCT_13, 2))
    ]
    assert answer(jobs.workload_credits_daily) == [
        (None, OCT_14, 8),
        ("CI/CD", OCT_14, 8),
        *reporting,
    ]
