"""Tests for the security reports, using synthetic logins, grants and findings with hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tests.helpers import at, rows_of, write_input_tables
from tillstar.plans.security import jobs

BOUND = at("2026-09-21 07:00")
LATER = at("2026-10-01 23:59")
FUTURE = at("2026-12-24")
SEP_21 = date(2026, 9, 21)
OCT_1 = date(2026, 10, 1)
DEC_24 = date(2026, 12, 24)


def make_login(event_time, user, is_success, client_ip=None) -> dict:
    return {
        "event_timestamp": event_time,
        "user_name": user,
        "is_success": is_success,
        "client_ip": client_ip,
    }


def make_grant(grantee, granted_to, privilege, granted_on, name, **overrides) -> dict:
    key = {
        "grantee_name": grantee,
        "granted_to": granted_to,
        "privilege": privilege,
        "granted_on": granted_on,
        "name": name,
    }
    return {**key, "created_on": LATER, **overrides}


def make_finding(finding_id, severity, state, created_on=LATER, at_risk=None) -> dict:
    values = {
        "severity": severity,
        "state": state,
        "created_on": created_on,
        "total_at_risk_count": at_risk,
    }
    return {"finding_id": finding_id, **values}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("security"),
        login_history=[
            make_login(at("2026-09-21 06:59:59"), "APPSVC_1", "NO"),
            *[make_login(BOUND, "appsvc_2", "NO", "192.0.2.1")] * 2,
            make_login(BOUND, "appsvc_2", None),
            make_login(BOUND, "RETAIL_BI_USER", "YES"),
            make_login(LATER, None, "NO"),
            make_login(FUTURE, " APPSVC_3", "no"),
        ],
        access_grants=[
            *[make_grant("ANN", "USER", "USAGE", "ROLE", "ACCOUNTADMIN")] * 2,
            make_grant(
                "BOB", "USER", "USAGE", "ROLE", "ACCOUNTADMIN", deleted_on=FUTURE
            ),
            make_grant("OPS", "ROLE", "USAGE", "ROLE", "ACCOUNTADMIN"),
            *[make_grant("OPS", "ROLE", "USAGE", "AGENT", "PLATFORM_AGENT")] * 2,
            make_grant(
                "OPS", "ROLE", "USAGE", "AGENT", "PLATFORM_AGENT", deleted_on=FUTURE
            ),
            make_grant("OPS", "ROLE", "OWNERSHIP", "AGENT", "PLATFORM_AGENT"),
            make_grant("RETAIL_BI_ROLE", "ROLE", "USAGE", "AGENT", "PLATFORM_AGENT"),
        ],
        security_findings=[
            make_finding(1, "high", "Open", FUTURE),
            make_finding(2, "HIGH", "Open", BOUND, at_risk=4),
            make_finding(4, "HIGH", "Open"),
            make_finding(3, "HIGH", "Open"),
            make_finding(5, "HIGH", None),
            make_finding(6, None, "open", at_risk=1),
        ],
        ai_service_log=[
            {
                "log_name": "tool_call",
                "start_time": LATER,
                "tool_name": None,
                "status": "SUCCESS",
            },
            {"log_name": "tool_call", "start_time": LATER, "tool_name": "search"},
            {"log_name": "agent", "start_time": FUTURE},
        ],
        tool_servers=[(1, "PLATFORM_TOOL_SERVER", None), (2, "OTHER", False)],
    )


@pytest.fixture
def answer(spark, data_dir):
    return lambda job, *columns: rows_of(job(spark, data_dir), *columns)


def test_login_reports_use_exact_inclusive_30_day_cutoff(answer):
    assert answer(jobs.failed_logins_daily) == [
        (None, OCT_1, 1, 0),
        ("appsvc_2", SEP_21, 2, 1),
    ]
    assert answer(jobs.login_activity_daily) == [
        (SEP_21, 1, 2),
        (OCT_1, 0, 1),
        (DEC_24, 0, 0),
    ]


def test_logins_and_tool_calls_break_ties_with_nulls_last(answer):
    expected_logins = [
        (1, "RETAIL_BI_USER", "YES"),
        (2, "appsvc_2", "NO"),
        (3, "appsvc_2", "NO"),
        (4, "appsvc_2", None),
    ]
    assert (
        answer(jobs.recent_service_logins, "position", "user_name", "is_success")
        == expected_logins
    )
    assert answer(jobs.tool_call_audit, "position", "tool_name") == [
        (1, "search"),
        (2, None),
    ]


def test_grant_reports_exclude_only_revoked_rows_and_keep_duplicates(answer):
    assert (
        answer(jobs.admin_role_holders)
        == [("ANN", "ACCOUNTADMIN", None, LATER, OCT_1)] * 2
    )
    assert answer(jobs.role_grant_inventory) == [
        ("OPS", "OWNERSHIP", "AGENT", 1),
        ("OPS", "USAGE", "AGENT", 2),
        ("OPS", "USAGE", "ROLE", 1),
        ("RETAIL_BI_ROLE", "USAGE", "AGENT", 1),
    ]
    expected_review = [
        ("OPS", "OWNERSHIP", False),
        *[("OPS", "USAGE", True)] * 2,
        ("RETAIL_BI_ROLE", "USAGE", False),
    ]
    assert (
        answer(jobs.access_review, "grantee", "privilege", "is_unexpected")
        == expected_review
    )


def test_finding_severity_and_state_are_case_sensitive(answer):
    expected_ranking = [(1, 3, 2), (2, 4, 2), (3, 2, 2), (4, 1, 5)]
    assert (
        answer(jobs.open_findings, "position", "finding_id", "severity_sort")
        == expected_ranking
    )
    assert answer(jobs.findings_summary) == [
        (None, "open", 1, 1, 0, 1),
        ("HIGH", None, 1, None, 3, 1),
        ("HIGH", "Open", 3, 4, 3, 1),
        ("high", "Open", 1, None, 1, 0),
    ]


def test_security_summary_metrics(answer):
    assert answer(jobs.security_summary) == [(4, 3, 2, 3, 1, SEP_21, DEC_24)]


def test_chatbot_security_refresh_overwrites_previous_output(
    spark, data_dir, lake, settings
):
    dashboard_df = jobs.chatbot_security_refresh(spark, data_dir, settings)
    expected_flagged = [("grants", 2), ("logins", 3), ("server", 1), ("tool_calls", 1)]
    assert (
        dashboard_df.count(),
        rows_of(dashboard_df.filter("flagged").groupBy("section").count()),
    ) == (11, expected_flagged)
    jobs.chatbot_security_refresh(
        spark, data_dir, replace(settings, tool_server="OTHER")
    )
    assert rows_of(lake.table("chatbot_security/server").read()) == [("OTHER", "Live")]
    assert rows_of(lake.table("chatbot_security/grants").read()) == rows_of(
        jobs.access_review(spark, data_dir)
    )
