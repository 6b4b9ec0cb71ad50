"""Edge-case tests for the cost, security, quality and monitoring reports. All names and log rows are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import at, create_dataframe, rows_of
from tests.rows import make_transaction, store
from tillstar.operators.checks import control_totals, reconcile
from tillstar.plans.cost import budgets, warehouses
from tillstar.plans.monitoring import layers, tasks
from tillstar.plans.security import access, tools
from tillstar.settings import DEFAULTS

TASK_LOG_SCHEMA = """
    run_id bigint, task_name string, state string, scheduled_time timestamp, query_start_time timestamp,
    completed_time timestamp"""


def make_metering_df(spark, *rows):
    values = [
        (name, at(timestamp), Decimal(credits_used), None, None)
        for name, timestamp, credits_used in rows
    ]
    return create_dataframe(spark, values, "warehouse_metering")


def test_budget_status_uses_rounded_percentage(spark):
    metering_df = make_metering_df(
        spark,
        ("RETAIL_CI_A", "2026-09-30 23:00", "50"),
        ("RETAIL_CI_B", "2026-10-01", "7.99"),
        ("RETAIL_CI_C", "2026-10-01", "7.996"),
        ("RETAIL_CI_D", "2026-11-01", "12"),
        ("RETAIL_CIX", "2026-10-01", "1"),
    )
    status_df = budgets.budget_status(
        budgets.warehouse_budgets(metering_df, DEFAULTS.budget_rules),
        metering_df,
        DEFAULTS.as_of,
    )
    assert rows_of(
        status_df,
        "pct_of_budget_used",
        "credits_remaining",
        "budget_status",
        "dashboard_band",
    ) == [
        (0, 10, "Healthy", "good"),
        (Decimal("79.9"), Decimal("2.01"), "Healthy", "serious"),
        (80, Decimal("2.004"), "Warning", "serious"),
        (120, 0, "Critical", "crit"),
    ]


def test_quota_crossings_aggregate_tied_timestamps_and_reset_monthly(spark):
    metering_df = make_metering_df(
        spark,
        ("RETAIL_CI_A", "2026-09-30", "7"),
        ("RETAIL_CI_A", "2026-10-01", "20"),
        ("RETAIL_CI_A", "2026-10-01", "-13"),
        ("RETAIL_CI_A", "2026-10-02", "3"),
        ("RETAIL_CI_A", "2026-10-02 01:00", "-5"),
        ("RETAIL_CI_A", "2026-10-03", "5.5"),
    )
    crossings_df = budgets.quota_crossings(metering_df, DEFAULTS.budget_rules)
    assert rows_of(
        crossings_df, "threshold_pct", "crossed_at", "credits_at_crossing"
    ) == [
        (75, at("2026-10-02"), 10),
        (100, at("2026-10-02"), 10),
    ]


def test_spend_forecast_clamps_declining_trend_at_zero(spark):
    start_date = date(2026, 8, 26)
    metering_df = make_metering_df(
        spark,
        *(("RETAIL_A", str(start_date + timedelta(day)), 58 - day) for day in range(56))
    )
    forecast_df = warehouses.spend_forecast(
        warehouses.credits_daily(metering_df, "RETAIL_"), DEFAULTS.as_of
    )
    ((_, slope, trend_forecast, run_rate_forecast),) = rows_of(forecast_df)
    month_to_date = sum(range(3, 23))
    assert (slope, trend_forecast, run_rate_forecast) == pytest.approx(
        (-1, month_to_date + 2 + 1, month_to_date / 21 * 31)
    )


def test_effective_roles_follow_active_grants_and_handle_cycles(spark):
    def holds(grantee_type, grantee, role, **overrides):
        membership = {"privilege": "USAGE", "granted_on": "ROLE", "name": role}
        return {
            "grantee_name": grantee,
            "granted_to": grantee_type,
            **membership,
            **overrides,
        }

    grants = [
        holds("USER", "ANA", "A"),
        holds("USER", "A", "C"),
        holds("ROLE", "A", "B"),
        holds("ROLE", "B", "A"),
        holds("ROLE", "B", "ADMIN"),
        holds("ROLE", "C", "ADMIN", deleted_on=at("2026-01-01")),
        holds("ROLE", "C", "B", privilege="OWNERSHIP"),
    ]
    assert rows_of(
        access.resolve_effective_roles(
            create_dataframe(spark, grants, "access_grants"), "ADMIN"
        )
    ) == [
        ("A", "C", 1, False),
        ("ANA", "A", 1, False),
        ("ANA", "ADMIN", 3, True),
        ("ANA", "B", 2, False),
    ]


def test_enabled_servers_exclude_null_disabled_flag(spark):
    registry_df = create_dataframe(
        spark,
        [("on", False), ("off", True), ("unknown", None)],
        "name string, is_disabled boolean",
    )
    assert rows_of(tools.get_enabled_servers(registry_df)) == [("on",)]


@pytest.mark.parametrize(
    ("amount", "passed"), [("10.01", True), ("9.99", True), ("10.02", False)]
)
def test_reconciliation_tolerates_one_penny_difference(spark, amount, passed):
    totals_dfs = (
        control_totals(
            create_dataframe(spark, [(Decimal(total),)], "x decimal(8,2)"), "x"
        )
        for total in ("10.00", amount)
    )
    assert rows_of(reconcile(*totals_dfs), "passed") == [(passed,)]


def test_rejections_count_distinct_keys_and_lag_counts_minute_boundaries(models_of):
    duplicates = [make_transaction(1, landed="2026-10-21 06:00:59") for _ in range(3)]
    models = models_of(
        transactions=[
            *duplicates,
            make_transaction(2),
            make_transaction(3, store_id=9),
            make_transaction(None, landed="2026-10-21 06:01"),
        ]
    )
    staging = models.layer("staging")
    bronze = models.layer("bronze")
    rejections = rows_of(layers.contract_rejections(staging, bronze))
    assert {
        ("TRANSACTIONS", 3, 2, 1, Decimal("33.33")),
        ("LOYALTY_EVENTS", 0, 0, 0, 0),
    } <= set(rejections)
    freshness_df = layers.freshness(staging, bronze, DEFAULTS.now, timedelta(hours=1))
    assert rows_of(freshness_df, "dataset", "bronze_lag_minutes", "is_stale")[1:] == [
        ("LOYALTY_EVENTS", None, True),
        ("STORES", 0, True),
        ("TRANSACTIONS", 1, False),
    ]


def test_task_runs_are_filtered_by_name_and_lookback_window(spark):
    start = at("2026-01-01 10:00:00.900")
    runs = [
        (1, "LAND", "SUCCEEDED", start, start, at("2026-01-01 10:00:01.100")),
        (2, "LAND", "SKIPPED", start, None, None),
        (3, "LAND", "FAILED", start - timedelta(microseconds=1), None, None),
        (4, "OTHER", "FAILED", start, None, None),
    ]
    recent_runs_df = tasks.task_runs(
        create_dataframe(spark, runs, TASK_LOG_SCHEMA), ["LAND"], start + timedelta(90)
    )
    assert rows_of(recent_runs_df, "state_kind", "duration_seconds") == [
        ("good", 1),
        ("warn", None),
    ]


@pytest.mark.parametrize(
    ("states", "landings", "kinds", "overall"),
    [
        ([], 0, ["unknown", "good", "unknown"], "warn"),
        (["FAILED", "SUCCEEDED"], 1, ["good", "good", "good"], "good"),
        (["SUCCEEDED", "CANCELLED"], 0, ["unknown", "good", "crit"], "crit"),
    ],
)
def test_stage_health(spark, states, landings, kinds, overall):
    timestamp = at("2026-01-01")
    runs_df = create_dataframe(
        spark,
        [
            (run_id, "BUILD", state, timestamp, None, None)
            for run_id, state in enumerate(states)
        ],
        TASK_LOG_SCHEMA,
    )
    health_df = tasks.stage_health(
        runs_df,
        create_dataframe(spark, [(timestamp,)] * landings, "captured_at timestamp"),
        "LAND",
        "BUILD",
    )
    expected = [
        (stage, kind, overall)
        for stage, kind in zip(("ingest", "serve", "transform"), kinds, strict=True)
    ]
    assert rows_of(health_df, "stage", "kind", "overall_kind") == expected
