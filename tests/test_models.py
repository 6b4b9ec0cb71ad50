"""Test the bronze models, customer history, facts and marts against hand-computed expected results."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce

from tests.helpers import at, rows_of, write_input_tables
from tests.rows import make_customer, make_loyalty_event, make_transaction, store
from tillstar.contract import TRANSACTIONS
from tillstar.plans.models import bronze, customer_history, jobs
from tillstar.plans.models.catalog import get_model_table
from tillstar.plans.quality.staging_checks import find_rejected_rows


def test_validation_uses_exact_matches_and_code_point_lengths(models_of):
    models = models_of(
        stores=[
            store(1, store_name="\N{CROISSANT}" * 200),
            store(2, store_name="x" * 201),
            store(3, format="travel"),
            store(4, region=""),
        ],
        transactions=[
            make_transaction(1, basket_total=Decimal("-1.00")),
            make_transaction(2, payment_type="Card "),
            make_transaction(3, item_count=None),
        ],
        events=[
            make_loyalty_event(1, "earn"),
            make_loyalty_event(2, "redeem", reward_id=None),
            make_loyalty_event(3, "earn", reward_id=7),
        ],
    )
    assert rows_of(models["bronze_stores"], "store_id") == [(1,), (4,)]
    assert rows_of(models["bronze_transactions"], "transaction_id") == [(1,)]
    assert rows_of(models["bronze_loyalty_events"], "event_id") == [(1,), (3,)]


def test_rejections_cascade_from_stores_through_customers(models_of):
    models = models_of(
        stores=[store(1), store(2, format=None, opened_date=None)],
        customers=[make_customer(1), make_customer(2, home_store_id=2)],
        transactions=[
            make_transaction(1),
            make_transaction(2, customer_id=1),
            make_transaction(3, customer_id=2),
        ],
    )
    assert rows_of(models["bronze_transactions"], "transaction_id") == [(1,), (2,)]
    assert rows_of(
        find_rejected_rows(models), "dataset", "record_id", "failed_columns"
    ) == [
        ("loyalty_customers", 2, "home_store_id"),
        ("stores", 2, "format,opened_date"),
        ("transactions", 3, "customer_id"),
    ]


def test_deduplication_keeps_latest_valid_row(models_of):
    models = models_of(
        customers=[
            make_customer(1, "2026-03-01", tier="Silver"),
            make_customer(1, "2026-03-02", tier="gold"),
            make_customer(2, batch_id="b", file_row_number=1, tier="Gold"),
            make_customer(2, batch_id="b", file_row_number=2, tier="Bronze"),
            make_customer(2, batch_id="a", file_row_number=3, tier="Silver"),
        ]
    )
    assert rows_of(models["bronze_customers"], "customer_id", "tier") == [
        (1, "Silver"),
        (2, "Bronze"),
    ]


@pytest.mark.parametrize(("lookback_days", "recovered"), [(0, []), (3, [(2, 1)])])
def test_incremental_merge_upserts_transactions_within_lookback(
    models_of, lake, lookback_days, recovered
):
    models = models_of(
        customers=[make_customer(9, "2026-03-13")],
        transactions=[
            make_transaction(1, landed="2026-03-11"),
            make_transaction(2, landed="2026-03-11", customer_id=9),
            make_transaction(1, landed="2026-03-13", item_count=2),
            make_transaction(3, when="2019-01-01", landed="2026-03-13"),
        ],
    )
    target = get_model_table(lake, "bronze_transactions")
    for run_models in (models.landed_before(at("2026-03-12")), models, models):
        parent_keys = run_models.parent_keys(TRANSACTIONS)
        bronze.merge_new_rows(
            target,
            run_models["staging_transactions"],
            TRANSACTIONS,
            parent_keys,
            timedelta(lookback_days),
        )
    assert rows_of(target.read(), "transaction_id", "item_count") == [
        (1, 2),
        *recovered,
        (3, 1),
    ]


def test_daily_history_reflects_data_available_at_each_run(models_of):
    models = models_of(
        stores=[store(1), store(2, "2026-03-06 06:00")],
        customers=[
            make_customer(1, "2026-03-01 07:00"),
            make_customer(1, "2026-03-01 08:00", tier="Gold"),
            make_customer(1, "2026-03-02 06:00", signup_date=date(2025, 1, 1)),
            make_customer(1, "2026-03-03 06:00", home_store_id=2),
            make_customer(2, "2026-03-01 06:00", home_store_id=2),
            make_customer(2, "2026-03-04 06:00", tier="Gold"),
        ],
    )
    march_1, march_4, march_6 = (at(f"2026-03-0{day} 07:00") for day in (1, 4, 6))
    assert rows_of(
        models["customer_snapshot"],
        "customer_id",
        "valid_from",
        "valid_to",
        "tier",
        "home_store_id",
    ) == [
        (1, march_1, march_6, "Bronze", None),
        (1, march_6, None, "Bronze", 2),
        (2, march_4, None, "Gold", None),
    ]


@pytest.mark.parametrize(
    "job", [jobs.customer_snapshot, jobs.customer_snapshot_with_deletes]
)
def test_incremental_history_matches_full_refresh(
    spark, sample_root, tmp_path, settings, job
):
    sample_dir = sample_root / "sf0.001"
    staging_tables = {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for name in ("staging_stores", "staging_customers")
    }
    for now in map(
        at,
        [
            "2026-05-10 07:00",
            "2026-06-01 06:10",
            "2026-08-17 13:00",
            "2026-10-21 07:00",
            "2026-10-21 07:00",
        ],
    ):
        ingested = {
            name: [row for row in rows if row["ingested_at"] <= now]
            for name, rows in staging_tables.items()
        }
        history = rows_of(
            job(
                spark,
                write_input_tables(tmp_path, **ingested),
                replace(settings, now=now),
            )
        )
    assert history == rows_of(job(spark, sample_dir))


@pytest.mark.parametrize("first_now", ["2026-09-01", "2026-10-02 10:00", "2027-01-01"])
def test_change_reverted_before_next_snapshot_creates_no_version(
    spark, tmp_path, settings, first_now
):
    initial_rows = [
        make_customer(1, "2026-10-01 06:00"),
        make_customer(1, "2026-10-02 09:00", tier="Gold"),
    ]
    new_rows = [
        make_customer(1, "2026-10-03 06:00"),
        make_customer(2, "2026-10-03 06:00"),
    ]
    for rows, now in (
        (initial_rows, first_now),
        (initial_rows + new_rows, "2026-10-03 08:00"),
    ):
        history_df = jobs.customer_snapshot(
            spark,
            write_input_tables(tmp_path, staging_customers=rows),
            replace(settings, now=at(now)),
        )
    assert rows_of(history_df, "customer_id", "tier", "valid_from", "valid_to") == [
        (1, "Bronze", at("2026-10-01 07:00"), None),
        (2, "Bronze", at("2026-10-03 07:00"), None),
    ]


def test_monthly_history_includes_customers_ingested_later_in_month(
    spark, tmp_path, settings
):
    initial_rows = [
        make_customer(1, "2026-09-05"),
        make_customer(2, "2026-09-05"),
        make_customer(1, "2026-10-05"),
    ]
    for rows, now in (
        (initial_rows, "2026-10-21"),
        (
            [
                *initial_rows,
                make_customer(2, "2026-10-25"),
                make_customer(3, "2026-10-25"),
            ],
            "2026-10-26",
        ),
    ):
        data_dir = write_input_tables(tmp_path, staging_customers=rows)
        history_df = jobs.customer_snapshot_with_deletes(
            spark, data_dir, replace(settings, now=at(now))
        )
    october = at("2026-10-01")
    november = at("2026-11-01")
    expected = [(1, october, None), (2, october, None), (3, november, None)]
    assert rows_of(history_df, "customer_id", "valid_from", "valid_to") == expected


def test_revoking_access_removes_unmasked_ids_from_role_directory(
    spark, tmp_path, settings
):
    data_dir = write_input_tables(
        tmp_path, staging_stores=[store(1)], staging_customers=[make_customer(77)]
    )
    roles = ("ADMIN", "DEMOTED", "REMOVED")
    for reader_roles, pii_roles in ((roles, roles), (roles[:2], roles[:1])):
        jobs.masked_bronze_publish(
            spark,
            data_dir,
            replace(settings, reader_roles=reader_roles, personal_data_roles=pii_roles),
        )
    files = {
        role: Path(settings.lake_dir, "by_role", role).rglob("*.parquet")
        for role in roles
    }
    ids = {
        role: [
            i
            for file in files[role]
            for i in pq.read_table(file)["customer_id"].to_pylist()
        ]
        for role in roles
    }
    assert ids == {"ADMIN": [77], "DEMOTED": [None], "REMOVED": []}


def test_monthly_history_closes_and_reopens_versions_incrementally(models_of, lake):
    models = models_of(
        customers=[
            *(make_customer(1, f"2026-{month}-05") for month in ("03", "04", "07")),
            *(make_customer(2, f"2026-{month}-05") for month in ("03", "07")),
            make_customer(None, "2026-08-05"),
        ]
    )
    april, may, august, september = (
        at(f"2026-{month}-01") for month in ("04", "05", "08", "09")
    )
    expected = [(1, april, september), (2, april, may), (2, august, september)]
    store_keys_df = models["bronze_stores"].select("store_id")
    columns = ("customer_id", "valid_from", "valid_to")
    full_refresh_df = customer_history.monthly_changes(
        None, models["staging_customers"], store_keys_df
    )
    assert rows_of(full_refresh_df, *columns) == expected

    table = lake.table("history", customer_history.VERSION_KEY)
    history_df = None
    for run_time in (april, may, august, september, september):
        staging_df = models.landed_before(run_time)["staging_customers"]
        history_df = table.upsert(
            customer_history.monthly_changes(history_df, staging_df, store_keys_df)
        ).read()
    assert rows_of(history_df, *columns) == expected


def test_sales_resolve_to_effective_customer_version_or_special_member(models_of):
    models = models_of(
        customers=[make_customer(1), make_customer(1, "2026-03-05 06:00", tier="Gold")],
        transactions=[
            make_transaction(1, "2026-03-01 06:59", customer_id=1),
            make_transaction(2, "2026-03-05 06:59", customer_id=1),
            make_transaction(3, "2026-03-05 07:00", customer_id=1),
            make_transaction(4, "2026-06-14 23:30"),
            make_transaction(5, "2019-12-31 23:59"),
        ],
    )
    sales_df = models["fact_sales_transaction"].join(
        models["dim_customer_scd"], "customer_key"
    )
    sales_df = sales_df.withColumn("member", coalesce("tier", "customer_key"))
    columns = (
        "transaction_id",
        "transaction_date_key",
        "transaction_time_key",
        "member",
        "customer_lookup_unresolved",
    )
    assert rows_of(sales_df, *columns) == [
        (1, 20260301, 659, "-1", True),
        (2, 20260305, 659, "Bronze", False),
        (3, 20260305, 700, "Gold", False),
        (4, 20260615, 30, "-2", False),
        (5, -1, 2359, "-2", False),
    ]


def test_redemption_without_store_appears_only_in_reward_mart(models_of):
    models = models_of(
        events=[
            make_loyalty_event(1, "redeem", store_id=None),
            make_loyalty_event(2, "earn"),
        ]
    )
    day = date(2026, 3, 10)
    assert rows_of(models["reward_redemption_daily"]) == [
        (day, None, "Not Applicable", 7, 1)
    ]
    assert rows_of(models["store_daily_performance"]) == [
        (day, 1, "Store 1", "North", 0, 0, None, 0, None, 0, 0, 1, 0, 0)
    ]


def test_customer_status_and_activity_window_boundaries(models_of):
    last_visits = {
        days: date(2026, 10, 21) - timedelta(days) for days in (30, 31, 90, 91)
    }
    models = models_of(
        customers=[make_customer(customer_id) for customer_id in (*last_visits, 0)],
        transactions=[
            make_transaction(customer_id, f"{day} 12:00", customer_id=customer_id)
            for customer_id, day in last_visits.items()
        ],
    )
    activity_df = models["customer_loyalty_activity"]
    assert "customer_id" not in activity_df.columns
    assert rows_of(
        activity_df,
        "days_since_latest_activity",
        "customer_status",
        "visits_last_30d",
        "sales_last_90d",
    ) == [
        (30, "active", 1, 5),
        (31, "at_risk", 0, 5),
        (90, "at_risk", 0, 5),
        (91, "dormant", 0, 0),
        (293, "joined_never_active", 0, 0),
    ]


def test_generated_dimensions(models_of):
    models = models_of()
    date_rows = rows_of(models["dim_date"])
    time_rows = rows_of(models["dim_time"])
    assert (len(date_rows), len(time_rows)) == (4018, 1440)
    assert (
        20210103,
        date(2021, 1, 3),
        2021,
        1,
        1,
        "Jan",
        3,
        7,
        "Sun",
        53,
        True,
    ) in date_rows
    assert time_rows[719:721] == [(719, 1159, 11, 59, "AM"), (720, 1200, 12, 0, "PM")]
    assert rows_of(models["dim_reward"]) == [
        ("-1", None, "Unknown", "Unknown", None),
        ("-2", None, "Not Applicable", "Not Applicable", None),
    ]


def test_masking_nulls_only_tagged_column(spark, sample_root, lake, settings):
    jobs.masked_bronze_publish(spark, sample_root / "sf0.001", settings)
    unmasked_df, masked_df = (
        lake.table(f"by_role/{role}/bronze_transactions").read()
        for role in settings.reader_roles
    )
    assert masked_df.schema == unmasked_df.schema
    assert rows_of(masked_df.drop("customer_id")) == rows_of(
        unmasked_df.drop("customer_id")
    )
    assert rows_of(masked_df.select("customer_id").distinct()) == [(None,)]
    assert lake.table("personal_columns").read().count() == 3
