"""Run configuration. Batch jobs never read the system clock, so the same settings and inputs produce the same rows."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from typing import NamedTuple


class BudgetRule(NamedTuple):
    """The monthly credit quota of every compute warehouse whose name starts with ``prefix``."""

    prefix: str
    workload: str
    credit_quota: Decimal


class Rate(NamedTuple):
    """A rate sheet entry, in dollars per unit."""

    effective_on: date
    usage_type: str
    usd: Decimal


class Baseline(NamedTuple):
    """A set of datasets as of an earlier point in time."""

    taken_at: datetime
    datasets: tuple[str, ...]


@dataclass(frozen=True)
class Settings:
    #: Logical timestamp of the run.
    now: datetime
    #: Output directory for published tables. If unset, each job publishes to a new scratch directory.
    lake_dir: str | None = None
    #: Database in the session catalog where each model and governance report is also registered as a view.
    reporting_database: str | None = None

    #: Source name of the scheduled feed. Its daily batch ID is ``<feed_name>_<yyyyMMdd>``.
    feed_name: str = "feed"
    #: Time zone of point-of-sale timestamps and all sales and loyalty dates. Cost and security dates are UTC.
    time_zone: str = "Europe/London"
    #: UTC time of day for customer history snapshots.
    snapshot_time: time = time(7)
    #: First and last day of the date dimension.
    calendar: tuple[date, date] = (date(2020, 1, 1), date(2030, 12, 31))
    #: Ingestion-time cutoffs for the steps of a backfill from staging. A final step processes the remaining rows.
    backfill_steps: tuple[datetime, ...] = ()
    #: Timestamps of the builds that seed a new model catalog. Each uses the rows ingested by that time.
    backfill_builds: tuple[datetime, ...] = ()
    #: Timestamps of the runs that seed a new merge log. Each uses the rows ingested by that time.
    backfill_merges: tuple[datetime, ...] = ()
    #: Window before the cursor that a merge with lookback reprocesses.
    lookback: timedelta = timedelta(days=3)
    #: Datasets whose watermarks a run records, and the historical baselines that seed a new ledger.
    watermark_datasets: tuple[str, ...] = (
        "stores",
        "loyalty_customers",
        "transactions",
        "loyalty_events",
    )
    watermark_baselines: tuple[Baseline, ...] = ()
    #: Suites included in check ledger reports: ``batch``, ``build`` (assertions), or a custom suite.
    check_suites: tuple[str, ...] = ("batch",)

    #: Names of the ingestion and build tasks in the scheduler.
    ingest_task: str = "INGEST_TASK"
    build_task: str = "REFRESH_TASK"

    #: Name prefix of the platform's own compute warehouses.
    warehouse_prefix: str = "RETAIL_"
    main_warehouses: tuple[str, ...] = (
        "RETAIL_LOAD_WH",
        "RETAIL_TRANSFORM_WH",
        "RETAIL_BI_WH",
        "RETAIL_CI_WH",
    )
    budget_rules: tuple[BudgetRule, ...] = (
        BudgetRule("RETAIL_LOAD_", "Ingestion", Decimal(10)),
        BudgetRule("RETAIL_TRANSFORM_", "dbt transforms", Decimal(15)),
        BudgetRule("RETAIL_BI_", "Reporting / BI", Decimal(15)),
        BudgetRule("RETAIL_CI_", "CI/CD", Decimal(10)),
    )
    rates: tuple[Rate, ...] = (
        Rate(date(2026, 1, 1), "compute", Decimal("2.60")),
        Rate(date(2026, 7, 1), "compute", Decimal("2.85")),
        Rate(date(2026, 9, 1), "storage", Decimal("21.00")),
    )

    #: Length of the "recent" window in the cost and login reports.
    recent_days: int = 30
    admin_role: str = "ACCOUNTADMIN"
    #: Roles that get their own copy of the validated tables, and roles allowed to see personal data in that copy.
    reader_roles: tuple[str, ...] = ("ACCOUNTADMIN", "RETAIL_BI_ROLE")
    personal_data_roles: tuple[str, ...] = ("ACCOUNTADMIN",)
    #: Chatbot service accounts: these users, plus any whose name starts with the case-insensitive prefix.
    service_users: tuple[str, ...] = ("RETAIL_ASSISTANT_USER", "RETAIL_BI_USER")
    service_user_prefix: str = "APPSVC"
    #: Server that exposes the chatbot's tools.
    tool_server: str = "PLATFORM_TOOL_SERVER"
    #: Chatbot objects to audit, and the roles expected to hold grants on them.
    watched_objects: tuple[str, ...] = (
        "PLATFORM_AGENT",
        "PLATFORM_TOOL_SERVER",
        "FINDINGS_SEARCH",
        "LOYALTY_METRICS",
        "GOVERNANCE_METRICS",
    )
    expected_roles: tuple[str, ...] = (
        "ACCOUNTADMIN",
        "RETAIL_BI_ROLE",
        "RETAIL_GOVERNANCE_ROLE",
        "RETAIL_ASSISTANT_ROLE",
    )

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("Settings.now needs a time zone")

    @property
    def as_of(self) -> date:
        """The UTC date of the run."""
        return self.now.astimezone(UTC).date()

    @property
    def credit_rate(self) -> Decimal:
        """The latest compute rate in dollars per credit, or 0 if there is none. Applies to all historical usage."""
        compute_rates = [rate for rate in self.rates if rate.usage_type == "compute"]
        return max(compute_rates).usd if compute_rates else Decimal(0)


#: Default job settings, with the run time set to the last morning of the sample data.
DEFAULTS = Settings(
    now=datetime(2026, 10, 21, 7, tzinfo=UTC),
    backfill_steps=tuple(datetime(2026, month, 1, tzinfo=UTC) for month in (5, 7, 9)),
    backfill_builds=(datetime(2026, 9, 24, 18, tzinfo=UTC),),
    backfill_merges=tuple(
        datetime(2026, 10, day, 7, tzinfo=UTC) for day in (18, 19, 20)
    ),
    watermark_datasets=("loyalty_customers", "transactions", "loyalty_events"),
    watermark_baselines=(
        Baseline(
            datetime(2026, 7, 1, tzinfo=UTC),
            ("stores", "loyalty_customers", "transactions"),
        ),
    ),
)
