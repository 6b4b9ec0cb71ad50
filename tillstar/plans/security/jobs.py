"""Jobs over the audit logs ``login_history``, ``access_grants``, ``security_findings`` and ``ai_service_log``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.joins import drill_across
from tillstar.plans.security import access, dashboard, findings, logins, tools
from tillstar.plans.security.dashboard import SERVICE_LOGINS_SHOWN, TOOL_CALLS_SHOWN
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake


def recent_service_logins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all recent login attempts and return the latest ones by the chatbot's service accounts."""
    attempts = Lake(spark, settings.lake_dir).publish(
        "recent_logins", _read_recent_logins(spark, data_dir, settings)
    )
    return logins.get_latest_attempts(
        attempts,
        settings.service_users,
        settings.service_user_prefix,
        SERVICE_LOGINS_SHOWN,
    )


def failed_logins_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count recent failed logins and distinct source IPs per user and day to detect brute-force attacks."""
    return logins.count_daily_failures(_read_recent_logins(spark, data_dir, settings))


def login_activity_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count recent successful and failed logins per day."""
    return logins.aggregate_daily_activity(
        _read_recent_logins(spark, data_dir, settings)
    )


def role_grant_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the inventory of active grants to roles and count them by privilege and object type."""
    inventory = access.build_role_inventory(
        read_input(spark, data_dir, "access_grants")
    )
    return access.count_grants(
        Lake(spark, settings.lake_dir).publish("role_grant_inventory", inventory)
    )


def admin_role_holders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users who hold the admin role directly, with grantor and date."""
    return access.get_direct_role_holders(
        read_input(spark, data_dir, "access_grants"), settings.admin_role
    )


def inherited_role_holders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each user's direct and inherited roles to identify indirect admin access."""
    return access.resolve_effective_roles(
        read_input(spark, data_dir, "access_grants"), settings.admin_role
    )


def access_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the grants on the chatbot's objects and flag those held by unexpected roles."""
    inventory = access.build_role_inventory(
        read_input(spark, data_dir, "access_grants")
    )
    return access.review_grants(
        inventory, settings.watched_objects, settings.expected_roles
    )


def open_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List open security findings by descending severity, then newest first."""
    return findings.rank_open_findings(read_input(spark, data_dir, "security_findings"))


def findings_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count security findings by severity and state, with open and resolved totals for each severity."""
    return findings.count_by_severity_and_state(
        read_input(spark, data_dir, "security_findings")
    )


def security_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the security dashboard's key metrics as a single row."""
    return drill_across(
        [
            findings.summarize_open_findings(
                read_input(spark, data_dir, "security_findings")
            ),
            admin_role_holders(spark, data_dir, settings)
            .groupBy()
            .count()
            .toDF("admin_count"),
            logins.summarize_failures(_read_recent_logins(spark, data_dir, settings)),
        ]
    )


def tool_call_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the latest tool calls by external clients, with user, role and status."""
    return tools.get_latest_calls(
        read_input(spark, data_dir, "ai_service_log"), TOOL_CALLS_SHOWN
    )


def enabled_tool_servers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the enabled servers in the ``tool_servers`` registry."""
    return tools.get_enabled_servers(read_input(spark, data_dir, "tool_servers"))


def chatbot_security_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the chatbot security dashboard: tool server status, grants, and the latest tool calls and logins."""
    return dashboard.refresh(
        read_input(spark, data_dir, "tool_servers"),
        settings.tool_server,
        data_dir,
        settings,
    )


def _read_recent_logins(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return logins.filter_recent(
        read_input(spark, data_dir, "login_history"), settings.now, settings.recent_days
    )
