"""Chatbot security dashboard: tool server status, access grants, and recent tool calls and logins."""

from pyspark.sql import DataFrame

from tillstar.operators.joins import union_with_labels
from tillstar.plans.security import access, logins, tools
from tillstar.settings import Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake

SERVICE_LOGINS_SHOWN, TOOL_CALLS_SHOWN = 200, 100

_SUMMARY_COLUMNS = ("item", "principal", "outcome", "happened_at", "flagged")
#: SQL expressions that map each section to ``_SUMMARY_COLUMNS``, in column order.
_SUMMARY_EXPRESSIONS = {
    "server": ("server_name", "NULL", "status", "NULL", "status != 'Live'"),
    "grants": ("object_name", "grantee", "privilege", "NULL", "is_unexpected"),
    "tool_calls": (
        "tool_name",
        "user_name",
        "status",
        "start_time",
        "status IS DISTINCT FROM 'SUCCESS'",
    ),
    "logins": (
        "reported_client_type",
        "user_name",
        "is_success",
        "event_timestamp",
        "NOT is_success <=> 'YES'",
    ),
}


def refresh(
    registry: DataFrame, server_name: str, data_dir: str, settings: Settings
) -> DataFrame:
    """Overwrite the four section tables under ``chatbot_security`` in the lake and return a combined summary."""
    spark = registry.sparkSession
    inventory = access.build_role_inventory(
        read_input(spark, data_dir, "access_grants")
    )
    attempts = logins.filter_recent(
        read_input(spark, data_dir, "login_history"), settings.now, settings.recent_days
    )
    sections = {
        "server": tools.get_server_status(registry, server_name),
        "grants": access.review_grants(
            inventory, settings.watched_objects, settings.expected_roles
        ),
        "tool_calls": tools.get_latest_calls(
            read_input(spark, data_dir, "ai_service_log"), TOOL_CALLS_SHOWN
        ),
        "logins": logins.get_latest_attempts(
            attempts,
            settings.service_users,
            settings.service_user_prefix,
            SERVICE_LOGINS_SHOWN,
        ),
    }
    published = Lake(spark, settings.lake_dir).publish_together(
        "chatbot_security", sections
    )
    summaries = {
        name: df.selectExpr(*_SUMMARY_EXPRESSIONS[name]).toDF(*_SUMMARY_COLUMNS)
        for name, df in published.items()
    }
    return union_with_labels("section", summaries)
