"""Reports on the tools that the platform exposes to external clients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, lit, when

from tillstar.operators.ranking import top_n


def get_latest_calls(service_log: DataFrame, limit: int) -> DataFrame:
    """Return the latest tool calls in the AI service log, including failed and denied calls."""
    detail_cols = ["tool_name", "user_name", "role_name", "status"]
    calls = service_log.filter(col("log_name") == "tool_call")
    latest = top_n(
        calls, [desc("start_time"), *map(asc_nulls_last, detail_cols)], limit
    )
    return latest.select("position", "start_time", *detail_cols)


def get_enabled_servers(registry: DataFrame) -> DataFrame:
    """Return the registered tool servers where ``is_disabled`` is false. Servers with a null flag are excluded."""
    return registry.filter(~col("is_disabled")).drop("is_disabled")


def get_server_status(registry: DataFrame, name: str) -> DataFrame:
    """Return one row with status ``Live`` if an enabled server matches ``name`` exactly, otherwise ``Missing``."""
    status = when(count_if(col("server_name") == name) > 0, "Live").otherwise("Missing")
    return get_enabled_servers(registry).agg(
        lit(name).alias("server_name"), status.alias("status")
    )
