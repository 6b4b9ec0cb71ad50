"""Query cost attribution by role and user, computed from the query log.

Each report has two grains: ``day``, and ``last_<n>_days`` with a null date. Both share one scan and one shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tillstar.functions.times import utc_date

_MILLISECONDS_PER_HOUR = 3_600_000


def cost_by_role(queries: DataFrame, prefix: str, as_of: date, days: int) -> DataFrame:
    """Aggregate query count, execution hours and cloud services credits per warehouse and role."""
    return _group_by_grain(queries, prefix, "role_name", "query_date", as_of, days).agg(
        count("*").alias("query_count"),
        (F.sum("execution_time") / _MILLISECONDS_PER_HOUR).alias("execution_hours"),
        F.sum("credits_used_cloud_services").alias("cloud_services_credits"),
    )


def cost_by_user(queries: DataFrame, prefix: str, as_of: date, days: int) -> DataFrame:
    """Sum attributed credits per warehouse and user, excluding queries too short or too recent to have attribution."""
    attributed = queries.filter(col("credits_attributed_compute").isNotNull())
    return _group_by_grain(
        attributed, prefix, "user_name", "usage_date", as_of, days
    ).agg(
        count("*").alias("query_count"),
        F.sum("credits_attributed_compute").alias("credits_attributed"),
        F.sum("credits_used_query_acceleration").alias("credits_query_acceleration"),
    )


def _group_by_grain(
    queries: DataFrame,
    prefix: str,
    principal_col: str,
    date_col: str,
    as_of: date,
    days: int,
) -> GroupedData:
    day = utc_date("start_time")
    grains = when(
        day >= as_of - timedelta(days), lit(["day", f"last_{days}_days"])
    ).otherwise(lit(["day"]))
    return (
        queries.filter(col("warehouse_name").startswith(prefix))
        .withColumn("grain", explode(grains))
        .groupBy(
            "grain",
            "warehouse_name",
            principal_col,
            when(col("grain") == "day", day).alias(date_col),
        )
    )
