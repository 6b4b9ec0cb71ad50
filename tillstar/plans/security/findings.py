"""Reports on security scanner findings. Any state other than ``Open`` counts as resolved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tillstar.functions.labels import translate
from tillstar.operators.joins import join_null_safe
from tillstar.operators.running import with_position

#: Known severities, most severe first. Unknown values sort last.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
SERIOUS_SEVERITIES = SEVERITIES[:2]


def rank_open_findings(findings: DataFrame) -> DataFrame:
    """Rank all open findings by severity, then newest first."""
    ranks = {severity: rank for rank, severity in enumerate(SEVERITIES, 1)}
    ranked = findings.filter(_is_open()).withColumn(
        "severity_sort", translate(col("severity"), ranks, len(ranks) + 1)
    )
    return with_position(
        ranked, ["severity_sort", desc("created_on"), "finding_id"]
    ).select(
        *(
            "finding_id",
            "position",
            "scanner_name",
            "severity",
            "severity_sort",
            "state",
            "total_at_risk_count",
        ),
        *(
            "risk_description",
            "suggested_action",
            "created_on",
            "state_last_modified_on",
        ),
    )


def count_by_severity_and_state(findings: DataFrame) -> DataFrame:
    """Count findings by severity and state, and add the open and resolved totals for each severity."""
    per_state = findings.groupBy("severity", "state").agg(
        count("*").alias("finding_count"),
        F.sum("total_at_risk_count").alias("total_at_risk"),
    )
    per_severity = findings.groupBy("severity").agg(
        count_if(_is_open()).alias("severity_open"),
        count_if(~_is_open()).alias("severity_resolved"),
    )
    return join_null_safe(per_state, per_severity, ["severity"])


def summarize_open_findings(findings: DataFrame) -> DataFrame:
    """Return one row with the number of open findings and how many of them are critical or high severity."""
    return findings.filter(_is_open()).agg(
        count("*").alias("open_count"),
        count_if(col("severity").isin(*SERIOUS_SEVERITIES)).alias("open_critical"),
    )


def _is_open() -> Column:
    return col("state").eqNullSafe("Open")
