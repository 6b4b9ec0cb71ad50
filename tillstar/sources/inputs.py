"""Read input tables with explicit schemas. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit
from pyspark.sql.types import ArrayType, StructType

from tillstar.contract import RETAIL
from tillstar.sources.filesystem import escape_glob, path_exists

SCHEMAS = {
    **{dataset.table("staging"): dataset.staging_schema for dataset in RETAIL},
    "extract_lines": "batch_id string, received_at timestamp, dataset string, line_number bigint, line_text string",
    "warehouse_metering": """
        warehouse_name string, start_time timestamp, credits_used decimal(18,6),
        credits_used_compute decimal(18,6), credits_used_cloud_services decimal(18,6)""",
    "query_history": """
        query_id string, warehouse_name string, role_name string, user_name string, start_time timestamp,
        execution_time bigint, credits_used_cloud_services decimal(18,6),
        credits_attributed_compute decimal(18,6), credits_used_query_acceleration decimal(18,6)""",
    "ai_service_log": """
        log_name string, start_time timestamp, user_name string, model_name string, database_name string,
        schema_name string, service_name string, credits decimal(18,6), tokens bigint, request_count bigint,
        tool_name string, role_name string, status string""",
    "login_history": """
        event_timestamp timestamp, user_name string, client_ip string, reported_client_type string,
        first_authentication_factor string, is_success string, error_code bigint, error_message string""",
    "access_grants": """
        grantee_name string, granted_to string, privilege string, granted_on string, name string,
        table_catalog string, table_schema string, granted_by string, created_on timestamp, deleted_on timestamp""",
    "security_findings": """
        finding_id bigint, scanner_name string, severity string, state string, total_at_risk_count bigint,
        risk_description string, suggested_action string, created_on timestamp, state_last_modified_on timestamp""",
    "chat_messages": """
        message_id string, conversation_id string, user_name string, role string, content string,
        created_at timestamp""",
    "search_questions": """
        query_id bigint, question string, scanner_name string, severity string, state string,
        suggested_action string""",
    "task_log": """
        run_id bigint, task_name string, state string, scheduled_time timestamp, query_start_time timestamp,
        completed_time timestamp, error_message string""",
    "tool_servers": "server_id bigint, server_name string, is_disabled boolean",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

FILE_STREAM_OPTIONS = {
    # By default, Spark skips a new file whose modification time is a week older than the newest it has seen.
    "maxFileAge": "36500d",
    # Process a backlog in bounded micro-batches so that only the last one is retried after a failure.
    "maxBytesPerTrigger": str(256 * 2**30),
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return path_exists(spark, input_path(data_dir, name))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name not in SCHEMAS:
        raise LookupError(f"There is no input table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing files and any files added later."""
    # The file stream source rejects a single file path but accepts a glob, which can match a file or a folder.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(pattern)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame by embedding ``rows`` as a literal in the query plan.

    Unlike ``createDataFrame``, this does not start a Python worker, and the optimizer knows that the result is small.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows],
        default=_serialize_json_value,
    )
    parsed = from_json(lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return (
        spark.range(1, numPartitions=1)
        .select(explode(parsed).alias("row"))
        .select("row.*")
    )


def _serialize_json_value(value: object) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)
