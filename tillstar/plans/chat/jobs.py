"""Jobs that read ``chat_messages``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.chat import conversations
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.inputs import read_input
from tillstar.sources.tables import Lake

CONVERSATIONS_SHOWN = 50


def conversation_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the index of chatbot conversations with owner, title and timestamps."""
    index = conversations.conversation_index(
        read_input(spark, data_dir, "chat_messages")
    )
    return Lake(spark, settings.lake_dir).publish("conversations", index)


def recent_conversations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each user's most recently updated conversations."""
    index = conversations.conversation_index(
        read_input(spark, data_dir, "chat_messages")
    )
    return conversations.get_recent_conversations(index, CONVERSATIONS_SHOWN)


def conversation_transcripts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a chronological transcript per conversation, trimming each response to start at its headline."""
    return conversations.transcripts(read_input(spark, data_dir, "chat_messages"))


def transcript_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return transcripts as one numbered row per message, suitable for exports and conversations of any length."""
    return conversations.transcript_lines(read_input(spark, data_dir, "chat_messages"))


def prompt_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag prompts that are blank, too long or over the per-conversation limit."""
    return conversations.audit_prompts(read_input(spark, data_dir, "chat_messages"))
