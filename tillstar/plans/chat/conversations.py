"""Build conversations from chat messages. Messages are ordered by ``created_at``, then ``message_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillstar.functions.text import substring_from_marker, strip
from tillstar.operators.lookups import lookup
from tillstar.operators.ranking import top_n_per_key
from tillstar.operators.running import with_position

MAX_PROMPT_CHARS = 2000
MAX_PROMPTS_PER_CONVERSATION = 40
TITLE_CHARS = 80
#: Marks the start of a response's headline. Any text before it is the chatbot's commentary on its own steps.
HEADLINE_MARKER = "**Minimum Viable Truth"

_MESSAGE_ORDER = ("created_at", "message_id")


def conversation_state(messages: DataFrame) -> DataFrame:
    """Return one row per conversation, with the owner, title and start time of its first valid prompt (null if none).

    Uses a single order-independent aggregation, so ``messages`` may be a streaming DataFrame.
    """
    prompt_struct = struct(
        *_MESSAGE_ORDER, "user_name", substring("prompt", 1, TITLE_CHARS).alias("title")
    )
    return (
        messages.withColumn("prompt", when(col("role") == "user", strip("content")))
        .groupBy("conversation_id")
        .agg(
            F.min(
                when(F.length("prompt").between(1, MAX_PROMPT_CHARS), prompt_struct)
            ).alias("opening"),
            F.max("created_at").alias("updated_at"),
        )
        .select(
            "conversation_id",
            "opening.user_name",
            "opening.title",
            "opening.created_at",
            "updated_at",
        )
    )


def conversation_index(messages: DataFrame) -> DataFrame:
    """Return the conversations that have at least one valid prompt."""
    return conversation_state(messages).filter(col("created_at").isNotNull())


def get_recent_conversations(index: DataFrame, count: int) -> DataFrame:
    """Return each user's ``count`` most recently updated conversations."""
    recent_conversations = top_n_per_key(
        index, ["user_name"], [desc("updated_at"), "conversation_id"], count
    )
    return recent_conversations.select(
        "user_name", "position", "conversation_id", "title", "updated_at"
    )


def transcripts(messages: DataFrame, marker: str = HEADLINE_MARKER) -> DataFrame:
    """Collect each conversation's messages into a sorted array. Use ``transcript_lines`` for unbounded lengths."""
    sorted_messages = sort_array(
        collect_list(
            struct(
                *_MESSAGE_ORDER,
                struct("role", _display_content(marker)).alias("message")
            )
        )
    )
    return messages.groupBy("conversation_id").agg(
        F.count("*").alias("message_count"),
        sorted_messages["message"].alias("messages"),
    )


def transcript_lines(messages: DataFrame, marker: str = HEADLINE_MARKER) -> DataFrame:
    """Return each message with its ``position`` in the conversation. One conversation may span many tasks."""
    lines = messages.select(
        "conversation_id", *_MESSAGE_ORDER, "role", _display_content(marker)
    )
    return with_position(lines, _MESSAGE_ORDER, ["conversation_id"]).select(
        "conversation_id", "position", "role", "content"
    )


def audit_prompts(
    messages: DataFrame,
    max_chars: int = MAX_PROMPT_CHARS,
    max_prompts: int = MAX_PROMPTS_PER_CONVERSATION,
) -> DataFrame:
    """Validate each prompt and assign a ``verdict``. Rejected prompts do not count towards the conversation's limit.

    Only the first ``max_prompts`` valid prompts per conversation are needed, and they can be selected before the
    shuffle. Every prompt is then compared with that bounded list, avoiding a large window on skewed conversations.
    """
    length = col("prompt_chars")
    prompts = messages.filter(col("role") == "user").select(
        "conversation_id",
        *_MESSAGE_ORDER,
        F.length(strip("content")).alias("prompt_chars")
    )
    accepted = (
        top_n_per_key(
            prompts.filter(length.between(1, max_chars)),
            ["conversation_id"],
            _MESSAGE_ORDER,
            max_prompts,
        )
        .groupBy("conversation_id")
        .agg(collect_list(struct(*_MESSAGE_ORDER)).alias("accepted"))
    )
    accepted_before = array_size(
        F.filter("accepted", lambda sort_key: sort_key < struct(*_MESSAGE_ORDER))
    )
    verdict = (
        when(col("accepted_before") >= max_prompts, "over_limit")
        .when(length == 0, "blank")
        .when(length > max_chars, "too_long")
        .otherwise("accepted")
    )
    return (
        lookup(prompts, accepted, "conversation_id", "message_id", sample_from=messages)
        .select(
            "message_id",
            "conversation_id",
            length,
            zeroifnull(accepted_before).alias("accepted_before"),
        )
        .withColumn("verdict", verdict)
    )


def _display_content(marker: str) -> Column:
    is_assistant = col("role") == "assistant"
    return (
        when(is_assistant, substring_from_marker("content", marker))
        .otherwise(col("content"))
        .alias("content")
    )
