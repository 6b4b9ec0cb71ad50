"""The chat turns in these tests are synthetic."""

from datetime import timedelta

from tests.helpers import at, create_dataframe, rows_of
from tillstar.plans.chat import conversations

START = at("2026-10-01 09:00")


def make_conversation(spark, *turns):
    """Build one conversation with rows in reverse order, where each pair of turns shares a timestamp."""
    rows = [
        (
            f"m{index:02d}",
            "c1",
            "ana",
            role,
            content,
            START + timedelta(minutes=index // 2),
        )
        for index, (role, content) in enumerate(turns)
    ]
    return create_dataframe(spark, rows[::-1], "chat_messages")


def test_conversation_title_comes_from_first_valid_prompt(spark):
    title = "☕" * 79 + " "
    messages_df = make_conversation(
        spark,
        ("user", "\N{NO-BREAK SPACE}\n"),
        ("user", "x" * 2001),
        ("user", f"  {title}and more"),
        ("user", "a later one"),
        ("assistant", "done"),
    )
    created_at = at("2026-10-01 09:01")
    updated_at = at("2026-10-01 09:02")
    assert rows_of(conversations.conversation_index(messages_df)) == [
        ("c1", "ana", title, created_at, updated_at)
    ]
    assert conversations.conversation_index(
        make_conversation(spark, ("assistant", "hello"), ("User", "hello"))
    ).isEmpty()


def test_strips_text_before_first_heading_from_assistant_messages_only(spark):
    messages_df = make_conversation(
        spark,
        ("user", "say ## this"),
        ("assistant", "thinking ## one ## two"),
        ("assistant", ""),
    )
    expected = [
        ("user", "say ## this"),
        ("assistant", "## one ## two"),
        ("assistant", ""),
    ]
    ((_, count, transcript),) = rows_of(conversations.transcripts(messages_df, "##"))
    assert (count, [tuple(message.values()) for message in transcript]) == (3, expected)
    assert [
        line[2:] for line in rows_of(conversations.transcript_lines(messages_df, "##"))
    ] == expected


def test_rejected_prompts_do_not_count_towards_limit(spark):
    messages_df = make_conversation(
        spark,
        *(("user", text) for text in (" ", "too long", " abc ", "", "two", "", "ok")),
    )
    audit_df = conversations.audit_prompts(messages_df, max_chars=3, max_prompts=2)
    assert [row[2:] for row in rows_of(audit_df)] == [
        (0, 0, "blank"),
        (8, 0, "too_long"),
        (3, 0, "accepted"),
        (0, 1, "blank"),
        (3, 1, "accepted"),
        (0, 2, "over_limit"),
        (2, 2, "over_limit"),
    ]
