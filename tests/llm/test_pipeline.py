"""The documents, insult and email address in these tests are synthetic."""

import random

import corpus_pipeline
from tests.helpers import rows_of
from tests.llm.helpers import (
    generate_random_text,
    encode_token_ids,
    with_conflicting_columns,
    write_tables,
)
from tillstar.llm.inputs import read_table
from tillstar.sources.scratch import materialize


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", None, text and len(text) or 0


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(14)
    texts = {
        n: f"{generate_random_text(rng, 20)} {'numbskull' if n % 4 == 0 else 'fine'} {generate_random_text(rng, 20)}"
        for n in range(100)
    }
    long_text = generate_random_text(rng, 6000)
    texts |= {
        100: f"{long_text} you numbskull, you numbskull",
        101: long_text,
        102: f"{long_text} more",
        103: "write to ann [at] example.org today",
        104: None,
        105: "",
        None: "a text without an id",
    }
    rows = [
        *(make_document(*item) for item in texts.items()),
        make_document(1, texts[1]),
    ]
    folder = write_tables(
        tmp_path, documents=rows, labels=[(n, 1, int(n % 4 == 0)) for n in range(100)]
    )

    docs_df = with_conflicting_columns(
        read_table(spark, folder, "documents"), "toxicity", "identity", "row", "ids"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, folder))
        )
    non_toxic_df, deduplicated_df, redacted_df, packed_df = results
    assert (
        non_toxic_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == docs_df.dtypes
    )

    non_toxic_ids = [n for n in range(106) if n % 4 or n == 104]
    assert [n for (n,) in rows_of(non_toxic_df, "doc_id")] == [None, 1, *non_toxic_ids]
    expected_texts = {
        n: texts[n] for n in [None, *non_toxic_ids] if n not in (102, 105)
    }
    assert rows_of(deduplicated_df, "doc_id", "text") == list(expected_texts.items())
    expected_texts[103] = "write to [EMAIL] today"
    assert rows_of(redacted_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text or "")) for n, text in expected_texts.items()
    ]
    assert rows_of(packed_df.groupBy("doc_id").sum("length")) == [
        (n, len(encode_token_ids(text))) for n, text in expected_texts.items()
    ]


def test_run_packs_only_non_toxic_deduplicated_documents(spark, tmp_path):
    rng = random.Random(17)
    texts = [
        f"{generate_random_text(rng, 20)} {'fine' if n % 4 else 'numbskull'} {generate_random_text(rng, 20)}"
        for n in range(100)
    ]
    rows = [
        make_document(*item)
        for item in enumerate(
            [*texts, texts[1].upper().replace("É", "é"), "mail ann@example.org"]
        )
    ]
    folder = write_tables(
        tmp_path, documents=rows, labels=[(n, 1, int(n % 4 == 0)) for n in range(100)]
    )
    expected_texts = {n: text for n, text in enumerate(texts) if n % 4} | {
        101: "mail [EMAIL]"
    }
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert rows_of(token_counts_df) == [
        (n, len(encode_token_ids(text))) for n, text in expected_texts.items()
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
