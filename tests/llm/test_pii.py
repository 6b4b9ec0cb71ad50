"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, read_sample_rows
from tillstar.llm import pii, queries
from tillstar.llm.pii import PII_KINDS, redact_personal_data, with_personal_data
from tillstar.llm.transducers import DEOBFUSCATION

OBFUSCATED_PII_CASES = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann dot lee AT example DOT org"),
    ("email", "ann(at)example.org"),
    ("email", "аnn＠exаmple.оrg"),
    ("email", "a​nn@exam\xadple.ﬁ"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("card", "four one one one 1111 1111 ١١١١"),
    ("phone", "＋１ five five five-zero one zero-０１９９"),
    ("phone", "+44 оne two 3456 7890"),
]
PII_FRAGMENTS = [
    *"a_@.-+ (é01",
    "@b.c",
    "1.2.",
    "256",
    "0007",
    "4111 1111 ",
    "1111-1111",
    "+1 5",
]
NON_PII_TEXTS = [
    "Meet me at noon at example.org",
    "one or two dots",
    "the dot com years",
    "v 1.2.3 and 300.1.1.1",
    "привет",
]


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_card_number(candidate: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def collect_spans_by_id(docs) -> dict:
    rows = rows_of(with_personal_data(docs), "doc_id", "personal_data")
    return {doc_id: [tuple(span.values()) for span in spans] for doc_id, spans in rows}


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25))
def test_linear_time_detectors_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in pii._detect(text)] == find_reference_spans(text)


def test_obfuscated_pii_spans_map_to_exact_source_offsets(spark):
    prefix = "🙂 ﬃ​ nine, x [dot] : "
    rows = [
        (doc_id, f"{prefix}{obfuscated}​, and so on")
        for doc_id, (_, obfuscated) in enumerate(OBFUSCATED_PII_CASES)
    ]
    expected = [
        [(kind, len(prefix), len(prefix + obfuscated), True)]
        for kind, obfuscated in OBFUSCATED_PII_CASES
    ]
    assert (
        list(collect_spans_by_id(documents(spark, rows, "personal_data")).values())
        == expected
    )


@pytest.mark.parametrize("transducer", DEOBFUSCATION)
def test_transducer_is_noop_when_cue_pattern_does_not_match(transducer):
    for text in [
        *NON_PII_TEXTS,
        *(obfuscated for _, obfuscated in OBFUSCATED_PII_CASES),
    ]:
        assert (
            re.search(transducer.cue, text, re.ASCII | re.IGNORECASE)
            or transducer(text).text == text
        )


def test_reports_both_plain_and_obfuscated_spans(spark):
    actual = collect_spans_by_id(
        documents(spark, [(1, "jоhn@example.org"), (2, "two: 192.0.2.7")])
    )
    assert actual == {
        1: [("email", 0, 16, True), ("email", 2, 16, False)],
        2: [("ip", 5, 14, False)],
    }


def test_non_pii_and_edge_case_texts_are_unchanged(spark):
    rows = [
        *enumerate([*NON_PII_TEXTS, *EDGE_CASE_TEXTS]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = documents(spark, rows, "personal_data")
    assert not any(collect_spans_by_id(docs).values())
    assert rows_of(redact_personal_data(docs)) == rows_of(docs)
    assert redact_personal_data(with_personal_data(documents(spark, []))).isEmpty()


def test_long_repetitive_texts_are_fully_scanned_in_linear_time(spark):
    rows = [
        (doc_id, fragment * 300_000 + "; ann (at) example.org")
        for doc_id, fragment in enumerate(["a", "0", " ", "a.", "@a"])
    ]
    assert collect_spans_by_id(documents(spark, rows)) == {
        doc_id: [("email", len(text) - 20, len(text), True)] for doc_id, text in rows
    }


def test_overlapping_spans_are_redacted_with_one_placeholder(spark):
    docs = documents(
        spark, [(1, "é root@192.0.2.7, +1 (555) 010-0199 or bob at example dot org.")]
    )
    assert rows_of(redact_personal_data(docs), "text") == [
        ("é [EMAIL], [PHONE] or [EMAIL].",)
    ]


def test_sample_corpus_matches_reference_regexes(spark, sample_root):
    expected = []
    for doc_id, text in read_sample_rows(
        sample_root / "sf0.01", "documents", "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert (
        rows_of(queries.personal_data_spans(spark, sample_root / "sf0.01")) == expected
    )
