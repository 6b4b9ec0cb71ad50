"""Detect and redact PII in text: email addresses, IPv4 addresses, card numbers and phone numbers, even if obfuscated.

The detectors run on the original text, and again after transducers have deobfuscated it. Matches from the second pass
are mapped back through the transducers, so all span offsets refer to the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from tillstar.llm.tasks import ship_package
from tillstar.llm.transducers import DEOBFUSCATION, Transducer

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

# The patterns never rescan a run of characters, so matching takes linear time even on long runs.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def with_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = DEOBFUSCATION
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in ``text``, ordered by ``PII_KINDS`` and then by position.

    Each span has a ``kind``, ``start`` and ``end`` in code points (end exclusive), and a ``disguised`` flag for
    obfuscated matches. The plain spans of a kind are its leftmost non-overlapping matches; spans of different kinds may
    overlap. An obfuscated span is included unless a plain span of the same kind contains it. A null or empty text has
    no spans, texts are never truncated, and rows are processed independently. An existing ``personal_data`` column is
    replaced, other columns are preserved, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan(texts, transducers)], _SPANS_TYPE)

    return docs.withColumn("personal_data", detect_pii("text"))


def redact_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = DEOBFUSCATION
) -> DataFrame:
    """Replace each span that ``with_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. No rows are dropped. Texts without PII (including
    nulls) and all other columns are unchanged, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact(text, spans) if spans else None
            for text, spans in _scan(texts, transducers)
        ]
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn("text", coalesce(redact_pii("text"), "text"))


def _scan(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> Iterator[tuple[str, list[_Span]]]:
    cue_pattern = "|".join(transducer.cue for transducer in transducers)
    has_cue = pc.match_substring_regex(texts, cue_pattern, ignore_case=True).to_pylist()
    has_at_or_digit = pc.match_substring_regex(texts, "[@0-9]").to_pylist()
    for value, may_be_obfuscated, may_be_plain in zip(
        texts, has_cue, has_at_or_digit, strict=True
    ):
        text = value.as_py() or ""
        spans = list(_detect(text)) if may_be_plain else []
        if may_be_obfuscated:
            spans = _drop_contained_spans(
                [*spans, *_detect_obfuscated(text, transducers)]
            )
        yield text, spans


def _detect(text: str) -> Iterator[_Span]:
    yield from _detect_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            _Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _detect_obfuscated(
    source: str, transducers: Sequence[Transducer]
) -> Iterator[_Span]:
    text, steps = source, []
    for transducer in transducers:
        steps.append(transducer(text))
        text = steps[-1].text
    for kind, start, end, _ in _detect(text) if text != source else ():
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        yield _Span(kind, start, end, disguised=True)


def _drop_contained_spans(spans: list[_Span]) -> list[_Span]:
    filtered_spans = []
    plain_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(spans, key=lambda span: (span.start, span.disguised)):
        if not span.disguised:
            plain_end_by_kind[span.kind] = span.end
        if not span.disguised or span.end > plain_end_by_kind[span.kind]:
            filtered_spans.append(span)
    return sorted(filtered_spans, key=lambda span: PII_KINDS.index(span.kind))


def _detect_emails(text: str) -> Iterator[_Span]:
    """Match each domain and extend it left over the local part, stopping at the previous address or at sign."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield _Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = candidate.replace(" ", "").replace("-", "")
    if not 16 <= len(digits) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (luhn_doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 8 <= sum(map(str.isdigit, candidate)) <= 15


def _redact(text: str, spans: list[_Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
