"""Strict parsing of CSV records and field values.

Spark's CSV reader applies a schema by position, and its casts accept padding and partial dates. Column order varies
between source files, and any value that does not exactly match its type must fail the load.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_utc_timestamp,
    transform,
    when,
)

from tillstar.contract import Field

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "integer": r"[+-]?\d+",
    "decimal": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields. Backslashes are literals, not escape characters."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def is_single_record(text: Column) -> Column:
    """Check whether every line break in ``text`` is inside a properly quoted field."""
    return concat(lit(","), text).rlike(
        rf"\A(?:,(?:{_QUOTED_FIELD_PATTERN}|[^,\n]*+))++\r?\z"
    )


def toggles_quoting(line: Column) -> Column:
    """Check whether a physical line toggles the quote state by opening or closing a multiline quoted field.

    An isolated quote in the middle of a field, as in ``12" pizza``, does neither and is ignored.
    """
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    boundary_quote_count = regexp_count(line, lit(r'(?<![^,"])"|"(?![^,"\r])'))
    return (quote_count % 2 == 1) & (boundary_quote_count % 2 == 1)


def typed(text: Column, field: Field, time_zone: str) -> Column:
    """Strictly cast ``text`` to the field's type, returning null if it cannot be parsed.

    Timestamps are parsed as local times in ``time_zone``. DST gaps and overlaps use the offset before the transition.
    """
    if field.type == "string":
        return text
    if field.type == "timestamp":
        value = to_utc_timestamp(
            concat(text, lit("Z")).try_cast("timestamp"), time_zone
        )
    else:
        value = text.try_cast(field.sql_type)
    return when(text.rlike(rf"\A{_TYPE_PATTERNS[field.type]}\z"), value)


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
