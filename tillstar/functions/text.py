"""Column functions for trimming and tokenising text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    instr,
    lit,
    regexp_extract_all,
    regexp_like,
    substr,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# The code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))


def substring_from_marker(text: Column | str, marker: str) -> Column:
    """Return the substring starting at the first ``marker``, or all of ``text`` if the marker is not found."""
    return substr(text, greatest(instr(text, marker), lit(1)))


def words(text: Column | str) -> Column:
    """Tokenise ``text`` into maximal runs of Unicode letters and numbers, preserving order."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def has_words(text: Column | str) -> Column:
    return regexp_like(text, lit(_WORD_PATTERN))
