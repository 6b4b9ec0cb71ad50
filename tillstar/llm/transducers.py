"""Deobfuscate text while tracking each character's offset in the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

#: Maps Cyrillic letters, Greek letters, dashes and full stops to their ASCII homoglyphs.
_HOMOGLYPH_MAP = {
    **dict(
        zip(
            "авеѕіјкмнорстухАВЕЅІЈКМНОРСТУХ",
            "abesijkmhopctyxABESIJKMHOPCTYX",
            strict=True,
        )
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("·。", "."),
}
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_NOT_LATIN = "[^\x00-\x7f\xc0-ɏ]"
_DIGIT_WORD = rf"\b(?:{'|'.join(_DIGIT_WORDS)})\b"
_OPEN, _CLOSE = r"[\[({<] {0,3}", r" {0,3}[\])}>]"
_OBFUSCATED_DOT = rf"(?: {{0,3}}{_OPEN}(?:dot|\.){_CLOSE} {{0,3}}|\b dot \b)"
_OBFUSCATED_AT = rf"(?: {{0,3}}{_OPEN}(?:at|@){_CLOSE} {{0,3}}|\b @ \b)"
#: A bare "at" is an ordinary word, so only match it when followed by an obfuscated domain.
_BARE_AT = rf"\b at (?=[a-z0-9-]{{1,63}}{_OBFUSCATED_DOT})"


@dataclass(frozen=True)
class RewriteResult:
    """Output of one transducer. Each edit records a replacement as (start, end, source_start, source_end)."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced the characters in ``[start, end)``."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_count = bisect_right(self.edits, position, key=itemgetter(0))
        _, end, source_start, source_end = (
            self.edits[edit_count - 1] if edit_count else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern``. ``cue`` is an RE2 prefilter that must match every text ``pattern`` does."""

    pattern: str
    replacement: Callable[[str], str]
    cue: str

    def __call__(self, source: str) -> RewriteResult:
        edits, shift = [], 0

        def replace_match(match: re.Match) -> str:
            nonlocal shift
            replacement, (start, end) = self.replacement(match[0]), match.span()
            # A one-to-one character substitution preserves offsets, so no edit is recorded.
            if (len(replacement), end - start) != (1, 1):
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
            return replacement

        return RewriteResult(
            re.sub(self.pattern, replace_match, source, flags=re.ASCII | re.IGNORECASE),
            edits,
        )


class CharacterTransducer(Transducer):
    """Single-character transducer that looks up each distinct character once and translates most in one pass."""

    def __call__(self, source: str) -> RewriteResult:
        distinct_chars = "".join(set(source))
        replacements = {
            char: self.replacement(char)
            for char in re.findall(self.pattern, distinct_chars)
        }
        length_changing_chars = "".join(
            sorted(
                char
                for char, replacement in replacements.items()
                if len(replacement) != 1
            )
        )
        translation_table = {
            ord(char): replacements.get(char, char)
            for char in distinct_chars
            if char not in length_changing_chars
        }
        translated = source.translate(translation_table)
        if not length_changing_chars:
            return RewriteResult(translated, [])
        return Transducer(
            f"[{re.escape(length_changing_chars)}]", self.replacement, self.cue
        )(translated)


@lru_cache(maxsize=2**16)
def _normalize_homoglyph(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized if normalized.isascii() else character


def _word_to_digit(word: str) -> str:
    return str(_DIGIT_WORDS.index(word.rstrip(" -").lower()))


def _deobfuscate_symbol(disguise: str) -> str:
    return "." if "." in disguise or "dot" in disguise.lower() else "@"


#: Normalizes homoglyphs, full-width and stylized forms and Unicode digits to ASCII, and removes invisible characters.
HOMOGLYPHS = CharacterTransducer(_NOT_LATIN, _normalize_homoglyph, cue=_NOT_LATIN)
#: "one nine two" becomes "192".
SPELLED_DIGITS = Transducer(
    rf"{_DIGIT_WORD}(?:[ -](?={_DIGIT_WORD}))?", _word_to_digit, cue=_DIGIT_WORD
)
#: "ann [at] example dot org" becomes "ann@example.org".
AT_AND_DOT = Transducer(
    f"{_OBFUSCATED_AT}|{_BARE_AT}|{_OBFUSCATED_DOT}",
    _deobfuscate_symbol,
    cue=f"{_OBFUSCATED_AT}|{_OBFUSCATED_DOT}",
)

DEOBFUSCATION = (HOMOGLYPHS, SPELLED_DIGITS, AT_AND_DOT)
