"""Transducers that deobfuscate identifiers while tracking each character's source offset.

A transducer scans a text and yields edits from left to right. Normalisation applies several in sequence, and any
span of the output can be mapped back through all of them to a span of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

# An edit is (start, end, replacement).
Edits = Iterator[tuple[int, int, str]]

# Maps Cyrillic letters, Greek letters and punctuation marks to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(
        zip("аеіјкорсѕухԁһАВЕІЈКМНОРСЅТУХ", "aeijkopcsyxdhABEIJKMHOPCSTYX", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−·。", "-----..", strict=True)),
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# TLDs, besides two-letter country codes, that mark "name at host dot tld" as an email address rather than prose.
_COMMON_TLDS = "com|org|net|edu|gov|mil|int|info|biz|name|dev|app|example|test"


def _bracketed_pattern(inner: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?:{inner}) ?[\])}}>] {{0,2}}"


_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)
_DOT_PATTERN = _bracketed_pattern(r"dot|punkt|point|punto|\.") + "| dot |_dot_|-dot-"
_AT_PATTERN = (
    _bracketed_pattern("at|arroba|arobase|@") + "|_at_|-at-| @ ?|@ |(?-i: AT )"
)
_SEPARATOR_PATTERN = rf"(?:{_DOT_PATTERN}|[ ,.()-]{{1,3}})"
_TLD_PATTERN = rf"(?:{_COMMON_TLDS}|[a-z]{{2}})\b"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"

_NON_LATIN_RE = re.compile("[^\x00-\x7fÀ-ž]")
_DIGIT_WORD_RE = re.compile(
    rf"(?i)\b({_DIGIT_NAME_PATTERN})\b(?:(?:,? |-)(?=(?:{_DIGIT_NAME_PATTERN})\b))?"
)
_NUMBER_RE = re.compile(
    rf"(?i)\b(?:{_DIGIT_NAME_PATTERN}|[0-9]++)(?:{_SEPARATOR_PATTERN}(?:{_DIGIT_NAME_PATTERN}|[0-9]++)\b){{2,}}+"
)
_PLUS_SIGN_RE = re.compile(
    rf"(?i)(?:\bplus ?|{_bracketed_pattern('plus').removeprefix(' {0,2}')})(?=[0-9])"
)
_AT_SIGN_RE = re.compile(
    rf"(?i)(?<=[a-z0-9])(?:(?:{_AT_PATTERN})(?=(?:{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}|\.| \. )){{1,8}}{_TLD_PATTERN})"
    rf"| at (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN})(?:{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}|\.)){{0,8}}{_TLD_PATTERN}))"
)
_DOT_SIGN_RE = re.compile(rf"(?i)(?<=[a-z0-9])(?:{_DOT_PATTERN}| \. )(?=[a-z0-9])")

# RE2 prefilter that matches every text in which normalisation could reveal an identifier.
PII_PREFILTER_PATTERN = rf"(?i)[0-9@]|[^\x00-\x7fÀ-ž]|{_DOT_PATTERN}|{_AT_PATTERN}|\b(?:{_DIGIT_NAME_PATTERN})(?:{_SEPARATOR_PATTERN}(?:{_DIGIT_NAME_PATTERN})){{2}}"


def fold_homoglyphs(text: str) -> Edits:
    """Fold full-width and styled characters, non-Latin digits and homoglyphs to ASCII; drop invisible characters."""
    for match in _NON_LATIN_RE.finditer(text):
        if (folded := _fold_to_ascii(match[0])) is not None:
            yield match.start(), match.end(), folded


def read_spelled_digits(text: str) -> Edits:
    """Convert spelled-out digits to numerals within numbers of three or more parts.

    A single digit word at either end of a number, as in "+1 555 010 2030 one evening", is left as prose.
    """
    for number in _NUMBER_RE.finditer(text):
        words = list(_DIGIT_WORD_RE.finditer(text, *number.span()))
        is_lone_boundary_word = len(words) == 1 and words[0][0] in (
            number[0].split(" ")[0],
            number[0].split(" ")[-1],
        )
        if not is_lone_boundary_word or _DOT_SIGN_RE.search(number[0]):
            yield from (
                (*word.span(), _DIGIT_BY_NAME.get(word[1].lower(), word[0]))
                for word in words
            )


def _make_replacer(
    pattern: re.Pattern[str], replacement: str
) -> Callable[[str], Edits]:
    return lambda text: (
        (*match.span(), replacement) for match in pattern.finditer(text)
    )


# Detecting "at" relies on the obfuscated dots that follow it, so it must be replaced before they are.
NORMALISATION_STEPS = (
    fold_homoglyphs,
    read_spelled_digits,
    _make_replacer(_PLUS_SIGN_RE, "+"),
    _make_replacer(_AT_SIGN_RE, "@"),
    _make_replacer(_DOT_SIGN_RE, "."),
)


class NormalisedText:
    """Normalised `text` with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text = source
        # Per transducer and edit: (output start, output end, input start, input end).
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in NORMALISATION_STEPS:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text to its span in the source."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Edits) -> None:
        parts, alignment = [], [(0, 0, 0, 0)]
        for start, end, replacement in edits:
            _, output_offset, _, input_offset = alignment[-1]
            parts += (self.text[input_offset:start], replacement)
            output_offset += start - input_offset
            alignment.append(
                (output_offset, output_offset + len(replacement), start, end)
            )
        if parts:
            self.text = "".join(parts) + self.text[alignment[-1][3] :]
            self._alignments.append(alignment)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], offset: int
) -> tuple[int, int]:
    _, output_end, start, end = alignment[
        bisect_right(alignment, offset, key=lambda edit: edit[0]) - 1
    ]
    return (
        (start, end)
        if offset < output_end
        else (end + offset - output_end, end + offset - output_end + 1)
    )


@cache
def _fold_to_ascii(character: str) -> str | None:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else None
