"""Detect and redact plain or obfuscated PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is searched in its original form and again after `deobfuscation`; additional matches are mapped back
to source offsets. This takes one pass without a shuffle and is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.deobfuscation import PII_PREFILTER_PATTERN, NormalisedText
from tillroll.llm.frames import valid_utf8_text
from tillroll.llm.tasks import prepare_executors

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

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match, with offsets in code points and an exclusive `end`."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame, output_col: str = "spans") -> DataFrame:
    """Add `output_col`, an array of (`kind`, `start`, `end`, `disguised`) structs ordered by start, kind and end.

    Detection uses only `text`, so null ids, duplicate rows and empty tables need no special handling. A null
    text has no spans. Other columns are preserved, but an existing `output_col` is replaced.
    """
    prepare_executors(docs.sparkSession)
    return docs.withColumn(
        output_col,
        F.arrow_udf(_find_spans_in_texts, from_arrow_type(_SPANS_TYPE))(
            valid_utf8_text()
        ),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`; overlapping spans share the first one's.

    Null texts, texts without PII and all other columns are left unchanged.
    """
    prepare_executors(docs.sparkSession)
    return docs.withColumn(
        "text",
        F.coalesce(F.arrow_udf(_redact_texts, "string")(valid_utf8_text()), "text"),
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, including those detected only after normalisation."""
    spans = list(_find_plain_spans(text))
    normalised = NormalisedText(text)
    if normalised.text != text:
        normalised_spans = _find_plain_spans(normalised.text)
        source_spans = {
            Span(span.kind, *normalised.source_span(span.start, span.end))
            for span in normalised_spans
        }
        spans += [
            span._replace(disguised=True) for span in source_spans.difference(spans)
        ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches. A match that fails validation is dropped, not shortened."""
    yield from _find_email_spans(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, since a forward search is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for texts that may contain PII, ruling out the rest with one fast regex scan."""
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
    ).to_pylist():
        yield index, texts[index].as_py()


def _find_spans_in_texts(texts: pa.Array) -> pa.Array:
    spans_by_index = {
        index: find_pii_spans(text) for index, text in _prefilter_texts(texts)
    }
    return pa.array(
        [spans_by_index.get(index, ()) for index in range(len(texts))], _SPANS_TYPE
    )


def _redact_texts(texts: pa.Array) -> pa.Array:
    """Return the redacted texts, and null for those that need no change."""
    redacted: list[str | None] = [None] * len(texts)
    for index, text in _prefilter_texts(texts):
        parts, cursor = [], 0
        for span in find_pii_spans(text):
            if span.start >= cursor:
                parts += (text[cursor : span.start], f"[{span.kind.upper()}]")
            cursor = max(cursor, span.end)
        if parts:
            redacted[index] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())
