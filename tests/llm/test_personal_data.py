"""PII detection and redaction tests. All addresses and numbers are synthetic."""

from __future__ import annotations

import time
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import find_plain_pii_spans
from tests.llm.corpus import assert_rows, documents, create_docs_df
from tillroll.llm.deobfuscation import PII_PREFILTER_PATTERN
from tillroll.llm.personal_data import PII_KINDS, redact_personal_data, find_pii_spans
from tillroll.llm.queries import personal_data_spans

OBFUSCATED_PII = [
    ("email", "ann.lee [at] example [dot] org"),
    ("email", "ann(at)mail.example.org"),
    ("email", "ann dot lee at example dot co dot uk"),
    ("email", "ann AT example.org"),
    ("email", "ann AT example DOT org"),
    ("email", "ann @ example . org"),
    ("email", "ann_at_example_dot_org"),
    ("email", "аnn@exаmple.оrg"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "ann​@​example.org"),
    ("email", "oﬃce {at} example.org"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "one nine two dot zero dot two dot four four"),
    ("ip", "192 dot 0 dot 2 dot seven"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "𝟜𝟙𝟙𝟙–1111–1111–١١١١"),
    ("phone", "plus one five five five zero one zero two zero three zero"),
    ("phone", "+1 (five five five) 010-2030"),
    ("phone", "+49 drei null eins zwei drei vier fünf sechs"),
    ("phone", "+1 555 010 2 zero 30"),
]


def test_plain_pii_spans_match_reference_patterns(spark, tables):
    expected = []
    for doc_id, text in documents(tables):
        spans = find_plain_pii_spans(text)
        serialised = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (doc_id, *counts, sha256(serialised.encode()).hexdigest(), serialised)
        )
    assert_rows(personal_data_spans(spark, tables), expected)


@settings(database=None, derandomize=True, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (_0😀", "1.", "256", "4111", "1111", "b.c", "x@y.z", "+1555"]
        ),
        max_size=24,
    )
)
def test_linear_search_matches_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == find_plain_pii_spans(text)


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    text = f"😀 ﬁrst​, see: {disguise}; that is all."
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text)
        if span.disguised
    ] == [(kind, disguise)]
    assert pc.match_substring_regex(pa.array([disguise]), PII_PREFILTER_PATTERN)[
        0
    ].as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. Or at home.",
        "Read more at example.org today",
        "one two three, go",
        "She came at eight on the dot and left.",
        "Call +1 555 010 2030 one evening",
        "un 4111111111111111 de",
    ],
)
def test_prose_is_not_flagged_as_obfuscated_pii(text):
    assert not any(span.disguised for span in find_pii_spans(text))


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "@a", "+1", "one ", " at a", "a dot ", "( ", "a-at-"]
)
def test_long_repetitions_take_linear_time(piece):
    start_time = time.process_time()
    find_pii_spans(piece * 60_000 + "@")
    assert time.process_time() - start_time < 5


def test_redacts_all_spans_and_preserves_rows_without_pii(spark):
    texts = [None, "", "plain", "jоhn@example.org, 10.0.0.1 or ann at example dot org."]
    redacted_df = redact_personal_data(create_docs_df(spark, enumerate(texts)))
    assert_rows(
        redacted_df, enumerate([None, "", "plain", "[EMAIL], [IP] or [EMAIL]."])
    )
