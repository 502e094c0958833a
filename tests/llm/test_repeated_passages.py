from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpus import assert_rows, documents, create_docs_df, generate_text
from tillroll.llm import repeated_passages
from tillroll.llm.queries import repeated_passage_removal
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.suffix_sort import ByteStrings


def get_removed_spans(spark, texts, length, **sizing):
    result = remove_repeated_passages(
        create_docs_df(spark, enumerate(texts)), length, **sizing
    )
    return [list(map(tuple, row.removed)) for row in sorted(result.collect())]


def test_exactly_the_repeated_bytes_go(spark, tables):
    docs, expected = documents(tables), []
    for (doc_id, text), spans in zip(
        docs, find_repeated_spans([text for _, text in docs], 400)
    ):
        data = (text or "").encode()
        kept = bytearray(data)
        for start, end in reversed(spans):
            del kept[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept),
                len(spans),
                sha256(kept).hexdigest(),
            )
        )
    assert_rows(repeated_passage_removal(spark, tables), expected)


def test_399_bytes_stay_and_matches_never_cross_documents(spark):
    short, enough, split = (
        generate_text(seed, 200)[:size] for seed, size in enumerate([399, 400, 600])
    )
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{enough}6",
        enough,
        split[:300],
        split[300:],
        split,
    ]
    assert get_removed_spans(spark, texts, 400) == [
        [],
        [],
        [(1, 401)],
        [(0, 400)],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("length, bucket_suffixes", [(8, 300), (30, 25), (100, 10)])
def test_hot_passages_are_compared_across_bucket_boundaries(
    spark, length, bucket_suffixes
):
    chance = random.Random(length)

    def noise(size):
        return "".join(chance.choices("abé", k=size))

    # Many texts share a passage that is a little too short, so the bytes around it decide.
    passage = generate_text("hot", 50)[: length - 4]
    texts = [
        noise(chance.randrange(length)) + passage + noise(chance.randrange(length))
        for _ in range(90)
    ]
    texts += ["z" * length, "y" * (length + 1)]
    assert get_removed_spans(
        spark, texts, length, bucket_suffixes=bucket_suffixes
    ) == find_repeated_spans(texts, length)


@pytest.mark.parametrize("hot_texts, sorts", [(0, 2), (200, 4)])
def test_suffixes_are_sorted_again_only_for_a_lead_that_overfills_a_bucket(
    spark, monkeypatch, hot_texts, sorts
):
    steps = []
    map_batches = repeated_passages.map_batches

    def recorded(rows, work, *arguments):
        steps.append(work.__name__)
        return map_batches(rows, work, *arguments)

    monkeypatch.setattr(repeated_passages, "map_batches", recorded)
    digests = [sha256(bytes([number])).hexdigest() for number in range(250)]
    texts = [
        digests[n] + digests[n + 1] + digests[n % 3][:50] for n in range(0, 40, 2)
    ] + [digests[45]] * 3
    texts += [
        digests[50 + n][:20] + digests[49][:39] + digests[50 + n][20:]
        for n in range(hot_texts)
    ]
    texts += [digests[48]] * hot_texts
    assert get_removed_spans(
        spark, texts, 40, bucket_suffixes=50
    ) == find_repeated_spans(texts, 40)
    assert steps.count("_search_bucket") == sorts


def test_periodic_runs_are_removed_to_the_byte(spark):
    chance = random.Random(0)
    units = ["-", "ab", "word ", "é ", "0123456789abcdefghij", generate_text("unit", 9)]
    texts = [
        "".join(unit * chance.randrange(60) for unit in chance.choices(units, k=3))
        for _ in range(25)
    ]
    texts += ["q" * 40, "r" * 41, "=" * 500_000]
    assert get_removed_spans(spark, texts, 40) == find_repeated_spans(texts, 40)


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"a" * 7]), max_size=8).map(
            b"".join
        ),
        max_size=60,
    )
)
def test_multikey_quicksort_agrees_with_sorted(values):
    sizes = np.array([len(value) for value in values], np.int64)
    order, shared = ByteStrings(
        np.frombuffer(b"".join(values), np.uint8), np.cumsum(sizes) - sizes, sizes
    ).sort()
    ordered = [values[place] for place in order]
    assert ordered == sorted(values)
    assert shared[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
