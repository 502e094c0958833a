from __future__ import annotations

import random
from hashlib import sha256
from unittest.mock import Mock

import pytest

from tests.llm.brute_force import find_benchmark_overlaps, sliding_windows
from tests.llm.corpus import (
    assert_rows,
    documents,
    create_docs_df,
    generate_text,
    read_rows,
)
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.phrase_index import PhraseIndex
from tillroll.llm.queries import benchmark_contamination
from tillroll.session import keep


def items(spark, rows):
    return create_docs_df(spark, rows).toDF("item_id", "text")


def test_contamination_matches_brute_force(spark, tables):
    docs = documents(tables)
    overlaps = find_benchmark_overlaps(
        [text for _, text in docs], read_rows(tables, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0 and 20 * n_matched >= n_words,
        )
        for (doc_id, _), (n_words, n_matched, item_ids) in zip(docs, overlaps)
    ]
    assert_rows(benchmark_contamination(spark, tables), expected)


def test_drops_at_five_percent_overlap_and_ngrams_do_not_span_documents(spark):
    benchmark_words = [f"q{i}" for i in range(13)]
    texts = [
        " ".join(words)
        for words in (
            [generate_text(1, 247), *benchmark_words],
            [generate_text(2, 248), *benchmark_words],
            benchmark_words[:6],
            benchmark_words[6:],
        )
    ]
    docs_df = create_docs_df(spark, enumerate(texts)).coalesce(1)
    assert_rows(
        drop_contaminated(docs_df, items(spark, [(1, " ".join(benchmark_words))])),
        list(enumerate(texts))[1:],
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_on_saved_index_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcdef", k=rng.randrange(40)) for _ in range(40)]
    phrases = [rng.choices("abcdef", k=size) for size in (1, 2, 3, 4, 6, 9)]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, phrase in (
            (n, window)
            for n, words in enumerate(phrases)
            for window in sliding_windows(words, 4)
        ):
            for start in (pos for pos, word in enumerate(text) if word == phrase[0]):
                positions = iter(
                    range(start, min(start + len(phrase) + slop, len(text)))
                )
                matched_positions = [
                    next((pos for pos in positions if text[pos] == word), None)
                    for word in phrase
                ]
                if None not in matched_positions:
                    expected |= {
                        (doc_id, item_id, pos)
                        for pos in range(start, matched_positions[-1] + 1)
                    }
    built_index = PhraseIndex.build(
        create_docs_df(spark, enumerate(map(" ".join, texts))), segment_bytes=150
    )
    built_index.segments.write.parquet(str(tmp_path / "index"))
    loaded_index = PhraseIndex.open(spark, str(tmp_path / "index"))
    matches_df = loaded_index.search(
        items(spark, enumerate(map(" ".join, phrases))),
        window=4,
        slop=slop,
        block_bytes=80,
    )
    assert_rows(
        matches_df.selectExpr("doc_id", "item_id", "explode(sequence(start, end - 1))"),
        expected,
    )


def test_multi_block_search_scans_once_without_collecting_items_to_driver(
    spark, monkeypatch
):
    texts = [generate_text(seed, 20) for seed in range(6)]
    index = PhraseIndex.build(create_docs_df(spark, enumerate(texts)))
    save_spy = Mock(wraps=keep)
    benchmark_df = items(spark, enumerate(texts)).selectExpr(
        "concat('item ', item_id) AS item_id", "text"
    )
    monkeypatch.setattr(
        type(benchmark_df),
        "toArrow",
        Mock(side_effect=AssertionError("items were fetched")),
    )
    matches_df = index.search(benchmark_df, window=13, save=save_spy, block_bytes=50)
    assert save_spy.call_count == 1
    assert_rows(
        matches_df.select("doc_id", "item_id", "start", "end"),
        [(n, f"item {n}", 0, 20) for n in range(6)],
    )
