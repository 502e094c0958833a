from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import train_kneser_ney, words
from tests.llm.corpus import documents, assign_fold, create_docs_df, generate_text
from tillroll.llm.language_model import LanguageModel, LanguageModelConfig
from tillroll.llm.queries import language_model_scores
from tillroll.session import keep

# A token's score uses two or three stored log values, each quantised to 256 levels and off by at most half a step.
QUANTISATION_TOLERANCE = 0.02


def test_counts_and_scores_match_reference_model(spark, tables):
    docs = documents(tables)
    training_texts = [text for doc_id, text in docs if assign_fold(doc_id, 10)]
    unigram_counts = Counter(
        word for text in training_texts for word in [*words(text), ""]
    )
    reference_model = train_kneser_ney(training_texts)
    total_tokens = unigram_counts.total()
    expected = []
    for doc_id, text in docs:
        token_freqs = [unigram_counts[word] for word in [*words(text), ""]]
        unigram_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(unigram_counts) + 1)))
            for count in token_freqs
        )
        held_out = None if doc_id is None else assign_fold(doc_id, 10) == 0
        expected.append(
            (
                doc_id,
                held_out,
                len(token_freqs),
                sum(map(bool, token_freqs)),
                total_tokens,
                unigram_score,
                reference_model(text),
            )
        )

    def sort_key(row):
        return str(row[:4]), row[5]

    actual = sorted(
        map(tuple, language_model_scores(spark, tables).collect()), key=sort_key
    )
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:6] == (
            *expected_row[:5],
            pytest.approx(expected_row[5], rel=1e-9),
        )
        assert actual_row[6] == pytest.approx(
            expected_row[6], abs=QUANTISATION_TOLERANCE * actual_row[2]
        )


def test_reloaded_sharded_model_matches_reference_scores(spark, tmp_path):
    rng = np.random.default_rng(0)
    vocabulary = [f"w{i}" for i in range(12)]
    weights = np.array([11, *[1] * 11]) / 22
    docs_df = create_docs_df(
        spark, [(n, " ".join(rng.choice(vocabulary, 30, p=weights))) for n in range(40)]
    )
    LanguageModel.fit(
        docs_df, str(tmp_path / "model"), LanguageModelConfig(shard_tokens=100)
    )
    assert len(list((tmp_path / "model").glob("*.trie"))) == 13

    # Only w0 is frequent enough to be split across shards.
    contexts = ["w3 w0", "w0 w0", "w1 w2", "new w0", "w0 new"]
    texts = [f"{context} {word} ? ?" for context in contexts for word in vocabulary]
    model = LanguageModel(spark, str(tmp_path / "model"))
    scores = dict(
        model.score(create_docs_df(spark, enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    reference_model = train_kneser_ney([row.text for row in docs_df.collect()])
    for doc_id, text in enumerate(texts):
        assert scores[doc_id] == pytest.approx(
            reference_model(text), abs=6 * QUANTISATION_TOLERANCE
        )


@pytest.mark.parametrize("shard_tokens", [7, 100, 1 << 19])
def test_scores_are_independent_of_shard_size(spark, shard_tokens):
    # Each word after "the" occurs in a single trigram context, and most partitions of "end" receive no trigrams.
    texts = [f"a{i % 16} the b{i % 16} same end" for i in range(320)]
    model = LanguageModel.fit(
        create_docs_df(spark, enumerate(texts)),
        settings=LanguageModelConfig(shard_tokens=shard_tokens),
    )
    contexts = ["a0 the", "a1 the", "new the", "same end", "a2 end"]
    eval_texts = [
        f"{context} {word}"
        for context in contexts
        for word in ["b0", "b1", "b2", "b3", "the", "new"]
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(create_docs_df(spark, enumerate(eval_texts))).collect()
        )
    ]
    assert scores == pytest.approx(
        list(map(train_kneser_ney(texts), eval_texts)), abs=4 * QUANTISATION_TOLERANCE
    )


def test_heavily_skewed_bigram_is_counted_exactly(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_text(i % 8, 20).split())
        for i in range(30)
    ]
    model = LanguageModel.fit(
        create_docs_df(spark, enumerate(texts)),
        settings=LanguageModelConfig(shard_tokens=99),
    )
    eval_texts = [
        f"of the {word}" for word in [*generate_text(0, 20).split(), "unseen"]
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(create_docs_df(spark, enumerate(eval_texts))).collect()
        )
    ]
    assert scores == pytest.approx(
        list(map(train_kneser_ney(texts), eval_texts)), abs=4 * QUANTISATION_TOLERANCE
    )


def test_word_order_affects_score_of_unseen_text(spark):
    sentences = [generate_text(seed, 8) for seed in range(30)]
    rng = np.random.default_rng(1)
    *training_texts, unseen_text = (
        " ".join(rng.choice(sentences, 10)) for _ in range(41)
    )
    shuffled_text = " ".join(rng.permutation(unseen_text.split()))
    scores_df = LanguageModel.fit(
        create_docs_df(spark, enumerate(training_texts))
    ).score(create_docs_df(spark, [(0, unseen_text), (1, shuffled_text)]))
    original_row, shuffled_row = sorted(scores_df.collect())
    assert original_row.unigram_score == pytest.approx(shuffled_row.unigram_score)
    assert original_row.score > original_row.unigram_score > shuffled_row.score


def test_word_ids_are_independent_of_broadcast_size(spark):
    docs_df = create_docs_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 80)} {'long' * 20}")
            for doc_id in range(20)
        ],
    )
    vocabulary = LanguageModel.fit(docs_df.filter("doc_id < 15")).vocabulary
    partial_broadcast_df, full_broadcast_df = (
        vocabulary.encode(docs_df.toDF("label", "text"), keep, size).drop("row")
        for size in (5, 10**6)
    )
    assert sorted(partial_broadcast_df.collect()) == sorted(full_broadcast_df.collect())
