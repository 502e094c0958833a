from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.ngram_trie import Trie

VOCAB_SIZE = 3000


def uniform(ids):
    return np.full(len(ids), 1 / VOCAB_SIZE)


@pytest.fixture(scope="module")
def trigrams():
    return np.random.default_rng(0).zipf(1.3, (3, 200_000)) % VOCAB_SIZE


@pytest.fixture(scope="module")
def arrays(trigrams):
    return Trie.build(*trigrams, np.ones(trigrams.shape[1]), uniform, 0.75)


@pytest.mark.parametrize(
    "head, before", [(1, 1), (1, 2999), (40, 2), (2, 10**6), (10**6, 1)]
)
def test_probabilities_sum_to_one_for_any_context(arrays, head, before):
    log_probs = Trie(arrays).log_probabilities(
        np.full(VOCAB_SIZE, head),
        np.full(VOCAB_SIZE, before),
        np.arange(VOCAB_SIZE),
        uniform,
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=0.03)


def test_trie_uses_under_three_bytes_per_ngram(arrays, trigrams):
    ngram_count = sum(
        np.unique(trigrams[rows], axis=1).shape[1]
        for rows in ([0, 1], [0, 2], [0, 1, 2])
    )
    assert sum(array.nbytes for array in arrays.values()) < 3 * ngram_count


def test_empty_trie_falls_back_to_unigrams():
    trie = Trie(Trie.build(*np.zeros((4, 0), np.int64), uniform, 0.75))
    assert trie.log_probabilities(*np.ones((3, 2), np.int64), uniform) == pytest.approx(
        np.log10(1 / VOCAB_SIZE)
    )
