"""One shard of a trigram model, stored as an Elias-Fano trie (based on Pibiri and Venturini, 2017).

For the trigram `u v w`, the first trie level is keyed by the middle word v, called the *head*. Each head stores

    followers   w, with log P(w | v)
    contexts    u, with the back-off weight of `u v`
      trigrams  w, with log P(w | u v)

The last level stores w as its rank among the followers of v, which is far smaller than its id.
Probabilities are interpolated Kneser-Ney estimates, quantised to one byte.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import mark_run_starts, distinct, sizes_to_offsets, runs
from tillroll.llm.files import Arrays, flatten_with_prefixes, select_by_prefix
from tillroll.llm.succinct import EliasFano

UnigramFn = Callable[[np.ndarray], np.ndarray]

ABSENT = -1


class Bigrams(NamedTuple):
    """Global follower counts for heads that hold only one partition of their word's trigrams. Duplicates are allowed.

    `counts` are continuation counts, `totals` is their sum over all followers of the word, and `sizes` is the
    number of followers.
    """

    heads: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray


_NO_BIGRAMS = Bigrams(*np.zeros((5, 0), np.int64))


def deduplicate_children(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (parent, word) pairs in ascending order, and the index of each input pair among them."""
    word_bits = int(words.max(initial=0)).bit_length()
    if parents.max(initial=0) >> (63 - word_bits):
        raise OverflowError(
            "a parent and a word must fit into 63 bits: use smaller shards"
        )
    pairs, inverse = distinct(parents << word_bits | words)
    return pairs >> word_bits, pairs & ((1 << word_bits) - 1), inverse


class _QuantisedLogs:
    """Log10 values quantised to 256 evenly spaced levels between their minimum and maximum."""

    def __init__(self, arrays: Arrays):
        self._codes = arrays["codes"]
        self._steps = arrays["steps"]

    @staticmethod
    def build(values: np.ndarray) -> Arrays:
        logs = np.log10(values)
        low, high = (logs.min(), logs.max()) if len(logs) else (0.0, 0.0)
        codes = np.rint((logs - low) * (255 / (high - low or 1))).astype(np.uint8)
        return {"codes": codes, "steps": np.linspace(low, high, 256)}

    def __getitem__(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's dequantised log value, or 0 for an absent node."""
        return (
            self._steps[self._codes[nodes]] * (nodes != ABSENT)
            if len(self._codes)
            else np.zeros(len(nodes))
        )


class _TrieLevel:
    """The sorted children of all parents at one trie level.

    Each parent's word ids are offset past those of earlier parents, so both pointers and words are monotonic.
    """

    def __init__(self, arrays: Arrays):
        self._pointers = EliasFano(select_by_prefix(arrays, "pointers"))
        self._words = EliasFano(select_by_prefix(arrays, "words"))
        self.logs = _QuantisedLogs(select_by_prefix(arrays, "values"))

    @staticmethod
    def build(
        parents: np.ndarray, words: np.ndarray, values: np.ndarray, n_parents: int = 0
    ) -> Arrays:
        sizes = np.bincount(parents, minlength=n_parents)
        pointers = sizes_to_offsets(sizes)
        base_offsets = sizes_to_offsets(
            np.append(0, words + 1)[pointers[1:]] * (sizes > 0)
        )
        encoded_words = EliasFano.build(np.append(0, base_offsets[parents] + words + 1))
        return flatten_with_prefixes(
            pointers=EliasFano.build(pointers),
            words=encoded_words,
            values=_QuantisedLogs.build(values),
        )

    def find(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and sibling rank of each (parent, word) pair, both ABSENT if it is not found."""
        valid_indices = np.flatnonzero((parents != ABSENT) & (words != ABSENT))
        parent, word, inverse = deduplicate_children(
            parents[valid_indices], words[valid_indices]
        )
        starts, sizes = runs(parent)
        child_start = self._pointers[parent[starts]]
        child_end = self._pointers[parent[starts] + 1]
        successor, is_exact = self._words.successor(
            np.repeat(self._words[child_start], sizes) + word + 1
        )
        found = is_exact & (successor <= np.repeat(child_end, sizes))
        nodes, ranks = np.full((2, len(parents)), ABSENT)
        nodes[valid_indices] = np.where(found, successor - 1, ABSENT)[inverse]
        ranks[valid_indices] = np.where(
            found, successor - 1 - np.repeat(child_start, sizes), ABSENT
        )[inverse]
        return nodes, ranks


class Trie:
    def __init__(self, arrays: Arrays):
        self._heads = EliasFano(select_by_prefix(arrays, "heads"))
        self._head_weights = _QuantisedLogs(select_by_prefix(arrays, "weights"))
        self._followers = _TrieLevel(select_by_prefix(arrays, "followers"))
        self._contexts = _TrieLevel(select_by_prefix(arrays, "contexts"))
        self._trigrams = _TrieLevel(select_by_prefix(arrays, "trigrams"))

    @staticmethod
    def build(
        heads: np.ndarray,
        prev_words: np.ndarray,
        next_words: np.ndarray,
        counts: np.ndarray,
        unigram_fn: UnigramFn,
        discount: float,
        global_bigrams: Bigrams = _NO_BIGRAMS,
    ) -> Arrays:
        """Estimate and encode the model from all trigrams of the given heads. Counts of duplicate trigrams are summed.

        A head listed in `global_bigrams` takes its bigram counts from there, so all its followers must be listed too.
        """
        head_keys, head = distinct(np.append(heads, global_bigrams.heads))
        head, global_head = np.split(head, [len(heads)])
        context_head, context_word, context = deduplicate_children(head, prev_words)
        trigram_context, trigram_word, trigram = deduplicate_children(
            context, next_words
        )
        trigram_head = context_head[trigram_context]
        pairs = np.append(trigram_head, global_head), np.append(
            trigram_word, global_bigrams.words
        )
        follower_head, follower_word, follower = deduplicate_children(*pairs)
        follower, global_follower = np.split(follower, [len(trigram_head)])

        continuation_counts = np.bincount(follower, minlength=len(follower_head))
        totals, sizes = _aggregate_by_parent(follower_head, continuation_counts)
        continuation_counts[global_follower] = global_bigrams.counts
        totals[global_head], sizes[global_head] = (
            global_bigrams.totals,
            global_bigrams.sizes,
        )
        unigram_probs = unigram_fn(follower_word)
        bigram_probs, head_weights = _interpolate(
            follower_head, continuation_counts, totals, sizes, unigram_probs, discount
        )
        counts = np.bincount(trigram, counts)
        totals, sizes = _aggregate_by_parent(trigram_context, counts)
        trigram_probs, context_weights = _interpolate(
            trigram_context, counts, totals, sizes, bigram_probs[follower], discount
        )
        ranks = follower - np.flatnonzero(mark_run_starts(follower_head))[trigram_head]
        return flatten_with_prefixes(
            heads=EliasFano.build(head_keys),
            weights=_QuantisedLogs.build(head_weights),
            followers=_TrieLevel.build(follower_head, follower_word, bigram_probs),
            contexts=_TrieLevel.build(
                context_head, context_word, context_weights, len(head_keys)
            ),
            trigrams=_TrieLevel.build(trigram_context, ranks, trigram_probs),
        )

    def log_probabilities(
        self,
        heads: np.ndarray,
        prev_words: np.ndarray,
        next_words: np.ndarray,
        unigram_fn: UnigramFn,
        relative: np.ndarray | bool = False,
    ) -> np.ndarray:
        """Return log10 P(next word | previous word, head), backing off to the longest stored n-gram.

        Where `relative` is true, log10 P(next word | head) is subtracted, so the result only requires the followers
        that occur in the stored trigrams.
        """
        head_keys, head = distinct(heads)
        head_index, found = self._heads.successor(head_keys)
        head = np.where(found, head_index, ABSENT)[head]
        follower, rank = self._followers.find(head, next_words)
        context, _ = self._contexts.find(head, prev_words)
        trigram, _ = self._trigrams.find(context, rank)
        bigram_log_probs = self._followers.logs[follower]
        unseen = np.flatnonzero(follower == ABSENT)
        bigram_log_probs[unseen] = self._head_weights[head[unseen]] + np.log10(
            unigram_fn(next_words[unseen])
        )
        log_probs = np.where(
            trigram != ABSENT,
            self._trigrams.logs[trigram],
            self._contexts.logs[context] + bigram_log_probs,
        )
        return log_probs - bigram_log_probs * relative


def _aggregate_by_parent(
    parents: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each parent's summed counts and its number of children."""
    return np.bincount(parents, counts), np.bincount(parents)


def _interpolate(
    parents: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    sizes: np.ndarray,
    lower_order_probs: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, ...]:
    """Return the children's discounted, interpolated probabilities and each parent's back-off weight."""
    weights = discount * sizes / totals
    return (counts - discount) / totals[parents] + weights[
        parents
    ] * lower_order_probs, weights
