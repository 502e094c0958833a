"""Brute-force reference implementations of the operators. They share no code with the operators under test."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

Texts = Sequence[str | None]


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def terms(text: str | None) -> list[str]:
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sliding_windows(items: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + size])
        for start in range(max(len(items) - size + 1, bool(items)))
    ]


def find_connected_components(texts: Texts, min_jaccard_pct: int = 75) -> list[int]:
    """Return, for each text, the smallest index in its connected component of near duplicates."""
    shingle_sets = [set(sliding_windows(words(text), 5)) for text in texts]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    component_ids = list(range(len(texts)))
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        low, high = sorted((component_ids[left], component_ids[right]))
        if low != high and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= min_jaccard_pct * len(shingle_sets[left] | shingle_sets[right]):
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def find_repeated_spans(texts: Texts, length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by `length`-byte substrings that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[start : start + length])
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    spans_per_text = []
    for data in encoded:
        spans = []
        for start in range(len(data) - length + 1):
            if hash_counts[hash(data[start : start + length])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        spans_per_text.append(spans)
    return spans_per_text


def find_benchmark_overlaps(
    texts: Texts, benchmark: Sequence[tuple], ngram_size: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return (word count, number of words covered by benchmark n-grams, matched item ids) for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in sliding_windows(terms(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    overlaps = []
    for text in map(terms, texts):
        matched_positions, item_ids = set(), set()
        for ngram_size in ngram_sizes:
            for start in range(len(text) - ngram_size + 1):
                if (
                    ngram := tuple(text[start : start + ngram_size])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids |= item_ids_by_ngram[ngram]
        overlaps.append(
            (len(text), len(matched_positions), sorted(map(str, item_ids - {None})))
        )
    return overlaps


def find_plain_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(extract_digits(str(digit * (1 + i % 2))))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = (
        (pii_type, match, is_valid)
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (pii_type, *match.span())
        for pii_type, match, is_valid in matches
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def trigrams(text: str | None) -> list[tuple[str, ...]]:
    return sliding_windows(["", "", *words(text), ""], 3)


def train_kneser_ney(
    training_texts: Texts, discount: float = 0.75
) -> Callable[[str | None], float]:
    """Return a function that computes a text's log10 probability under an interpolated trigram model."""
    trigram_counts = Counter(
        trigram for text in training_texts for trigram in trigrams(text)
    )
    unigram_counts = Counter()
    counts_by_context = defaultdict(Counter)
    for (w1, w2, w3), count in trigram_counts.items():
        unigram_counts[w3] += count
        counts_by_context[w1, w2][w3] += count
        counts_by_context[(w2,)][w3] += 1
    context_totals = {
        context: next_word_counts.total()
        for context, next_word_counts in counts_by_context.items()
    }
    denominator = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)

    def probability(context: tuple[str, ...], word: str) -> float:
        if not context:
            return (unigram_counts[word] + 0.1) / denominator
        lower_order_prob = probability(context[1:], word)
        if context not in context_totals:
            return lower_order_prob
        next_word_counts = counts_by_context[context]
        return (
            max(next_word_counts[word] - discount, 0)
            + discount * len(next_word_counts) * lower_order_prob
        ) / context_totals[context]

    return lambda text: sum(
        math.log10(probability(trigram[:2], trigram[2])) for trigram in trigrams(text)
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    free_per_bin: list[int] = []
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free in free_per_bin):
            free_per_bin.append(capacity)
        free_per_bin[
            free_per_bin.index(min(free for free in free_per_bin if free >= length))
        ] -= length
    return len(free_per_bin)


def get_sequence_lengths(chunks: Sequence) -> list[int]:
    """Return the token count of each packed sequence, asserting that its chunks are contiguous."""
    lengths = []
    sorted_chunks = sorted(chunks, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_chunks in groupby(sorted_chunks, lambda row: row.sequence_id):
        lengths.append(0)
        for chunk in sequence_chunks:
            assert chunk.offset == lengths[-1]
            lengths[-1] += chunk.length
    return lengths
