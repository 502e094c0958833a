"""Plan sequence packing from a histogram of chunk lengths: exact complements first, then best-fit decreasing.

Identical sequences are planned together, so run time and plan size depend on the capacity, not the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of chunks combined to fill a gap exactly.
_MAX_COMPLEMENT_PIECES = 3


class Pattern(NamedTuple):
    """A layout shared by `copies` sequences. `pieces` maps each chunk length to its count per sequence."""

    pieces: Counter[int]
    copies: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


class ComplementIndex:
    """The available chunks, with subset-sum tables for combinations of up to three of them.

    `_ways[k][s]` is the number of combinations of k available lengths that sum to s. A length can be used
    once per available chunk of that length, and the tables are updated as chunks are consumed.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.available[length] = count
            self._count_combinations(length, +1)

    def longest(self, limit: int) -> int:
        """Return the greatest available length up to `limit`, or 0."""
        return int(np.flatnonzero(self.available[: limit + 1]).max(initial=0))

    def take(self, chunk_counts: Mapping[int, int], copies: int = 1) -> None:
        """Consume the given chunks `copies` times; a negative value restores them."""
        for length, count in chunk_counts.items():
            remaining = self.available[length] - count * copies
            needs_update = min(remaining, _MAX_COMPLEMENT_PIECES) != min(
                self.available[length], _MAX_COMPLEMENT_PIECES
            )
            if needs_update:
                self._count_combinations(length, -1)
            self.available[length] = remaining
            if needs_update:
                self._count_combinations(length, +1)

    def take_complement(self, gap: int) -> list[int] | None:
        """Consume the fewest chunks (at most three) that fill `gap` exactly and return their lengths, or None."""
        count = next(
            (
                count
                for count in range(_MAX_COMPLEMENT_PIECES + 1)
                if self._ways[count, gap]
            ),
            None,
        )
        return None if count is None else self._take_exactly(gap, count)

    def _take_exactly(self, gap: int, count: int) -> list[int]:
        """Consume `count` chunks that sum to `gap`, preferring similar lengths to save short chunks for small gaps."""
        if not count:
            return []
        candidates = np.arange(gap // count, 0, -1)
        for length in candidates[
            (self.available[candidates] > 0)
            & (self._ways[count - 1, gap - candidates] > 0)
        ].tolist():
            self.take({length: 1})
            if self._ways[count - 1, gap - length]:
                return [length, *self._take_exactly(gap - length, count - 1)]
            self.take({length: 1}, -1)
        raise AssertionError(f"no {count} pieces add up to {gap}")

    def _count_combinations(self, length: int, sign: int) -> None:
        """Add or subtract the combinations that use `length`, ordering updates so the rows read exclude that length."""
        for size in (
            range(_MAX_COMPLEMENT_PIECES, 0, -1)
            if sign > 0
            else range(1, _MAX_COMPLEMENT_PIECES + 1)
        ):
            for n_uses in range(1, min(size, self.available[length]) + 1):
                self._ways[size, n_uses * length :] += (
                    sign * self._ways[size - n_uses, : -n_uses * length]
                )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that cover every chunk in a histogram of lengths from 1 to `capacity`."""
    index = ComplementIndex(histogram, capacity)
    patterns = []
    residuals = {}
    while max_length := index.longest(capacity):
        if chunk_counts := _take_full_sequence(index, capacity):
            extra_copies = int(
                min(
                    index.available[length] // count
                    for length, count in chunk_counts.items()
                )
            )
            index.take(chunk_counts, extra_copies)
            patterns.append(Pattern(chunk_counts, extra_copies + 1))
        else:
            residuals[max_length] = int(index.available[max_length])
            index.take({max_length: residuals[max_length]})
    return patterns + best_fit(residuals, capacity)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack by best-fit decreasing: put each chunk, longest first, into the fullest sequence that can hold it."""
    patterns: list[Pattern] = []

    def remaining_capacity(pattern: Pattern) -> int:
        return capacity - pattern.tokens

    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(patterns, length, key=remaining_capacity)
            best_pattern = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else Pattern(Counter(), count)
            )
            per_sequence = min(remaining_capacity(best_pattern) // length, count)
            n_sequences = min(best_pattern.copies, count // per_sequence)
            count -= n_sequences * per_sequence
            insort(
                patterns,
                Pattern(
                    best_pattern.pieces + Counter({length: per_sequence}), n_sequences
                ),
                key=remaining_capacity,
            )
            if best_pattern.pieces and n_sequences < best_pattern.copies:
                insort(
                    patterns,
                    Pattern(best_pattern.pieces, best_pattern.copies - n_sequences),
                    key=remaining_capacity,
                )
    return patterns


def _take_full_sequence(index: ComplementIndex, capacity: int) -> Counter[int] | None:
    """Greedily take the longest chunks that fit until the gap has an exact complement, or roll back and return None."""
    chunk_counts, gap = Counter(), capacity
    while length := index.longest(gap):
        count = int(
            min(max(gap // length - _MAX_COMPLEMENT_PIECES, 1), index.available[length])
        )
        index.take({length: count})
        chunk_counts[length] += count
        gap -= length * count
        if (complement := index.take_complement(gap)) is not None:
            return chunk_counts + Counter(complement)
    index.take(chunk_counts, -1)
    return None
