"""Multikey quicksort for the byte strings of one bucket (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import eight_byte_view, runs

# A digit packs up to seven bytes of a string, followed by one byte holding their count.
_DIGIT_BYTES = 7
_LEADING_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_DIGIT_BYTES + 1)], np.uint64
)
_BYTE_THRESHOLDS = np.array([1 << 8 * count for count in range(8)], np.uint64)


class ByteStrings:
    """Byte strings stored as ranges of a shared buffer."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self._windows = eight_byte_view(np.pad(data, (0, 8)), ">u8")
        self._starts, self._sizes = starts, sizes

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending sort order and each string's longest common prefix (LCP) length with its predecessor.

        Each unsorted range is partitioned three ways around a pivot digit, and only the partition equal to the
        pivot advances to the next digit. Each step is vectorised across all ranges.
        """
        order = np.arange(len(self._starts))
        positions = order.copy()
        partition_ids, depth = np.zeros((2, len(order)), np.int64)
        rng = np.random.default_rng(0)
        while len(positions):
            indices = order[positions]
            digits = self._digits(indices, depth)
            starts, sizes = runs(partition_ids)
            pivots = np.repeat(digits[starts + rng.integers(sizes)], sizes)
            equals_pivot = digits == pivots
            is_exhausted = equals_pivot & (digits.astype(np.uint8) < _DIGIT_BYTES)
            partition_ids = (
                np.repeat(3 * starts, sizes) + equals_pivot + 2 * (digits > pivots)
            )
            permutation = np.argsort(partition_ids)
            order[positions], partition_ids, depth = (
                indices[permutation],
                partition_ids[permutation],
                (depth + _DIGIT_BYTES * equals_pivot)[permutation],
            )
            sizes = runs(partition_ids)[1]
            unsorted = np.flatnonzero(
                np.repeat(sizes > 1, sizes) & ~is_exhausted[permutation]
            )
            positions = positions[unsorted]
            partition_ids = partition_ids[unsorted]
            depth = depth[unsorted]
        lcp = np.zeros(len(order), np.int64)
        lcp[1:] = self._common_prefixes(order[:-1], order[1:])
        return order, lcp

    def _digits(self, indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        n_bytes = np.minimum(self._sizes[indices] - depth, _DIGIT_BYTES)
        return self._windows[self._starts[indices] + depth] & _LEADING_BYTE_MASKS[
            n_bytes
        ] | n_bytes.astype(np.uint64)

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self._sizes[left], self._sizes[right])
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        depth = 0
        while len(active):
            difference = self._digits(left[active], depth) ^ self._digits(
                right[active], depth
            )
            lcp[active] = depth + np.minimum(
                8 - np.searchsorted(_BYTE_THRESHOLDS, difference, "right"), _DIGIT_BYTES
            )
            depth += _DIGIT_BYTES
            active = active[(difference == 0) & (max_lcp[active] > depth)]
        return np.minimum(lcp, max_lcp)
