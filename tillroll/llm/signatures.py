"""Shingle sets, b-bit MinHash signatures, and index keys for finding near-duplicate candidates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    to_binary_array,
    get_bytes_and_sizes,
    mark_run_starts,
    splitmix64_mix,
    sizes_to_offsets,
    concat_ranges,
)
from tillroll.llm.words import hash_words, split_words

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct `size`-word shingles as sorted 64-bit hashes; a shorter non-empty text has one."""
    words = split_words(texts)
    # Zero-pad each text to complete a short text's only shingle and stop shingles from crossing into the next text.
    starts = sizes_to_offsets(words.sizes + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = hash_words(words.distinct)[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(size):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + padded[
            offset : offset + len(hashes)
        ]
    counts = np.maximum(words.sizes - size + 1, words.sizes > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [shingles[mark_run_starts(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class MinHashScheme:
    """Multi-index hashing scheme for signatures of `chunks` x `chunk_symbols` min-hashes (symbols) of `bits` bits.

    If two signatures differ in at most `radius` symbols, some chunk differs in at most `chunk_errors` (the
    pigeonhole principle; Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once for every way
    to omit that many symbols, which guarantees that all such pairs share a key.

    The default Hamming radius is 63 of 160 symbols. Sets with Jaccard similarity 0.75 differ in 40 symbols on
    average and exceed the radius in about 2 of 100,000 pairs; at 0.8, in fewer than 1 of 10^8. Lower thresholds
    need shorter chunks.
    """

    bits: int = 16
    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if not (1 <= self.bits <= 32 and 0 <= self.chunk_errors < self.chunk_symbols):
            raise ValueError(
                "symbols have 1 to 32 bits, and a chunk has more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def tables(self) -> np.ndarray:
        """The symbol positions that form the key of each index table."""
        key_positions = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [key_positions + chunk * self.chunk_symbols for chunk in range(self.chunks)]
        )

    @property
    def _symbol_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    def sign(self, sets: list[np.ndarray]) -> pa.BinaryArray:
        """Return the MinHash signature of each set. The signature of an empty set is not meaningful."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = (splitmix64_mix(np.concatenate(sets)) >> np.uint64(32)).astype(
            np.uint32
        )
        non_empty = sizes > 0
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.symbols, len(sets)), np.uint32)
        for row, multiplier in zip(
            min_hashes,
            splitmix64_mix(np.arange(self.symbols)).astype(np.uint32) | np.uint32(1),
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        symbols = (splitmix64_mix(min_hashes.T) >> np.uint64(64 - self.bits)).astype(
            self._symbol_type
        )
        return to_binary_array(symbols.ravel(), np.full(len(sets), self.symbols))

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        return (
            get_bytes_and_sizes(signatures)[0]
            .view(self._symbol_type)
            .reshape(-1, self.symbols)
        )

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """Return each signature's non-negative key in each table; a key modulo the table count is its table index."""
        hashes = np.zeros((len(matrix), len(self.tables)), np.uint64)
        for positions in self.tables.T:
            hashes = hashes * _HASH_MULTIPLIER + matrix[:, positions]
        keys = (
            splitmix64_mix(hashes) >> np.uint64(len(self.tables).bit_length() + 1)
        ).astype(np.int64)
        return keys * len(self.tables) + np.arange(len(self.tables))

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.count_nonzero(left != right, axis=1) <= self.radius

    def first_shared_table(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_equal = np.ascontiguousarray((left == right).T)
        return is_equal[self.tables].all(axis=1).argmax(axis=0)

    def low_bits(self, matrix: np.ndarray) -> np.ndarray:
        """Pack the three lowest bits of all symbols into 64-bit words, indexed by word, bit and signature."""
        padded = np.pad(matrix.astype(np.uint8), ((0, 0), (0, -self.symbols % 64)))
        bit_planes = np.stack(
            [
                np.packbits(padded & (1 << bit), axis=1).view(np.uint64)
                for bit in range(3)
            ]
        )
        return np.ascontiguousarray(bit_planes.transpose(2, 0, 1))

    def maybe_near(
        self, low_bits: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidate pairs using the symbols' low bits, which give a cheap lower bound on Hamming distance."""
        distance = np.zeros(len(left), np.int32)
        for plane0, plane1, plane2 in low_bits:
            mismatches = (
                plane0[left] ^ plane0[right]
                | plane1[left] ^ plane1[right]
                | plane2[left] ^ plane2[right]
            )
            distance += np.bitwise_count(mismatches)
        return distance <= self.radius
