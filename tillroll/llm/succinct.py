"""Succinct integer sequences that support vectorised lookups without decompression.

Each `build` returns plain arrays for `files.write_arrays`; each class reads them, in memory or memory-mapped.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import eight_byte_view, sizes_to_offsets
from tillroll.llm.files import Arrays, flatten_with_prefixes, select_by_prefix


class PackedInts:
    """Bit-packed integers with a fixed width of 0 to 57 bits."""

    def __init__(self, arrays: Arrays):
        self.width, self.size = map(int, arrays["shape"])
        self._windows = eight_byte_view(arrays["words"].view(np.uint8), "<i8")

    @staticmethod
    def build(values: np.ndarray, width: int) -> Arrays:
        """Pack the lowest `width` bits of each value. Every 64 values fill exactly `width` words."""
        lanes = np.zeros((-(-len(values) // 64), 64), np.uint64)
        lanes.ravel()[: len(values)] = values & ((1 << width) - 1)
        words = np.zeros((width + 1, len(lanes)), "<u8")
        for lane, column in enumerate(np.ascontiguousarray(lanes.T)):
            word, shift = divmod(lane * width, 64)
            words[word] |= column << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= column >> np.uint64(64 - shift)
        return {
            "shape": np.array([width, len(values)]),
            "words": np.append(words[:width].T, np.uint64(0)),
        }

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self.width
        return self._windows[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )


class Bitmap:
    """Bit vector with a rank directory that stores the number of set bits before each 512-bit block."""

    BLOCK = 512

    def __init__(self, arrays: Arrays):
        self._words = arrays["words"]
        self._directory = arrays["directory"]

    @classmethod
    def build(cls, bits: np.ndarray) -> Arrays:
        padded = np.pad(bits, (0, cls.BLOCK - len(bits) % cls.BLOCK))
        words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = (
            np.bitwise_count(words)
            .reshape(-1, cls.BLOCK // 64)
            .sum(axis=1, dtype=np.int64)
        )
        return {"words": words, "directory": sizes_to_offsets(popcounts).astype("<u4")}

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words.view(np.uint8)[places >> 3] >> (places & 7) & 1).astype(
            bool
        )

    def between(self, start: int, end: int) -> np.ndarray:
        bits = np.unpackbits(
            self._words.view(np.uint8)[start >> 3 : (end + 7) >> 3], bitorder="little"
        )
        return bits[start & 7 :][: end - start].view(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each position, reading the directory and at most one block."""
        block = places // self.BLOCK
        words_per_block = self.BLOCK // 64
        ranks = self._directory[block].astype(np.int64)
        for offset in range(words_per_block):
            word = block * words_per_block + offset
            ranks += np.bitwise_count(self._words[word]) * (word < places >> 6)
        low_mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return ranks + np.bitwise_count(self._words[places >> 6] & low_mask)

    def select(self, ranks: np.ndarray, bit: bool = True) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given ranks, reading only the blocks they span."""
        if not len(ranks):
            return ranks
        block_ranks = (
            self._directory
            if bit
            else np.arange(len(self._directory)) * self.BLOCK - self._directory
        )
        first_block, last_block = (
            np.searchsorted(block_ranks, [ranks.min(), ranks.max()], "right") - 1
        )
        positions = np.flatnonzero(
            self.between(first_block * self.BLOCK, (last_block + 1) * self.BLOCK) == bit
        )
        return positions[ranks - block_ranks[first_block]] + first_block * self.BLOCK


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(largest / count) bits per value: low bits packed, high bits unary."""

    def __init__(self, arrays: Arrays):
        self._low = PackedInts(select_by_prefix(arrays, "low"))
        self._high = Bitmap(select_by_prefix(arrays, "high"))
        self._largest = int(arrays["largest"][0])

    @staticmethod
    def build(values: np.ndarray) -> Arrays:
        largest = int(values.max(initial=0))
        width = max((largest // max(len(values), 1)).bit_length() - 1, 0)
        high_bits = np.zeros(len(values) + (largest >> width) + 2, bool)
        high_bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        return {
            "largest": np.array([largest]),
            **flatten_with_prefixes(
                low=PackedInts.build(values, width), high=Bitmap.build(high_bits)
            ),
        }

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._high.select(places) - places - 1) << self._low.width | self._low[
            places
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it equals the target."""
        bucket = np.minimum(targets, self._largest) >> self._low.width
        remainders = targets - (bucket << self._low.width)
        boundaries = np.concatenate([bucket, bucket + 1])
        first, end = np.split(self._high.select(boundaries, bit=False) - boundaries, 2)
        last = end.copy()
        active = np.flatnonzero(first < end)
        while len(active):
            low, high = first[active], last[active]
            middle = (low + high) >> 1
            below_target = self._low[middle] < remainders[active]
            low = low + below_target * (middle + 1 - low)
            high = middle + below_target * (high - middle)
            first[active], last[active] = low, high
            active = active[low < high]
        return first, (first < end) & (self._low[first] == remainders)


class DirectCodes:
    """Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

    Each level stores one chunk of bits for every value that needs that level, plus a continuation bitmap.
    A value's index in the next level is the rank of its continuation bit, so no other value has to be decoded.
    """

    def __init__(self, arrays: Arrays):
        levels = [
            select_by_prefix(arrays, f"level{level_index}")
            for level_index in range(len(arrays["widths"]))
        ]
        self._chunks = [
            PackedInts(select_by_prefix(level, "chunks")) for level in levels
        ]
        self._continues = [
            Bitmap(select_by_prefix(level, "continues")) for level in levels[:-1]
        ]
        self._shifts = np.cumsum(arrays["widths"]).tolist()

    @classmethod
    def build(cls, values: np.ndarray, widths: tuple[int, ...] | None = None) -> Arrays:
        """Encode non-negative values, by default with the chunk widths that minimise the encoded size."""
        widths = widths or cls._best_widths(values)
        if int(values.max(initial=0)) >> sum(widths):
            raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
        levels = {}
        for level_index, width in enumerate(widths):
            level = {"chunks": PackedInts.build(values, width)}
            if level_index + 1 < len(widths):
                values = values >> width
                level["continues"] = Bitmap.build(values > 0)
                values = values[np.flatnonzero(values > 0)]
            levels[f"level{level_index}"] = flatten_with_prefixes(**level)
        return {"widths": np.array(widths), **flatten_with_prefixes(**levels)}

    def __len__(self) -> int:
        return self._chunks[0].size

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        values = self._chunks[0][places]
        active = np.arange(len(places))
        for continuation_bits, chunks, shift in zip(
            self._continues, self._chunks[1:], self._shifts
        ):
            has_next = continuation_bits[places]
            places = continuation_bits.rank(places[has_next])
            active = active[has_next]
            values[active] |= chunks[places] << shift
        return values

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values in [start, end), using only one rank query per level."""
        values = self._chunks[0][np.arange(start, end)]
        active = np.arange(end - start)
        for continuation_bits, chunks, shift in zip(
            self._continues, self._chunks[1:], self._shifts
        ):
            active = active[
                np.flatnonzero(continuation_bits.between(start, start + len(active)))
            ]
            start = int(continuation_bits.rank(np.array([start]))[0])
            values[active] |= chunks[np.arange(start, start + len(active))] << shift
        return values

    @staticmethod
    def _best_widths(values: np.ndarray) -> tuple[int, ...]:
        """Find the chunk widths that minimise the encoded size, by dynamic programming from the highest bit down."""
        n_bits = max(int(values.max(initial=0)).bit_length(), 1)
        flag_cost = 1 + 32 / Bitmap.BLOCK
        best = {n_bits: (0.0, ())}
        for start_bit in reversed(range(n_bits)):
            n_values = (
                np.count_nonzero(values >= 1 << start_bit) if start_bit else len(values)
            )
            best[start_bit] = min(
                (
                    n_values * (end_bit - start_bit + flag_cost * (end_bit < n_bits))
                    + best[end_bit][0],
                    (end_bit - start_bit, *best[end_bit][1]),
                )
                for end_bit in range(start_bit + 1, n_bits + 1)
            )
        return best[0][1]
