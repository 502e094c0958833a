"""Ragged-array helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where each of a row of items starts, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return, for each element of a row of items, the item that it belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Add up consecutive groups of values; an empty group gives 0."""
    kind = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros(len(sizes), kind)
    filled = sizes > 0
    totals[filled] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][filled], dtype=kind
    )
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the runs of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct non-negative values in ascending order, and the place of each given value among them.

    Where its index fits into a value's spare bits, a plain sort does, which is several times faster.
    """
    bits = len(values).bit_length()
    if values.max(initial=0) >> (63 - bits):
        return np.unique(values, return_inverse=True)
    tagged = np.sort(values << bits | np.arange(len(values)))
    starts, sizes = runs(tagged >> bits)
    places = np.empty(len(values), np.int64)
    places[tagged & ((1 << bits) - 1)] = owners(sizes)
    return tagged[starts] >> bits, places


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a row of items into slices of at most `limit` in total size; a larger item is a slice of its own."""
    offsets, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, last)
        first = last


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal runs that half-open spans cover, in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit values, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def eight_byte_view(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """View the eight bytes from each position of `data` as one number; the last seven positions have none."""
    return np.ndarray((max(len(data) - 7, 0),), kind, data, strides=(1,))


def get_bytes_and_sizes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array without copying them, and each value's size."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets, data = values.buffers()
    kind = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offsets, kind, values.offset + len(values) + 1)[
        values.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Cut an array into binary values that hold `sizes` of its elements each."""
    offsets = pa.array(sizes_to_offsets(sizes) * data.itemsize, pa.int32())
    content = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], content]
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_varints(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Encode groups of non-negative integers at seven bits a byte; a set top bit means that more follow."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = sizes_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    places = offsets[:-1]
    while len(values):
        more = values > 127
        data[places] = values.astype(np.uint8) | (more.view(np.uint8) << 7)
        longer = np.flatnonzero(more)
        values = values[longer] >> 7
        places = places[longer] + 1
    return to_binary_array(data, np.diff(offsets[sizes_to_offsets(sizes)]))


def from_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Undo `to_varints`: return all integers and how many each binary value holds."""
    data, sizes = get_bytes_and_sizes(encoded)
    ends = np.flatnonzero(data < 128)
    padded = np.append(data, np.uint8(0))
    values = data[ends].astype(np.int64)
    longer = np.flatnonzero(padded[ends - 1] > 127)
    back = 1
    while len(longer):
        places = ends[longer] - back
        values[longer] = values[longer] << 7 | padded[places] & 127
        longer = longer[np.flatnonzero(padded[places - 1] > 127)]
        back = back + 1
    return values, np.diff(np.searchsorted(ends, sizes_to_offsets(sizes)))
