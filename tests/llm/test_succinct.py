"""Test that succinct data structures match plain arrays, including when memory-mapped."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.arrays import from_varints, merge_spans, to_varints
from tillroll.llm.files import mmap_arrays, write_arrays
from tillroll.llm.succinct import Bitmap, DirectCodes, EliasFano, PackedInts

deterministic_settings = settings(database=None, derandomize=True, deadline=None)
numbers = st.integers(0, 56).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits), max_size=200)
)


@deterministic_settings
@given(st.lists(numbers, max_size=5))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    sizes = np.array([len(row) for row in rows], np.int64)
    decoded, counts = from_varints(to_varints(values, sizes))
    assert (decoded.tolist(), counts.tolist()) == (values.tolist(), sizes.tolist())


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(
        np.array([20, 0, 2, 10, 31]), np.array([30, 10, 4, 12, 32])
    )
    assert list(zip(starts, ends)) == [(0, 12), (20, 30), (31, 32)]


@pytest.mark.parametrize("width", [0, 1, 7, 13, 32, 57])
def test_packed_ints_use_specified_bit_width(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 1000)
    arrays = PackedInts.build(values, width)
    assert (PackedInts(arrays)[np.arange(1000)] == values).all()
    assert arrays["words"].nbytes <= 1024 * width // 8 + 8


@pytest.mark.parametrize("size", [1, 511, 512, 5000])
def test_rank_and_select(size):
    bits = np.random.default_rng(size).random(size) < 0.3
    bitmap = Bitmap(Bitmap.build(bits))
    assert bitmap.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (True, False):
        positions = np.flatnonzero(bits == bit)
        ranks = np.arange(len(positions) // 2, len(positions))[::-1]
        assert (bitmap.select(ranks, bit) == positions[ranks]).all()


@deterministic_settings
@given(numbers, numbers)
def test_elias_fano_access_and_successor(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    sequence = EliasFano(EliasFano.build(values))
    positions, is_match = sequence.successor(targets)
    assert (sequence[np.arange(len(values))] == values).all()
    assert (positions == np.searchsorted(values, targets)).all() and (
        is_match == np.isin(targets, values)
    ).all()


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 256, 100_000))
    assert (
        8
        * sum(array.nbytes for array in EliasFano.build(values).values())
        / len(values)
        < 8 + 2.3
    )


@deterministic_settings
@given(numbers, st.sampled_from([None, (57,), (3, 5, 9, 40)]))
def test_direct_codes_support_random_access_and_range_reads(values, widths):
    values = np.array(values, np.int64)
    codes = DirectCodes(DirectCodes.build(values, widths))
    third = len(values) // 3
    assert len(codes) == len(values)
    assert (codes[np.arange(len(values))[::-1]] == values[::-1]).all()
    assert (
        codes.between(third, len(values) - third) == values[third : len(values) - third]
    ).all()


def test_direct_codes_compress_skewed_ids_and_support_mmap(tmp_path):
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 49_000)
    size = write_arrays(str(tmp_path / "ids"), DirectCodes.build(values))
    assert size < 1.2 * len(values)
    assert (
        DirectCodes(mmap_arrays(str(tmp_path / "ids")))[np.arange(len(values))]
        == values
    ).all()


def test_rejects_insufficient_bit_widths_and_invalid_array_files(tmp_path):
    with pytest.raises(ValueError, match="cannot hold"):
        DirectCodes.build(np.array([256]), (4, 4))
    (tmp_path / "other").write_bytes(b"something else entirely")
    with pytest.raises(ValueError, match="not an array file"):
        mmap_arrays(str(tmp_path / "other"))
