"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of `length` bytes. One of its first positions is chosen as its *anchor* (a minimiser)
based only on its content, so equal windows have equal anchors and most adjacent windows share one. Only suffixes
that start at anchors are sorted. Each stores the bytes of its windows in three columns: the bytes `before` the
anchor, the `lead` (the prefix of the suffix that all its windows contain), and the bytes `after` the lead.

Suffixes are hash-partitioned by lead into buckets, and each bucket is sorted to find equal windows. A hot lead,
one that would overflow a bucket, is salted across all buckets. Its suffixes are sorted again with a smaller stride
and longer leads, using range partitioning to balance the buckets even if half the corpus shares a lead. The first
and last run of a range partition may continue in an adjacent one, so they are sorted once more, until a lead is a
whole window and the boundary rows can be compared directly. Matches are never decided by hash alone.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    get_bytes_and_sizes,
    mark_run_starts,
    eight_byte_view,
    merge_spans,
    splitmix64_mix,
    sizes_to_offsets,
    owners,
    concat_ranges,
    runs,
)
from tillroll.llm.frames import DOCUMENT_KEY, join_by_document, select_keyed_texts
from tillroll.llm.suffix_sort import ByteStrings
from tillroll.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    partition_count,
    workspace,
)
from tillroll.session import keep, union_all

# A suffix covers `start` to `end` of its document. A row with null binary columns is a confirmed repeated span.
_SUFFIX_SCHEMA = "doc_id long, text_hash long, start long, end long, before binary, lead binary, after binary"
_SUFFIX_PARTS = ("before", "lead", "after")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_SCAN_BYTES = 1 << 16
_SUFFIXES_PER_BATCH = 4096
_POSITION_BITS = 31
_SAMPLES_PER_BUCKET = 100


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, **sizing_options: int
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes for each row.

    A byte is removed if it lies in a substring of `length` bytes that also occurs elsewhere, in any text.
    All occurrences are removed, including every copy in duplicate rows. Null text is treated as empty, null or
    duplicate ids do not affect the result, and other columns are ignored. `kept` is binary because a span
    boundary may fall inside a UTF-8 character.
    """
    spans_by_doc = find_repeated_spans(docs, length, **sizing_options).groupBy(
        *DOCUMENT_KEY
    )
    bounds = spans_by_doc.agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        join_by_document(select_keyed_texts(docs), bounds, "left"), _cut_out, schema
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 400, bucket_suffixes: int = 40_000, passes: int = 2
) -> DataFrame:
    """Return the document key, `start` and `end` of spans, possibly overlapping, that cover all repeated windows.

    Each task sorts about `bucket_suffixes` suffixes. The suffixes total roughly 3.5 times the size of the text,
    so the input is scanned `passes` times, shuffling one shard per scan to bound disk usage.
    """
    if length < 8:
        raise ValueError("passages must be at least 8 bytes long")
    texts, stride = select_keyed_texts(docs), min(length * 4 // 5, length - 7)
    with workspace(docs.sparkSession) as save:

        def search_buckets(
            buckets: DataFrame, stride: int, next_stride: int
        ) -> DataFrame:
            return save(
                map_batches(
                    buckets, _search_bucket, _SUFFIX_SCHEMA, length, stride, next_stride
                )
            )

        n_suffixes, hot_leads = _estimate_lead_skew(
            texts, length, stride, bucket_suffixes
        )
        n_partitions, reduced_stride = partition_count(
            n_suffixes / passes, bucket_suffixes
        ), math.isqrt(stride)
        shards = (
            map_batches(
                texts, _anchored_suffixes, _SUFFIX_SCHEMA, length, stride, n, passes
            )
            for n in range(passes)
        )
        results = [
            union_all(
                [
                    search_buckets(
                        _partition_by_lead(shard, n_partitions, hot_leads),
                        stride,
                        reduced_stride,
                    )
                    for shard in shards
                ]
            )
        ]
        for stride in (reduced_stride, 1) if hot_leads else ():
            unresolved = results[-1].filter("lead IS NOT NULL")
            n_partitions = partition_count(unresolved.count(), bucket_suffixes)
            results.append(
                search_buckets(
                    unresolved.repartitionByRange(
                        n_partitions, "lead", *DOCUMENT_KEY, "start"
                    ),
                    stride,
                    1,
                )
            )
        # Each bucket leaves at most two whole windows unresolved.
        boundary_rows = (
            results[-1]
            .filter("lead IS NOT NULL")
            .withColumn("copies", F.count("*").over(Window.partitionBy("lead")))
        )
        spans = (
            union_all(results)
            .filter("lead IS NULL")
            .unionByName(boundary_rows.filter("copies > 1").drop("copies"))
        )
        return keep(spans.drop(*_SUFFIX_PARTS).distinct())


def _estimate_lead_skew(
    texts: DataFrame, length: int, stride: int, bucket_suffixes: int
) -> tuple[int, list[int]]:
    """Return the estimated suffix count and the checksums of hot leads, which would overflow a bucket.

    There is at most one hot lead per bucket. The estimates only affect partitioning, not the results.
    """
    sample_interval = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)
    sampled_leads = map_batches(
        texts.select("text"),
        _sample_leads,
        "checksum long",
        length,
        stride,
        sample_interval,
    )
    lead_counts = sampled_leads.groupBy("checksum").agg(
        (F.count("*") * sample_interval).alias("n")
    )
    n_suffixes, hot_leads = lead_counts.agg(
        F.sum("n"),
        F.collect_list(F.when(F.col("n") > bucket_suffixes, F.col("checksum"))),
    ).first()
    return n_suffixes or 0, hot_leads


def _partition_by_lead(
    suffixes: DataFrame, n_partitions: int, hot_leads: list[int]
) -> DataFrame:
    """Hash-partition suffixes by lead. Rows with a hot or null lead are salted and flagged as `spread`."""
    flagged = suffixes.withColumn(
        "spread", F.isnull("lead") | F.crc32("lead").isin(hot_leads)
    )
    return flagged.repartition(
        n_partitions,
        "lead",
        F.when(F.col("spread"), F.xxhash64(*DOCUMENT_KEY, "start")),
    )


def _find_minimisers(data: np.ndarray, count: int, stride: int) -> np.ndarray:
    """For each of the first `count` windows, return the minimum (hash, position) of its first `stride` byte 8-grams."""
    minimisers = np.empty(count, np.int64)
    for offset in range(0, count, _SCAN_BYTES):
        ngrams = eight_byte_view(data)[
            offset : min(offset + _SCAN_BYTES, count) + stride - 1
        ]
        packed = (splitmix64_mix(ngrams) >> np.uint64(32)).view(
            np.int64
        ) << _POSITION_BITS | np.arange(offset, offset + len(ngrams))
        covered = 1
        while step := min(covered, stride - covered):
            packed = np.minimum(packed[:-step], packed[step:])
            covered = covered + step
        minimisers[offset : offset + _SCAN_BYTES] = packed
    return minimisers


def _find_anchors(
    data: np.ndarray, sizes: np.ndarray, length: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position and hash, and the start offsets of its first and last windows."""
    n_windows = len(data) - length + 1
    if n_windows <= 0:
        return tuple(np.zeros((4, 0), np.int64))
    minimisers = _find_minimisers(data, n_windows, stride)
    # Windows that start at or after a text's limit would cross into the next text.
    ends = np.cumsum(sizes)
    limits = np.maximum(ends - length + 1, ends - sizes)
    boundaries = np.union1d(
        np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1,
        np.concatenate([ends - sizes, limits, [n_windows]]),
    )
    run_starts = boundaries[:-1]
    run_ends = boundaries[1:]
    in_bounds = run_starts < limits[np.searchsorted(ends, run_starts, "right")]
    hashes, positions = np.divmod(
        minimisers[run_starts[in_bounds]], 1 << _POSITION_BITS
    )
    return positions, hashes, run_starts[in_bounds], run_ends[in_bounds] - 1


def _find_suffix_boundaries(
    data: np.ndarray, sizes: np.ndarray, length: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the boundaries of each suffix's three parts, its hash, and whether it equals the previous suffix.

    Periodic text has an anchor in every period. Its consecutive duplicate suffixes are detected without sorting.
    """
    anchors, hashes, first, last = _find_anchors(data, sizes, length, stride)
    boundaries = np.stack(
        [first, anchors, anchors + length - stride + 1, last + length]
    )
    content = data.tobytes()
    equals_previous = ~mark_run_starts(hashes, anchors - first, last - first)
    candidates = np.flatnonzero(equals_previous)
    comparisons = zip(
        first[candidates - 1], first[candidates], (last - first + length)[candidates]
    )
    equals_previous[candidates] = [
        content.startswith(content[start : start + size], prev_start)
        for prev_start, start, size in comparisons
    ]
    return boundaries, hashes, equals_previous


def _sample_leads(batches: Batches, length: int, stride: int, every: int) -> Batches:
    """Sample suffixes with probability 1 / `every` and yield the checksums of their leads."""
    for batch in split_batches(batches, limit=1 << 20):
        data, sizes = get_bytes_and_sizes(batch["text"])
        boundaries, _, equals_previous = _find_suffix_boundaries(
            data, sizes, length, stride
        )
        is_sampled = ~equals_previous & (
            np.random.default_rng(len(data)).integers(every, size=len(equals_previous))
            == 0
        )
        checksums = [
            zlib.crc32(data[start:end])
            for start, end in zip(boundaries[1, is_sampled], boundaries[2, is_sampled])
        ]
        yield pa.record_batch({"checksum": pa.array(checksums, pa.int64())})


def _anchored_suffixes(
    batches: Batches, length: int, stride: int, share: int, shares: int
) -> Batches:
    for batch in split_batches(batches, limit=1 << 20):
        (data, sizes), keys = get_bytes_and_sizes(batch["text"]), batch.select(
            DOCUMENT_KEY
        )
        boundaries, hashes, equals_previous = _find_suffix_boundaries(
            data, sizes, length, stride
        )
        doc_offsets = sizes_to_offsets(sizes)
        in_shard = hashes % shares == share
        doc_indices = np.searchsorted(doc_offsets, boundaries[0], "right") - 1
        starts = boundaries[0] - doc_offsets[doc_indices]
        ends = boundaries[3] - doc_offsets[doc_indices]
        needs_sort = in_shard & ~equals_previous
        yield from _build_suffix_batches(
            keys.take(doc_indices[needs_sort]),
            starts[needs_sort],
            data,
            boundaries[:, needs_sort],
        )
        is_repeated = in_shard & (equals_previous | np.roll(equals_previous, -1))
        first, run_lengths = runs(is_repeated, doc_indices)
        first, last = (
            first[is_repeated[first]],
            (first + run_lengths - 1)[is_repeated[first]],
        )
        yield _build_span_batch(
            keys.take(doc_indices[first]), starts[first], ends[last]
        )


def _build_suffix_batches(
    keys: pa.RecordBatch, starts: np.ndarray, data: np.ndarray, boundaries: np.ndarray
) -> Batches:
    """Yield batches of suffix rows, slicing each row's three parts from `data` at its four `boundaries`."""
    content = data.tobytes()
    for offset in range(0, len(starts), _SUFFIXES_PER_BATCH):
        row_slice = slice(offset, offset + _SUFFIXES_PER_BATCH)
        batch_boundaries = boundaries[:, row_slice].tolist()
        parts = [
            pa.array(
                [content[a:b] for a, b in zip(*batch_boundaries[n : n + 2])],
                pa.binary(),
            )
            for n in range(len(_SUFFIX_PARTS))
        ]
        yield _rows(
            keys[row_slice],
            starts[row_slice],
            starts[row_slice] + boundaries[3, row_slice] - boundaries[0, row_slice],
            parts,
        )


def _rows(
    keys: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, parts: list[pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*keys.columns, starts, ends, *parts],
        names=[*DOCUMENT_KEY, "start", "end", *_SUFFIX_PARTS],
    )


def _build_span_batch(
    keys: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return _rows(
        keys, starts, ends, [pa.nulls(len(keys), pa.binary())] * len(_SUFFIX_PARTS)
    )


def _concat_suffix_parts(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the three parts with their concatenated `bytes` and the offset of the `anchor` within them."""
    content = pc.binary_join_element_wise(
        *suffixes.select(_SUFFIX_PARTS).columns, pa.scalar(b"", suffixes["lead"].type)
    )
    with_anchor = suffixes.drop_columns(["end", *_SUFFIX_PARTS]).append_column(
        "anchor", pc.binary_length(suffixes["before"])
    )
    return with_anchor.append_column("bytes", content)


def _search_bucket(
    batches: Batches, length: int, stride: int, next_stride: int
) -> Batches:
    """Yield the spans that repeat within a bucket, and the unresolved suffixes that may match in another bucket.

    Unresolved suffixes are those flagged as `spread` or, in a range partition, those with the first or last lead.
    They are re-anchored with `next_stride`.
    """
    suffix_batches = []
    for batch in batches:
        if batch["lead"].null_count:
            confirmed_spans = batch.filter(batch["lead"].is_null())
            yield _build_span_batch(
                confirmed_spans.select(DOCUMENT_KEY),
                confirmed_spans["start"],
                confirmed_spans["end"],
            )
            batch = batch.filter(batch["lead"].is_valid())
        suffix_batches.append(_concat_suffix_parts(batch))
    if not any(map(len, suffix_batches)):
        return
    bucket = pa.concat_batches(suffix_batches)
    del suffix_batches
    bucket, duplicate_spans = _deduplicate_suffixes(bucket)
    yield duplicate_spans
    (data, sizes), anchor_offsets = get_bytes_and_sizes(bucket["bytes"]), bucket[
        "anchor"
    ].to_numpy().astype(np.int64)
    anchors = sizes_to_offsets(sizes)[:-1] + anchor_offsets
    order, lcp = ByteStrings(data, anchors, sizes - anchor_offsets).sort()
    run_ids = np.cumsum(lcp < length - stride + 1)

    has_shared_lead = np.bincount(run_ids)[run_ids] > 1
    candidates = order[has_shared_lead]
    reversed_prefixes = ByteStrings(
        data[::-1], len(data) - anchors[candidates], anchor_offsets[candidates]
    )
    min_lookback, max_lookback = _find_repeated_windows(
        lcp[has_shared_lead], *reversed_prefixes.sort(), length, stride
    )
    is_repeated = max_lookback >= 0
    candidates = candidates[is_repeated]
    doc_anchors = bucket["start"].to_numpy()[candidates] + anchor_offsets[candidates]
    keys = bucket.select(DOCUMENT_KEY).take(candidates)
    yield _build_span_batch(
        keys,
        doc_anchors - max_lookback[is_repeated],
        doc_anchors - min_lookback[is_repeated] + length,
    )
    if "spread" in bucket.column_names:
        unresolved = bucket.filter(bucket["spread"])
    else:
        unresolved = bucket.take(
            order[(run_ids == run_ids[0]) | (run_ids == run_ids[-1])]
        )
    yield from _reanchor_suffixes(unresolved, length, next_stride)


def _deduplicate_suffixes(
    bucket: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the deduplicated bucket and the full spans of all duplicate suffixes, which are the slowest to sort."""
    content_ids = (
        pc.dictionary_encode(bucket["bytes"]).indices.to_numpy().astype(np.int64)
    )
    dedup_keys = content_ids << _POSITION_BITS | bucket["anchor"].to_numpy()
    _, first_indices, group_ids, counts = np.unique(
        dedup_keys, return_index=True, return_inverse=True, return_counts=True
    )
    duplicates = np.flatnonzero(counts[group_ids] > 1)
    starts = bucket["start"].to_numpy()[duplicates]
    sizes = get_bytes_and_sizes(bucket["bytes"])[1][duplicates]
    spans = _build_span_batch(
        bucket.select(DOCUMENT_KEY).take(duplicates), starts, starts + sizes
    )
    return bucket.take(first_indices) if len(duplicates) else bucket, spans


def _find_repeated_windows(
    forward_lcp: np.ndarray,
    backward_order: np.ndarray,
    backward_lcp: np.ndarray,
    length: int,
    stride: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum lookback of each sorted suffix's repeated windows, or -1 if it has none.

    Two windows that start `lookback` bytes before their anchors are equal if their suffixes have a common prefix
    of `length - lookback` bytes and the `lookback` bytes before the anchors also match.
    """
    n_suffixes = len(forward_lcp)
    min_lookback, max_lookback = np.full((2, n_suffixes), -1)
    backward_rank = np.argsort(backward_order)
    # The set of matching suffix pairs only changes at these lookbacks.
    breakpoints = np.union1d(
        np.append(length - forward_lcp, [0, stride - 1]), backward_lcp
    )
    for lookback in breakpoints[breakpoints < stride].tolist():
        forward_groups = np.cumsum(forward_lcp < length - lookback)
        backward_groups = np.cumsum(backward_lcp < lookback)
        group_keys = forward_groups * (n_suffixes + 1) + backward_groups[backward_rank]
        order = np.argsort(group_keys)
        sizes = runs(group_keys[order])[1]
        repeated = order[np.repeat(sizes > 1, sizes)]
        max_lookback[repeated] = lookback
        min_lookback[repeated[min_lookback[repeated] < 0]] = lookback
    return min_lookback, max_lookback


def _reanchor_suffixes(suffixes: pa.RecordBatch, length: int, stride: int) -> Batches:
    """Reassign each suffix's windows to anchors `stride` bytes apart."""
    (data, sizes), max_lookback = get_bytes_and_sizes(suffixes["bytes"]), suffixes[
        "anchor"
    ].to_numpy().astype(np.int64)
    min_lookback = length - (sizes - max_lookback)
    counts = max_lookback // stride - min_lookback // stride + 1
    source_rows = owners(counts)
    shifts = concat_ranges(min_lookback // stride, counts) * stride
    anchors = max_lookback[source_rows] - shifts
    local_starts = np.maximum(anchors - stride + 1, 0)
    local_ends = np.minimum(anchors + length, sizes[source_rows])
    boundaries = (
        np.stack([local_starts, anchors, anchors + length - stride + 1, local_ends])
        + sizes_to_offsets(sizes)[source_rows]
    )
    starts = suffixes["start"].to_numpy()[source_rows] + local_starts
    return _build_suffix_batches(
        suffixes.select(DOCUMENT_KEY).take(source_rows), starts, data, boundaries
    )


def _cut_out(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        data, sizes = get_bytes_and_sizes(batch["text"])
        # Leave a one-byte gap after each text so spans from different texts are never merged.
        doc_offsets = sizes_to_offsets(sizes + 1)
        shift = np.repeat(
            doc_offsets[:-1], batch["starts"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = merge_spans(
            *(batch[name].flatten().to_numpy() + shift for name in ("starts", "ends"))
        )
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
            ["start", "end"],
        )
        removed = pa.ListArray.from_arrays(
            np.searchsorted(starts, doc_offsets).astype(np.int32), spans, _SPANS_TYPE
        )
        remaining_sizes = sizes - np.bincount(
            doc_indices, ends - starts, len(sizes)
        ).astype(np.int64)
        remaining_bytes = to_binary_array(
            np.delete(data, concat_ranges(starts - doc_indices, ends - starts)),
            remaining_sizes,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": removed,
                "kept": remaining_bytes,
            }
        )
