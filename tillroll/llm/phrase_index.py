"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each row of its Parquet table is a *segment* with the terms and the
delta-encoded postings of a few megabytes of text. A frequent word is thus spread over all segments, and neither
building nor searching shuffles postings. Executors write the queries to size-bounded phrase files, which every
segment memory-maps one at a time, so a single index scan answers any number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    get_bytes_and_sizes,
    from_varints,
    merge_spans,
    sizes_to_offsets,
    owners,
    concat_ranges,
    slices,
    to_varints,
)
from tillroll.llm.files import mmap_arrays, write_arrays
from tillroll.llm.frames import select_keyed_texts, text_bytes
from tillroll.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    split_batches,
    iter_groups,
    map_batches,
    map_groups,
    create_output_folder,
    partition_count,
)
from tillroll.llm.words import NOT_ALPHANUMERIC, split_words
from tillroll.session import Save, keep

_SEGMENT_SCHEMA = (
    "doc_id array<long>, text_hash array<long>, n_words array<long>, "
    "terms binary, term_sizes binary, frequencies binary, postings binary"
)
_MAX_CANDIDATES_PER_BATCH = 1 << 19
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class PhraseIndex:
    """A positional index of words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Every row is a document keyed by `segment` and `slot`, so ids may be null or duplicated. A null text has no words.
    """

    def __init__(self, segments: DataFrame):
        self.segments = segments

    @classmethod
    def build(
        cls, docs: DataFrame, save: Save = keep, segment_bytes: int = BLOCK_BYTES
    ) -> PhraseIndex:
        """Index every word of every `text`; `save` persists the segments and returns the persisted DataFrame."""
        segments = map_batches(
            select_keyed_texts(docs), _invert, _SEGMENT_SCHEMA, segment_bytes
        )
        return cls(
            save(segments.withColumn("segment", F.monotonically_increasing_id()))
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Open an index whose `segments` were written as Parquet."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return `segment`, `slot`, `doc_id`, `text_hash` and `n_words` of all documents, without reading postings."""
        explode_expr = (
            "posexplode(arrays_zip(doc_id, text_hash, n_words)) AS (slot, doc)"
        )
        return self.segments.selectExpr("segment", explode_expr).select(
            "segment", "slot", "doc.*"
        )

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        save: Save = keep,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Search for the phrases of each item's `text`; return `segment`, `slot`, `doc_id`, `item_id`, `start`, `end`.

        Phrases are sliding windows of `window` words; if the item is shorter or `window` is unset, it is one phrase.
        A phrase matches where its words occur in order with at most `slop` intervening words in total. Positions
        are word offsets, `end` is exclusive, and overlapping or adjacent matches of the same item are merged.
        """
        items = items.select("item_id", text_bytes().alias("text")).distinct()
        item_id_type = items.schema["item_id"].dataType.simpleString()
        schema = f"segment long, slot int, doc_id long, item_id {item_id_type}, start long, end long"
        files = _PhraseFiles.write(items, window, block_bytes)
        return save(
            map_batches(self.segments.drop("text_hash"), _search, schema, files, slop)
        )


class _Phrases(NamedTuple):
    """Phrases as slices (`starts`, `sizes`) of `codes`, the words of all items dictionary-encoded against `terms`."""

    item_ids: pa.Array
    terms: pa.Array
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int | None) -> _Phrases:
        words = split_words(items["text"], NOT_ALPHANUMERIC)
        sizes = np.minimum(words.sizes, window) if window else words.sizes
        phrase_counts = np.where(sizes > 0, words.sizes - sizes + 1, 0)
        starts = concat_ranges(sizes_to_offsets(words.sizes)[:-1], phrase_counts)
        item_indices = owners(phrase_counts)
        return cls(
            items["item_id"],
            words.distinct,
            words.codes,
            item_indices,
            starts,
            sizes[item_indices],
        )


class _PhraseFiles(NamedTuple):
    """Phrases hash-partitioned into `n_files` files. Empty files are written too, so a missing file is an error."""

    folder: str
    n_files: int

    @classmethod
    def write(
        cls, items: DataFrame, window: int | None, block_bytes: int
    ) -> _PhraseFiles:
        n_files = partition_count(
            items.agg(F.sum(F.length("text") + 16)).first()[0], block_bytes
        )
        files = cls(create_output_folder(items.sparkSession, None, "phrases"), n_files)
        partitioned = items.withColumn(
            "file", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_files))
        )
        padded = partitioned.unionByName(
            items.sparkSession.range(n_files).toDF("file"), allowMissingColumns=True
        )
        file_sizes = map_groups(
            padded, "file", _write_phrases, "n_bytes long", files, window
        )
        file_sizes.write.save(format="noop", mode="append")
        return files

    def path(self, file_index: int) -> str:
        return f"{self.folder}/phrases-{file_index:08d}.bin"

    def store(self, file_index: int, phrases: _Phrases) -> int:
        serialised = phrases._replace(
            item_ids=_serialise_array(phrases.item_ids),
            terms=_serialise_array(phrases.terms),
        )
        return write_arrays(self.path(file_index), serialised._asdict())

    def load(self, file_index: int) -> _Phrases:
        serialised = _Phrases(**mmap_arrays(self.path(file_index)))
        return serialised._replace(
            item_ids=_deserialise_array(serialised.item_ids),
            terms=_deserialise_array(serialised.terms),
        )


def _serialise_array(values: pa.Array) -> np.ndarray:
    batch = pa.record_batch({"values": values})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return np.frombuffer(sink.getvalue(), np.uint8)


def _deserialise_array(data: np.ndarray) -> pa.Array:
    return pa.ipc.open_stream(pa.py_buffer(data)).read_next_batch()["values"]


class _Postings:
    """One segment's postings for the query terms, as sorted (term, position) keys."""

    def __init__(
        self,
        terms: pa.Array,
        frequencies: np.ndarray,
        all_deltas: np.ndarray,
        query_terms: pa.Array,
    ):
        term_indices = pc.index_in(query_terms, terms).fill_null(len(terms)).to_numpy()
        self.frequencies = frequencies[term_indices]
        self._starts = sizes_to_offsets(self.frequencies)[:-1]
        deltas = all_deltas[
            concat_ranges(sizes_to_offsets(frequencies)[term_indices], self.frequencies)
        ]
        prefix_sums = sizes_to_offsets(deltas)
        term = owners(self.frequencies)
        keys = (
            term << _POSITION_BITS | prefix_sums[1:] - prefix_sums[self._starts][term]
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self._keys[concat_ranges(self._starts[terms], self.frequencies[terms])]
            & _POSITION_MASK
        )

    def distance_to_next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, or a very large value if none exists."""
        keys = (terms.astype(np.int64) << _POSITION_BITS) + positions
        return self._keys[np.searchsorted(self._keys, keys)] - keys


def _invert(batches: Batches, segment_bytes: int) -> Batches:
    for block in split_batches(batches, limit=segment_bytes):
        words = split_words(block["text"], NOT_ALPHANUMERIC)
        positions = (
            np.sort(
                words.codes.astype(np.int64) << _POSITION_BITS
                | np.arange(len(words.codes))
            )
            & _POSITION_MASK
        )
        frequencies = np.bincount(words.codes)
        deltas = np.diff(positions, prepend=0)
        term_starts = sizes_to_offsets(frequencies)[:-1]
        deltas[term_starts] = positions[term_starts]
        term_bytes, term_sizes = get_bytes_and_sizes(words.distinct)
        doc_columns = {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_words": words.sizes,
        }
        varint_columns = {
            "term_sizes": term_sizes,
            "frequencies": frequencies,
            "postings": deltas,
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(block)], values)
                    for name, values in doc_columns.items()
                },
                "terms": to_binary_array(term_bytes, np.array([len(term_bytes)])),
                **{
                    name: to_varints(values, np.array([len(values)]))
                    for name, values in varint_columns.items()
                },
            }
        )


def _write_phrases(
    batches: Batches, files: _PhraseFiles, window: int | None
) -> Batches:
    for file_index, file_batches in iter_groups(batches, "file"):
        items = pa.concat_batches(list(file_batches))
        phrases = _Phrases.of(items.filter(items["text"].is_valid()), window)
        yield pa.record_batch({"n_bytes": [files.store(file_index, phrases)]})


def _search(batches: Batches, files: _PhraseFiles, slop: int) -> Batches:
    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        terms = to_binary_array(
            get_bytes_and_sizes(segment["terms"])[0],
            from_varints(segment["term_sizes"])[0],
        )
        frequencies = np.append(from_varints(segment["frequencies"])[0], 0)
        deltas = from_varints(segment["postings"])[0]
        for phrases in map(files.load, range(files.n_files)):
            yield _match_phrases(
                segment,
                _Postings(terms, frequencies, deltas, phrases.terms),
                phrases,
                slop,
            )


def _match_phrases(
    segment: pa.RecordBatch, postings: _Postings, phrases: _Phrases, slop: int
) -> pa.RecordBatch:
    doc_offsets = sizes_to_offsets(segment["n_words"].flatten().to_numpy())
    # Give each item its own offset range and leave a gap after each document, so spans never merge across either.
    padded_offsets = doc_offsets + np.arange(len(doc_offsets))
    starts, ends = np.zeros((2, 0), np.int64)
    for phrase, start, end in _find_occurrences(postings, phrases, slop):
        slot = np.searchsorted(doc_offsets, start, "right") - 1
        shift = (phrases.items[phrase] << _POSITION_BITS) + slot
        within_doc = end <= doc_offsets[slot + 1]
        start = (start + shift)[within_doc]
        end = (end + shift)[within_doc]
        starts, ends = merge_spans(np.append(starts, start), np.append(ends, end))
    slot = np.searchsorted(padded_offsets, starts & _POSITION_MASK, "right") - 1
    return pa.record_batch(
        {
            "segment": pa.repeat(segment["segment"][0], len(slot)),
            "slot": slot.astype(np.int32),
            "doc_id": segment["doc_id"].flatten().take(slot),
            "item_id": phrases.item_ids.take(starts >> _POSITION_BITS),
            "start": (starts & _POSITION_MASK) - padded_offsets[slot],
            "end": (ends & _POSITION_MASK) - padded_offsets[slot],
        }
    )


def _find_occurrences(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (phrase, start, end) arrays, processing phrases of equal length in batches to bound memory use."""
    cumulative_missing = sizes_to_offsets(postings.frequencies[phrases.codes] == 0)
    candidates = np.flatnonzero(
        cumulative_missing[phrases.starts + phrases.sizes]
        == cumulative_missing[phrases.starts]
    )
    for size in np.unique(phrases.sizes[candidates]):
        size_group = candidates[phrases.sizes[candidates] == size]
        for batch in np.array_split(
            size_group, len(size_group) * size // _MAX_CANDIDATES_PER_BATCH + 1
        ):
            terms = phrases.codes[phrases.starts[batch, None] + np.arange(size)]
            for chunk in slices(
                postings.frequencies[terms].min(axis=1) * (slop + 1),
                _MAX_CANDIDATES_PER_BATCH,
            ):
                phrase, start, end = _filter_ordered_matches(
                    postings,
                    terms[chunk],
                    *_intersect_postings(postings, terms[chunk], slop),
                    slop,
                )
                yield batch[chunk][phrase], start, end


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect the offset-adjusted posting lists, rarest term first, and return candidate (phrase, start) pairs."""
    frequency_order = np.argsort(postings.frequencies[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
    phrase = owners(postings.frequencies[rarest_terms])
    starts = (postings.positions(rarest_terms) - frequency_order[phrase, 0])[
        :, None
    ] - np.arange(slop + 1)
    phrase = np.repeat(phrase, slop + 1)[starts.ravel() >= 0]
    start = starts[starts >= 0]
    for offsets in frequency_order.T[1:]:
        offset = offsets[phrase]
        within_slop = (
            postings.distance_to_next(terms[phrase, offset], start + offset) <= slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]
    return phrase, start


def _filter_ordered_matches(
    postings: _Postings,
    terms: np.ndarray,
    phrase: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Return the candidates whose terms occur in order within `slop`, each with its earliest end position."""
    if not slop:
        return phrase, start, start + terms.shape[1]
    skipped = np.zeros(len(start), np.int64)
    for offset in range(terms.shape[1]):
        gap = postings.distance_to_next(terms[phrase, offset], start + offset + skipped)
        within_slop = gap <= (slop - skipped if offset else 0)
        phrase = phrase[within_slop]
        start = start[within_slop]
        skipped = skipped[within_slop] + gap[within_slop]
    return phrase, start, start + terms.shape[1] + skipped
