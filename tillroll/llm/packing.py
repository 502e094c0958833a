"""Pack tokenised documents into training sequences, splitting only documents that exceed the capacity.

The packing plan is global but needs only the histogram of chunk lengths. Each chunk is then assigned a slot by
its rank among chunks of the same length, so the chunks themselves are never collected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import to_binary_array, owners, concat_ranges
from tillroll.llm.frames import DOCUMENT_KEY, select_keyed_texts, rank_within_group
from tillroll.llm.packing_plan import Pattern, plan_sequences
from tillroll.llm.tasks import Batches, split_batches, map_batches
from tillroll.llm.tokens import encoder_for, broadcast_tokenizer
from tillroll.session import keep, create_local_dataframe

_CHUNK_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids binary"
)
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def tokenise_and_chunk(
    docs: DataFrame, capacity: int, *, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenise each `text`, append `end_id` and split the result into chunks of at most `capacity` tokens.

    Returns the document key, `piece` (0-based chunk index), `start`, `length` and `ids` (little-endian uint32).
    Every row is a document, even if its id is null or duplicated. A null or empty text yields only `end_id`.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    return map_batches(
        select_keyed_texts(docs),
        _cut,
        _CHUNK_SCHEMA,
        tokenizer_broadcast,
        end_id,
        capacity,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` (both 0-based, without gaps), replacing columns of those names.

    Other columns are preserved, so drop `ids` first if only the layout is needed. Chunks of equal length are ordered
    deterministically by key. Empty input gives no rows; a length outside 1 to `capacity` raises `ValueError`.
    """
    chunks = keep(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = create_local_dataframe(
        chunks.sparkSession,
        _pattern_rank_ranges(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    join_condition = F.expr(
        "row.length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    ranked = rank_within_group(
        chunks,
        "length",
        *DOCUMENT_KEY,
        "piece",
        largest=max(histogram.values(), default=0),
    )
    return ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, plus its chunks' `offsets` and `doc_ids` for attention masking."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, cast('' AS binary), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def _pattern_rank_ranges(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield slot rows that assign each pattern a rank range for every chunk length it uses."""
    next_rank, sequence_id = Counter(), 0
    for chunk_counts, copies in patterns:
        offset = 0
        for length, count in sorted(chunk_counts.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, sequence_id, count, offset
            next_rank[length] += count * copies
            offset += length * count
        sequence_id += copies


def _cut(
    batches: Batches, tokenizer: Broadcast[str], end_id: int, capacity: int
) -> Batches:
    for block in split_batches(batches):
        token_ids, token_counts = encoder_for(tokenizer.value).encode(
            block["text"], end_id
        )
        chunk_counts = -(-token_counts // capacity)
        doc_index, chunk_index = owners(chunk_counts), concat_ranges(0, chunk_counts)
        lengths = np.minimum(token_counts[doc_index] - chunk_index * capacity, capacity)
        columns = {
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * capacity,
            "length": lengths,
        }
        keys = {name: block[name].take(doc_index) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**keys, **columns, "ids": to_binary_array(token_ids, lengths)}
        )
