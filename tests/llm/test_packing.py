from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import best_fit_decreasing, get_sequence_lengths
from tests.llm.corpus import (
    documents,
    create_docs_df,
    ids_crc32,
    encode_reference_ids,
    generate_text,
)
from tillroll.llm.packing import assemble_sequences, tokenise_and_chunk, pack_chunks
from tillroll.llm.packing_plan import ComplementIndex, best_fit, plan_sequences
from tillroll.llm.queries import packed_pieces

deterministic_settings = settings(database=None, derandomize=True, deadline=None)


def test_packs_each_chunk_once_and_is_no_worse_than_best_fit(spark, tables):
    expected = Counter()
    for doc_id, text in documents(tables):
        ids = encode_reference_ids(text, 0)
        for chunk_idx, start in enumerate(range(0, len(ids), 2048)):
            expected[
                doc_id,
                chunk_idx,
                start,
                len(ids[start : start + 2048]),
                ids_crc32(ids[start : start + 2048]),
            ] += 1
    chunks = packed_pieces(spark, tables).collect()
    assert Counter(row[:5] for row in chunks) == expected
    sequence_lengths = get_sequence_lengths(chunks)
    assert max(sequence_lengths, default=0) <= 2048
    assert len(sequence_lengths) <= best_fit_decreasing(
        [row.length for row in chunks], 2048
    )


def test_sequences_preserve_document_token_ids(spark):
    texts = [generate_text(i, 1 + i % 9) for i in range(60)] + [""] * 30
    packed_df = pack_chunks(
        tokenise_and_chunk(create_docs_df(spark, enumerate(texts)), 64, end_id=0), 64
    )
    ids_by_doc = {}
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        ids_by_doc |= {
            doc_id: ids.tolist() for doc_id, ids in zip(sequence.doc_ids, chunks)
        }
    assert ids_by_doc == {
        doc_id: encode_reference_ids(text, 0) for doc_id, text in enumerate(texts)
    }


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_chunks(
            tokenise_and_chunk(
                create_docs_df(spark, [(1, generate_text(0, 20))]), 64, end_id=0
            ),
            4,
        )


@deterministic_settings
@given(
    st.lists(st.integers(1, 20), max_size=14), st.lists(st.integers(1, 40), max_size=6)
)
def test_index_finds_complement_whenever_one_exists(lengths, gaps):
    index = ComplementIndex(Counter(lengths), 40)
    for gap in gaps:
        exact_fits = [
            combo
            for size in (1, 2, 3)
            for combo in combinations(lengths, size)
            if sum(combo) == gap
        ]
        complement = index.take_complement(gap)
        assert (complement and (len(complement), sum(complement))) == (
            (len(exact_fits[0]), gap) if exact_fits else None
        )
        for length in complement or []:
            lengths.remove(length)


@deterministic_settings
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 12)))
def test_plan_uses_each_chunk_exactly_once(histogram):
    patterns = plan_sequences(histogram, 50)
    used = Counter()
    for pattern in patterns:
        assert pattern.copies > 0 and 0 < pattern.tokens <= 50
        used.update(
            {length: count * pattern.copies for length, count in pattern.pieces.items()}
        )
    assert used == histogram
    assert sum(
        pattern.copies for pattern in best_fit(histogram, 50)
    ) == best_fit_decreasing(list(used.elements()), 50)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert [
        sum(p.copies for p in planner(histogram, 100))
        for planner in (plan_sequences, best_fit)
    ] == [9, 11]


def test_trillion_token_plan_has_few_patterns_and_little_padding():
    rng = random.Random(0)
    histogram = {
        length: int(10**7 * rng.uniform(0.5, 1) * 0.998**length)
        for length in range(1, 2049)
    }
    patterns = plan_sequences(histogram, 2048)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 3 * 2048
    assert sum(pattern.copies for pattern in patterns) < 1.0001 * total_tokens / 2048
