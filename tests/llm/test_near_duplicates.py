from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_connected_components, sliding_windows, words
from tests.llm.corpus import (
    assert_rows,
    documents,
    apply_random_edits,
    create_docs_df,
    generate_text,
)
from tillroll.llm import near_duplicates
from tillroll.llm.crowded_buckets import prune_hot_buckets
from tillroll.llm.hamming_join import (
    find_multi_group_buckets,
    pairs_across_groups,
    find_shared_buckets,
)
from tillroll.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillroll.llm.queries import near_duplicate_components
from tillroll.llm.signatures import MinHashScheme, shingle_sets
from tillroll.session import keep, create_local_dataframe


def get_component_ids(spark, texts, config=NearDedupConfig()):
    components_df = find_near_duplicates(
        create_docs_df(spark, enumerate(texts)), config
    )
    return [row.component_id for row in sorted(components_df.collect())]


def test_components_match_brute_force(spark, tables):
    docs, expected = documents(tables), []
    components = find_connected_components([text for _, text in docs])
    for (doc_id, text), component in zip(docs, components):
        min_doc_id = min(
            (
                i
                for (i, _), other in zip(docs, components)
                if other == component and i is not None
            ),
            default=None,
        )
        expected.append(
            (
                doc_id,
                len(set(sliding_windows(words(text), 5))),
                min_doc_id,
                doc_id == min_doc_id,
            )
        )
    assert_rows(near_duplicate_components(spark, tables), expected)


def test_jaccard_threshold_is_exact_and_clustering_is_transitive(spark):
    def make_numbered_text(prefix, start, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(start, start + n_shingles + 4))

    texts = [
        make_numbered_text("a", 0, 100),
        make_numbered_text("a", 0, 75),
        make_numbered_text("b", 0, 100),
        make_numbered_text("b", 0, 74),
    ]
    texts += [
        make_numbered_text("c", 10 * step, 100)
        for step in (3, 9, 0, 7, 1, 5, 8, 2, 6, 4)
    ]
    assert get_component_ids(spark, texts) == [0, 0, 2, 3] + [4] * 10


@pytest.mark.parametrize("crowded_nodes", [10, 1000])
def test_splitting_hot_buckets_into_blocks_and_tiles_preserves_edges_near_threshold(
    spark, crowded_nodes
):
    base_text = generate_text("crowd", 150)
    passage = generate_text("passage", 80)
    texts = [apply_random_edits(base_text, i, 1 + i % 7) for i in range(120)]
    texts += [apply_random_edits(text, "again", 2) for text in texts[5::7]]
    texts += [f"{passage} {generate_text(i, 8 + i)}" for i in range(30)]
    texts.reverse()
    expected = find_connected_components(texts)
    assert 10 < len(set(expected)) < 100
    config = NearDedupConfig(
        block_nodes=16, tile_shingles=5000, crowded_nodes=crowded_nodes
    )
    assert get_component_ids(spark, texts, config) == expected


def make_texts_with_shared_prefix(tag, n_prefix_words, suffix_lengths):
    prefix = " ".join(f"{tag}{pos}" for pos in range(n_prefix_words))
    return [
        " ".join([prefix, *(f"{tag}{n}-{pos}" for pos in range(length))])
        for n, length in enumerate(suffix_lengths)
    ]


def test_texts_with_shared_prefix_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []

    def spy_on_candidate_pairs(*args):
        candidates_df = keep(pairs_across_groups(*args))
        candidate_counts.append(candidates_df.selectExpr("explode(ones)").count())
        return candidates_df

    monkeypatch.setattr(near_duplicates, "pairs_across_groups", spy_on_candidate_pairs)
    texts = make_texts_with_shared_prefix(
        "a", 124, [10 + n % 50 for n in range(300)]
    ) + make_texts_with_shared_prefix("b", 124, [24] * 200)
    texts += [f"{text} more" for text in texts[::100]]
    assert get_component_ids(
        spark, texts, NearDedupConfig(crowded_nodes=8)
    ) == find_connected_components(texts)
    assert candidate_counts[0] < 4 * len(texts)


def test_pruning_alone_preserves_edges_at_exact_threshold(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "near_leaders",
        lambda *_: create_local_dataframe(spark, [], "node long, leader long"),
    )
    texts = make_texts_with_shared_prefix(
        "a", 124, [20, 20, 21, 21]
    ) + make_texts_with_shared_prefix("b", 124, [0, 40, 41])
    texts += make_texts_with_shared_prefix("c", 124, [9, 31, 32])
    assert get_component_ids(spark, texts, NearDedupConfig(crowded_nodes=0)) == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
    ]


def test_pruning_reads_hot_bucket_keys_once(spark):
    buckets_df = create_local_dataframe(
        spark,
        [(key, node) for key in (1, 2) for node in range(3)],
        "key long, node long",
    )
    hot_keys_df = keep(create_local_dataframe(spark, [(1,)], "key long"))
    nodes_df = create_local_dataframe(
        spark,
        [(0, 0, 21), (1, 1, 21), (2, 2, 80)],
        "node long, group long, n_shingles long",
    )
    texts_df = create_local_dataframe(
        spark,
        enumerate(map(str.encode, make_texts_with_shared_prefix("a", 24, [1, 1, 60]))),
        "node long, text binary",
    )
    reads_hot_keys = []

    def save_spy(df):
        reads_hot_keys.append(set(hot_keys_df.inputFiles()) <= set(df.inputFiles()))
        return keep(df)

    pruned_df, _ = prune_hot_buckets(
        buckets_df, hot_keys_df, nodes_df, texts_df, 5, 75, save_spy
    )
    assert_rows(pruned_df, [(1, 0), (1, 1), (2, 0), (2, 1), (2, 2)])
    assert sum(reads_hot_keys) == 1


@pytest.mark.parametrize(
    "scheme",
    [MinHashScheme(2, 3, 4, 0), MinHashScheme(1, 2, 8, 1), MinHashScheme(2, 2, 6, 2)],
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, scheme):
    rng = np.random.default_rng(0)
    shape = (150, scheme.symbols)
    signatures = rng.integers(1 << scheme.bits, size=shape) * (rng.random(shape) < 0.4)
    rows = [
        (node, signature.astype(np.uint8).tobytes(), max(node, 50), node % 3)
        for node, signature in enumerate(signatures)
    ]
    nodes_df = create_local_dataframe(
        spark, rows, "node long, signature binary, group long, tile long"
    )
    buckets_df = keep(find_shared_buckets(nodes_df, scheme))
    candidates_df = pairs_across_groups(
        buckets_df,
        find_multi_group_buckets(buckets_df, nodes_df, block_nodes=20),
        nodes_df,
        scheme,
    )
    pairs_df = candidates_df.selectExpr("inline(arrays_zip(ones, others))").toDF(
        "a", "b"
    )
    cross_group_pairs = [(a, b) for a, b in combinations(range(150), 2) if b > 50]
    expected_pairs = [
        (a, b)
        for a, b in cross_group_pairs
        if (signatures[a] != signatures[b]).sum() <= scheme.radius
    ]
    assert len(expected_pairs) > 50
    assert_rows(pairs_df.selectExpr("least(a, b)", "greatest(a, b)"), expected_pairs)


def test_signature_distances_are_binomial():
    texts = [
        " ".join(f"{pair_id}w{i}" for i in range(n_words))
        for pair_id in range(1500)
        for n_words in (104, 79)
    ]
    signatures = MinHashScheme().matrix(
        MinHashScheme().sign(shingle_sets(pa.array(texts), 5))
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.var()) == (
        pytest.approx(40, abs=0.5),
        pytest.approx(30, abs=4),
    )


def test_keeps_one_row_per_component_with_duplicate_rows_or_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    blank_rows = [(7, None), (7, None), (8, "")]
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (None, text),
        (2, other_text),
        (2, other_text.upper()),
        *blank_rows,
    ]
    deduplicated_df = drop_near_duplicates(create_docs_df(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows(deduplicated_df, [(2, text), (2, other_text), *blank_rows])
