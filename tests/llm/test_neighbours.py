from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import assert_rows, read_rows
from tillroll.llm.neighbours import NeighbourIndex
from tillroll.llm.queries import nearest_neighbours
from tillroll.llm.stable_hashing import LshIndex, HashFamily
from tillroll.session import create_local_dataframe


def embeddings(spark, vectors):
    return create_local_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def make_clustered_vectors(num_vectors, num_clusters):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 24))
    return (
        centres[rng.integers(num_clusters, size=num_vectors)]
        + rng.normal(size=(num_vectors, 24)) / 8
    )


def compute_exact_distances(rows):
    rows = [
        (i, v)
        for i, v in rows
        if i is not None
        and v
        and any(v)
        and None not in v
        and all(map(math.isfinite, v))
    ]
    dim_counts = Counter(len(vector) for _, vector in rows)
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if len(vector) == max(dim_counts, key=dim_counts.get)
    ]
    distances = defaultdict(dict)
    for query_id, query in (row for row in rows if row[0] % 100 == 0):
        for vec_id, vector in (row for row in rows if row[0] != query_id):
            distances[query_id][vec_id] = min(
                math.dist(query, vector), distances[query_id].get(vec_id, math.inf)
            )
    return distances


def test_scores_are_exact_and_recall_is_at_least_90_percent(spark, tables):
    distances = compute_exact_distances(
        read_rows(tables, "embeddings", "vec_id", "embedding")
    )
    result = sorted(nearest_neighbours(spark, tables).collect())
    hits = 0
    assert {row.query_id for row in result} == distances.keys()
    for query_id, exact in distances.items():
        neighbours = [row for row in result if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [exact[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(exact, key=lambda i: (exact[i], i))[:10])
        )
    assert hits >= 9 * len(distances)


def test_recall_holds_beyond_tuning_sample(spark, samples):
    vectors = spark.read.parquet(str(samples / "sf0.1" / "embeddings.parquet"))
    assert (
        NeighbourIndex.build(vectors, sample_rows=300).measure_recall(
            vectors.filter("vec_id % 20 = 0")
        )
        >= 0.95
    )


def test_query_block_size_does_not_affect_results(spark):
    vectors = embeddings(spark, make_clustered_vectors(400, 10).tolist())
    index = NeighbourIndex.build(vectors)
    queries = vectors.filter("vec_id < 12")
    small_block_index = replace(index, query_block_bytes=2000)
    assert_rows(
        small_block_index.search_exactly(queries),
        index.search_exactly(queries).collect(),
    )
    assert_rows(small_block_index.search(queries), index.search(queries).collect())


def test_index_is_scanned_once_for_multiple_query_blocks(spark):
    vectors = embeddings(spark, make_clustered_vectors(400, 10).tolist())
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    index = NeighbourIndex.build(vectors)
    instrumented = replace(
        index,
        rows=index.rows.mapInArrow(count_rows, index.rows.schema),
        query_block_bytes=2000,
    )
    assert instrumented.search_exactly(vectors.filter("vec_id < 40")).count() == 400
    assert rows_scanned.value == 400


def test_search_returns_all_candidates_for_distant_query_and_small_table(spark):
    vectors = embeddings(spark, [[1.0, 0.0], [1.0, 0.001], [1.0, -0.001]])
    index = NeighbourIndex.build(vectors)
    queries = create_local_dataframe(
        spark,
        [(0, [1.0, 0.0]), (9, [1e6, 0.0])],
        "vec_id long, embedding array<double>",
    )
    assert_rows(
        index.search(queries).drop("score"),
        [(0, 1, 1), (0, 2, 2), (9, 1, 0), (9, 2, 1), (9, 3, 2)],
    )


def test_probing_reads_small_fraction_of_clustered_vectors():
    vectors = make_clustered_vectors(4000, 80)
    family = HashFamily(24).tuned(vectors, 10, 0.97)
    lsh_index = LshIndex(family.keys(vectors))
    assert (
        np.mean(
            [
                len(lsh_index.candidates(family.probe_keys(query).ravel()))
                for query in vectors[:50]
            ]
        )
        < 200
    )


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(1)
    family = HashFamily(24, width=3.0, probes=64)
    queries = rng.normal(size=(300, 24))
    neighbour_keys = family.keys(queries + rng.normal(size=queries.shape) / 24**0.5)
    hits = sum(
        (family.probe_keys(query) == keys[:, None]).sum(axis=0)
        for query, keys in zip(queries, neighbour_keys)
    )
    assert hits[0] > hits[1:4].mean() > hits[4:16].mean() > hits[16:].mean() > 0
