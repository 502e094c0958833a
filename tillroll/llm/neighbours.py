"""Approximate nearest neighbour search using multi-probe p-stable LSH, reranked by exact distance.

Indexed vectors are never shuffled: each index block holds its own part of every hash table, so a skewed bucket
is spread across all blocks. Executors write the queries and their probe sequences to size-bounded files, which
every block memory-maps in turn. A single index scan therefore answers any number of queries, no query passes
through the driver, and only each block's top `k` results per query are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import to_list_array
from tillroll.llm.files import Arrays, mmap_arrays, write_arrays
from tillroll.llm.frames import deterministic_rand
from tillroll.llm.stable_hashing import LshIndex, HashFamily, euclidean_distances
from tillroll.llm.tasks import (
    Batches,
    coalesce_batches,
    iter_groups,
    map_batches,
    map_groups,
    create_output_folder,
    partition_count,
    workspace,
)
from tillroll.session import keep

_INDEX_SCHEMA = "vec_id long, vector array<double>, keys array<long>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_INDEX_BLOCK_BYTES = 48 << 20
_ELEMENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of all valid (`vec_id`, `embedding`) rows and their bucket keys.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null, zero, not of the
    table's most common dimension, or contains a null or non-finite value. Rows with the same id count as one item,
    scored by its nearest vector. Other columns are ignored, and an empty table gives empty results.
    """

    rows: DataFrame
    family: HashFamily
    query_block_bytes: int = 32 << 20

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_rows: int = 4000,
    ) -> NeighbourIndex:
        """Tune the hash family for `recall` at `k` on at most `sample_rows` vectors, then index every valid row."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
        family = HashFamily(most_common["length"] if most_common else 1)
        valid_vectors = _filter_valid_vectors(vectors, family.dimension)
        sample_fraction = (
            min(1.0, 2 * sample_rows / most_common["count"]) if most_common else 1.0
        )
        rand_col = deterministic_rand("vec_id", "vector")
        sample = (
            valid_vectors.filter(rand_col < sample_fraction)
            .orderBy(rand_col)
            .limit(sample_rows)
            .toArrow()
        )
        family = family.tuned(
            _to_matrix(sample["vector"].combine_chunks(), family.dimension), k, recall
        )
        return cls(
            keep(map_batches(valid_vectors, _with_bucket_keys, _INDEX_SCHEMA, family)),
            family,
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score` (exact distance).

        Self-matches are excluded, and ties go to the smaller id. A query whose probes find fewer than `k` items
        falls back to brute-force search, so it has fewer than `k` results only if the table has too few items.
        """
        queries = _filter_valid_vectors(queries, self.family.dimension)
        with workspace(queries.sparkSession) as save:
            keyed_queries = save(
                map_batches(queries, _with_probe_keys, _INDEX_SCHEMA, self.family)
            )
            matches = save(self._nearest(keyed_queries, k))
            complete_ids = matches.filter(F.col("rank") == k).select("query_id")
            fallback_queries = save(
                queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            if not fallback_queries.isEmpty():
                matches = matches.join(
                    complete_ids, "query_id", "left_semi"
                ).unionByName(self._nearest(fallback_queries, k))
            return keep(matches)

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the exact `k` nearest neighbours by brute force, with the same schema as `search`."""
        return keep(
            self._nearest(_filter_valid_vectors(queries, self.family.dimension), k)
        )

    def measure_recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the fraction of the true `k` nearest neighbours that `search` finds."""
        matches = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined = self.search_exactly(queries, k).join(
            matches, ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` per query, using LSH probes if `queries` has a `keys` column and brute force otherwise."""
        values_per_query = (
            self.family.dimension
            + self.family.tables * self.family.probes * ("keys" in queries.columns)
            + 2 * k
        )
        files = _QueryFiles.write(
            queries,
            partition_count(
                8 * values_per_query * queries.count(), self.query_block_bytes
            ),
        )
        matches = map_batches(
            self.rows, _best_in_blocks, _MATCH_SCHEMA, files, self.family, k
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        min_scores = matches.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        ranked = min_scores.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _QueryFiles:
    """Queries hash-partitioned by id into `count` files. Empty files are written too, so a missing file is an error."""

    folder: str
    count: int

    @classmethod
    def write(cls, queries: DataFrame, n_files: int) -> _QueryFiles:
        files = cls(
            create_output_folder(queries.sparkSession, None, "queries"), n_files
        )
        partitioned = queries.withColumn(
            "file", F.pmod(F.xxhash64("vec_id"), F.lit(n_files))
        )
        padded = partitioned.unionByName(
            queries.sparkSession.range(n_files).toDF("file"), allowMissingColumns=True
        )
        map_groups(padded, "file", _write_queries, "n_bytes long", files).write.save(
            format="noop", mode="append"
        )
        return files

    def path(self, file_index: int) -> str:
        return f"{self.folder}/queries-{file_index:08d}.bin"


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    df = vectors.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )
    return df if dimension is None else df.filter(F.size("vector") == dimension)


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _with_bucket_keys(batches: Batches, family: HashFamily) -> Batches:
    for batch in batches:
        keys = family.keys(_to_matrix(batch["vector"], family.dimension))
        yield batch.append_column(
            "keys", to_list_array(keys.ravel(), np.full(len(batch), family.tables))
        )


def _with_probe_keys(batches: Batches, family: HashFamily) -> Batches:
    for chunk in (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    ):
        keys = [
            family.probe_keys(vector).T.ravel()
            for vector in _to_matrix(chunk["vector"], family.dimension)
        ]
        yield chunk.append_column("keys", pa.array(keys, pa.list_(pa.int64())))


def _write_queries(batches: Batches, files: _QueryFiles) -> Batches:
    for file_index, file_batches in iter_groups(batches, "file"):
        queries = pa.concat_batches(list(file_batches)).drop_null()
        flattened = {
            name: queries[name].flatten().to_numpy()
            for name in {"vector", "keys"} & set(queries.column_names)
        }
        n_bytes = write_arrays(
            files.path(file_index),
            {"vec_id": queries["vec_id"].to_numpy(), **flattened},
        )
        yield pa.record_batch({"n_bytes": [n_bytes]})


def _best_in_blocks(
    batches: Batches, files: _QueryFiles, family: HashFamily, k: int
) -> Batches:
    for block in coalesce_batches(batches, _INDEX_BLOCK_BYTES):
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["vector"], family.dimension)
        lsh_index = LshIndex(_to_matrix(block["keys"], family.tables))
        for queries in (
            mmap_arrays(files.path(file_index)) for file_index in range(files.count)
        ):
            if len(queries["vec_id"]):
                yield _rerank_candidates(queries, ids, vectors, lsh_index, k)


def _rerank_candidates(
    queries: Arrays, ids: np.ndarray, vectors: np.ndarray, lsh_index: LshIndex, k: int
) -> pa.RecordBatch:
    """Rerank each query's candidates in one index block by exact distance and return the top `k`."""
    n_queries, results = len(queries["vec_id"]), []
    probes = (
        queries["keys"].reshape(n_queries, -1)
        if "keys" in queries
        else [None] * n_queries
    )
    for query_id, query, keys in zip(
        queries["vec_id"], queries["vector"].reshape(n_queries, -1), probes
    ):
        candidates = np.arange(len(ids)) if keys is None else lsh_index.candidates(keys)
        candidates = candidates[ids[candidates] != query_id]
        chunks = np.array_split(
            candidates,
            partition_count(len(candidates) * len(query), _ELEMENTS_PER_BATCH),
        )
        results.append(
            _top_k(
                ids[candidates],
                np.concatenate(
                    [euclidean_distances(vectors[chunk], query) for chunk in chunks]
                ),
                k,
            )
        )
    neighbour_ids, scores = zip(*results)
    query_ids = np.repeat(
        queries["vec_id"], [len(neighbours) for neighbours in neighbour_ids]
    )
    return pa.record_batch(
        {
            "query_id": query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` nearest distinct ids and their distances, using partial selection to avoid a full sort."""
    kth = k
    while True:
        threshold = np.partition(scores, kth)[kth] if kth < len(scores) else np.inf
        indices = np.flatnonzero(scores <= threshold)
        indices = indices[np.lexsort((ids[indices], scores[indices]))]
        indices = indices[np.sort(np.unique(ids[indices], return_index=True)[1])][:k]
        if len(indices) == k or kth >= len(scores):
            return ids[indices], scores[indices]
        kth *= 4
