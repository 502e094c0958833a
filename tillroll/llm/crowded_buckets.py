"""Prune hot index buckets whose texts share a common passage but are not near-duplicates.

Comparing such texts pairwise is quadratic. However, a shingle exclusive to one group cannot be in a cross-group
intersection, and two sets with Jaccard similarity t overlap in at least t / (1 + t) of their combined size. Counting
each text's exclusive shingles therefore eliminates most of those pairs in linear time, without losing any match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import splitmix64_mix, owners, runs
from tillroll.llm.signatures import shingle_sets
from tillroll.llm.tasks import (
    Batches,
    split_batches,
    from_shards,
    map_batches,
    map_groups,
    partition_count,
    to_shards,
)
from tillroll.operators.joins import lookup
from tillroll.session import Save

_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("node", "<i8"), ("group", "<i8")])
_SHINGLES_PER_SHARD = 1 << 19
# Sentinel group ids (real ones are never negative): one for shingles in multiple nodes, one for all distinctive nodes.
_SEVERAL, _DISTINCTIVE = -1, -2


def prune_hot_buckets(
    buckets: DataFrame,
    hot_keys: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    save: Save,
) -> tuple[DataFrame, DataFrame]:
    """Return `buckets` and `nodes` with fewer candidate pairs under `hot_keys`, preserving every true match.

    A node is dropped from a hot bucket if it shares too few shingles to match even the bucket's smallest set. It is
    *distinctive* if it shares too few to be the smaller set of a match. Two distinctive nodes never match, so groups
    with only such nodes in hot buckets are merged into one `group`, within which the join skips all comparisons.
    """

    def can_match(other_size: Column) -> Column:
        max_overlap = F.col("n_shingles") - F.col("n_own")
        size = F.col("n_shingles")
        return (100 * max_overlap >= threshold_pct * size) & (
            (100 + threshold_pct) * max_overlap >= threshold_pct * (size + other_size)
        )

    # Four downstream steps filter on the hot-bucket flag, so join it once and materialise the result.
    flagged = save(lookup(buckets, hot_keys.withColumn("crowded", F.lit(True)), "key"))
    hot_buckets, other_buckets = (
        flagged.filter(condition).select(buckets.columns)
        for condition in ("crowded", "crowded IS NULL")
    )
    members = save(
        nodes.select("node", "group", "n_shingles").join(
            hot_buckets.select("node").distinct(), "node"
        )
    )
    members = save(
        members.join(
            _count_exclusive_shingles(members, texts, shingle_words), "node", "left"
        ).fillna(0, "n_own")
    )

    hot_buckets = hot_buckets.join(members, "node")
    min_sizes = hot_buckets.groupBy("key").agg(F.min("n_shingles").alias("smallest"))
    candidates = lookup(hot_buckets, min_sizes, "key", "inner").filter(
        can_match(F.col("smallest"))
    )
    pruned_buckets = other_buckets.unionByName(candidates.select(buckets.columns))

    matchable_groups = (
        members.filter(can_match(F.col("n_shingles"))).select("group").distinct()
    )
    distinctive = lookup(members, matchable_groups, "group", "left_anti").select(
        "node", F.lit(_DISTINCTIVE).alias("mark")
    )
    regrouped_nodes = (
        nodes.join(distinctive, "node", "left")
        .withColumn("group", F.coalesce("mark", "group"))
        .drop("mark")
    )
    return save(pruned_buckets), save(regrouped_nodes)


def _count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (`node`, `n_own`): a lower bound on how many of its shingles occur in no member of another group."""
    shards = partition_count(
        members.agg(F.sum("n_shingles")).first()[0], _SHINGLES_PER_SHARD
    )
    member_texts = texts.join(members.select("node", "group"), "node")
    postings = map_batches(
        member_texts, _holdings, "shard long, entries binary", shingle_words, shards
    )
    counts = map_groups(
        postings, "shard", _count_exclusive_in_shards, "node long, n_own long"
    )
    return counts.groupBy("node").agg(F.sum("n_own").alias("n_own"))


def _holdings(batches: Batches, shingle_words: int, shards: int) -> Batches:
    """Emit one posting per shingle per block. A shingle in several of the block's nodes is marked non-exclusive."""
    for block in split_batches(batches, limit=1 << 20):
        node_shingles = shingle_sets(block["text"], shingle_words)
        shingles, first_indices, node_counts = np.unique(
            np.concatenate(node_shingles), return_index=True, return_counts=True
        )
        row_indices = owners(
            np.array([len(shingle_set) for shingle_set in node_shingles])
        )[first_indices]
        groups = np.where(
            node_counts > 1, _SEVERAL, block["group"].to_numpy()[row_indices]
        )
        # Ordering by node lets the postings compress to little more than the size of their shingles.
        postings = np.rec.fromarrays(
            [shingles, block["node"].to_numpy()[row_indices], groups], _POSTING_DTYPE
        )[np.argsort(first_indices)]
        yield to_shards(postings, splitmix64_mix(postings["shingle"]), shards)


def _count_exclusive_in_shards(batches: Batches) -> Batches:
    for postings in from_shards(batches, _POSTING_DTYPE):
        postings = postings[np.argsort(postings["shingle"])]
        starts, sizes = runs(postings["shingle"])
        min_group, max_group = (
            ufunc.reduceat(postings["group"], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        is_exclusive = np.repeat(
            (min_group == max_group) & (min_group != _SEVERAL), sizes
        )
        nodes, counts = np.unique(postings["node"][is_exclusive], return_counts=True)
        yield pa.record_batch({"node": nodes, "n_own": counts})
