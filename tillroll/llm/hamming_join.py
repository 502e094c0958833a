"""A multi-index self-join of signatures that finds all pairs within a Hamming radius.

Rows are *nodes*: (`node`, `signature`, `group`, `tile`). Nodes in the same group are known to be connected and are
not compared. A tile is a bounded set of nodes. Pairs are grouped by *cell*, a pair of tiles, so that
downstream verification loads each text once per cell rather than once per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    mark_run_starts,
    to_list_array,
    splitmix64_mix,
    owners,
    concat_ranges,
    runs,
    slices,
)
from tillroll.llm.signatures import MinHashScheme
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

_PAIRS_SCHEMA = "cell long, ones array<long>, others array<long>"
_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("node", "<i8"), ("shared", "?")])
_ENTRIES_PER_SHARD = 1 << 18
_PAIRS_PER_BATCH = 1 << 14
_NODES_FOR_TWO_LEADERS = 32


def find_shared_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return (`key`, `node`) for every index key shared by two or more nodes."""
    shards = partition_count(nodes.count() * len(scheme.tables), _ENTRIES_PER_SHARD)
    signatures = nodes.select("node", "signature")
    entries = map_batches(
        signatures, _index_entries, "shard long, entries binary", scheme, shards
    )
    return map_groups(entries, "shard", _filter_shared_entries, "key long, node long")


def near_leaders(
    buckets: DataFrame, nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return (`node`, `leader`) for nodes within the radius of a leader of their bucket. Linear in the bucket size.

    A bucket's leader is its lowest node id. Large buckets also use the node with the smallest `n_shingles`: among
    texts that extend a common passage, the shortest is the most similar to all the others.
    """
    grouped = buckets.join(nodes.select("node", "n_shingles"), "node").groupBy("key")
    second_leader_sql = f"if(count(*) < {_NODES_FOR_TWO_LEADERS}, min(node), min_by(node, n_shingles * 1e19BD + node))"
    leaders = grouped.agg(
        F.expr(f"array_distinct(array(min(node), {second_leader_sql})) AS leaders")
    )
    leaders = leaders.select("key", F.explode("leaders").alias("leader"))
    pairs = (
        lookup(buckets, leaders, "key", "inner")
        .filter("node != leader")
        .select("node", "leader")
        .distinct()
    )
    signatures = nodes.select("node", "signature")
    pair_signatures = pairs.join(signatures, "node").join(
        signatures.toDF("leader", "leader_signature"), "leader"
    )
    return map_batches(pair_signatures, _near_leaders, "node long, leader long", scheme)


def group_pairs_by_cell(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group a two-column DataFrame of node pairs into lists per cell."""
    tiles = nodes.select("node", "tile")
    tiled_pairs = (
        pairs.toDF("node", "other")
        .join(tiles, "node")
        .join(tiles.toDF("other", "other_tile"), "other")
    )
    cells = tiled_pairs.groupBy(F.xxhash64("tile", "other_tile").alias("cell"))
    pairs_by_cell = cells.agg(F.collect_list(F.struct("node", "other")).alias("pairs"))
    return pairs_by_cell.selectExpr(
        "cell", "pairs.node AS ones", "pairs.other AS others"
    )


def pairs_across_groups(
    buckets: DataFrame,
    bucket_layouts: DataFrame,
    nodes: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Return each cross-group pair of nodes within the Hamming radius exactly once.

    Large buckets are split into the blocks counted by `find_multi_group_buckets`; block pairs are compared separately.
    Blocks of a bucket's largest group are never paired with each other, so a big near-duplicate cluster has linear cost.
    """
    memberships = lookup(buckets, bucket_layouts, "key", "inner").groupBy("node")
    layout = F.struct("key", "crowd", "outer_blocks", "crowd_blocks")
    members = memberships.agg(F.collect_list(layout).alias("buckets")).join(
        nodes, "node"
    )
    block_pairs = F.flatten(
        F.transform("buckets", lambda bucket: _assign_block_pairs(bucket, scheme))
    )
    assignments = members.select(
        F.inline(block_pairs), "node", "group", "tile", "signature"
    )
    sorted_assignments = assignments.repartition("meeting").sortWithinPartitions(
        "meeting", "side", "group"
    )
    return map_batches(sorted_assignments, _near_within_meetings, _PAIRS_SCHEMA, scheme)


def find_multi_group_buckets(
    buckets: DataFrame, nodes: DataFrame, block_nodes: int
) -> DataFrame:
    """Return buckets spanning multiple groups, with block counts for the largest group (`crowd`) and the other nodes."""
    group_counts = (
        buckets.join(nodes.select("node", "group"), "node")
        .groupBy("key", "group")
        .count()
    )
    sizes = group_counts.groupBy("key").agg(
        F.expr("max(struct(count, group)) AS largest"), F.sum("count").alias("total")
    )
    return sizes.filter("total > largest.count").selectExpr(
        "key",
        f"if(total > {block_nodes}, largest.group, null) AS crowd",
        "total - largest.count AS outer_nodes",
        f"ceil((total - largest.count) / {block_nodes}) AS outer_blocks",
        f"if(total > {block_nodes}, ceil(largest.count / {block_nodes}), 0) AS crowd_blocks",
    )


def _assign_block_pairs(bucket: Column, scheme: MinHashScheme) -> Column:
    """Return the block pairs that a node belongs to. The largest group's blocks are numbered last."""
    outer_blocks = bucket["outer_blocks"]
    largest_group_blocks = bucket["crowd_blocks"]
    in_largest_group = F.col("group").eqNullSafe(bucket["crowd"])
    block = F.when(
        in_largest_group,
        outer_blocks + F.pmod(F.xxhash64("node"), largest_group_blocks),
    ).otherwise(F.pmod(F.xxhash64("node"), outer_blocks))

    def build_block_pair(other_block: Column) -> Column:
        return F.struct(
            F.xxhash64(
                bucket["key"],
                F.least(block, other_block),
                F.greatest(block, other_block),
            ).alias("meeting"),
            (bucket["key"] % len(scheme.tables)).alias("table"),
            F.signum(block - other_block).cast("int").alias("side"),
        )

    return F.transform(
        F.sequence(
            F.lit(0),
            F.when(in_largest_group, outer_blocks).otherwise(
                outer_blocks + largest_group_blocks
            )
            - 1,
        ),
        build_block_pair,
    )


def _index_entries(batches: Batches, scheme: MinHashScheme, shards: int) -> Batches:
    """Route each key to its shard once per block. Its other entries are already marked shared and can go to any shard."""
    for block in split_batches(batches, "signature", 1 << 20):
        keys = scheme.keys(scheme.matrix(block["signature"])).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        nodes = block["node"].to_numpy()[order // len(scheme.tables)]
        sizes = runs(keys)[1]
        entries = np.rec.fromarrays(
            [keys, nodes, np.repeat(sizes > 1, sizes)], _ENTRY_DTYPE
        )
        yield to_shards(
            entries,
            splitmix64_mix(np.where(mark_run_starts(keys), keys, nodes)),
            shards,
        )


def _filter_shared_entries(batches: Batches) -> Batches:
    for entries in from_shards(batches, _ENTRY_DTYPE):
        _, inverse, counts = np.unique(
            entries["key"], return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero(entries["shared"] | (counts[inverse] > 1))
        yield pa.record_batch(
            {
                "key": entries["key"][shared_indices],
                "node": entries["node"][shared_indices],
            }
        )


def _near_leaders(batches: Batches, scheme: MinHashScheme) -> Batches:
    for batch in batches:
        is_near = scheme.near(
            scheme.matrix(batch["signature"]), scheme.matrix(batch["leader_signature"])
        )
        yield batch.select(["node", "leader"]).filter(is_near)


def _rebatch_by_block_pair(batches: Batches) -> Batches:
    """Rebatch sorted input so that no block pair (`meeting`) is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = int(runs(batch["meeting"].to_numpy())[0][-1])
        if last_run_start:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _near_within_meetings(batches: Batches, scheme: MinHashScheme) -> Batches:
    """Compare a block with itself (side 0), or side -1 with side 1. Emit a pair only for its first shared table."""

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        starts, sizes = runs(*columns)
        return np.repeat(starts + sizes, sizes)

    for batch in _rebatch_by_block_pair(batches):
        block_pair, table, side, node, group, tile = (
            column.to_numpy() for column in batch.columns[:-1]
        )
        matrix = scheme.matrix(batch["signature"])
        low_bits = scheme.low_bits(matrix)
        candidate_starts = np.where(
            side == 0, get_run_ends(block_pair, group), get_run_ends(block_pair, side)
        )
        candidate_counts = get_run_ends(block_pair) - candidate_starts
        for chunk in slices(candidate_counts, _PAIRS_PER_BATCH):
            left = owners(candidate_counts[chunk]) + chunk.start
            right = concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
            passes_prefilter = scheme.maybe_near(low_bits, left, right) & (
                group[left] != group[right]
            )
            left = left[passes_prefilter]
            right = right[passes_prefilter]
            pair_signatures = matrix[left], matrix[right]
            is_match = scheme.near(*pair_signatures) & (
                scheme.first_shared_table(*pair_signatures) == table[left]
            )
            if is_match.any():
                yield _build_cell_batch(
                    node[left[is_match]],
                    node[right[is_match]],
                    tile[left[is_match]],
                    tile[right[is_match]],
                )


def _build_cell_batch(
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    left_tiles: np.ndarray,
    right_tiles: np.ndarray,
) -> pa.RecordBatch:
    cells = (splitmix64_mix(left_tiles) + splitmix64_mix(right_tiles)).astype(np.int64)
    order = np.argsort(cells)
    starts, sizes = runs(cells[order])
    list_columns = {
        "ones": to_list_array(left_nodes[order], sizes),
        "others": to_list_array(right_nodes[order], sizes),
    }
    return pa.record_batch({"cell": cells[order[starts]], **list_columns})
