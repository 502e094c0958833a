"""Near-duplicate detection on shingle sets, using b-bit MinHash and a multi-index Hamming join.

1. Collapse documents with identical shingle sets into one node.
2. Compare each node with the leaders of its index buckets, which connects most of a large near-duplicate cluster.
3. In hot buckets that still span many groups, prune pairs that share too few shingles to match.
4. Compare all remaining cross-group candidate pairs, so these optimizations lose no matches.

Signatures only generate candidate pairs; every match is verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.crowded_buckets import prune_hot_buckets
from tillroll.llm.frames import (
    DOCUMENT_KEY,
    join_by_document,
    select_keyed_texts,
    text_bytes,
)
from tillroll.llm.hamming_join import (
    group_pairs_by_cell,
    find_multi_group_buckets,
    near_leaders,
    pairs_across_groups,
    find_shared_buckets,
)
from tillroll.llm.signatures import MinHashScheme, shingle_sets
from tillroll.llm.tasks import (
    Batches,
    split_batches,
    iter_groups,
    map_batches,
    map_groups,
    partition_count,
    workspace,
)
from tillroll.operators.components import find_connected_components
from tillroll.operators.joins import lookup
from tillroll.session import Save, keep

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)
# Minimum node weight, in shingles, when sizing tiles. This bounds the nodes, and therefore the pairs, per cell.
_MIN_WEIGHT = 256
_DOCUMENTS_PER_FILE = 10_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%.

    `block_nodes` and `tile_shingles` size the units of work, and a bucket is pruned if more than `crowded_nodes`
    nodes lie outside its largest group. These three settings affect performance only.
    """

    shingle_words: int = 5
    percent: int = 75
    scheme: MinHashScheme = MinHashScheme()
    block_nodes: int = 1024
    tile_shingles: int = 1 << 18
    crowded_nodes: int = 128


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the document key, `n_shingles`, `component_id`, `kept` and `chosen` for each row.

    `component_id` is the smallest id in the connected component (nulls last), and `kept` flags rows with that id.
    `chosen` also breaks ties between texts that share an id. Null texts and texts without words match nothing.
    Duplicate rows get identical results; rows sharing only an id are evaluated separately. Other columns are ignored.
    """
    scheme = settings.scheme
    with workspace(docs.sparkSession) as save:
        sketches = map_batches(
            select_keyed_texts(docs), _sketch, _SKETCH_SCHEMA, settings
        )
        sketches = save(sketches.withColumn("row", F.monotonically_increasing_id()))
        n_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            partition_count(sketches.count(), _DOCUMENTS_PER_FILE),
        )

        def save_coalesced(df: DataFrame) -> DataFrame:
            """Save an intermediate result that grows linearly with the document count, scaling the file count to match."""
            return save(df.coalesce(n_partitions))

        first_row = F.expr(
            "min_by(struct(row AS node, doc_id, text_hash, n_shingles, signature), row) AS first"
        )
        unique_sketches = save_coalesced(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_row)
            .select("digest", "first.*")
        )
        buckets = save_coalesced(find_shared_buckets(unique_sketches, scheme))
        nodes = save_coalesced(
            unique_sketches.join(buckets.select("node").distinct(), "node").withColumn(
                "group", F.col("node")
            )
        )
        leaders = save_coalesced(near_leaders(buckets, nodes, scheme))
        texts = save_coalesced(_fetch_node_texts(nodes, docs))

        pairs = save_coalesced(
            group_pairs_by_cell(
                leaders, _assign_tiles(nodes, leaders, settings.tile_shingles)
            )
        )
        nodes = save_coalesced(
            _merge_groups(
                nodes, _verify_candidate_pairs(pairs, nodes, texts, settings), save
            )
        )
        tiled_nodes = save_coalesced(
            _assign_tiles(nodes, leaders, settings.tile_shingles)
        )
        pairs = save(
            _find_remaining_candidates(
                buckets, tiled_nodes, texts, settings, save_coalesced
            )
        )
        nodes = save_coalesced(
            _merge_groups(
                nodes, _verify_candidate_pairs(pairs, nodes, texts, settings), save
            )
        )
        return keep(_assign_component_ids(sketches, nodes).coalesce(n_partitions))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per group, the one with the smallest id, preserving all columns. Rows without words are all kept."""
    results = (
        find_near_duplicates(docs, settings)
        .groupBy(*DOCUMENT_KEY, "chosen", "n_shingles")
        .count()
    )
    duplicate_keys = results.filter(
        "NOT chosen OR (count > 1 AND n_shingles > 0)"
    ).select(*DOCUMENT_KEY, "chosen")
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64(text_bytes()).alias("text_hash"),
        F.struct("*").alias("doc"),
    )
    deduplicated = join_by_document(keyed_docs, duplicate_keys, "left_anti")
    exact_duplicate_keys = duplicate_keys.filter("chosen").drop("chosen")
    if not exact_duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_by_document(keyed_docs, exact_duplicate_keys).dropDuplicates(
                DOCUMENT_KEY
            )
        )
    return deduplicated.select("doc.*")


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch one text per node. This is the only step that shuffles the corpus."""
    joined = join_by_document(
        select_keyed_texts(docs), nodes.select("node", *DOCUMENT_KEY)
    )
    return joined.select("node", "text").dropDuplicates(["node"])


def _assign_tiles(
    nodes: DataFrame, leaders: DataFrame, tile_shingles: int
) -> DataFrame:
    """Add `tile`, co-locating nodes whose leaders share a group, whether they are verified matches or only candidates."""
    leader_groups = leaders.join(nodes.selectExpr("node AS leader", "group"), "leader")
    families = leader_groups.groupBy("node").agg(F.min("group").alias("family"))
    with_family = nodes.join(families, "node", "left").withColumn(
        "family", F.coalesce("family", "group")
    )
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
    tile_counts = with_family.groupBy("family").agg(
        F.ceil(weight / tile_shingles).alias("tiles")
    )
    tile_expr = "xxhash64(family, pmod(xxhash64(node), tiles)) AS tile"
    return lookup(with_family, tile_counts, "family").selectExpr(
        *nodes.columns, tile_expr
    )


def _find_remaining_candidates(
    buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    settings: NearDedupConfig,
    save: Save,
) -> DataFrame:
    """Return the candidate pairs that could connect two groups, grouped by cell."""
    multi_group_buckets = save(
        find_multi_group_buckets(buckets, nodes, settings.block_nodes)
    )
    hot_keys = multi_group_buckets.filter(
        F.col("outer_nodes") > settings.crowded_nodes
    ).select("key")
    if not hot_keys.isEmpty():
        buckets, nodes = prune_hot_buckets(
            buckets,
            hot_keys,
            nodes,
            texts,
            settings.shingle_words,
            settings.percent,
            save,
        )
        multi_group_buckets = find_multi_group_buckets(
            buckets, nodes, settings.block_nodes
        )
    return pairs_across_groups(buckets, multi_group_buckets, nodes, settings.scheme)


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Co-locate each cell's candidate pairs and texts, and return the verified edges between groups."""
    endpoints = F.array_distinct(
        F.flatten(F.collect_list(F.array_union("ones", "others")))
    )
    cell_nodes = (
        pairs.groupBy("cell")
        .agg(endpoints.alias("ends"))
        .selectExpr("cell", "explode(ends) AS node")
    )
    members = cell_nodes.join(nodes.select("node", "group"), "node").join(texts, "node")
    cells = members.unionByName(pairs, allowMissingColumns=True)
    return map_groups(
        cells, "cell", _verify_cell_pairs, "one long, other long", settings
    )


def _merge_groups(nodes: DataFrame, edges: DataFrame, save: Save) -> DataFrame:
    roots = find_connected_components(edges, save).toDF("group", "root")
    return (
        nodes.join(roots, "group", "left")
        .withColumn("group", F.coalesce("root", "group"))
        .drop("root")
    )


def _assign_component_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    members = sketches.filter("n_shingles > 0").join(
        nodes.select("digest", "group"), "digest", "left"
    )
    # A shingle set that shares no bucket has no node, so its duplicates form their own component.
    members = members.withColumn(
        "component", F.expr("coalesce(unhex(hex(group)), digest)")
    )
    representatives = members.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, text_hash)) AS first")
    )
    assignments = lookup(members, representatives, "component").selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS chosen",
    )
    empty_sketches = sketches.filter("n_shingles = 0")
    return assignments.union(
        empty_sketches.selectExpr(
            *DOCUMENT_KEY, "n_shingles", "doc_id AS component_id", "true", "true"
        )
    )


def _sketch(batches: Batches, settings: NearDedupConfig) -> Batches:
    """Compute the size, content digest and MinHash signature of each document's shingle set."""
    for block in split_batches(batches, limit=1 << 20):
        sets = shingle_sets(block["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                **{name: block[name] for name in DOCUMENT_KEY},
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    blake2b(shingles, digest_size=16).digest() for shingles in sets
                ],
                "signature": settings.scheme.sign(sets),
            }
        )


def _verify_cell_pairs(batches: Batches, settings: NearDedupConfig) -> Batches:
    for _, cell_batches in iter_groups(batches, "cell"):
        cell = pa.concat_batches(list(cell_batches))
        members = cell.select(["node", "group", "text"]).drop_null().sort_by("node")
        nodes, labels = members["node"].to_numpy(), members["group"].to_pylist()
        sets = shingle_sets(members["text"], settings.shingle_words)
        parents = {label: label for label in labels}
        endpoints = (
            np.searchsorted(nodes, cell[name].flatten().to_numpy()).tolist()
            for name in ("ones", "others")
        )
        for left, right in zip(*endpoints):
            roots = _find_root(parents, labels[left]), _find_root(
                parents, labels[right]
            )
            if roots[0] != roots[1] and _meets_jaccard_threshold(
                sets[left], sets[right], settings.percent
            ):
                parents[max(roots)] = min(roots)
        if merged_labels := [
            label for label, parent in parents.items() if parent != label
        ]:
            yield pa.record_batch(
                {
                    "one": merged_labels,
                    "other": [_find_root(parents, label) for label in merged_labels],
                }
            )


def _find_root(parents: dict[int, int], label: int) -> int:
    while parents[label] != label:
        parents[label] = parents[parents[label]]
        label = parents[label]
    return label


def _meets_jaccard_threshold(
    one: np.ndarray, other: np.ndarray, threshold_percent: int
) -> bool:
    intersection_size = np.count_nonzero(
        one.take(one.searchsorted(other), mode="clip") == other
    )
    return 100 * intersection_size >= threshold_percent * (
        len(one) + len(other) - intersection_size
    )
