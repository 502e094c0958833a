"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
is a min aggregation and a join, so no component or neighbourhood is collected in a single task, the
edge count never grows, and paths shorten by a constant factor per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.session import Save, keep, scratch


def find_connected_components(
    pairs_df: DataFrame, save_result: Save = keep
) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component."""
    src, dst = pairs_df.columns
    with scratch(pairs_df.sparkSession) as save:
        oriented_df = pairs_df.selectExpr(
            f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
        )
        edges_df = save(oriented_df.filter("high != low"))
        while not _is_star_forest(edges_df):
            edges_df = save(_small_star(_large_star(edges_df)))
        return save_result(edges_df.toDF("node", "root"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df).toDF("low", "lowest"), "low")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = _min_neighbours(edges_df)
    reconnected_df = (
        lookup(edges_df, min_neighbours_df, "high", "inner")
        .filter("low != lowest")
        .select("low", "lowest")
    )
    return min_neighbours_df.union(reconnected_df).distinct().toDF("high", "low")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_smaller)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(has_smaller) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
