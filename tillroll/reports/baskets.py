"""Market basket analysis. A basket is an order's set of distinct items, so its size is bounded by the menu size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sales import Sales, open_sales
from tillroll.session import keep, create_local_dataframe, scratch


def build_baskets(sales: Sales) -> DataFrame:
    """Return `items`, a sorted array of distinct menu item IDs, for each order with at least one item."""
    order_items_df = sales.orders("menu_item_id", items=True).filter(
        "menu_item_id IS NOT NULL"
    )
    return (
        order_items_df.groupBy("order_id")
        .agg(F.expr("sort_array(collect_set(menu_item_id)) AS items"))
        .select("items")
    )


def item_pair_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Return order counts and lift for every pair of items that co-occur in a basket.

    To avoid exploding every order into pairs, pre-aggregate by basket and then by item and suffix
    (the higher item IDs in its basket). Only distinct suffixes are exploded, however many orders
    share them, and the pair aggregation has no more groups than the result has rows.
    """
    basket_counts_df = keep(
        build_baskets(open_sales(spark, source))
        .groupBy("items")
        .agg(F.count("*").alias("orders"))
    )
    basket_items_df = basket_counts_df.selectExpr(
        "items", "orders", "posexplode(items) AS (place, item_a)"
    )
    item_counts_df = basket_items_df.groupBy("item_a").agg(
        F.sum("orders").alias("a_orders")
    )
    suffix = F.expr("slice(items, place + 2, size(items)) AS tail")
    suffix_counts_df = basket_items_df.groupBy("item_a", suffix).agg(
        F.sum("orders").alias("orders")
    )
    pairs_df = suffix_counts_df.selectExpr(
        "item_a", "explode(tail) AS item_b", "orders"
    )
    pair_counts_df = pairs_df.groupBy("item_a", "item_b").agg(
        F.sum("orders").alias("pair_orders")
    )
    joined_df = pair_counts_df.join(item_counts_df, "item_a").join(
        item_counts_df.toDF("item_b", "b_orders"), "item_b"
    )
    total_baskets = basket_counts_df.select(F.sum("orders")).scalar()
    lift = (
        F.expr("CAST(pair_orders AS DOUBLE)")
        * total_baskets
        / F.expr("CAST(a_orders AS DOUBLE) * b_orders")
    )
    return joined_df.select(
        "item_a", "item_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift")
    )


def frequent_item_sets(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Return itemsets of any size that occur in at least two baskets and have support of at least `min_share`."""
    with scratch(spark) as materialize:
        baskets_df = materialize(build_baskets(open_sales(spark, source)))
        basket_count = baskets_df.count()
        min_count = max(2, math.ceil(Fraction(str(min_share)) * basket_count))
        if min_count > basket_count:
            return create_local_dataframe(
                spark, [], "item_ids string, set_size int, order_count long"
            )
        # FPGrowth rounds minSupport up to a count; subtract 0.5 so floating-point error cannot shift the threshold.
        itemsets_df = (
            FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets_df)
            .freqItemsets
        )
        item_ids_expr = (
            "array_join(CAST(sort_array(items) AS ARRAY<STRING>), ',') AS item_ids"
        )
        return keep(
            itemsets_df.selectExpr(
                item_ids_expr, "size(items) AS set_size", "freq AS order_count"
            )
        )
