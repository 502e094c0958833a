"""Recommendations of menu items that a member has not bought yet.

Customers choose a truck brand before an item, so an item's score is the member's brand affinity
times the item's share of that brand's buyers. Affinity combines the member's orders with the brand,
a bonus for their stated favourite, and a global popularity prior so that every item has a score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.members.retention import DEFAULT_CUTOFF
from tillroll.operators.joins import lookup
from tillroll.plans.sales import open_sales
from tillroll.session import keep

# Weights of the favourite brand and of global popularity, relative to one of the member's own orders.
FAVOURITE_WEIGHT = 2.0
POPULARITY_WEIGHT = 3.0


def recommend_menu_items(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF, top: int = 5
) -> DataFrame:
    """Return the `top` unpurchased items, ranked by score, for each member who ordered before `cutoff`.

    Avoids a cross join of members and items. For brands a member has neither bought nor named as favourite,
    the score depends only on popularity, so the `top` + `items_bought` most popular items suffice as candidates.
    """
    sales = open_sales(spark, source)
    items = sales.items().selectExpr(
        "menu_item_id", "coalesce(truck_brand_name, '') AS brand"
    )
    orders = sales.orders("menu_item_id", items=True, members=True).filter(
        F.col("order_date") < cutoff
    )
    order_items = lookup(
        orders.filter("customer_id IS NOT NULL"), items, "menu_item_id", "inner"
    )
    visits = order_items.withColumn(
        "visit", F.expr("1 / count(*) OVER (PARTITION BY order_id, brand)")
    )
    purchases = keep(
        visits.groupBy("customer_id", "brand", "menu_item_id").agg(
            F.sum("visit").alias("visits")
        )
    )
    menu = keep(_rank_by_popularity(items, purchases))

    buyers = purchases.groupBy("customer_id").agg(F.count("*").alias("items_bought"))
    buyer_profiles = sales.members().join(buyers, "customer_id", "left_semi")
    favourites = buyer_profiles.select(
        "customer_id", F.col("favourite_brand").alias("brand"), F.lit(FAVOURITE_WEIGHT)
    )
    brand_weights = purchases.select("customer_id", "brand", "visits").union(favourites)
    affinities = brand_weights.groupBy("customer_id", "brand").agg(
        F.round(F.sum("visits"), 6).alias("pull")
    )
    ranks = buyers.selectExpr(
        "customer_id",
        f"explode(sequence(1, items_bought + {top})) AS rank",
        "0D AS pull",
    )
    candidates = lookup(affinities, menu, "brand", "inner").unionByName(
        lookup(ranks, menu, "rank", "inner")
    )

    join_keys = ["customer_id", "menu_item_id"]
    score = F.expr(
        f"max(pull * brand_share + {POPULARITY_WEIGHT} * menu_share) AS score"
    )
    unpurchased = (
        candidates.groupBy(join_keys).agg(score).join(purchases, join_keys, "left_anti")
    )
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "menu_item_id")
    )
    return unpurchased.select(
        "customer_id", position.alias("position"), "menu_item_id"
    ).filter(F.col("position") <= top)


def _rank_by_popularity(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per item, ranked by buyer count. Add-one smoothing gives unsold items a non-zero share."""
    buyer_counts = items.join(
        purchases.groupBy("menu_item_id").count(), "menu_item_id", "left"
    )
    return buyer_counts.withColumn(
        "buyers", F.expr("coalesce(count, 0) + 1")
    ).selectExpr(
        "menu_item_id",
        "brand",
        "buyers / sum(buyers) OVER (PARTITION BY brand) AS brand_share",
        "buyers / sum(buyers) OVER () AS menu_share",
        "CAST(row_number() OVER (ORDER BY buyers DESC, menu_item_id) AS BIGINT) AS rank",
    )
