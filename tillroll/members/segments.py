"""RFM (recency, frequency, monetary value) segmentation of members with orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.model.raw import DEFAULT_RUN_TIME
from tillroll.plans.sales import open_sales
from tillroll.session import keep

DEFAULT_DAY = DEFAULT_RUN_TIME.date()

# Order count and spend are long-tailed; log-transform them so a few frequent buyers do not dominate the clusters.
FEATURES = (
    "CAST(recency_days AS DOUBLE)",
    "log1p(order_count)",
    "log1p(greatest(spend, 0))",
)


def segment_members(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_DAY,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each buying member's recency, order count, spend and k-means segment (0 has the lowest spend)."""
    orders = (
        open_sales(spark, source).orders(members=True).filter("customer_id IS NOT NULL")
    )
    orders_by_member = orders.filter(F.col("order_date") < as_of).groupBy("customer_id")
    members = keep(
        orders_by_member.agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_or_zero("line_price").alias("spend"),
        ).sortWithinPartitions("customer_id")
    )
    stats = members.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return members.withColumn("segment", F.lit(0))

    z_scores = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = members.select(array_to_vector(F.array(*z_scores)).alias("features"))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )
    distances = F.array(
        *(
            sum((z - coord) ** 2 for z, coord in zip(z_scores, centroid))
            for centroid in centroids
        )
    )
    segment_sql = (
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS segment"
    )
    return members.withColumn("distances", distances).selectExpr(
        *members.columns, segment_sql
    )
