"""Customer review reports by brand. Each review is attributed to every brand in its order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import percent
from tillroll.functions.sentiment import score_sentiment
from tillroll.model.staging import STG_TRUCK_REVIEWS
from tillroll.plans.sales import Sales, open_sales


def reviews_by_brand_language(spark: SparkSession, source: str) -> DataFrame:
    """Return the number and length of reviews per brand, language and source."""
    sales = open_sales(spark, source)
    group_cols = ("review_language", "review_source")
    reviews_by_order = sales.usable(STG_TRUCK_REVIEWS).groupBy("order_id", *group_cols)
    order_metrics_df = reviews_by_order.agg(
        F.count("*").alias("reviews"),
        F.expr("count_if(coalesce(review, '') = '') AS blanks"),
        F.expr("coalesce(sum(length(review)), 0) AS characters"),
    )
    return (
        _expand_by_brand(order_metrics_df, sales)
        .groupBy("truck_brand_name", *group_cols)
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("order_id").alias("order_count"),
            F.sum("blanks").alias("blank_count"),
            F.sum("characters").alias("text_length"),
        )
    )


def review_sentiment_by_brand(spark: SparkSession, source: str) -> DataFrame:
    """Return positive, negative and neutral review counts per brand and order month.

    A review is neutral if it has no sentiment or is equally positive and negative. `mean_score` ranges from
    -1 to 1, and `net_praise_pct` is positive minus negative reviews as a percentage of all reviews.
    """
    sales = open_sales(spark, source)
    scored_df = sales.usable(STG_TRUCK_REVIEWS).select(
        "order_id", score_sentiment("review").alias("score")
    )
    order_metrics_df = scored_df.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.expr("count_if(score > 0) AS praises"),
        F.expr("count_if(score < 0) AS complaints"),
        F.expr("count(score) AS scores"),
        F.expr("sum(CAST(score AS DECIMAL(7, 6))) AS score_sum"),
    )
    by_brand_month = _expand_by_brand(order_metrics_df, sales).groupBy(
        "truck_brand_name", "month_start_date"
    )
    sentiment_df = by_brand_month.agg(
        F.sum("reviews").alias("review_count"),
        F.sum("praises").alias("praise_count"),
        F.sum("complaints").alias("complaint_count"),
        F.expr("sum(reviews - praises - complaints) AS neutral_count"),
        F.expr(
            "CAST(try_divide(sum(score_sum), sum(scores)) AS DECIMAL(5, 4)) AS mean_score"
        ),
    )
    return sentiment_df.withColumn(
        "net_praise_pct", percent("praise_count - complaint_count", "review_count")
    )


def _expand_by_brand(order_metrics_df: DataFrame, sales: Sales) -> DataFrame:
    """Fan out per-order metrics to each brand in the order. Brand and month are null for orders with no brand."""
    brands_df = sales.orders("truck_brand_name", items=True).filter(
        "truck_brand_name IS NOT NULL"
    )
    return order_metrics_df.join(
        brands_df.select("order_id", "truck_brand_name", "month_start_date"),
        "order_id",
        "left",
    )
