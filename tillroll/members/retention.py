"""Retention model that predicts which members will order again.

The model is trained on features as of one period before the cutoff, labelled by whether the member
ordered during that period. Data on or after the cutoff is excluded from training to prevent leakage.
"""

from __future__ import annotations

from datetime import date, timedelta
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import date_sql
from tillroll.plans.sales import open_sales
from tillroll.session import keep

# Models are trained on sales before this date and evaluated on the three months starting from it.
DEFAULT_CUTOFF = date(2022, 11, 1)
THREE_MONTHS = timedelta(days=92)

FEATURES = ("log1p(past_orders)", "log1p(recent_orders)", "recency_days / 100")


def predict_member_return(
    spark: SparkSession,
    source: str,
    cutoff: date = DEFAULT_CUTOFF,
    period: timedelta = THREE_MONTHS,
) -> DataFrame:
    """Return each past buyer's probability of ordering within `period` from `cutoff`, and the actual outcome."""
    orders = (
        open_sales(spark, source)
        .orders(members=True)
        .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    )
    snapshots = keep(
        orders.groupBy("customer_id").agg(
            _features_and_label_as_of(cutoff - period, period).alias("earlier"),
            _features_and_label_as_of(cutoff, period).alias("latest"),
        )
    )
    training_df, scoring_df = (
        snapshots.select("customer_id", f"{snapshot}.*").filter("past_orders > 0")
        for snapshot in ("earlier", "latest")
    )
    if training_df.select("returned").distinct().count() == 2:
        features = [F.expr(feature) for feature in FEATURES]
        examples = training_df.select(
            array_to_vector(F.array(*features)), F.col("returned").cast("double")
        )
        model = LogisticRegression(regParam=0.05, maxIter=25, tol=1e-4).fit(
            examples.toDF("features", "label")
        )
        log_odds = sum(
            map(mul, features, model.coefficients.toArray().tolist()),
            F.lit(model.intercept),
        )
        score = 1 / (1 + F.exp(-log_odds))
    else:
        # Training needs both classes. Fall back to a Poisson model of the recent order rate, decayed by recency.
        score = F.expr(
            f"1 - exp(-(recent_orders + 0.5) * exp(-recency_days / {period.days}))"
        )
    return scoring_df.select(
        "customer_id",
        "past_orders",
        "recency_days",
        "returned",
        F.round(score, 6).alias("return_score"),
    )


def _features_and_label_as_of(as_of: date, period: timedelta) -> Column:
    """Aggregate a member's orders before `as_of` into features, labelled by whether they ordered in the next period."""
    is_past_order = f"order_date < {date_sql(as_of)}"
    return F.expr(
        f"""struct(
            count_if({is_past_order}) AS past_orders,
            count_if({is_past_order} AND order_date >= {date_sql(as_of - period)}) AS recent_orders,
            datediff({date_sql(as_of)}, max(order_date) FILTER (WHERE {is_past_order})) AS recency_days,
            any(NOT {is_past_order} AND order_date < {date_sql(as_of + period)}) AS returned)"""
    )
