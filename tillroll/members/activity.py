"""Member lifetime value, sign-up cohort activity and active member counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_to_total_type, percent, total, sum_or_zero
from tillroll.functions.times import month_start
from tillroll.governance.masking import ANALYST, mask_pii
from tillroll.model.reporting import LOCATION_LABELS
from tillroll.operators.joins import lookup
from tillroll.plans.sales import open_sales

# A HyperLogLog sketch with 2^14 registers has a standard error below one percent.
SKETCH_BITS = 14


def member_lifetime_value(
    spark: SparkSession, source: str, role: str = ANALYST
) -> DataFrame:
    """Return each member's order count, spend, margin and top brand, with PII masked for `role`."""
    sales = open_sales(spark, source)
    member_orders = sales.orders("truck_brand_name", items=True, members=True).filter(
        "customer_id IS NOT NULL"
    )
    is_first_order_row = F.expr(
        "row_number() OVER (PARTITION BY order_id ORDER BY truck_brand_name) = 1"
    )
    brand_groups = member_orders.withColumn("opens_order", is_first_order_row).groupBy(
        "customer_id", "truck_brand_name"
    )
    per_brand = brand_groups.agg(
        F.count_if("opens_order").alias("orders"),
        F.sum("line_count").alias("lines"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        total("line_price").alias("spent"),
        total("cogs_amount").alias("costs"),
    )
    top_brand_sql = "min(struct(-lines, truck_brand_name)) FILTER (WHERE truck_brand_name IS NOT NULL)"
    per_member = per_brand.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
        sum_or_zero("spent").alias("revenue"),
        sum_or_zero("costs").alias("cogs"),
        cast_to_total_type("coalesce(sum(spent), 0) - coalesce(sum(costs), 0)").alias(
            "margin"
        ),
        F.expr(f"({top_brand_sql}).truck_brand_name AS top_brand"),
    )
    members = mask_pii(sales.members(), role).select(
        "customer_id", "last_name", "e_mail", "city", "favourite_brand"
    )
    zero_filled_metrics = {
        name: F.coalesce(name, F.lit(0))
        for name in ("order_count", "revenue", "cogs", "margin")
    }
    return members.join(per_member, "customer_id", "left").withColumns(
        zero_filled_metrics
    )


def signup_cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return active member counts and revenue by sign-up month and months since sign-up."""
    sales = open_sales(spark, source)
    signups = sales.members_ever().filter("sign_up_date IS NOT NULL")
    cohorts = signups.select(
        "customer_id", month_start("sign_up_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )

    monthly_spend = (
        sales.orders()
        .groupBy("customer_id", "month_start_date")
        .agg(total("line_price").alias("spent"))
    )
    months_since = F.expr(
        "(year(month_start_date) - year(cohort_month)) * 12 + month(month_start_date) - month(cohort_month)"
    )
    active_months = (
        monthly_spend.join(cohorts, "customer_id")
        .withColumn("months_since", months_since)
        .filter("months_since >= 0")
    )
    activity = active_months.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("active_members"), sum_or_zero("spent").alias("revenue")
    )
    return lookup(activity, cohort_sizes, "cohort_month", "inner").select(
        *("cohort_month", "months_since", "cohort_size", "active_members"),
        percent("active_members", "cohort_size").alias("active_pct"),
        "revenue",
    )


def approx_distinct_members(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct purchasing members per city and month, per city, per month and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged, so the rollups need no extra scan.
    """
    orders = open_sales(spark, source).orders(places=True, members=True)
    member_orders = orders.filter(
        "customer_id IS NOT NULL AND location_id IS NOT NULL AND order_date IS NOT NULL"
    )
    group_cols = [*LOCATION_LABELS, "month_start_date"]
    sketches = member_orders.groupBy(group_cols).agg(
        F.sum("line_count").alias("lines"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    level_sql = """CASE WHEN grouping(city) = 0 THEN IF(grouping(month_start_date) = 0, 'city_month', 'city')
                    ELSE IF(grouping(month_start_date) = 0, 'month', 'all') END AS level"""
    rollups = sketches.groupingSets(
        [group_cols, LOCATION_LABELS, ["month_start_date"], []], *group_cols
    ).agg(
        F.expr(level_sql),
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"),
    )
    return rollups.select("level", *group_cols, "line_count", "members")
