"""Fleet performance reports: sales by owner, shift summaries and customer wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_to_total_type, total, sum_or_zero
from tillroll.functions.times import month_start, seconds_between
from tillroll.model.staging import STG_FRANCHISE, STG_ORDER_HEADER, STG_TRUCK
from tillroll.operators.joins import lookup
from tillroll.operators.screening import get_valid_rows
from tillroll.plans.sales import Sales, open_sales
from tillroll.plans.staging import staged_rows

WAIT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def franchise_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales and margin for each franchise owner, company-owned trucks and unknown trucks.

    Trucks and owners are deduplicated before the join to prevent fan-out from inflating sales.
    """
    sales = open_sales(spark, source)
    trucks_df = get_valid_rows(
        staged_rows(sales.tables, STG_TRUCK).select("truck_id", "franchise_id"),
        "truck_id",
    )
    ownership_df = trucks_df.withColumn(
        "ownership", F.expr("IF(franchise_id IS NULL, 'company', 'franchise')")
    )
    owners_df = (
        staged_rows(sales.tables, STG_FRANCHISE)
        .groupBy("franchise_id")
        .agg(F.count("*").alias("owner_rows"))
    )
    fleet_df = lookup(ownership_df, owners_df, "franchise_id")

    orders_df = sales.orders(items=True).filter("order_date IS NOT NULL")
    truck_totals_df = orders_df.groupBy("month_start_date", "truck_id").agg(
        F.count("*").alias("orders"),
        total("line_price").alias("takings"),
        total("cogs_amount").alias("costs"),
    )
    attributed_df = lookup(truck_totals_df, fleet_df, "truck_id").fillna(
        {"ownership": "unknown", "owner_rows": 0}
    )
    owner_totals_df = attributed_df.groupBy(
        "month_start_date", "ownership", "franchise_id", "owner_rows"
    ).agg(
        F.count("truck_id").alias("truck_count"),
        F.sum("orders").alias("order_count"),
        sum_or_zero("takings").alias("revenue"),
        sum_or_zero("costs").alias("cogs"),
    )
    return owner_totals_df.withColumn("margin", cast_to_total_type("revenue - cogs"))


def truck_shift_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return order and member counts, total sales, first and last order times, and wait times per truck shift."""
    orders_df = _get_orders_with_wait_times(open_sales(spark, source)).filter(
        "truck_id IS NOT NULL AND shift_id IS NOT NULL"
    )
    return orders_df.groupBy("truck_id", "shift_id").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("member_count"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        total("order_total").alias("takings"),
        F.count("wait").alias("timed_orders"),
        F.avg("wait").alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )


def approx_serve_time_percentiles(
    spark: SparkSession, source: str, accuracy: int = 10_000
) -> DataFrame:
    """Return wait time percentiles in seconds per month and channel, with relative rank error at most 1/`accuracy`."""
    orders_df = _get_orders_with_wait_times(open_sales(spark, source)).filter(
        "wait IS NOT NULL"
    )
    percentiles_df = orders_df.groupBy(
        month_start("order_ts").alias("month_start_date"), "order_channel"
    ).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("wait", list(WAIT_QUANTILES.values()), accuracy).alias(
            "waits"
        ),
    )
    return percentiles_df.withColumns(
        {name: F.col("waits")[i] for i, name in enumerate(WAIT_QUANTILES)}
    ).drop("waits")


def _get_orders_with_wait_times(sales: Sales) -> DataFrame:
    """Return valid order headers with `wait` in seconds, null if a timestamp is missing or `served_ts < order_ts`."""
    wait_seconds = F.when(
        F.expr("served_ts >= order_ts"), seconds_between("order_ts", "served_ts")
    )
    return sales.usable(STG_ORDER_HEADER).withColumn("wait", wait_seconds)
