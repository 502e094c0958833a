"""City sales by weekday and hour, and relative to population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import ratio, total, sum_or_zero
from tillroll.functions.times import day_attributes
from tillroll.model.reporting import DEFAULT_REPORT_YEAR, LOCATION_LABELS
from tillroll.plans.sales import open_sales


def sales_by_weekday_hour(spark: SparkSession, source: str) -> DataFrame:
    """Return each city's orders, units and revenue by day of week and local hour."""
    orders_df = (
        open_sales(spark, source)
        .orders(places=True)
        .filter("location_id IS NOT NULL AND order_date IS NOT NULL")
    )
    day_attrs = day_attributes("order_date")
    by_time_slot = orders_df.groupBy(
        *LOCATION_LABELS,
        day_attrs["day_of_week"].alias("day_of_week"),
        F.hour("order_ts").alias("hour_of_day"),
        day_attrs["is_weekend"].alias("is_weekend"),
    )
    return by_time_slot.agg(
        F.count("*").alias("order_count"),
        F.count_distinct("order_date").alias("trading_days"),
        F.sum("quantity").alias("quantity"),
        total("line_price").alias("revenue"),
    )


def city_sales_per_resident(
    spark: SparkSession, source: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return each city's revenue per thousand residents and its number of locations with sales in `year`."""
    sales = open_sales(spark, source)
    orders_df = sales.orders().filter(F.year("order_date") == year)
    location_revenue_df = orders_df.groupBy("location_id").agg(
        sum_or_zero("line_price").alias("takings")
    )
    locations_df = sales.places().join(location_revenue_df, "location_id", "left")
    cities_df = locations_df.groupBy(*LOCATION_LABELS).agg(
        F.max("iso_currency").alias("iso_currency"),
        F.max("city_population").alias("city_population"),
        F.count("*").alias("location_count"),
        F.count("takings").alias("selling_locations"),
        sum_or_zero("takings").alias("revenue"),
    )
    revenue_per_thousand = ratio(
        "revenue", "IF(city_population > 0, city_population, NULL)", per=1000
    )
    return cities_df.withColumn("revenue_per_thousand", revenue_per_thousand)
