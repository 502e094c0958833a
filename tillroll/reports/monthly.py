"""Dashboard queries over the monthly menu sales report. Currencies are not converted."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cast_to_total_type, percent, total, sum_or_zero
from tillroll.model.reporting import DEFAULT_REPORT_YEAR, LOCATION_LABELS
from tillroll.model.table import TOTAL
from tillroll.plans.sales import open_sales

# Hierarchy levels of each dimension, from coarsest to finest, with their grouping columns.
ROLLUP_LEVELS = {
    "time_level": {
        "year": ("year_start",),
        "quarter": ("year_start", "quarter_start"),
        "month": ("year_start", "quarter_start", "month_start_date"),
    },
    "place_level": {"all": (), "country": ("country",), "city": ("country", "city")},
    "product_level": {
        "all": (),
        "category": ("item_category",),
        "item": ("item_category", "menu_item_name"),
    },
}


def rpt_monthly_trend(
    spark: SparkSession, source: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return revenue and margin for each month with sales in `year`, in calendar order."""
    report_df = open_sales(spark, source).monthly_report().filter(F.col("year") == year)
    by_month = report_df.groupBy("year", "month_name", "month_start_date")
    trend_df = by_month.agg(
        total("total_revenue").alias("revenue"), total("total_margin").alias("margin")
    )
    return trend_df.orderBy("month_start_date")


def rpt_top_margin_items(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return the items with the highest margin percentage, computed from totals across all months and cities."""
    item_cols = ("menu_item_name", "item_category", "truck_brand_name")
    report_df = open_sales(spark, source).monthly_report()
    totals_df = report_df.groupBy(*item_cols).agg(
        F.sum("total_quantity_sold").alias("qty"),
        total("total_revenue").alias("revenue"),
        total("total_margin").alias("margin"),
    )
    margins_df = totals_df.withColumn("margin_pct", percent("margin", "revenue"))
    return margins_df.orderBy(
        F.desc_nulls_last("margin_pct"), *map(F.asc_nulls_last, item_cols)
    ).limit(top)


def rpt_top_city_categories(
    spark: SparkSession, source: str, year: int = DEFAULT_REPORT_YEAR, top: int = 20
) -> DataFrame:
    """Return the pairs of city and item category with the highest revenue in a year."""
    group_cols = (*LOCATION_LABELS, "item_category")
    report_df = open_sales(spark, source).monthly_report().filter(F.col("year") == year)
    totals_df = report_df.groupBy(*group_cols).agg(
        total("total_revenue").alias("revenue")
    )
    return totals_df.orderBy(
        F.desc_nulls_last("revenue"), *map(F.asc_nulls_last, group_cols)
    ).limit(top)


def category_growth_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per city and category, with growth over the previous calendar month and YTD revenue."""
    partition_cols = (*LOCATION_LABELS, "item_category")
    report_df = open_sales(spark, source).monthly_report()
    monthly_df = report_df.groupBy("month_start_date", *partition_cols).agg(
        sum_or_zero("total_revenue").alias("revenue")
    )
    month_index = F.expr("year(month_start_date) * 12 + month(month_start_date)")
    previous_month_window = (
        Window.partitionBy(*partition_cols).orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(
        *partition_cols, F.year("month_start_date")
    ).orderBy("month_start_date")
    return monthly_df.withColumn(
        "previous_revenue", F.max("revenue").over(previous_month_window)
    ).withColumns(
        {
            "growth_pct": percent("revenue - previous_revenue", "previous_revenue"),
            "year_to_date": F.sum("revenue").over(ytd_window).cast(TOTAL),
        }
    )


def top_items_per_city_month(
    spark: SparkSession, source: str, top: int = 3
) -> DataFrame:
    """Return the top items by revenue for each city and month, with their revenue share."""
    partition_cols = ("month_start_date", *LOCATION_LABELS)
    item_cols = ("menu_item_name", "truck_brand_name")
    report_df = open_sales(spark, source).monthly_report()
    totals_df = report_df.groupBy(*partition_cols, *item_cols).agg(
        F.expr("coalesce(sum(total_quantity_sold), 0) AS quantity"),
        sum_or_zero("total_revenue").alias("revenue"),
    )
    city_month_window = Window.partitionBy(*partition_cols)
    rank_window = city_month_window.orderBy(
        F.desc("revenue"), *map(F.asc_nulls_last, item_cols)
    )
    ranked_df = totals_df.withColumns(
        {
            "position": F.row_number().over(rank_window),
            "market_revenue": F.sum("revenue").over(city_month_window),
        }
    )
    share = percent("revenue", "market_revenue").alias("share_pct")
    return ranked_df.filter(F.col("position") <= top).select(
        *partition_cols, "position", *item_cols, "quantity", "revenue", share
    )


def sales_by_period_place_product(spark: SparkSession, source: str) -> DataFrame:
    """Return volume, revenue and margin for all 27 combinations of time, location and product levels.

    The rollup starts from the monthly report, so grouping sets expand pre-aggregated rows rather than order lines.
    """
    hierarchies = [levels.values() for levels in ROLLUP_LEVELS.values()]
    grouping_sets = [
        [*time, *location, *item] for time, location, item in product(*hierarchies)
    ]

    def build_level_expr(dimension: str) -> str:
        finest_first = reversed(ROLLUP_LEVELS[dimension].items())
        cases = (
            f"WHEN grouping({columns[-1]}) = 0 THEN '{name}'"
            for name, columns in finest_first
            if columns
        )
        return f"CASE {' '.join(cases)} ELSE 'all' END AS {dimension}"

    report_df = open_sales(spark, source).monthly_report()
    periods_df = report_df.withColumns(
        {
            f"{unit}_start": F.trunc("month_start_date", unit)
            for unit in ("year", "quarter")
        }
    )
    totals_df = periods_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *(F.expr(build_level_expr(dimension)) for dimension in ROLLUP_LEVELS),
        F.sum("total_quantity_sold").alias("quantity"),
        total("total_revenue").alias("revenue"),
        total("total_cogs").alias("cogs"),
    )
    return totals_df.select(
        *ROLLUP_LEVELS,
        F.coalesce("month_start_date", "quarter_start", "year_start").alias(
            "period_start"
        ),
        *(
            "country",
            "city",
            "item_category",
            "menu_item_name",
            "quantity",
            "revenue",
            "cogs",
        ),
        cast_to_total_type("revenue - cogs").alias("margin"),
        percent("revenue - cogs", "revenue").alias("margin_pct"),
    )
