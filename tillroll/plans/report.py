"""Build the monthly menu sales report for sales that have not been loaded into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cast_to_total_type, percent, total
from tillroll.functions.times import month_attributes
from tillroll.model.reporting import (
    ITEM_LABELS,
    LOCATION_LABELS,
    RPT_MONTHLY_MENU_SALES,
)

REPORT_GRAIN = ("month_start_date", *LOCATION_LABELS, *ITEM_LABELS)

# Reported lines must match a menu item, a location and a date; the customer is optional.
REPORT_FILTER = (
    "menu_item_id IS NOT NULL AND location_id IS NOT NULL AND order_date IS NOT NULL"
)


def monthly_menu_sales(report_lines: DataFrame) -> DataFrame:
    totals = report_lines.groupBy(*REPORT_GRAIN).agg(
        F.sum("quantity").alias("total_quantity_sold"),
        total("line_price").alias("total_revenue"),
        total("cogs_amount").alias("total_cogs"),
    )
    return with_margin_and_calendar(totals).selectExpr(*RPT_MONTHLY_MENU_SALES.columns)


def with_margin_and_calendar(totals: DataFrame) -> DataFrame:
    """Add margin and calendar columns to the monthly totals."""
    margin = "total_revenue - total_cogs"
    margin_columns = {
        "total_margin": cast_to_total_type(margin),
        "margin_pct": percent(margin, "total_revenue"),
    }
    return totals.withColumns(
        {**month_attributes("month_start_date"), **margin_columns}
    )
