"""The reporting layer: the monthly sales view, its materialized copy and the load and validation logs."""

from __future__ import annotations

from tillroll.functions.money import ratio_sql
from tillroll.functions.times import month_name_sql, quarter_sql
from tillroll.model.star import DIM_DATE, DIM_LOCATION, DIM_MENU
from tillroll.model.table import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    TOTAL,
    Table,
    View,
    column,
)
from tillroll.model.tags import SALES_TAGS

DEFAULT_REPORT_YEAR = 2022

LOCATION_LABELS = ("city", "country")
ITEM_LABELS = (
    "menu_item_name",
    "item_category",
    "item_subcategory",
    "truck_brand_name",
)

# Pre-aggregate lines by key before joining dim_location to avoid shuffling the fact table by location.
# Joining on the month as well as the date key lets filters on dim_date prune fact partitions.
# Early aggregations omit descriptive columns and use integer cents: Spark is slow to sum decimals over 18 digits.
MONTHLY_MENU_SALES_SQL = f"""
SELECT *,
       CAST(total_revenue - total_cogs AS DECIMAL(20, 2)) AS total_margin,
       {ratio_sql("total_revenue - total_cogs", "total_revenue", per=100)} AS margin_pct
FROM (
    SELECT sold.year, {quarter_sql("sold.month_start_date")} AS quarter,
           {month_name_sql("sold.month_start_date")} AS month_name, sold.month_start_date, sold.city, sold.country,
           item.menu_item_name, item.item_category, item.item_subcategory, item.truck_brand_name,
           sum(sold.quantity) AS total_quantity_sold,
           CAST(sum(sold.revenue_cents * 0.01) AS DECIMAL(20, 2)) AS total_revenue,
           CAST(sum(sold.cogs_cents * 0.01) AS DECIMAL(20, 2)) AS total_cogs
    FROM (
        SELECT year, month_start_date, place.city, place.country, dim_menu_sk,
               sum(quantity) AS quantity, sum(revenue_cents) AS revenue_cents, sum(cogs_cents) AS cogs_cents
        FROM (
            SELECT day.year, day.month_start_date, line.dim_location_sk, line.dim_menu_sk,
                   sum(line.quantity) AS quantity, sum(BIGINT(line.line_price * 100)) AS revenue_cents,
                   sum(BIGINT(line.cogs_amount * 100)) AS cogs_cents
            FROM {{fact_order_line}} line
            JOIN {{dim_date}} day ON day.dim_date_sk = line.dim_date_sk AND day.month_start_date = line.order_month
            GROUP BY ALL
        )
        JOIN {{dim_location}} place USING (dim_location_sk)
        GROUP BY ALL
    ) sold
    JOIN {{dim_menu}} item USING (dim_menu_sk)
    GROUP BY ALL
)
"""

RPT_MONTHLY_MENU_SALES = View(
    "rpt_monthly_menu_sales",
    "Units, revenue, cost and margin per month, city and menu item. Currencies are not converted",
    [
        *DIM_DATE.pick("year", "quarter", "month_name", "month_start_date"),
        *DIM_LOCATION.pick(*LOCATION_LABELS),
        *DIM_MENU.pick(*ITEM_LABELS),
        column("total_quantity_sold", BIGINT, "Units sold, less returns"),
        column(
            "total_revenue",
            TOTAL,
            "Line prices before discounts, in the orders' currencies",
        ),
        column("total_cogs", TOTAL, "Cost of the goods sold, in US dollars"),
        column("total_margin", TOTAL, "Revenue less cost"),
        column("margin_pct", TOTAL, "Margin per hundred of revenue"),
    ],
    tags=SALES_TAGS,
    sql=MONTHLY_MENU_SALES_SQL,
)

STORED_MONTHLY_MENU_SALES = Table(
    "stored_monthly_menu_sales",
    "Stored copy of rpt_monthly_menu_sales, refreshed month by month",
    [
        *(
            field
            for field in RPT_MONTHLY_MENU_SALES.fields
            if field.name != "month_start_date"
        ),
        column(
            "refreshed_ts",
            TIMESTAMP,
            "Time of the latest load or delivery that touched the month",
        ),
        *DIM_DATE.pick("month_start_date"),
    ],
    tags=SALES_TAGS,
    partition_by="month_start_date",
)

LOAD_RUNS = Table(
    "load_runs",
    "One row for every load of every run",
    [
        column("run_number", BIGINT, "Counts the runs of this warehouse from 1"),
        column("run_time", TIMESTAMP, "Run time that the loads were given"),
        column("load_name", TEXT, "The load, named after the table that it writes"),
        column("state", TEXT, "SUCCEEDED, FAILED or SKIPPED"),
        column("row_count", BIGINT, "Rows that the load wrote"),
        column("error", TEXT, "Why the load failed or was skipped"),
        column("seconds", DOUBLE, "How long the load ran"),
    ],
)

TABLE_INVENTORY = Table(
    "table_inventory",
    "The tables of the daily job as its latest run left them",
    [
        column("table_name", TEXT, "A table that the job is expected to fill"),
        column("is_present", BOOLEAN, "True if the table exists"),
        column(
            "row_count", BIGINT, "Rows that the table holds; null if it does not exist"
        ),
    ],
)

UNCLAIMED_FILES = Table(
    "unclaimed_files",
    "Landed files that no table's pattern matched in the latest run, and that were therefore not loaded",
    [column("path", TEXT, "Path of the file below the landing folder")],
)

CHECK_RESULTS = Table(
    "check_results",
    "One row for every check of every validation",
    [
        column(
            "validation_number",
            BIGINT,
            "Counts the validations of this warehouse from 1",
        ),
        column("kind", TEXT, "object, load, schema, comment, tag or data"),
        column("check_name", TEXT, "What was checked"),
        column("status", TEXT, "PASS or FAIL"),
        column("observed", TOTAL, "Measured value of a data check"),
        column("expected", TOTAL, "Value that a data check requires"),
        column("detail", TEXT, "What was found, in words"),
    ],
)
