"""Jobs that publish the monthly menu sales report as a view and refresh its materialized copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.corrections import merge_corrections
from tillroll.jobs.deliveries import get_latest_delivery
from tillroll.jobs.fact import load_star_schema, open_or_load_star_schema
from tillroll.jobs.runs import LoadTask
from tillroll.model.raw import DEFAULT_RUN_TIME, RAW_ORDER_DETAIL_UPDATES
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES, STORED_MONTHLY_MENU_SALES
from tillroll.model.star import DIM_LOCATION, FACT_ORDER_LINE
from tillroll.sources.extract import open_tables
from tillroll.sources.warehouse import Warehouse


def build_report_load(warehouse: Warehouse) -> LoadTask:
    return LoadTask(
        RPT_MONTHLY_MENU_SALES.name,
        lambda: warehouse.create(RPT_MONTHLY_MENU_SALES).rows_written,
    )


def refresh_stored_report(warehouse: Warehouse) -> int:
    """Recompute the months whose fact rows changed since the last refresh; return the number of rows written.

    Each fact table write records either the months it changed or a full reload. The materialized report
    bookmarks the last fact version it processed, so the next refresh recovers from an interrupted one.
    Locations are overwritten in place (SCD Type 1), so a location delivery can affect any month.
    """
    bookmark = warehouse.latest(STORED_MONTHLY_MENU_SALES).progress
    location_ts = get_latest_delivery(warehouse, DIM_LOCATION)
    fact_version = bookmark.get("fact_version", 0)
    reloaded_at, changed_months = None, {}
    for version in warehouse.history(FACT_ORDER_LINE, after=fact_version):
        fact_version = version.number
        if "reloaded_at" in version.details:
            reloaded_at, changed_months = version.details["reloaded_at"], {}
        for month, changed_at in version.details.get("touched", {}).items():
            changed_months[month] = max(changed_at, changed_months.get(month, ""))
    if bookmark.get("places", location_ts.isoformat()) != location_ts.isoformat():
        reloaded_at = reloaded_at or location_ts.isoformat()
    if not (reloaded_at or changed_months):
        return 0

    warehouse.create(RPT_MONTHLY_MENU_SALES)
    report_df = warehouse.read(RPT_MONTHLY_MENU_SALES)
    if not reloaded_at:
        report_df = report_df.filter(
            F.col("month_start_date").isin(
                [F.lit(month).cast("date") for month in changed_months]
            )
        )
    refresh_ts_cases = [
        F.when(F.col("month_start_date") == month, changed_at)
        for month, changed_at in changed_months.items()
    ]
    refreshed_df = report_df.withColumn(
        "refreshed_ts",
        F.coalesce(*refresh_ts_cases, F.lit(reloaded_at)).cast("timestamp_ntz"),
    )
    partitions = None if reloaded_at else changed_months
    progress = {"fact_version": fact_version, "places": location_ts.isoformat()}
    return warehouse.replace(
        STORED_MONTHLY_MENU_SALES,
        refreshed_df,
        partitions=partitions,
        progress=progress,
    ).rows_written


def rpt_monthly_menu_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the star schema, then publish and return units, revenue, cost and margin by month, city and item."""
    warehouse = Warehouse(spark, target)
    load_star_schema(warehouse, open_tables(spark, source), run_time)
    warehouse.create(RPT_MONTHLY_MENU_SALES)
    return warehouse.read(RPT_MONTHLY_MENU_SALES)


def refresh_report_months(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    per_write: int = 1,
) -> DataFrame:
    """Materialize the report, refresh the changed months after each delivery of corrections, and return the result.

    `per_write` is the number of deliveries batched into each refresh; a larger value clears a backlog faster.
    """
    tables = open_tables(spark, source)
    warehouse = open_or_load_star_schema(tables, target, run_time)
    refresh_stored_report(warehouse)
    merge_corrections(
        warehouse,
        tables,
        tables.read(RAW_ORDER_DETAIL_UPDATES),
        per_write,
        refresh_stored_report,
    )
    return warehouse.read(STORED_MONTHLY_MENU_SALES).selectExpr(
        *RPT_MONTHLY_MENU_SALES.columns, "refreshed_ts"
    )
