"""Jobs that append or delete a period's orders in a loaded warehouse and report metrics after each phase."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import date_sql
from tillroll.jobs.fact import load_fact
from tillroll.jobs.layers import (
    build_layers,
    plan_incremental_layers,
    plan_downstream_layers,
    reload_orders,
)
from tillroll.jobs.raw import build_copy_loads
from tillroll.jobs.runs import chain_layers, run_loads
from tillroll.model.raw import (
    DEFAULT_RUN_TIME,
    LATEST_MONTH,
    RAW_ORDER_DETAIL,
    RAW_ORDER_HEADER,
    SALES_SOURCES,
)
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER
from tillroll.model.star import FACT_ORDER_LINE, SALE_COLUMNS
from tillroll.model.table import Table
from tillroll.operators.key_sets import build_key_set, rows_outside_set
from tillroll.session import run_in_parallel, scratch, union_all
from tillroll.sources.extract import open_tables
from tillroll.sources.warehouse import Warehouse


def append_orders(
    warehouse: Warehouse, headers: DataFrame, lines: DataFrame, increment_id: str
) -> None:
    """Append raw headers and lines. The append is idempotent per `increment_id`."""

    def append_once(table: Table, df: DataFrame) -> None:
        appended_ids = warehouse.latest(table).progress.get("increments", [])
        if increment_id not in appended_ids:
            warehouse.append(
                table, df, progress={"increments": [*appended_ids, increment_id]}
            )

    run_in_parallel(
        warehouse.spark,
        lambda: append_once(RAW_ORDER_HEADER, headers),
        lambda: append_once(RAW_ORDER_DETAIL, lines),
    )


def delete_orders(warehouse: Warehouse, condition: Column) -> None:
    """Delete the raw headers that match `condition`, and all lines with the same order ids.

    Lines are deleted first because a retry needs the headers to find them.
    """
    headers = warehouse.read(RAW_ORDER_HEADER)
    lines = warehouse.read(RAW_ORDER_DETAIL)
    with scratch(warehouse.spark) as save:
        order_ids = save(build_key_set(headers.filter(condition), "order_id"))
        warehouse.replace(
            RAW_ORDER_DETAIL, rows_outside_set(lines, order_ids, "order_id")
        )
    warehouse.replace(RAW_ORDER_HEADER, headers.filter(~condition.eqNullSafe(True)))


def add_month_and_compare(
    warehouse: Warehouse,
    headers: DataFrame,
    lines: DataFrame,
    month: date = LATEST_MONTH,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the warehouse's raw tables as of the start of `month`, append that month's orders, and load them twice.

    Returns metrics for the BASELINE, AFTER and RERUN phases. The last two must match, as the load is idempotent.
    """

    def compute_metrics(phase: str) -> DataFrame:
        report_metrics = warehouse.read(RPT_MONTHLY_MENU_SALES).agg(
            F.count_distinct("month_start_date").alias("report_months"),
            sum_or_zero(
                f"IF(month_start_date = {date_sql(month)}, total_revenue, NULL)"
            ).alias("new_month_revenue"),
        )
        fact_row_count = _row_count(warehouse.read(FACT_ORDER_LINE)).alias("fact_rows")
        return report_metrics.select(
            *_staging_metrics(warehouse, phase), fact_row_count, "*"
        )

    build_layers(warehouse, warehouse, datetime.combine(month, time.min))
    phase_metrics = [compute_metrics("BASELINE")]
    append_orders(warehouse, headers, lines, month.isoformat())
    for phase in ("AFTER", "RERUN"):
        reload_orders(warehouse, run_time)
        phase_metrics.append(compute_metrics(phase))
    return union_all(phase_metrics)


def add_month_incrementally(
    warehouse: Warehouse,
    headers: DataFrame,
    lines: DataFrame,
    month: date = LATEST_MONTH,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the raw tables as of the start of `month`, then load its orders incrementally; return the fact table."""
    month_start = datetime.combine(month, time.min)
    run_loads(
        warehouse,
        chain_layers(*plan_incremental_layers(warehouse, month_start)),
        month_start,
    )
    append_orders(warehouse, headers, lines, month.isoformat())
    run_loads(
        warehouse, chain_layers(*plan_incremental_layers(warehouse, run_time)), run_time
    )
    return warehouse.read(FACT_ORDER_LINE).selectExpr(*SALE_COLUMNS)


def cleanup_orders_and_rerun(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = LATEST_MONTH,
) -> DataFrame:
    """Delete orders placed on or after `since` from a working copy of `source` and propagate the deletes downstream.

    Returns metrics for three phases: BEFORE the delete, after a regular RERUN (whose merge leaves the deleted
    lines in the fact table), and SYNCED (after a merge that also deletes lines missing from the source).
    """
    warehouse = Warehouse(spark, target)

    def compute_metrics(phase: str) -> DataFrame:
        fact_df = warehouse.read(FACT_ORDER_LINE)
        totals_df = fact_df.agg(
            F.count("*").alias("fact_rows"),
            sum_or_zero("line_price").alias("fact_revenue"),
        )
        return totals_df.select(*_staging_metrics(warehouse, phase), "*")

    copy_loads = build_copy_loads(warehouse, open_tables(spark, source), SALES_SOURCES)
    run_loads(
        warehouse,
        chain_layers(
            copy_loads, *plan_downstream_layers(warehouse, warehouse, run_time)
        ),
        run_time,
    )
    before_metrics = compute_metrics("BEFORE")
    delete_orders(warehouse, F.expr(f"order_ts >= {date_sql(since)}"))
    reload_orders(warehouse, run_time)
    rerun_metrics = compute_metrics("RERUN")
    load_fact(warehouse, warehouse, run_time, delete_missing=True)
    return union_all([before_metrics, rerun_metrics, compute_metrics("SYNCED")])


def _staging_metrics(warehouse: Warehouse, phase: str) -> list[Column]:
    return [
        F.lit(phase).alias("phase"),
        _row_count(warehouse.read(STG_ORDER_HEADER)).alias("header_rows"),
        _row_count(warehouse.read(STG_ORDER_DETAIL)).alias("detail_rows"),
    ]


def _row_count(df: DataFrame) -> Column:
    return df.selectExpr("count(*)").scalar()
