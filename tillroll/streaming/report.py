"""Incrementally update the monthly menu sales report as order lines arrive.

The report is never fully recomputed. For each line ID in a batch, its previous contribution is subtracted from
the stored totals and its current one is added. Exact duplicates have no net effect; conflicting lines are retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model.raw import RAW_ORDER_DETAIL
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES
from tillroll.model.staging import (
    STG_LOCATION,
    STG_MENU,
    STG_ORDER_DETAIL,
    STG_ORDER_HEADER,
)
from tillroll.model.streams import ARRIVED_REPORT_LINES, LIVE_MONTHLY_MENU_SALES
from tillroll.operators.joins import filter_by_key_ranges
from tillroll.operators.screening import get_valid_rows
from tillroll.plans.fact import LINE_KEY, ORDER_KEY, plan_order_salt, with_orders
from tillroll.plans.report import REPORT_FILTER, REPORT_GRAIN, with_margin_and_calendar
from tillroll.plans.sales import DerivedSales
from tillroll.plans.staging import clean, staged_rows
from tillroll.session import scratch
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.batches import AVAILABLE_NOW, Batch, Pace, run_stream

# (total column, source column, non-null count column). The count distinguishes a null total from zero.
TOTAL_MEASURES = (
    ("total_quantity_sold", "quantity", "_quantities"),
    ("total_revenue", "line_price", "_prices"),
    ("total_cogs", "cogs_amount", "_costs"),
)


def stream_monthly_menu_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the report from incoming order lines and return it; headers, menu and locations are static tables.

    The menu and locations are validated once. Each batch reads only the headers within its order key ranges.
    """
    extract = Extract(spark, source)
    warehouse = Warehouse(spark, target)
    lines = clean(
        extract.stream(RAW_ORDER_DETAIL, pace.bytes_per_batch), STG_ORDER_DETAIL
    )
    with scratch(spark) as materialize_static:
        static_sales = DerivedSales(extract, materialize_static)
        validated_lookups = {
            table: materialize_static(static_sales.usable(table))
            for table in (STG_MENU, STG_LOCATION)
        }

        def update_report(rows: DataFrame, batch: Batch) -> None:
            arrivals = batch.remember(ARRIVED_REPORT_LINES, rows)
            with scratch(spark) as materialize:
                previous_lines = arrivals.recall(arrivals.new, LINE_KEY, materialize)
                deltas = _compute_signed_deltas(
                    DerivedSales(extract, materialize, validated_lookups),
                    previous_lines,
                    arrivals.new.unionByName(previous_lines),
                )
                batch.add_to_totals(
                    LIVE_MONTHLY_MENU_SALES,
                    deltas,
                    REPORT_GRAIN,
                    finish=_build_report_rows,
                )

        tables = [ARRIVED_REPORT_LINES, LIVE_MONTHLY_MENU_SALES]
        run_stream("monthly_sales", lines, update_report, warehouse, tables, pace)
    return warehouse.read(LIVE_MONTHLY_MENU_SALES).selectExpr(
        *RPT_MONTHLY_MENU_SALES.columns
    )


def _compute_signed_deltas(
    sales: DerivedSales, lines_before: DataFrame, lines_after: DataFrame
) -> DataFrame:
    """Return a batch's report deltas: the measures of valid `lines_after` and the negated measures of valid `lines_before`."""
    additions = get_valid_rows(lines_after, LINE_KEY, sales.save).withColumn(
        "sign", F.lit(1)
    )
    signed_lines = additions.unionByName(
        get_valid_rows(lines_before, LINE_KEY, sales.save).withColumn("sign", F.lit(-1))
    )
    headers = filter_by_key_ranges(
        staged_rows(sales.tables, STG_ORDER_HEADER), lines_after, ORDER_KEY
    )
    joined_lines = with_orders(
        signed_lines,
        sales.link_headers(headers, places=True),
        plan_order_salt(lines_after),
    )
    report_lines = sales.link_items(joined_lines).filter(REPORT_FILTER)
    return report_lines.selectExpr(
        *REPORT_GRAIN,
        "sign AS _lines",
        *(
            f"IF(sign > 0, {source_col}, -{source_col}) AS {total_col}"
            for total_col, source_col, _ in TOTAL_MEASURES
        ),
        *(
            f"IF({source_col} IS NULL, 0, sign) AS {count_col}"
            for _, source_col, count_col in TOTAL_MEASURES
        ),
    )


def _build_report_rows(sums: DataFrame) -> DataFrame:
    total_exprs = {
        total_col: F.expr(f"IF({count_col} > 0, {total_col}, NULL)")
        for total_col, _, count_col in TOTAL_MEASURES
    }
    return with_margin_and_calendar(sums.filter("_lines > 0").withColumns(total_exprs))
