"""Build the fact table from separate header and line streams with late, duplicate and out-of-order records.

Each micro-batch is one incremental load. An unmatched line stays in the arrivals table until its header arrives.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.dimensions import build_dimension_loads
from tillroll.jobs.increments import merge_increment
from tillroll.model.raw import DEFAULT_RUN_TIME, RAW_ORDER_DETAIL, RAW_ORDER_HEADER
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER, StagedTable
from tillroll.model.star import (
    FACT_ORDER_LINE,
    ORDER_HEADER_REJECTS,
    ORDER_LINE_REJECTS,
    SALE_COLUMNS,
)
from tillroll.model.streams import ARRIVED_FACT_HEADERS, ARRIVED_FACT_LINES
from tillroll.model.table import Table
from tillroll.operators.arrivals import Arrivals
from tillroll.plans.staging import clean
from tillroll.session import run_in_parallel
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.batches import AVAILABLE_NOW, Batch, Pace, run_stream

TABLES = (
    ARRIVED_FACT_HEADERS,
    ARRIVED_FACT_LINES,
    ORDER_HEADER_REJECTS,
    ORDER_LINE_REJECTS,
    FACT_ORDER_LINE,
)


def stream_fact_order_line(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load the dimensions, merge incoming orders into the fact table, and return it with natural keys."""
    extract = Extract(spark, source)
    warehouse = Warehouse(spark, target)
    run_in_parallel(
        spark,
        *(load.action for load in build_dimension_loads(warehouse, extract, run_time)),
    )
    headers = extract.stream(RAW_ORDER_HEADER, pace.bytes_per_batch).selectExpr(
        "struct(*) AS header"
    )
    lines = extract.stream(RAW_ORDER_DETAIL, pace.bytes_per_batch).selectExpr(
        "struct(*) AS line"
    )
    combined_stream = headers.unionByName(lines, allowMissingColumns=True)
    run_stream(
        "order_lines",
        combined_stream,
        partial(_load_batch, run_time=run_time),
        warehouse,
        TABLES,
        pace,
    )
    return warehouse.read(FACT_ORDER_LINE).selectExpr(*SALE_COLUMNS)


def _load_batch(rows: DataFrame, batch: Batch, run_time: datetime) -> None:
    def record_arrivals(
        arrivals_table: Table, struct_col: str, staging_table: StagedTable
    ) -> Arrivals:
        return batch.remember(
            arrivals_table,
            clean(
                rows.filter(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*"),
                staging_table,
            ),
        )

    headers, lines = run_in_parallel(
        batch.warehouse.spark,
        partial(record_arrivals, ARRIVED_FACT_HEADERS, "header", STG_ORDER_HEADER),
        partial(record_arrivals, ARRIVED_FACT_LINES, "line", STG_ORDER_DETAIL),
    )
    merge_increment(batch.warehouse, headers, lines, run_time)
