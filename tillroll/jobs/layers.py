"""Orchestration of multi-layer jobs, where each layer runs only after its upstream layer succeeds."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import total, sum_or_zero
from tillroll.functions.times import time_literal, time_sql
from tillroll.jobs.dimensions import (
    MergeFn,
    catch_up,
    build_dimension_loads,
    merge_extracted,
    merge_landed,
)
from tillroll.jobs.fact import load_fact
from tillroll.jobs.increments import merge_newly_staged
from tillroll.jobs.raw import build_copy_loads, build_file_loads, report_unclaimed_files
from tillroll.jobs.report import build_report_load
from tillroll.jobs.runs import LoadTask, chain_layers, run_loads
from tillroll.jobs.staging import LOAD_DEPENDENCIES, stage_new_rows, build_staging_loads
from tillroll.model import star
from tillroll.model.raw import (
    ALL_SOURCES,
    DEFAULT_RUN_TIME,
    INCREMENTAL_SOURCES,
    SALES_SOURCES,
)
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES, TABLE_INVENTORY
from tillroll.model.staging import SALES_STAGING
from tillroll.model.table import Table
from tillroll.plans.dimensions import MEMBERS, MENU
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.extract import TableSource, open_tables
from tillroll.sources.landing import LandingZone, Patterns
from tillroll.sources.warehouse import Warehouse

EXPECTED_TABLES = (*SALES_SOURCES, *SALES_STAGING, *star.STAR_TABLES)

# SQL predicates that select active dimension rows and fact rows with all surrogate keys resolved.
LIVE_ROW_FILTERS = {
    star.DIM_DATE: "true",
    star.DIM_LOCATION: "true",
    star.DIM_MENU: MENU.live,
    star.DIM_CUSTOMER: MEMBERS.live,
    star.FACT_ORDER_LINE: " AND ".join(
        f"{name} IS NOT NULL" for name in star.FACT_SURROGATE_KEYS
    ),
}


def plan_downstream_layers(
    warehouse: Warehouse,
    raw_tables: TableSource,
    run_time: datetime,
    merge_fn: MergeFn = merge_extracted,
    **merge_options: bool,
) -> list[list[LoadTask]]:
    """Return the staging, dimension, fact and report load tasks. Each layer reads persisted upstream tables."""
    return [
        build_staging_loads(warehouse, raw_tables, run_time),
        build_dimension_loads(warehouse, warehouse, run_time, merge_fn),
        [_build_fact_load(warehouse, warehouse, run_time, **merge_options)],
        [build_report_load(warehouse)],
    ]


def plan_incremental_layers(
    warehouse: Warehouse, run_time: datetime
) -> list[list[LoadTask]]:
    """Like `plan_downstream_layers`, but each table loads only the data it has not yet processed."""
    return [
        [
            LoadTask(
                table.name,
                partial(stage_new_rows, warehouse, table, run_time),
                LOAD_DEPENDENCIES.get(table.name, ()),
            )
            for table in SALES_STAGING
        ],
        build_dimension_loads(warehouse, warehouse, run_time, merge_landed),
        [
            LoadTask(
                star.FACT_ORDER_LINE.name,
                partial(merge_newly_staged, warehouse, run_time),
            )
        ],
        [build_report_load(warehouse)],
    ]


def build_layers(
    warehouse: Warehouse, raw_tables: TableSource, run_time: datetime = DEFAULT_RUN_TIME
) -> None:
    """Reload staging from `raw_tables` and update the star schema and the report."""
    run_loads(
        warehouse,
        chain_layers(*plan_downstream_layers(warehouse, raw_tables, run_time)),
        run_time,
    )


def reload_orders(warehouse: Warehouse, run_time: datetime) -> None:
    """Reload staging from the warehouse's raw tables and merge it into the fact table. Dimensions are unchanged."""
    layers = build_staging_loads(warehouse, warehouse, run_time), [
        _build_fact_load(warehouse, warehouse, run_time)
    ]
    run_loads(warehouse, chain_layers(*layers), run_time)


def open_or_build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cost_center: str | None = None,
) -> tuple[TableSource, Warehouse]:
    """Return the raw tables and the warehouse at `source` or `target`, building one if none exists."""
    raw_tables = open_tables(spark, source)
    if isinstance(raw_tables, Warehouse) and target is None:
        return raw_tables, raw_tables
    warehouse = Warehouse(spark, target, cost_center)
    if not warehouse.table_names():
        build_layers(warehouse, raw_tables)
    return raw_tables, warehouse


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return an existence flag and a row count for each table of the daily job."""
    missing_tables = [
        (table.name, False, None)
        for table in EXPECTED_TABLES
        if not warehouse.exists(table)
    ]
    count_dfs = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "true AS is_present",
            "count(*) AS row_count",
        )
        for table in filter(warehouse.exists, EXPECTED_TABLES)
    )
    return union_all(
        [
            *count_dfs,
            create_local_dataframe(
                warehouse.spark, missing_tables, TABLE_INVENTORY.schema
            ),
        ]
    )


def run_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all dimension deliveries, then the fact table; return each table's load state and row counts."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    dimension_loads = build_dimension_loads(warehouse, tables, run_time, catch_up)
    run_log = run_loads(
        warehouse,
        chain_layers(dimension_loads, [_build_fact_load(warehouse, tables, run_time)]),
        run_time,
    )
    counts_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({live_filter}) AS live_count",
        )
        for table, live_filter in LIVE_ROW_FILTERS.items()
    )
    return run_log.selectExpr("load_name AS table_name", "state").join(
        counts_df, "table_name"
    )


def load_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Copy a folder of Parquet extracts into the raw layer and build the downstream layers; return the run log.

    Menu, member and location changes are treated as delivered at `run_time`, which defaults to now.
    """
    extract = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    run_time = run_time or datetime.now()
    tables = [
        table
        for table in (*ALL_SOURCES, *INCREMENTAL_SOURCES)
        if table in SALES_SOURCES or extract.exists(table)
    ]
    copy_loads = build_copy_loads(warehouse, extract, tables)
    return run_loads(
        warehouse,
        chain_layers(
            copy_loads, *plan_downstream_layers(warehouse, warehouse, run_time)
        ),
        run_time,
    )


def run_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the daily job on Parquet extracts and return a single row of warehouse and report metrics."""
    warehouse = Warehouse(spark, target)
    run_time = run_time or datetime.now()
    load_extract(spark, source, warehouse.root, run_time)
    run_time_sql = time_sql(run_time)
    count_filters = {
        star.DIM_MENU: {
            "menu_versions": "true",
            "opened_versions": f"valid_from = {run_time_sql}",
        },
        star.DIM_CUSTOMER: {
            "live_members": MEMBERS.live,
            "deleted_members": "is_deleted",
            "touched_members": f"_dw_update_ts = {run_time_sql}",
        },
        star.FACT_ORDER_LINE: {
            "fact_rows": "true",
            "member_lines": "dim_customer_sk IS NOT NULL",
        },
        RPT_MONTHLY_MENU_SALES: {},
    }
    sum_columns = {
        star.FACT_ORDER_LINE: {"fact_revenue": "line_price"},
        RPT_MONTHLY_MENU_SALES: {
            "report_revenue": "total_revenue",
            "report_cogs": "total_cogs",
        },
    }

    def build_table_metrics(table: Table) -> Column:
        metrics = [
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_filters[table].items()
        ]
        metrics += [
            sum_or_zero(column).alias(name)
            for name, column in sum_columns.get(table, {}).items()
        ]
        return (
            warehouse.read(table).select(F.struct(*metrics)).scalar().alias(table.name)
        )

    metrics_df = spark.range(1).select(*map(build_table_metrics, count_filters))
    return metrics_df.select(
        time_literal(run_time).alias("run_ts"),
        *(f"{table.name}.*" for table in count_filters),
    )


def run_all_layers(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    run_time: datetime | None = None,
    freeze_cost: bool = False,
    incremental: bool = False,
    cost_center: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Run the daily job from CSV ingestion to reporting; return report totals by month, country and category.

    Dated menu, member and location deliveries are merged as of their own timestamps, and undated ones as of
    `run_time`, which defaults to now. An `incremental` run stages and merges only new orders, which also freezes
    existing costs. The job writes each load's outcome to load_runs, the resulting row counts to table_inventory,
    and the files that matched no table's pattern to unclaimed_files.
    """
    warehouse = Warehouse(spark, target, cost_center)
    run_time = run_time or datetime.now()
    landing_zone = LandingZone(spark, landing, patterns=patterns)
    report_unclaimed_files(warehouse, landing_zone)
    if incremental:
        downstream_layers = plan_incremental_layers(warehouse, run_time)
    else:
        downstream_layers = plan_downstream_layers(
            warehouse, warehouse, run_time, merge_landed, freeze_cost=freeze_cost
        )
    try:
        run_loads(
            warehouse,
            chain_layers(
                build_file_loads(warehouse, landing_zone, SALES_SOURCES),
                *downstream_layers,
            ),
            run_time,
        )
    finally:
        warehouse.replace(TABLE_INVENTORY, table_inventory(warehouse).coalesce(1))
    report_df = warehouse.read(RPT_MONTHLY_MENU_SALES)
    return report_df.groupBy("month_start_date", "country", "item_category").agg(
        F.count("*").alias("report_rows"),
        F.sum("total_quantity_sold").alias("quantity"),
        total("total_revenue").alias("revenue"),
        total("total_cogs").alias("cogs"),
        total("total_margin").alias("margin"),
    )


def _build_fact_load(
    warehouse: Warehouse, tables: TableSource, run_time: datetime, **merge_options: bool
) -> LoadTask:
    return LoadTask(
        star.FACT_ORDER_LINE.name,
        partial(load_fact, warehouse, tables, run_time, **merge_options),
    )
