"""Acceptance suites for a full warehouse and for one new month of orders.

Both validate the warehouse at `target`, or at `source` if it is a warehouse. Given only raw extracts, they
build the layers first. All results are appended to check_results; data check results are also returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import END_OF_TIME, month_start, time_sql
from tillroll.governance.masking import ANALYST, MASKS, mask_pii
from tillroll.jobs.layers import open_or_build_warehouse
from tillroll.jobs.runs import SUCCEEDED
from tillroll.model import raw, staging, star
from tillroll.model.reporting import (
    DEFAULT_REPORT_YEAR,
    LOAD_RUNS,
    RPT_MONTHLY_MENU_SALES,
)
from tillroll.model.table import TEXT, Table
from tillroll.model.tags import PII
from tillroll.operators.joins import lookup
from tillroll.plans.fact import LINE_KEY, plan_order_salt
from tillroll.quality.checks import (
    CheckResult,
    MetricScan,
    compare_metrics,
    build_object_check,
    collect_metrics,
    record_checks,
)
from tillroll.quality.reconciliation import TOLERANCE
from tillroll.session import scratch
from tillroll.sources.extract import TableSource
from tillroll.sources.warehouse import Warehouse

ACCEPTED_OBJECTS = (*staging.SALES_STAGING, *star.STAR_TABLES, RPT_MONTHLY_MENU_SALES)

# Check name -> (observed metric, expected metric or constant).
WAREHOUSE_CHECKS = {
    "stg_menu_rows": ("staged_items", "raw_items"),
    "stg_customer_rows": ("staged_members", "raw_members"),
    "dim_menu_current": ("current_items", "staged_item_ids"),
    "dim_customer_live": ("live_members", "staged_member_ids"),
    "current_valid_to": ("current_items_with_an_end", 0),
    "null_menu_sk": ("lines_without_dim_menu_sk", 0),
    "null_customer_sk": ("lines_without_dim_customer_sk", 0),
    "null_location_sk": ("lines_without_dim_location_sk", 0),
    "null_date_sk": ("lines_without_dim_date_sk", 0),
    "fact_rows": ("fact_lines", "staged_lines"),
    "report_months": ("report_months", 12),
    "revenue_tieback": ("report_revenue", "fact_revenue"),
    "unmasked_names": ("unmasked_names", 0),
}

NEW_MONTH_CHECKS = {
    "STAGING_CHECK": ("staged_headers", "raw_headers"),
    "STAGING_DETAIL_CHECK": ("staged_lines", "raw_lines"),
    "FACT_CHECK": ("fact_lines", "staged_lines"),
    "FACT_SK_CHECK": ("lines_without_a_key", 0),
    "COGS_CHECK": ("miscosted_lines", 0),
    "RPT_VIEW_CHECK": ("month_is_reported", 1),
    "REVENUE_CHECK": ("report_revenue", "staged_revenue"),
}


def validate_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = DEFAULT_REPORT_YEAR,
) -> DataFrame:
    """Check objects, loads, schemas, comments, tags, row counts, keys, revenue and masking."""
    sources, warehouse = open_or_build_warehouse(spark, source, target)
    scans = [
        MetricScan(partial(sources.read, raw.RAW_MENU), {"raw_items": "count(*)"}),
        MetricScan(
            partial(sources.read, raw.RAW_CUSTOMER_LOYALTY), {"raw_members": "count(*)"}
        ),
        MetricScan(
            partial(warehouse.read, staging.STG_MENU),
            {
                "staged_items": "count(*)",
                "staged_item_ids": "count(DISTINCT menu_item_id)",
            },
        ),
        MetricScan(
            lambda: mask_pii(warehouse.read(staging.STG_CUSTOMER_LOYALTY), ANALYST),
            {
                "staged_members": "count(*)",
                "staged_member_ids": "count(DISTINCT customer_id)",
                "unmasked_names": f"count_if(first_name IS DISTINCT FROM {MASKS[TEXT]})",
            },
        ),
        MetricScan(
            partial(warehouse.read, staging.STG_ORDER_DETAIL),
            {"staged_lines": "count(*)"},
        ),
        MetricScan(
            lambda: warehouse.read(star.DIM_MENU).filter("is_current"),
            {
                "current_items": "count(*)",
                "current_items_with_an_end": f"count_if(valid_to IS DISTINCT FROM {time_sql(END_OF_TIME)})",
            },
        ),
        MetricScan(
            partial(warehouse.read, star.DIM_CUSTOMER),
            {"live_members": "count_if(NOT is_deleted)"},
        ),
        MetricScan(
            partial(warehouse.read, star.FACT_ORDER_LINE),
            {
                "fact_lines": "count(*)",
                "fact_revenue": "sum(line_price)",
                **{
                    f"lines_without_{key}": f"count_if({key} IS NULL)"
                    for key in star.FACT_SURROGATE_KEYS
                },
            },
        ),
        MetricScan(
            partial(warehouse.read, RPT_MONTHLY_MENU_SALES),
            {
                "report_months": f"count(DISTINCT IF(year = {year}, month_start_date, NULL))",
                "report_revenue": "sum(total_revenue)",
            },
        ),
    ]
    metadata_checks = [
        check
        for table in ACCEPTED_OBJECTS
        for check in _check_object_metadata(warehouse, table)
    ]
    return record_checks(
        warehouse,
        [
            *metadata_checks,
            *_check_load_status(warehouse),
            *compare_metrics(collect_metrics(spark, scans), WAREHOUSE_CHECKS),
        ],
    )


def validate_new_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    month: date = raw.LATEST_MONTH,
) -> DataFrame:
    """Check that a month's orders reached staging, the fact table and the report with correct keys, COGS and revenue."""
    sources, warehouse = open_or_build_warehouse(spark, source, target)
    with scratch(spark) as save:
        headers = sources.read(raw.RAW_ORDER_HEADER).filter(
            month_start("order_ts") == month
        )
        order_ids = save(headers.select("order_id").distinct())

        def read_month_rows(tables: TableSource, table: Table) -> DataFrame:
            df = tables.read(table)
            return lookup(
                df,
                order_ids,
                "order_id",
                "left_semi",
                plan_order_salt(df) if table.key == LINE_KEY else None,
            )

        def read_month_lines_with_unit_cost() -> DataFrame:
            costs = warehouse.read(star.DIM_MENU).select(
                "dim_menu_sk", "cost_of_goods_usd"
            )
            return lookup(
                read_month_rows(warehouse, star.FACT_ORDER_LINE), costs, "dim_menu_sk"
            )

        has_null_key = " OR ".join(f"{key} IS NULL" for key in star.FACT_SURROGATE_KEYS)
        scans = [
            MetricScan(
                partial(read_month_rows, sources, raw.RAW_ORDER_HEADER),
                {"raw_headers": "count(*)"},
            ),
            MetricScan(
                partial(read_month_rows, sources, raw.RAW_ORDER_DETAIL),
                {"raw_lines": "count(*)"},
            ),
            MetricScan(
                partial(read_month_rows, warehouse, staging.STG_ORDER_HEADER),
                {"staged_headers": "count(*)"},
            ),
            MetricScan(
                partial(read_month_rows, warehouse, staging.STG_ORDER_DETAIL),
                {"staged_lines": "count(*)", "staged_revenue": "sum(price)"},
            ),
            MetricScan(
                read_month_lines_with_unit_cost,
                {
                    "fact_lines": "count(*)",
                    "lines_without_a_key": f"count_if({has_null_key})",
                    "miscosted_lines": f"count_if(abs(cogs_amount - cost_of_goods_usd * quantity) > {TOLERANCE})",
                },
            ),
            MetricScan(
                lambda: warehouse.read(RPT_MONTHLY_MENU_SALES).filter(
                    F.col("month_start_date") == month
                ),
                {
                    "month_is_reported": "least(count(*), 1)",
                    "report_revenue": "sum(total_revenue)",
                },
            ),
        ]
        return record_checks(
            warehouse, compare_metrics(collect_metrics(spark, scans), NEW_MONTH_CHECKS)
        )


def _check_object_metadata(warehouse: Warehouse, table: Table) -> Iterator[CheckResult]:
    """Compare the stored metadata of a table or view with its definition."""
    version = warehouse.latest(table)
    yield build_object_check(
        "object",
        f"{table.name} exists",
        version.number and f"version {version.number}",
        version.number > 0,
    )
    yield build_object_check(
        "comment", f"{table.name} has a comment", version.comment, bool(version.comment)
    )

    stored_types = {
        field.name: field.dataType.simpleString() for field in version.schema
    }
    for field in table.fields:
        expected = field.dataType.simpleString()
        observed = stored_types.get(field.name)
        yield build_object_check(
            "schema",
            f"{table.name}.{field.name} is {expected}",
            observed,
            observed == expected,
        )
    comment_count = sum(bool(field.metadata.get("comment")) for field in version.schema)
    check_name = f"{table.name} has {len(table.fields)} column comments"
    yield build_object_check(
        "comment", check_name, comment_count, comment_count == len(table.fields)
    )

    tags = {(column, tag): value for column, tag, value in version.all_tags}
    pii_tags = [(field.name, PII) for field in table.fields if PII in field.metadata]
    for column, tag in [(None, tag) for tag in table.tags] + pii_tags:
        object_name = f"{table.name}.{column}" if column else table.name
        yield build_object_check(
            "tag",
            f"{object_name} is tagged {tag}",
            tags.get((column, tag)),
            (column, tag) in tags,
        )


def _check_load_status(warehouse: Warehouse) -> Iterator[CheckResult]:
    """Check that every object has a load whose latest run succeeded."""
    states = {}
    if warehouse.exists(LOAD_RUNS):
        states = dict(
            warehouse.read(LOAD_RUNS)
            .groupBy("load_name")
            .agg(F.max_by("state", "run_number"))
            .collect()
        )
    for table in ACCEPTED_OBJECTS:
        state = states.get(table.name)
        yield build_object_check(
            "load",
            f"the load of {table.name} exists and succeeded",
            state,
            state == SUCCEEDED,
        )
