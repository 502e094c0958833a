"""Jobs that reload the staging layer. Each load updates its table atomically and needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.runs import LoadTask, run_loads
from tillroll.model import staging
from tillroll.model.raw import DEFAULT_RUN_TIME
from tillroll.model.staging import StagedTable
from tillroll.model.table import TEXT
from tillroll.operators.columns import profile_columns, null_cells_sql
from tillroll.plans.staging import stage
from tillroll.session import union_all
from tillroll.sources.extract import TableSource, open_tables
from tillroll.sources.warehouse import Warehouse

# Load order lines after order headers, so that staging never holds lines that are newer than their orders.
LOAD_DEPENDENCIES = {staging.STG_ORDER_DETAIL.name: (staging.STG_ORDER_HEADER.name,)}

# High-water mark for incremental staging: the last raw table version staged, or 0 if unknown.
RAW_VERSION_KEY = "raw_version"


def reload_staged(
    warehouse: Warehouse, raw: TableSource, table: StagedTable, run_time: datetime
) -> int:
    """Overwrite a staging table with its cleaned raw data and return the number of rows written."""
    staged_df = stage(raw.read(table.source), table, run_time)
    return warehouse.replace(
        table, staged_df, progress={RAW_VERSION_KEY: 0}
    ).rows_written


def stage_new_rows(warehouse: Warehouse, table: StagedTable, run_time: datetime) -> int:
    """Incrementally stage new rows from the warehouse's raw table, or fully reload if it was rewritten."""
    staged_version = warehouse.latest(table).progress.get(RAW_VERSION_KEY, 0)
    raw_version = warehouse.latest(table.source).number
    if staged_version and staged_version == raw_version:
        return 0
    new_df, previous_df = warehouse.read_since(table.source, staged_version)
    write = warehouse.replace if previous_df is None else warehouse.append
    return write(
        table, stage(new_df, table, run_time), progress={RAW_VERSION_KEY: raw_version}
    ).rows_written


def build_staging_loads(
    warehouse: Warehouse,
    raw: TableSource,
    run_time: datetime,
    tables: Sequence[StagedTable] = staging.SALES_STAGING,
) -> list[LoadTask]:
    return [
        LoadTask(
            table.name,
            partial(reload_staged, warehouse, raw, table, run_time),
            LOAD_DEPENDENCIES.get(table.name, ()),
        )
        for table in tables
    ]


def stage_sales_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage the star schema's six source tables and return each one's load state, row count and null count."""
    warehouse = Warehouse(spark, target)
    log_df = run_loads(
        warehouse,
        build_staging_loads(warehouse, open_tables(spark, source), run_time),
        run_time,
    )
    metrics_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            null_cells_sql(table.columns),
        )
        for table in staging.SALES_STAGING
    )
    return log_df.selectExpr("load_name AS table_name", "state").join(
        metrics_df, "table_name"
    )


def stage_sales_tables_twice(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the staging layer twice against the same target to show that it is idempotent."""
    target = Warehouse(spark, target).root
    stage_sales_tables(spark, source, target, run_time)
    return stage_sales_tables(spark, source, target, run_time)


def stage_remaining_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage trucks, franchise owners and reviews, and return trimming metrics for each text column."""
    raw = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    run_loads(
        warehouse,
        build_staging_loads(warehouse, raw, run_time, staging.OTHER_STAGING),
        run_time,
    )

    def profile_trimming(table: StagedTable) -> DataFrame:
        text_columns = [
            field.name for field in table.source.fields if field.dataType == TEXT
        ]
        raw_df = raw.read(table.source).select(
            F.lit(False).alias("staged"), *text_columns
        )
        staged_df = warehouse.read(table).select(
            F.lit(True).alias("staged"), *text_columns
        )
        metrics = {
            name: {
                "row_count": "count_if(staged)",
                "trimmed_count": f"count_if(NOT staged AND {name} != trim({name}))",
                "empty_count": f"count_if(staged AND {name} = '')",
                "null_count": f"count_if(staged AND {name} IS NULL)",
                "text_length": f"coalesce(sum(length({name})) FILTER (WHERE staged), 0)",
            }
            for name in text_columns
        }
        return profile_columns(raw_df.union(staged_df), table.source.name, metrics)

    return union_all(map(profile_trimming, staging.OTHER_STAGING))


def load_stg_country(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload and return stg_country, with the population cast to a number."""
    return _reload_and_read(staging.STG_COUNTRY, spark, source, target, run_time)


def load_stg_location(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload and return stg_location."""
    return _reload_and_read(staging.STG_LOCATION, spark, source, target, run_time)


def load_stg_menu(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload and return stg_menu, with the health metrics flattened into flags and an ingredient list."""
    return _reload_and_read(staging.STG_MENU, spark, source, target, run_time)


def load_stg_order_header(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload and return stg_order_header, casting the location id, served time and amounts."""
    return _reload_and_read(staging.STG_ORDER_HEADER, spark, source, target, run_time)


def load_stg_order_detail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload and return stg_order_detail, with all amounts rounded to cents."""
    return _reload_and_read(staging.STG_ORDER_DETAIL, spark, source, target, run_time)


def load_stg_customer_loyalty(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload and return stg_customer_loyalty, unmasked, with the number of children as a number."""
    return _reload_and_read(
        staging.STG_CUSTOMER_LOYALTY, spark, source, target, run_time
    )


def _reload_and_read(
    table: StagedTable,
    spark: SparkSession,
    source: str,
    target: str | None,
    run_time: datetime,
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    reload_staged(warehouse, open_tables(spark, source), table, run_time)
    return warehouse.read(table)
