"""Transform raw rows into staged rows. Each column's declared raw and staged types select its cleaning rule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import casts, health
from tillroll.functions.times import time_literal
from tillroll.model.staging import DIETARY_FLAGS, HEALTH_METRICS_COLUMN, StagedTable
from tillroll.model.table import (
    BIGINT,
    DOUBLE,
    INT,
    MONEY,
    SOURCE_MONEY,
    TEXT,
    TIMESTAMP,
)
from tillroll.sources.extract import TableSource
from tillroll.sources.warehouse import Warehouse

CLEANING_RULES = {
    (TEXT, TEXT): casts.trim_spaces,
    (TEXT, BIGINT): casts.parse_whole,
    (TEXT, MONEY): casts.parse_cents,
    (TEXT, TIMESTAMP): casts.parse_time,
    (DOUBLE, BIGINT): casts.round_to_whole,
    (SOURCE_MONEY, MONEY): casts.round_to_cents,
    (INT, BIGINT): casts.widen,
}


def build_cleaning_expressions(table: StagedTable) -> dict[str, Column]:
    """Return a cleaning expression for each raw column that is not copied to staging unchanged."""
    raw_types = {
        raw_field.name: raw_field.dataType
        for raw_field in table.source.fields
        if raw_field.name not in table.verbatim
    }
    return {
        staged_field.name: rule(staged_field.name)
        for staged_field in table.fields
        if (
            rule := CLEANING_RULES.get(
                (raw_types.get(staged_field.name), staged_field.dataType)
            )
        )
    }


def clean(raw: DataFrame, table: StagedTable) -> DataFrame:
    """Trim, cast and flatten raw rows without a shuffle, preserving the row count. Other columns pass through."""
    cleaned = raw.withColumns(build_cleaning_expressions(table))
    if HEALTH_METRICS_COLUMN not in table.source.columns:
        return cleaned
    health_columns = {
        flag: health.has_dietary_flag("metrics", flag) for flag in DIETARY_FLAGS
    }
    health_columns["ingredients"] = health.format_ingredients("metrics")
    parsed = cleaned.withColumn(
        "metrics", health.parse_health_metrics(HEALTH_METRICS_COLUMN)
    )
    return parsed.withColumns(health_columns).drop("metrics", HEALTH_METRICS_COLUMN)


def stage(raw: DataFrame, table: StagedTable, run_time: datetime) -> DataFrame:
    """Clean raw rows and add the load timestamp and source table audit columns."""
    audit_columns = {
        "_load_ts": time_literal(run_time),
        "_source_table": F.lit(table.source_label),
    }
    return clean(raw, table).withColumns(audit_columns)


def staged_rows(tables: TableSource, table: StagedTable) -> DataFrame:
    """Read a staged table without its audit columns, or clean the raw source if the table does not exist."""
    if isinstance(tables, Warehouse) and tables.exists(table):
        return tables.read(table).drop("_load_ts", "_source_table")
    return clean(tables.read(table.source), table)
