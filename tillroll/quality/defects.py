"""Find raw data defects that must be fixed upstream: failed casts, duplicate keys and orphan references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import raw, staging
from tillroll.model.staging import StagedTable
from tillroll.model.table import DOUBLE, TEXT, Table
from tillroll.operators.columns import rows_sql
from tillroll.operators.repeats import split_duplicate_candidates
from tillroll.plans.staging import clean, build_cleaning_expressions
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.extract import open_tables

# Relationship name -> (child table, parent table, join key).
RELATIONSHIPS = {
    "detail_header": (staging.STG_ORDER_DETAIL, staging.STG_ORDER_HEADER, "order_id"),
    "header_detail": (staging.STG_ORDER_HEADER, staging.STG_ORDER_DETAIL, "order_id"),
    "detail_menu": (staging.STG_ORDER_DETAIL, staging.STG_MENU, "menu_item_id"),
    "header_customer": (
        staging.STG_ORDER_HEADER,
        staging.STG_CUSTOMER_LOYALTY,
        "customer_id",
    ),
    "header_location": (staging.STG_ORDER_HEADER, staging.STG_LOCATION, "location_id"),
    "header_truck": (staging.STG_ORDER_HEADER, staging.STG_TRUCK, "truck_id"),
    "truck_franchise": (staging.STG_TRUCK, staging.STG_FRANCHISE, "franchise_id"),
    "review_header": (staging.STG_TRUCK_REVIEWS, staging.STG_ORDER_HEADER, "order_id"),
}


def find_bad_casts(spark: SparkSession, source: str) -> DataFrame:
    """Return each non-null raw string or double that staging casts to null, with its row key."""
    tables = open_tables(spark, source)

    def find_table_bad_casts(table: StagedTable) -> DataFrame:
        raw_schema = table.source.schema
        cleaning_exprs = build_cleaning_expressions(table)
        cast_checks = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(table.key).alias("row_id"),
                F.expr(
                    name
                    if raw_schema[name].dataType == TEXT
                    else "CAST(NULL AS STRING)"
                ).alias("raw_text"),
                (F.col(name).isNotNull() & cleaning_exprs[name].isNull()).alias(
                    "is_lost"
                ),
            )
            for name in _parsed_columns(table)
        ]
        bad_casts = (
            tables.read(table.source)
            .select(F.inline(F.array(*cast_checks)))
            .filter("is_lost")
        )
        return bad_casts.select(
            F.lit(table.source.name).alias("table_name"),
            "column_name",
            "row_id",
            "raw_text",
        )

    return union_all(
        map(find_table_bad_casts, filter(_parsed_columns, staging.SALES_STAGING))
    )


def find_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the null and duplicate keys of all raw tables, distinguishing exact duplicates from conflicts."""
    tables = open_tables(spark, source)

    def count_identical_rows(table: Table) -> DataFrame:
        _, candidates = split_duplicate_candidates(tables.read(table), table.key)
        row_counts = candidates.groupBy(table.columns).count()
        return row_counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS key_value",
            "count AS copies",
        )

    rows_by_key = union_all(map(count_identical_rows, raw.ALL_SOURCES)).groupBy(
        "table_name", "key_value"
    )
    key_counts = rows_by_key.agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    kind = "CASE WHEN key_value IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'copy' ELSE 'conflict' END"
    return key_counts.filter("key_value IS NULL OR row_count > 1").withColumn(
        "kind", F.expr(kind)
    )


def find_orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and orphaned foreign keys for each relationship between raw tables.

    Instead of joining the tables, this reads each one once and aggregates child and parent rows by key value.
    """
    tables = open_tables(spark, source)
    key_exprs: dict[StagedTable, list[dict[str, str]]] = {}
    for index, (child, parent, column) in enumerate(RELATIONSHIPS.values()):
        for table, is_child in ((child, "true"), (parent, "false")):
            key_exprs.setdefault(table, []).append(
                {"number": str(index), "value": column, "is_child": is_child}
            )
    key_rows = union_all(
        clean(tables.read(table.source), table).selectExpr(rows_sql(key_exprs[table]))
        for table in key_exprs
    )
    key_counts = key_rows.groupBy("number", "value").agg(
        F.count_if("is_child").alias("children"),
        F.expr("value IS NOT NULL AND every(is_child) AS is_orphan"),
    )
    relationship_counts = key_counts.groupBy("number").agg(
        F.expr("sum(children) AS child_rows"),
        F.expr("sum(children) FILTER (WHERE value IS NULL) AS null_refs"),
        F.expr("sum(children) FILTER (WHERE is_orphan) AS orphan_rows"),
        F.expr("count_if(is_orphan) AS orphan_keys"),
    )
    relationship_names = create_local_dataframe(
        spark, enumerate(RELATIONSHIPS), "number int, link string"
    )
    return (
        relationship_names.join(relationship_counts, "number", "left")
        .drop("number")
        .fillna(0)
    )


def _parsed_columns(table: StagedTable) -> list[str]:
    raw_schema = table.source.schema
    staged_schema = table.schema
    return [
        name
        for name in build_cleaning_expressions(table)
        if raw_schema[name].dataType in (TEXT, DOUBLE)
        and staged_schema[name].dataType != TEXT
    ]
