"""Column-level profiling of the raw tables. Each profile scans each table once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.functions.casts import is_numeric_string, is_integer_string, parse_time
from tillroll.model.raw import (
    RAW_COUNTRY,
    RAW_CUSTOMER_LOYALTY,
    RAW_MENU,
    RAW_ORDER_DETAIL,
    RAW_ORDER_HEADER,
)
from tillroll.model.table import DOUBLE, TEXT, Table
from tillroll.operators.columns import profile_columns, unpivot_columns
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.extract import TableSource, open_tables

LARGE_TABLES = (RAW_ORDER_HEADER, RAW_ORDER_DETAIL, RAW_CUSTOMER_LOYALTY)
MAIN_TABLES = (RAW_MENU, *LARGE_TABLES)

# Candidate types for inference, most specific first.
INFERRED_TYPES = ("whole", "number", "time", "object")


def profile_raw_tables(
    spark: SparkSession, source: str, tables: Sequence[Table] = MAIN_TABLES
) -> DataFrame:
    """Return null and exact distinct counts per column, plus padding and length metrics for string columns."""
    raw_source = open_tables(spark, source)

    def profile_table(table: Table) -> DataFrame:
        unpivoted_df = unpivot_columns(raw_source.read(table))
        is_null = " AND ".join(
            f"{name} IS NULL" for name in unpivoted_df.drop("position").columns
        )
        value_counts_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(
            F.count("*").alias("uses")
        )
        metrics_df = value_counts_df.groupBy("position").agg(
            F.expr("sum(uses) AS row_count"),
            F.expr(f"sum(uses) FILTER (WHERE {is_null}) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr(
                "sum(uses) FILTER (WHERE string_value != trim(string_value)) AS padded_count"
            ),
            F.expr("sum(uses) FILTER (WHERE string_value = '') AS empty_count"),
            F.expr("CAST(max(length(string_value)) AS BIGINT) AS max_length"),
        )
        return metrics_df.withColumn("table_name", F.lit(table.name))

    columns_df = _list_profiled_columns(
        spark, {table.name: table.fields for table in tables}
    )
    return columns_df.join(
        union_all(map(profile_table, tables)), ["table_name", "position"], "left"
    ).selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            f"IF(is_text, coalesce({name}, 0), NULL) AS {name}"
            for name in ("padded_count", "empty_count")
        ),
        "max_length",
    )


def estimate_column_cardinality(
    spark: SparkSession,
    source: str,
    tables: Sequence[Table] = LARGE_TABLES,
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate distinct counts per column with HyperLogLog (about 1% error), shuffling only one sketch per task."""
    raw_source = open_tables(spark, source)

    def build_metric_exprs(name: str) -> dict[str, str]:
        # Hash the values first, because HLL sketches support few types and ignore empty strings.
        sketch = (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {sketch_bits})"
        )
        return {
            "filled": f"count({name})",
            "distinct_estimate": f"least(hll_sketch_estimate({sketch}), count({name}))",
        }

    return union_all(
        profile_columns(
            raw_source.read(table),
            table.name,
            {name: build_metric_exprs(name) for name in table.columns},
        )
        for table in tables
    )


def detect_mistyped_columns(
    spark: SparkSession,
    source: str,
    tables: Sequence[Table] = (*MAIN_TABLES, RAW_COUNTRY),
) -> DataFrame:
    """Count the numeric, time and JSON values in each string or double column, and infer its type by majority."""
    raw_source = open_tables(spark, source)
    candidates = {
        table: [field for field in table.fields if field.dataType in (TEXT, DOUBLE)]
        for table in tables
    }

    def unpivot_candidates(table: Table) -> DataFrame:
        df = raw_source.read(table).select([field.name for field in candidates[table]])
        return unpivot_columns(df, (TEXT, DOUBLE)).withColumn(
            "table_name", F.lit(table.name)
        )

    is_finite = F.expr("abs(double_value) < DOUBLE('Infinity')")
    checks = {
        "number": is_numeric_string("string_value") | is_finite,
        "whole": is_integer_string("string_value")
        | (is_finite & F.expr("rint(double_value) = double_value")),
        "time": parse_time("string_value").isNotNull(),
        "object": F.expr(
            "startswith(trim(string_value), '{') AND endswith(trim(string_value), '}')"
        ),
    }
    non_null_df = union_all(map(unpivot_candidates, tables)).filter(
        "string_value IS NOT NULL OR double_value IS NOT NULL"
    )
    metrics_df = non_null_df.groupBy("table_name", "position").agg(
        F.count("*").alias("filled"),
        *(
            F.count(F.when(check, 1)).alias(f"{name}_count")
            for name, check in checks.items()
        ),
    )
    columns_df = _list_profiled_columns(
        spark, {table.name: fields for table, fields in candidates.items()}
    )
    counts_df = (
        columns_df.join(metrics_df, ["table_name", "position"], "left")
        .drop("position", "is_text")
        .fillna(0)
    )
    majority_cases = " ".join(
        f"WHEN 2 * {name}_count > filled THEN '{name}'" for name in INFERRED_TYPES
    )
    return counts_df.withColumn(
        "looks_like", F.expr(f"CASE {majority_cases} ELSE 'text' END")
    )


def compute_control_totals(source: TableSource, tables: Sequence[Table]) -> DataFrame:
    """Return row, null and character counts per column, for reconciling a loaded table with its source."""

    def build_metric_exprs(table: Table) -> dict[str, dict[str, str]]:
        return {
            field.name: {
                "row_count": "count(*)",
                "null_count": f"count(*) - count({field.name})",
                "text_length": (
                    f"coalesce(sum(length({field.name})), 0)"
                    if field.dataType == TEXT
                    else "BIGINT(NULL)"
                ),
            }
            for field in table.fields
        }

    return union_all(
        profile_columns(source.read(table), table.name, build_metric_exprs(table))
        for table in tables
    )


def _list_profiled_columns(
    spark: SparkSession, fields_by_table: Mapping[str, Sequence[StructField]]
) -> DataFrame:
    """Return one row per profiled column, so that columns of empty tables are still reported."""
    rows = (
        (table_name, position, field.name, field.dataType == TEXT)
        for table_name in fields_by_table
        for position, field in enumerate(fields_by_table[table_name])
    )
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, position int, column_name string, is_text boolean",
    )
