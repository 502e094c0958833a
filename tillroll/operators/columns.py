"""Profile multiple columns of a table in a single pass."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField


def rows_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Return a SQL generator that yields one row for each mapping of column names to expressions."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def null_cells_sql(columns: Iterable[str]) -> str:
    """Return the SQL aggregate `null_cells`, the total null count across the given columns."""
    return (
        " + ".join(f"count_if({name} IS NULL)" for name in columns) + " AS null_cells"
    )


def profile_columns(
    df: DataFrame, table_name: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per column, with `table_name`, `column_name` and the column's named SQL aggregates."""
    profile_rows = (
        {"table_name": f"'{table_name}'", "column_name": f"'{column}'", **aggregates}
        for column, aggregates in metrics.items()
    )
    return df.selectExpr(rows_sql(profile_rows))


def unpivot_columns(
    df: DataFrame, types: Iterable[DataType] = (StringType(),)
) -> DataFrame:
    """Unpivot to one row per cell, with its column's `position` and its value in a column of the matching type.

    Each type in `df` or `types` gets its own column, such as `string_value`, so no values are cast.
    """
    value_columns = {
        re.sub(r"\W+", "_", f"{data_type.simpleString()} value"): data_type
        for data_type in (*types, *(field.dataType for field in df.schema))
    }

    def build_cell_exprs(position: int, field: StructField) -> dict[str, str]:
        values = {
            column: (
                field.name
                if data_type == field.dataType
                else f"CAST(NULL AS {data_type.simpleString()})"
            )
            for column, data_type in value_columns.items()
        }
        return {"position": str(position), **values}

    return df.selectExpr(
        rows_sql(
            build_cell_exprs(position, field)
            for position, field in enumerate(df.schema)
        )
    )
