"""Read governance tags from stored tables and propagate them to downstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.model.table import Table
from tillroll.model.tags import PII
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.warehouse import Warehouse

TAG_INVENTORY_SCHEMA = "table_name string, column_name string, tag_name string, tag_value string, covered long"


def propagate_pii_tags(
    warehouse: Warehouse, table: Table, source_schema: StructType
) -> None:
    """Copy PII tags from `source_schema` to matching columns of `table` that lack one. Call before copying data."""
    annotations = warehouse.latest(table).annotations
    for field in source_schema:
        if PII in field.metadata and field.name in table.columns:
            if PII not in {
                **table.schema[field.name].metadata,
                **annotations.get(field.name, {}),
            }:
                warehouse.annotate(table, field.name, tags={PII: field.metadata[PII]})


def build_tag_inventory(warehouse: Warehouse) -> DataFrame:
    """Return every tag on the classified tables and views, with the count of rows or non-null values it covers.

    Raw and rejects tables are working tables: their PII is masked, but they are excluded from the inventory.
    """

    def get_tag_coverage(table_name: str) -> DataFrame:
        tag_structs = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.lit(tag).alias("tag_name"),
                F.lit(value).alias("tag_value"),
                F.count(column or "*").alias("covered"),
            )
            for column, tag, value in warehouse.latest(table_name).all_tags
        ]
        return warehouse.read(table_name).select(F.inline(F.array(*tag_structs)))

    tagged_tables = [
        name for name in warehouse.table_names() if warehouse.latest(name).tags
    ]
    return union_all(
        [
            create_local_dataframe(warehouse.spark, [], TAG_INVENTORY_SCHEMA),
            *map(get_tag_coverage, tagged_tables),
        ]
    )
