"""Post-load audits: row counts per layer, rejected rows and unmatched dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.jobs.layers import open_or_build_warehouse
from tillroll.model import staging, star
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES
from tillroll.operators.columns import rows_sql
from tillroll.operators.screening import CONFLICT, NULL_KEY, REJECT_REASON
from tillroll.plans.dimensions import MEMBERS, MENU, LOCATIONS
from tillroll.plans.fact import NO_HEADER
from tillroll.plans.sales import open_sales
from tillroll.session import union_all

# Staged table -> reject table written by its downstream load.
REJECT_TABLES = {
    staging.STG_LOCATION: LOCATIONS.rejects,
    staging.STG_MENU: MENU.rejects,
    staging.STG_CUSTOMER_LOYALTY: MEMBERS.rejects,
    staging.STG_ORDER_HEADER: star.ORDER_HEADER_REJECTS,
    staging.STG_ORDER_DETAIL: star.ORDER_LINE_REJECTS,
}


def layer_row_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the row count of every table from the raw layer to the report, building the layers if needed."""
    sources, warehouse = open_or_build_warehouse(spark, source, target)
    layers = {
        "raw": (sources, [table.source for table in staging.SALES_STAGING]),
        "staging": (warehouse, staging.SALES_STAGING),
        "warehouse": (warehouse, star.STAR_TABLES),
        "report": (warehouse, [RPT_MONTHLY_MENU_SALES]),
    }
    return union_all(
        table_source.read(table).selectExpr(
            f"'{layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
        )
        for layer, (table_source, tables) in layers.items()
        for table in tables
    )


def count_rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each staged table's rejected row count by reason and its number of distinct rejected keys."""
    _, warehouse = open_or_build_warehouse(spark, source, target)
    return union_all(
        warehouse.read(reject_table).selectExpr(
            f"'{staged_table.name}' AS table_name",
            *(
                f"count_if({REJECT_REASON} = '{reason}') AS {reason}_rows"
                for reason in (NULL_KEY, CONFLICT, NO_HEADER)
            ),
            f"count(DISTINCT {staged_table.key}) AS rejected_keys",
        )
        for staged_table, reject_table in REJECT_TABLES.items()
    )


def find_unmatched_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the menu item and customer IDs in sales with no dimension match, summarizing the affected sales."""
    lines = open_sales(spark, source).lines(items=True, members=True)
    unmatched_key_exprs = (
        {
            "dimension": f"'{dimension.table.name}'",
            "key_value": f"IF({dimension.key} IS NULL, source_{dimension.key}, NULL)",
        }
        for dimension in (MENU, MEMBERS)
    )
    unmatched = lines.selectExpr(
        "order_ts", "line_price", rows_sql(unmatched_key_exprs)
    ).filter("key_value IS NOT NULL")
    return unmatched.groupBy("dimension", "key_value").agg(
        F.count("*").alias("line_count"),
        sum_or_zero("line_price").alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
