"""Expose the warehouse to SQL users as one view per table, with role-based PII masking.

Access control for the databases and their underlying files must be enforced by the catalog and the file system.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.governance.masking import ANALYST, mask_pii
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.warehouse import Warehouse

# Dashboard query over the published views. Deduplicate members per month first so frequent buyers do not skew the join.
MONTHLY_OVERVIEW_SQL = """
WITH report AS (
    SELECT month_start_date, count(*) AS report_rows,
           CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS revenue, CAST(sum(total_margin) AS DECIMAL(20, 2)) AS margin
    FROM IDENTIFIER(:database || '.rpt_monthly_menu_sales')
    GROUP BY month_start_date
),
buyers AS (
    SELECT order_month AS month_start_date, count(*) AS members, count(DISTINCT e_mail) AS distinct_emails
    FROM (SELECT DISTINCT order_month, dim_customer_sk FROM IDENTIFIER(:database || '.fact_order_line'))
    JOIN IDENTIFIER(:database || '.dim_customer') USING (dim_customer_sk)
    GROUP BY order_month
)
SELECT :role AS role_name, month_start_date, report_rows, revenue, margin,
       coalesce(members, 0) AS members, coalesce(distinct_emails, 0) AS distinct_emails
FROM report LEFT JOIN buyers USING (month_start_date)
"""


def register_temp_views(warehouse: Warehouse, role: str = ANALYST) -> None:
    """Register the current snapshot of each warehouse table and view as a temporary view, masked for `role`."""
    for name in warehouse.table_names():
        mask_pii(warehouse.read(name), role).createOrReplaceTempView(name)


def query_warehouse(
    spark: SparkSession, source: str, statement: str, role: str = ANALYST
) -> DataFrame:
    """Run a Spark SQL statement against a warehouse's tables and views, with PII masked for `role`."""
    register_temp_views(Warehouse(spark, source), role)
    return spark.sql(statement)


def publish_to_catalog(
    spark: SparkSession, source: str, database: str, role: str = ANALYST
) -> DataFrame:
    """Publish each warehouse table as a view in a catalog database and return the published versions.

    This only needs to run once: the warehouse records the database, and later loads refresh the views. The report
    view references the other views by name, so its definition never changes. Comments are copied to the views and
    tags become view properties, with column tags stored as `<column>.<tag>`.
    """
    warehouse = Warehouse(spark, source)
    warehouse.share(database, role)
    view_versions = [
        (f"{database}.{name}", warehouse.latest(name).number)
        for name in warehouse.table_names()
    ]
    return create_local_dataframe(
        spark, view_versions, "view_name string, version long"
    )


def monthly_overview(spark: SparkSession, databases: Mapping[str, str]) -> DataFrame:
    """Query each role's published database for monthly report totals and counts of purchasing members."""
    return union_all(
        spark.sql(MONTHLY_OVERVIEW_SQL, {"role": role, "database": database})
        for role, database in databases.items()
    )
