"""Summarize the changes in each full snapshot delivery of menu and customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.deliveries import list_delivery_times
from tillroll.model.raw import INITIAL_LOAD_TIME
from tillroll.operators.columns import rows_sql
from tillroll.operators.screening import REJECT_REASON, accepted
from tillroll.plans.dimensions import (
    MEMBER_ATTRIBUTES,
    MEMBERS,
    MENU,
    Dimension,
    read_all_deliveries,
    find_dimension_changes,
    validate_all_deliveries,
)
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.extract import open_tables

COUNTED_EVENTS = ("delivered", "accepted", "inserted", "changed", "deleted")


def dimension_merge_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return merge counts per delivery for dim_menu and dim_customer by replaying the deliveries as a dry run.

    Each delivered row is counted as inserted, changed, unchanged or dropped (duplicate or rejected).
    """
    tables = open_tables(spark, source)

    def build_events(dimension: Dimension) -> DataFrame:
        validated_rows = validate_all_deliveries(tables, dimension)
        rows_with_key = validated_rows.filter(f"{dimension.key} IS NOT NULL")
        change_type = "CASE WHEN NOT live THEN 'deleted' WHEN changed_at = inserted_at THEN 'inserted' ELSE 'changed' END"
        event_dfs = (
            create_local_dataframe(
                spark,
                [(INITIAL_LOAD_TIME, None)],
                "load_ts timestamp_ntz, event string",
            ),
            read_all_deliveries(tables, dimension).selectExpr(
                "load_ts", "'delivered' AS event"
            ),
            rows_with_key.selectExpr(
                "load_ts", f"coalesce({REJECT_REASON}, 'accepted') AS event"
            ),
            find_dimension_changes(validated_rows, dimension).selectExpr(
                "changed_at AS load_ts", f"{change_type} AS event"
            ),
        )
        return union_all(event_dfs).withColumn("dimension", F.lit(dimension.table.name))

    events_by_delivery = union_all(map(build_events, (MENU, MEMBERS))).groupBy(
        "dimension", "load_ts"
    )
    return events_by_delivery.agg(
        *(F.expr(f"count_if(event = '{name}') AS {name}") for name in COUNTED_EVENTS)
    ).selectExpr(
        *("dimension", "load_ts", "delivered", "inserted", "changed"),
        "accepted - inserted - changed AS unchanged",
        "delivered - accepted AS dropped",
        "deleted",
    )


def diff_customer_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Count, per delivery and attribute, the customer values that changed, became non-null or became null.

    The SCD Type 1 merge does not detect changes to or from null. Only counts are returned, never PII.
    """
    tables = open_tables(spark, source)
    delivery_times = list_delivery_times(tables.read(MEMBERS.reloads))
    delivery_pairs = create_local_dataframe(
        spark,
        zip([INITIAL_LOAD_TIME, *delivery_times], delivery_times),
        "previous_ts timestamp_ntz, load_ts timestamp_ntz",
    )
    members = accepted(validate_all_deliveries(tables, MEMBERS))
    previous_row = F.expr(
        "lag(struct(*)) OVER (PARTITION BY customer_id ORDER BY load_ts)"
    )
    count_exprs = (
        {
            "column_name": f"'{name}'",
            "compared": "count(*)",
            "changed": f"count_if(before.{name} != {name})",
            "filled": f"count_if(before.{name} IS NULL AND {name} IS NOT NULL)",
            "cleared": f"count_if(before.{name} IS NOT NULL AND {name} IS NULL)",
        }
        for name in MEMBER_ATTRIBUTES
    )
    rows_by_pair = members.withColumn("before", previous_row).groupBy(
        F.col("before.load_ts").alias("previous_ts"), "load_ts"
    )
    delivery_attributes = delivery_pairs.withColumn(
        "column_name", F.explode(F.lit(list(MEMBER_ATTRIBUTES)))
    )
    change_counts = delivery_attributes.join(
        rows_by_pair.agg(F.expr(rows_sql(count_exprs))),
        delivery_attributes.columns,
        "left",
    )
    return change_counts.drop("previous_ts").fillna(0)
