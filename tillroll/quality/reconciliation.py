"""Reconciliation of amounts across layers, between headers and lines, and between stored and current costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_to_total_type, total, sum_or_zero
from tillroll.model.staging import (
    STG_LOCATION,
    STG_MENU,
    STG_ORDER_DETAIL,
    STG_ORDER_HEADER,
)
from tillroll.operators.joins import link, lookup
from tillroll.operators.repeats import split_duplicate_candidates
from tillroll.operators.salting import plan_salt
from tillroll.operators.screening import (
    CONFLICT,
    NULL_KEY,
    REJECT_REASON,
    validate_keys,
    validate_table_keys,
)
from tillroll.plans.fact import LINE_KEY, ORDER_KEY, plan_order_salt
from tillroll.plans.sales import calendar_day, open_sales
from tillroll.plans.staging import staged_rows
from tillroll.session import create_local_dataframe, union_all

# Maximum absolute difference at which two amounts still match.
TOLERANCE = "0.01"

# Possible dispositions of an order line ID. The first matching condition applies.
DISPOSITION_CONDITIONS = {
    "null_id": f"{REJECT_REASON} = '{NULL_KEY}'",
    "conflict": f"{REJECT_REASON} = '{CONFLICT}'",
    "no_header": "header_is_usable IS NULL",
    "rejected_header": "NOT header_is_usable",
    "no_menu": "menu_item_id IS NULL",
    "no_date": "order_date IS NULL",
    "no_location": "location_id IS NULL",
    "reported": "true",
}


def revenue_tieback(spark: SparkSession, source: str) -> DataFrame:
    """Return total revenue in the report, fact and staging layers. See `explain_revenue_gap` for any differences."""
    sales = open_sales(spark, source)
    layers = {
        "STAGING": (staged_rows(sales.tables, STG_ORDER_DETAIL), "price"),
        "FACT_TABLE": (sales.lines(), "line_price"),
        "REPORTING_VIEW": (sales.monthly_report(), "total_revenue"),
    }
    return union_all(
        df.select(
            F.lit(layer).alias("source"), total(amount_col).alias("total_revenue")
        )
        for layer, (df, amount_col) in layers.items()
    )


def explain_revenue_gap(spark: SparkSession, source: str) -> DataFrame:
    """Return line counts and revenue by disposition (reported, or why excluded). These sum to the staging totals."""
    sales = open_sales(spark, source)
    headers_df = staged_rows(sales.tables, STG_ORDER_HEADER)
    lines_df = staged_rows(sales.tables, STG_ORDER_DETAIL)
    orders_df = validate_table_keys(headers_df, ORDER_KEY).select(
        ORDER_KEY,
        F.col(REJECT_REASON).isNull().alias("header_is_usable"),
        calendar_day("order_ts").alias("order_date"),
        "location_id",
    )
    locations_df, items_df = (
        sales.usable(table).select(table.key) for table in (STG_LOCATION, STG_MENU)
    )
    order_locations_df = link(
        orders_df,
        locations_df,
        "location_id",
        plan_salt(headers_df, "location_id", ORDER_KEY),
    )
    unique_df, duplicate_candidates_df = split_duplicate_candidates(lines_df, LINE_KEY)
    deduped_df = validate_keys(
        duplicate_candidates_df,
        LINE_KEY,
        measures={"staged_rows": F.count("*"), "staged_price": total("price")},
    )
    deduped_df = deduped_df.unionByName(
        unique_df.selectExpr(
            "*", "1 AS staged_rows", "price AS staged_price", f"NULL AS {REJECT_REASON}"
        )
    )
    joined_df = link(
        lookup(
            deduped_df, order_locations_df, ORDER_KEY, salt=plan_order_salt(lines_df)
        ),
        items_df,
        "menu_item_id",
    )

    # All rows of a rejected ID get its disposition. For a valid ID, one row does and the rest count as duplicates.
    disposition = F.expr(
        f"CASE {' '.join(f"WHEN {condition} THEN '{name}'" for name, condition in DISPOSITION_CONDITIONS.items())} END AS fate"
    )
    disposition_totals_df = joined_df.groupBy(disposition).agg(
        F.sum("staged_rows").alias("all_rows"),
        sum_or_zero("staged_price").alias("all_revenue"),
        F.expr(f"sum(IF({REJECT_REASON} IS NULL, staged_rows - 1, 0)) AS copies"),
        sum_or_zero(f"IF({REJECT_REASON} IS NULL, staged_price - price, 0)").alias(
            "copied_revenue"
        ),
    )
    breakdown_df = disposition_totals_df.selectExpr(
        """stack(2, fate, all_rows - copies, CAST(all_revenue - copied_revenue AS DECIMAL(20, 2)),
                 'copy', copies, copied_revenue) AS (reason, lines, amount)"""
    )
    all_reasons_df = create_local_dataframe(
        spark,
        [(name, 0, None) for name in (*DISPOSITION_CONDITIONS, "copy")],
        breakdown_df.schema,
    )
    by_reason = breakdown_df.union(all_reasons_df).groupBy("reason")
    return by_reason.agg(
        F.sum("lines").alias("line_count"), sum_or_zero("amount").alias("revenue")
    )


def reconcile_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return orders that have no lines, or whose header amounts do not match their line totals or each other."""
    sales = open_sales(spark, source)
    lines_by_order = sales.usable(STG_ORDER_DETAIL).groupBy(ORDER_KEY)
    line_totals_df = lines_by_order.agg(
        F.count("*").alias("lines"), total("price").alias("amount")
    )
    joined_df = sales.usable(STG_ORDER_HEADER).join(line_totals_df, ORDER_KEY, "left")
    gaps_df = joined_df.select(
        ORDER_KEY,
        F.expr("coalesce(lines, 0) AS line_count"),
        "order_amount",
        cast_to_total_type("coalesce(amount, 0)").alias("lines_amount"),
        cast_to_total_type("order_amount - coalesce(amount, 0)").alias("amount_gap"),
        cast_to_total_type(
            "order_total - (order_amount + order_tax_amount - order_discount_amount)"
        ).alias("total_gap"),
    )
    return gaps_df.filter(
        f"line_count = 0 OR abs(amount_gap) > {TOLERANCE} OR abs(total_gap) > {TOLERANCE}"
    )


def check_fact_cogs(spark: SparkSession, source: str) -> DataFrame:
    """Compare each item's stored cost of goods with the cost recomputed from the current menu."""
    sales = open_sales(spark, source)
    current_costs_df = (
        sales.menu_versions()
        .filter("is_current")
        .selectExpr("menu_item_id", "cost_of_goods_usd AS cost_today")
    )
    lines_df = lookup(
        sales.lines(items=True).filter("menu_item_id IS NOT NULL"),
        current_costs_df,
        "menu_item_id",
    )
    by_item = lines_df.withColumn(
        "recomputed", F.expr("cost_today * quantity")
    ).groupBy("menu_item_id")
    drift_df = by_item.agg(
        F.count("*").alias("line_count"),
        F.expr(f"count_if(abs(cogs_amount - recomputed) > {TOLERANCE}) AS off_lines"),
        F.expr("count_if(cogs_amount IS NULL OR recomputed IS NULL) AS unknown_lines"),
        total("cogs_amount").alias("stored_cogs"),
        total("recomputed").alias("recomputed_cogs"),
    )
    return drift_df.withColumn("status", F.expr("IF(off_lines = 0, 'PASS', 'FAIL')"))
