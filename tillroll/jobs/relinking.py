"""Four strategies for handling existing fact rows when the menu and member dimensions change.

Re-resolve every line's surrogate keys; backfill only missing keys; freeze each line as first loaded; or
compute each line's cost with a point-in-time join to the menu as of the sale.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cost_of_goods
from tillroll.functions.times import time_literal, time_sql
from tillroll.jobs.deliveries import list_delivery_times
from tillroll.jobs.dimensions import catch_up
from tillroll.jobs.fact import (
    merge_orders,
    open_or_load_star_schema,
    validate_staged_orders,
)
from tillroll.model.raw import DEFAULT_RUN_TIME
from tillroll.model.star import (
    DIM_MENU,
    FACT_BACKFILLS,
    FACT_FROZEN_COST,
    FACT_ORDER_LINE,
)
from tillroll.operators.joins import lookup
from tillroll.operators.merge import replace_rows
from tillroll.operators.salting import plan_salt
from tillroll.plans.dimensions import MEMBERS, MENU
from tillroll.plans.fact import LINE_KEY, get_active_keys, changed_months_note
from tillroll.plans.sales import DerivedSales, open_sales
from tillroll.session import run_in_parallel, scratch
from tillroll.sources.extract import open_tables
from tillroll.sources.warehouse import Warehouse, get_partition_values

NEXT_RUN_TIME = DEFAULT_RUN_TIME + timedelta(days=1)


def reload_fact_after_dim_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
) -> DataFrame:
    """Update the menu and member dimensions, re-merge all staged lines, and return their new keys and costs.

    This restates history: every line gets its item's current cost, and references to deleted members become null.
    """
    tables = open_tables(spark, source)
    warehouse = open_or_load_star_schema(tables, target)
    before_df = warehouse.read(FACT_ORDER_LINE).selectExpr(
        LINE_KEY, "cogs_amount AS previous_cogs"
    )
    dimension_updates = [
        partial(catch_up, warehouse, tables, dimension, run_time)
        for dimension in (MENU, MEMBERS)
    ]
    with scratch(spark) as save:
        orders, *_ = run_in_parallel(
            spark, lambda: validate_staged_orders(tables, save), *dimension_updates
        )
        merge_orders(
            warehouse, orders, orders.missing_orders(save), run_time, save, restamp=True
        )
    after_df = _with_menu_valid_from(warehouse.read(FACT_ORDER_LINE), warehouse)
    return after_df.join(before_df, LINE_KEY, "left").selectExpr(
        LINE_KEY,
        "menu_item_id",
        "menu_valid_from",
        "customer_id",
        "quantity",
        "line_price",
        "cogs_amount",
        "previous_cogs",
        "_dw_load_ts",
        "_dw_update_ts",
    )


def backfill_keys(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Backfill surrogate keys for late-arriving menu items and members; return the updated lines.

    Existing keys and their costs never change. Only month partitions with backfilled lines are rewritten.
    """
    items = get_active_keys(warehouse, MENU, "cost_of_goods_usd").toDF(
        "source_menu_item_id", "item_sk", "cost_of_goods_usd"
    )
    members = get_active_keys(warehouse, MEMBERS).toDF(
        "source_customer_id", "member_sk"
    )
    missing_item_key = "dim_menu_sk IS NULL AND source_menu_item_id IS NOT NULL"
    missing_member_key = "dim_customer_sk IS NULL AND source_customer_id IS NOT NULL"
    unmatched_df = warehouse.read(FACT_ORDER_LINE).filter(
        f"{missing_item_key} OR {missing_member_key}"
    )
    salt = plan_salt(unmatched_df, "source_customer_id", LINE_KEY)
    joined_df = lookup(
        lookup(unmatched_df, items, "source_menu_item_id"),
        members,
        "source_customer_id",
        salt=salt,
    ).selectExpr(
        "*",
        "dim_menu_sk IS NULL AND item_sk IS NOT NULL AS menu_filled",
        "dim_customer_sk IS NULL AND member_sk IS NOT NULL AS customer_filled",
    )
    column_updates = {
        "dim_menu_sk": F.expr("coalesce(dim_menu_sk, item_sk)"),
        "menu_item_id": F.expr("IF(menu_filled, source_menu_item_id, menu_item_id)"),
        "cogs_amount": F.when(F.col("menu_filled"), cost_of_goods()).otherwise(
            F.col("cogs_amount")
        ),
        "dim_customer_sk": F.expr("coalesce(dim_customer_sk, member_sk)"),
        "customer_id": F.expr("IF(customer_filled, source_customer_id, customer_id)"),
        "_dw_update_ts": time_literal(run_time),
    }
    with scratch(warehouse.spark) as save:
        backfilled_df = save(
            joined_df.filter("menu_filled OR customer_filled").withColumns(
                column_updates
            )
        )
        _, months = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace(FACT_BACKFILLS, backfilled_df),
            lambda: get_partition_values(backfilled_df, FACT_ORDER_LINE),
        )
        if months:
            merged_df = replace_rows(
                warehouse.read(FACT_ORDER_LINE, months), backfilled_df, LINE_KEY
            )
            warehouse.replace(
                FACT_ORDER_LINE,
                merged_df,
                partitions=months,
                details=changed_months_note(months, run_time),
            )
    return warehouse.read(FACT_BACKFILLS).selectExpr(*FACT_BACKFILLS.business_columns)


def backfill_missing_fact_keys(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
) -> DataFrame:
    """Update the menu and member dimensions, backfill missing fact table keys, and return the updated lines."""
    tables = open_tables(spark, source)
    warehouse = open_or_load_star_schema(tables, target)
    run_in_parallel(
        spark,
        *(
            partial(catch_up, warehouse, tables, dimension, run_time)
            for dimension in (MENU, MEMBERS)
        ),
    )
    return backfill_keys(warehouse, run_time)


def load_fact_frozen_cost(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load and return a fact table whose lines keep the menu item version and cost they were first loaded with.

    One load runs per menu reload and covers the orders placed before it; a final load at `run_time` covers
    the rest. Each load's bookmark is committed with its rows and the load is never replayed, so a late-arriving
    line is inserted by the next load that actually runs, at the cost in effect for that load.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    delivery_times, _ = run_in_parallel(
        spark,
        lambda: list_delivery_times(tables.read(MENU.reloads)),
        lambda: catch_up(warehouse, tables, MENU, run_time),
    )
    last_load = datetime.fromisoformat(
        warehouse.create(FACT_FROZEN_COST).progress.get("last_load", str(datetime.min))
    )
    pending_times = [load_time for load_time in delivery_times if load_time > last_load]
    # Partition the lines by load in a single pass, so that each load reads only its own partition.
    load_cases = [
        f"IF(order_ts < {time_sql(load_time)}, {index}, NULL)"
        for index, load_time in enumerate(pending_times)
    ]
    first_load_expr = (
        f"coalesce({', '.join([*load_cases, str(len(pending_times))])}) AS load"
    )
    with scratch(spark) as save:
        new_lines = (
            DerivedSales(tables, save)
            .lines()
            .join(warehouse.read(FACT_FROZEN_COST), LINE_KEY, "left_anti")
        )
        lines_by_load = save(
            new_lines.selectExpr(
                LINE_KEY, "menu_item_id", "quantity", "line_price", first_load_expr
            ),
            split_by="load",
        )
        for index, load_time in enumerate([*pending_times, run_time]):
            as_of_filter = f"valid_from <= {time_sql(load_time)} AND {time_sql(load_time)} < valid_to"
            menu_df = warehouse.read(DIM_MENU).filter(
                as_of_filter if index < len(pending_times) else MENU.live
            )
            costs_df = menu_df.select(
                "menu_item_id", "dim_menu_sk", "cost_of_goods_usd"
            )
            lines = lookup(
                lines_by_load.filter(f"load = {index}"), costs_df, "menu_item_id"
            )
            fact_df = lines.withColumns(
                {"cogs_amount": cost_of_goods(), "_dw_load_ts": time_literal(load_time)}
            )
            last_load = max(last_load, load_time)
            warehouse.append(
                FACT_FROZEN_COST, fact_df, progress={"last_load": last_load.isoformat()}
            )
    return _with_menu_valid_from(warehouse.read(FACT_FROZEN_COST), warehouse).select(
        LINE_KEY,
        "menu_item_id",
        "menu_valid_from",
        "quantity",
        "line_price",
        "cogs_amount",
        "_dw_load_ts",
    )


def load_fact_as_of_menu(spark: SparkSession, source: str) -> DataFrame:
    """Return every line with its menu item's name, list price and cost as of the time of sale."""
    return (
        open_sales(spark, source)
        .lines_as_of_sale()
        .selectExpr(
            LINE_KEY,
            "order_ts",
            "menu_item_id",
            "valid_from AS menu_valid_from",
            "menu_item_name",
            "sale_price_usd",
            "quantity",
            "line_price",
            "cogs_amount",
        )
    )


def _with_menu_valid_from(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    menu_versions = warehouse.read(DIM_MENU).selectExpr(
        "dim_menu_sk", "valid_from AS menu_valid_from"
    )
    return lookup(lines, menu_versions, "dim_menu_sk")
