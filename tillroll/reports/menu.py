"""Menu sales reports by dietary category, ingredient, price and discount code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.health import parse_health_metrics, extract_ingredients
from tillroll.functions.money import (
    cast_to_total_type,
    cost_of_goods,
    percent,
    total,
    sum_or_zero,
)
from tillroll.functions.times import month_start, week_start
from tillroll.model.raw import RAW_MENU
from tillroll.model.reporting import LOCATION_LABELS
from tillroll.model.staging import DIETARY_FLAGS, HEALTH_METRICS_COLUMN
from tillroll.operators.columns import rows_sql
from tillroll.operators.joins import lookup
from tillroll.plans.sales import open_sales


def dietary_sales_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return sales and revenue share for each of the four dietary categories, per month and country."""
    diet_exprs = (
        {
            "diet": f"'{flag.removeprefix('is_').removesuffix('_flag')}'",
            "quantity": f"coalesce(sum(quantity) FILTER (WHERE {flag}), 0)",
            "revenue": f"coalesce(sum(line_price) FILTER (WHERE {flag}), 0)",
        }
        for flag in DIETARY_FLAGS
    )
    by_month_country = (
        open_sales(spark, source).report_lines().groupBy("month_start_date", "country")
    )
    sales_mix_df = by_month_country.agg(
        total("line_price").alias("all_revenue"), F.expr(rows_sql(diet_exprs))
    )
    return sales_mix_df.withColumn("share_pct", percent("revenue", "all_revenue")).drop(
        "all_revenue"
    )


def ingredient_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly servings per ingredient and city, for purchasing.

    Ingredients are read from the raw JSON array because their names may contain commas.
    """
    sales = open_sales(spark, source)
    menu_df = sales.tables.read(RAW_MENU).withColumn(
        "metrics", parse_health_metrics(HEALTH_METRICS_COLUMN)
    )
    exploded_df = menu_df.select(
        "menu_item_id", F.explode(extract_ingredients("metrics")).alias("entry")
    )
    recipes_df = (
        exploded_df.selectExpr("menu_item_id", "trim(entry) AS ingredient")
        .filter("ingredient != ''")
        .distinct()
    )

    group_cols = ("week_start", *LOCATION_LABELS)
    lines_df = sales.report_lines().withColumn("week_start", week_start("order_date"))
    item_sales_df = lines_df.groupBy(*group_cols, "menu_item_id").agg(
        F.sum("quantity").alias("units")
    )
    by_ingredient = lookup(item_sales_df, recipes_df, "menu_item_id", "inner").groupBy(
        *group_cols, "ingredient"
    )
    return by_ingredient.agg(
        F.expr("coalesce(sum(units), 0) AS servings"), F.count("*").alias("item_count")
    )


def menu_version_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return each menu item version with its price change and its sales during its validity period."""
    sales = open_sales(spark, source)
    version_key = ["menu_item_id", "valid_from"]
    by_version = sales.lines_as_of_sale().groupBy(*version_key)
    totals_df = by_version.agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        sum_or_zero("line_price").alias("revenue"),
        sum_or_zero("cogs_amount").alias("cogs"),
    )
    previous_price = F.lag("sale_price_usd").over(
        Window.partitionBy("menu_item_id").orderBy("valid_from")
    )
    versions_df = sales.menu_versions().withColumn("previous_price", previous_price)
    return versions_df.join(totals_df, version_key, "left").select(
        *version_key,
        *(
            "valid_to",
            "menu_item_name",
            "sale_price_usd",
            "cost_of_goods_usd",
            "previous_price",
        ),
        percent("sale_price_usd - previous_price", "previous_price").alias(
            "price_change_pct"
        ),
        *(
            F.expr(f"coalesce({name}, 0) AS {name}")
            for name in ("line_count", "quantity", "revenue", "cogs")
        ),
        cast_to_total_type("coalesce(revenue - cogs, 0)").alias("margin"),
    )


def margin_by_cost_basis(spark: SparkSession, source: str) -> DataFrame:
    """Return each month's margin at point-in-time costs and at current costs.

    A full merge recomputes every line's cost from the current menu. `restatement` is the resulting margin change.
    """
    sales = open_sales(spark, source)
    current_costs_df = (
        sales.menu_versions()
        .filter("is_current")
        .selectExpr("menu_item_id", "cost_of_goods_usd AS cost_today")
    )
    lines_df = lookup(
        sales.lines_as_of_sale().filter("order_ts IS NOT NULL"),
        current_costs_df,
        "menu_item_id",
        "inner",
    )
    recosted_df = lines_df.withColumn("cogs_today", cost_of_goods("cost_today"))
    monthly_df = recosted_df.groupBy(
        month_start("order_ts").alias("month_start_date")
    ).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("line_price").alias("revenue"),
        sum_or_zero("cogs_amount").alias("cogs_as_sold"),
        sum_or_zero("cogs_today").alias("cogs_today"),
    )
    return monthly_df.withColumns(
        {
            "margin_pct_as_sold": percent("revenue - cogs_as_sold", "revenue"),
            "margin_pct_today": percent("revenue - cogs_today", "revenue"),
            "restatement": cast_to_total_type("cogs_as_sold - cogs_today"),
        }
    )


def discount_code_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly usage, discount amount and net margin for each line-level discount code."""
    lines_df = (
        open_sales(spark, source).lines(items=True).filter("order_date IS NOT NULL")
    )
    usage_df = lines_df.groupBy("month_start_date", "discount_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_or_zero("line_price").alias("revenue"),
        sum_or_zero("discount_amount").alias("discount"),
        sum_or_zero("cogs_amount").alias("cogs"),
        F.expr("count_if(discount_amount IS NULL) AS unknown_discounts"),
        F.expr("count_if(cogs_amount IS NULL) AS unknown_costs"),
    )
    null_count_cols = ("unknown_discounts", "unknown_costs")
    base_cols = (name for name in usage_df.columns if name not in null_count_cols)
    return usage_df.select(
        *base_cols,
        cast_to_total_type("revenue - discount - cogs").alias("net_margin"),
        *null_count_cols,
    )
