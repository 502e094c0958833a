"""Per-currency totals and USD conversion. Orders are priced in local currencies, while costs are in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_to_total_type, percent, ratio, total
from tillroll.functions.times import month_attributes, month_start
from tillroll.operators.joins import lookup
from tillroll.plans.report import REPORT_GRAIN
from tillroll.plans.sales import Sales, open_sales
from tillroll.session import keep


def order_totals_by_currency(spark: SparkSession, source: str) -> DataFrame:
    """Return order amounts and tax per month, currency and channel, counting each order once."""
    orders_df = (
        open_sales(spark, source)
        .orders()
        .withColumn("month_start_date", month_start("order_ts"))
    )
    return orders_df.groupBy("month_start_date", "order_currency", "order_channel").agg(
        F.count("*").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        total("line_price").alias("line_revenue"),
        total("order_amount").alias("order_amount"),
        total("order_tax_amount").alias("tax_amount"),
        total("order_total").alias("order_total"),
        ratio("sum(order_total)", "count(order_total)").alias("average_total"),
    )


def implied_exchange_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return each currency's implied units per US dollar: the median ratio of unit price to USD list price."""
    return _compute_implied_rates(
        _aggregate_sales_by_price_ratio(open_sales(spark, source)), "order_currency"
    )


def convert_revenue_to_usd(
    spark: SparkSession, source: str, rates: DataFrame | None = None
) -> DataFrame:
    """Return the monthly report with revenue and margin in US dollars.

    `rates` has `units_per_usd` for each `order_currency`, or for each currency and `month_start_date`.
    The source has no exchange rates, so missing rates are implied from prices; an order without a
    currency falls back to its country's implied rate. `estimated_lines` counts lines converted at
    an implied rate. `unconverted_lines` counts lines with no rate, which make the margin null.
    """
    totals_df = keep(_aggregate_sales_by_price_ratio(open_sales(spark, source)))
    with_rates_df = totals_df
    for join_key, name in (
        ("order_currency", "currency_rate"),
        ("country", "country_rate"),
    ):
        with_rates_df = lookup(
            with_rates_df,
            _compute_implied_rates(totals_df, join_key).selectExpr(
                join_key, f"units_per_usd AS {name}"
            ),
            join_key,
        )
    if rates is None:
        with_rates_df = with_rates_df.withColumn("units_per_usd", F.lit(None))
    else:
        join_key = [
            name
            for name in ("order_currency", "month_start_date")
            if name in rates.columns
        ]
        if not rates.groupBy(join_key).count().filter("count > 1").isEmpty():
            raise ValueError(f"rates must have one row per {' and '.join(join_key)}")
        with_rates_df = with_rates_df.join(
            rates.select(*join_key, "units_per_usd"), join_key, "left"
        )

    rate = F.expr(
        "coalesce(CAST(units_per_usd AS DECIMAL(18, 6)), currency_rate, country_rate)"
    )
    by_report_grain = with_rates_df.withColumn("rate", rate).groupBy(*REPORT_GRAIN)
    converted_df = by_report_grain.agg(
        F.sum("quantity").alias("total_quantity_sold"),
        total("revenue").alias("total_revenue_local"),
        total("revenue / rate").alias("total_revenue_usd"),
        total("cogs").alias("total_cogs_usd"),
        F.expr(
            "sum(IF(units_per_usd IS NULL AND rate IS NOT NULL, line_count, 0)) AS estimated_lines"
        ),
        F.expr("sum(IF(rate IS NULL, line_count, 0)) AS unconverted_lines"),
    )
    margin_expr = "IF(unconverted_lines = 0, total_revenue_usd - total_cogs_usd, NULL)"
    return converted_df.select(
        *(
            value.alias(name)
            for name, value in month_attributes("month_start_date").items()
        ),
        *converted_df.drop("month_start_date").columns,
        cast_to_total_type(margin_expr).alias("total_margin_usd"),
        percent(margin_expr, "total_revenue_usd").alias("margin_pct"),
    )


def _aggregate_sales_by_price_ratio(sales: Sales) -> DataFrame:
    """Aggregate report lines by report grain, currency and the ratio of unit price to USD list price."""
    has_valid_prices = "unit_price > 0 AND sale_price_usd > 0"
    lines_df = sales.report_lines().withColumns(
        {
            "order_currency": F.expr(
                "nullif(regexp_replace(upper(order_currency), '[^A-Z]', ''), '')"
            ),
            "price_ratio": F.expr(
                f"IF({has_valid_prices}, round(unit_price / sale_price_usd, 4), NULL)"
            ),
        }
    )
    return lines_df.groupBy(*REPORT_GRAIN, "order_currency", "price_ratio").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        total("line_price").alias("revenue"),
        total("cogs_amount").alias("cogs"),
    )


def _compute_implied_rates(totals_df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's median price ratio, weighted by line count. The median is robust to bad or changed prices."""
    valid_df = totals_df.filter(f"{group_col} IS NOT NULL AND price_ratio > 0")
    return valid_df.groupBy(group_col).agg(
        F.expr(
            "CAST(percentile(price_ratio, 0.5, line_count) AS DECIMAL(18, 6)) AS units_per_usd"
        ),
        F.sum("line_count").alias("line_count"),
    )
