"""Top-down forecast of each city's daily units for one month, based on the preceding twelve months.

City-level daily sales are noisy, so seasonality is estimated company-wide: the level of the same
month a year earlier, times a weekday factor. That total is allocated to cities by historical share.
Using medians and daily shares limits the effect of outliers such as a large catering order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model.raw import LATEST_MONTH
from tillroll.model.reporting import LOCATION_LABELS
from tillroll.operators.joins import lookup
from tillroll.plans.sales import open_sales
from tillroll.session import keep, create_local_dataframe


def forecast_city_demand(
    spark: SparkSession, source: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Return forecast, actual and baseline (historical daily average) units per city and day of `month`."""
    month = month.replace(day=1)
    start = month.replace(year=month.year - 1)
    end = (month + timedelta(days=31)).replace(day=1)
    lines_df = (
        open_sales(spark, source)
        .report_lines()
        .filter("city IS NOT NULL AND country IS NOT NULL")
    )
    in_range_df = lines_df.filter(
        (F.col("order_date") >= start) & (F.col("order_date") < end)
    )
    daily_df = keep(
        in_range_df.groupBy(
            *LOCATION_LABELS, F.col("order_date").alias("sales_date")
        ).agg(F.expr("coalesce(sum(quantity), 0) AS units"))
    )

    # Company-wide totals are safe to collect: at most one row per day for a year.
    history_df = daily_df.filter(F.col("sales_date") < month).withColumn(
        "demand", F.expr("greatest(units, 0)")
    )
    totals = dict(
        history_df.groupBy("sales_date")
        .agg(F.sum("demand").alias("total"))
        .filter("total > 0")
        .collect()
    )
    daily_totals_df = create_local_dataframe(
        spark, totals.items(), "sales_date date, total long"
    )
    by_city = lookup(history_df, daily_totals_df, "sales_date").groupBy(
        *LOCATION_LABELS
    )
    shares_df = by_city.agg(
        (F.expr("coalesce(sum(demand / total), 0)") / max(len(totals), 1)).alias(
            "share"
        ),
        (F.sum("units") / (month - start).days).alias("baseline_units"),
    )

    expected = F.lit(
        forecast_daily_totals(
            totals, [month + timedelta(days=n) for n in range((end - month).days)]
        )
    )
    exploded_df = shares_df.select(
        "*", F.posexplode(expected).alias("days_ahead", "expected")
    )
    forecast_df = exploded_df.withColumn(
        "sales_date", F.date_add(F.lit(month), "days_ahead")
    )
    return forecast_df.join(
        daily_df, [*LOCATION_LABELS, "sales_date"], "left"
    ).selectExpr(
        *LOCATION_LABELS,
        "sales_date",
        "round(share * expected, 4) AS forecast_units",
        "coalesce(units, 0) AS actual_units",
        "baseline_units",
    )


def forecast_daily_totals(
    daily_totals: Mapping[date, int], forecast_dates: list[date]
) -> list[float]:
    """Forecast company-wide units for `forecast_dates` from a year of positive daily totals."""
    if not daily_totals:
        return [0.0] * len(forecast_dates)
    units_by_month = defaultdict(list)
    ratios_by_weekday = defaultdict(list)
    for day, units in daily_totals.items():
        units_by_month[day.month].append(units)
    for day, units in daily_totals.items():
        ratios_by_weekday[day.weekday()].append(
            units / median(units_by_month[day.month])
        )
    weekday_factors = [
        median(ratios_by_weekday[weekday] or [1.0]) for weekday in range(7)
    ]
    reference_dates = [
        day for day in daily_totals if day.month == forecast_dates[0].month
    ] or daily_totals
    level = median(
        daily_totals[day] / weekday_factors[day.weekday()] for day in reference_dates
    )
    return [level * weekday_factors[day.weekday()] for day in forecast_dates]
