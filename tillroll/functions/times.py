"""Date and TIMESTAMP_NTZ helpers. The business records local times, so no time zone conversion is applied."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end timestamp for the current version of a record.
END_OF_TIME = datetime(9999, 12, 31)


def time_sql(moment: datetime | None) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal. `F.lit` would interpret it in the system time zone."""
    return (
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if moment is None
        else f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'"
    )


def date_sql(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def time_literal(moment: datetime | None) -> Column:
    return F.expr(time_sql(moment))


def month_start(moment: str) -> Column:
    return F.expr(f"trunc(CAST({moment} AS DATE), 'MONTH')")


def week_start(date_expr: str) -> Column:
    """Return the Monday on or before the given date."""
    return F.expr(f"date_sub({date_expr}, weekday({date_expr}))")


def hour_start(moment: str) -> Column:
    # Avoid date_trunc, which converts through the session time zone and mishandles daylight saving gaps.
    return F.expr(
        f"make_timestamp_ntz(year({moment}), month({moment}), day({moment}), hour({moment}), 0, 0)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time in seconds, including the fractional part."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def quarter_sql(date_expr: str) -> str:
    return f"concat('Q', quarter({date_expr}))"


def month_name_sql(date_expr: str) -> str:
    return f"date_format({date_expr}, 'MMMM')"


def month_attributes(date_expr: str) -> dict[str, Column]:
    """Return the month-level calendar columns for a date."""
    return {
        "year": F.expr(f"year({date_expr})"),
        "quarter": F.expr(quarter_sql(date_expr)),
        "month_name": F.expr(month_name_sql(date_expr)),
        "month_start_date": month_start(date_expr),
    }


def day_attributes(date_expr: str) -> dict[str, Column]:
    """Return all calendar columns for a date."""
    return {
        **month_attributes(date_expr),
        "month_number": F.expr(f"month({date_expr})"),
        "week_of_year": F.expr(f"weekofyear({date_expr})"),
        "day_of_month": F.expr(f"day({date_expr})"),
        "day_of_week": F.expr(f"weekday({date_expr})"),
        "day_name": F.expr(f"date_format({date_expr}, 'EEEE')"),
        "is_weekend": F.expr(f"weekday({date_expr}) >= 5"),
    }
