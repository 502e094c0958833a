"""Tables maintained by the streaming jobs: previously ingested rows and running aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.types import StructField

from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER
from tillroll.model.star import DIM_DATE
from tillroll.model.table import BIGINT, DATE, TIMESTAMP, TOTAL, Table, column
from tillroll.model.tags import SALES_TAGS


def arrivals_table(name: str, comment: str, fields: Sequence[StructField]) -> Table:
    return Table(
        name,
        comment,
        [*fields, column("_batch", BIGINT, "Batch of the stream that brought the row")],
    )


ARRIVED_FACT_HEADERS = arrivals_table(
    "arrived_fact_headers",
    "Staged headers that the fact stream has seen",
    STG_ORDER_HEADER.business_fields,
)

ARRIVED_FACT_LINES = arrivals_table(
    "arrived_fact_lines",
    "Staged lines that the fact stream has seen, including those that wait for a header",
    STG_ORDER_DETAIL.business_fields,
)

ARRIVED_REPORT_LINES = replace(
    ARRIVED_FACT_LINES,
    name="arrived_report_lines",
    comment="Staged lines that the report stream has seen",
)

ARRIVED_TRUCK_ORDERS = arrivals_table(
    "arrived_truck_orders",
    "Orders that the hourly sales have counted, by the columns that tell a resend",
    STG_ORDER_HEADER.pick("order_id", "truck_id", "order_ts", "order_total"),
)

LIVE_MONTHLY_MENU_SALES = Table(
    "live_monthly_menu_sales",
    "The monthly menu sales report, kept current as order lines arrive",
    [
        *(
            field
            for field in RPT_MONTHLY_MENU_SALES.fields
            if field.name != "month_start_date"
        ),
        column("_lines", BIGINT, "Lines in the group"),
        column("_quantities", BIGINT, "Lines with a known quantity"),
        column("_prices", BIGINT, "Lines with a known price"),
        column("_costs", BIGINT, "Lines with a known cost"),
        *DIM_DATE.pick("month_start_date"),
    ],
    tags=SALES_TAGS,
    partition_by="month_start_date",
)

TRUCK_HOURLY_SALES = Table(
    "truck_hourly_sales",
    "Orders and takings per truck and clock hour",
    [
        *STG_ORDER_HEADER.pick("truck_id"),
        column("hour_start", TIMESTAMP, "Start of the hour"),
        column("order_count", BIGINT, "Orders placed in the hour, resends aside"),
        column("takings", TOTAL, "What was paid for them"),
        column("order_month", DATE, "First day of the hour's month"),
    ],
    tags=SALES_TAGS,
    partition_by="order_month",
)

DAILY_ORDER_QUALITY = Table(
    "daily_order_quality",
    "Defects of the order headers that have arrived, per day of ordering",
    [
        column("order_date", DATE, "Day of ordering; null if the time is missing"),
        column("row_count", BIGINT, "Headers that arrived, repeats included"),
        column("null_ids", BIGINT, "Headers without an order id"),
        column("bad_served", BIGINT, "Headers with an unreadable time of serving"),
        column("bad_amounts", BIGINT, "Headers with an unreadable tax or discount"),
        column(
            "unknown_members", BIGINT, "Headers that name a member who is not known"
        ),
        column(
            "unknown_locations", BIGINT, "Headers that name a place that is not known"
        ),
    ],
    tags=SALES_TAGS,
)
