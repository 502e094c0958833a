"""The warehouse layer: four dimensions, the order line fact table and the reject tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql.types import StructField

from tillroll.model.raw import LOAD_TS
from tillroll.model.staging import (
    STG_COUNTRY,
    STG_CUSTOMER_LOYALTY,
    STG_LOCATION,
    STG_MENU,
    STG_ORDER_DETAIL,
    STG_ORDER_HEADER,
)
from tillroll.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    Table,
    column,
)
from tillroll.model.tags import CUSTOMER_TAGS, PRODUCT_TAGS, SALES_TAGS

CALENDAR_START = date(2019, 1, 1)
CALENDAR_END = date(2025, 12, 31)

AUDIT_FIELDS = (
    column("_dw_load_ts", TIMESTAMP, "When the row was inserted"),
    column("_dw_update_ts", TIMESTAMP, "When the row was last written"),
)

VALIDITY_FIELDS = (
    column("valid_from", TIMESTAMP, "Start of the version, included"),
    column(
        "valid_to",
        TIMESTAMP,
        "End of the version, excluded; 9999-12-31 while it is current",
    ),
    column("is_current", BOOLEAN, "True until the version is closed"),
)

DIM_DATE = Table(
    "dim_date",
    "Calendar, one row per day",
    [
        column("dim_date_sk", BIGINT, "Surrogate key of the day"),
        column("date", DATE, "The day"),
        column("year", INT, "Calendar year"),
        column("quarter", TEXT, "Q1 to Q4"),
        column("month_name", TEXT, "English name of the month, in full"),
        column("month_start_date", DATE, "First day of the month"),
        column("month_number", INT, "1 to 12"),
        column("week_of_year", INT, "ISO 8601 week"),
        column("day_of_month", INT, "1 to 31"),
        column("day_of_week", INT, "0 for Monday to 6 for Sunday"),
        column("day_name", TEXT, "English name of the weekday, in full"),
        column("is_weekend", BOOLEAN, "True on Saturday and Sunday"),
        *AUDIT_FIELDS,
    ],
    key="date",
)

LOCATION_FIELDS = (
    *STG_LOCATION.business_fields,
    *STG_COUNTRY.pick("iso_currency", "city_population"),
)

DIM_LOCATION = Table(
    "dim_location",
    "Selling places with the currency and population of their city",
    [
        column("dim_location_sk", BIGINT, "Surrogate key of the place"),
        *LOCATION_FIELDS,
        *AUDIT_FIELDS,
    ],
    key="location_id",
)

DIM_MENU = Table(
    "dim_menu",
    "Menu history (type 2), one row per version of an item",
    [
        column("dim_menu_sk", BIGINT, "Surrogate key of the item version"),
        *STG_MENU.pick("menu_item_id"),
        *(field for field in STG_MENU.business_fields if field.name != "menu_item_id"),
        *VALIDITY_FIELDS,
        *AUDIT_FIELDS,
    ],
    key="menu_item_id",
    tags=PRODUCT_TAGS,
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "Loyalty members as last known (type 1), including those who left",
    [
        column("dim_customer_sk", BIGINT, "Surrogate key of the member"),
        *STG_CUSTOMER_LOYALTY.business_fields,
        column(
            "is_deleted", BOOLEAN, "True once the source stopped delivering the member"
        ),
        *AUDIT_FIELDS,
    ],
    key="customer_id",
    tags=CUSTOMER_TAGS,
)

DIM_MENU_STRICT = replace(
    DIM_MENU,
    name="dim_menu_strict",
    comment="Menu history (type 2) that also follows nulls and withdrawals",
)

DIM_CUSTOMER_STRICT = replace(
    DIM_CUSTOMER,
    name="dim_customer_strict",
    comment="Loyalty members (type 1) as an exact mirror of the source",
)

DIM_CUSTOMER_HISTORY = Table(
    "dim_customer_history",
    "History (type 2) of each member's residence and favourite brand",
    [
        column(
            "dim_customer_history_sk", BIGINT, "Surrogate key of the member version"
        ),
        *STG_CUSTOMER_LOYALTY.pick(
            "customer_id", "city", "country", "postal_code", "favourite_brand"
        ),
        *VALIDITY_FIELDS,
        *AUDIT_FIELDS,
    ],
    key="customer_id",
    tags=CUSTOMER_TAGS,
)

CUSTOMER_KEY_MAP = Table(
    "customer_key_map",
    "Gapless surrogate keys for every member id ever delivered",
    [
        *STG_CUSTOMER_LOYALTY.pick("customer_id"),
        column(
            "surrogate_key",
            BIGINT,
            "Counts from 1 by delivery, then by id; never changes",
        ),
        column("first_load_ts", TIMESTAMP, "First delivery that held the id"),
    ],
    key="customer_id",
)

FACT_ORDER_LINE = Table(
    "fact_order_line",
    "Sales, one row per order line. The order_* amounts repeat on every line of an order: do not sum them",
    [
        *STG_ORDER_DETAIL.pick("order_detail_id", "order_id"),
        column(
            "dim_menu_sk", BIGINT, "Linked version of the item; null without a match"
        ),
        column(
            "dim_customer_sk",
            BIGINT,
            "Linked member; null for guests and without a match",
        ),
        column("dim_location_sk", BIGINT, "Linked place; null without a match"),
        column("dim_date_sk", BIGINT, "Linked day; null outside the calendar"),
        column("menu_item_id", BIGINT, "Natural key of the linked item"),
        column("customer_id", BIGINT, "Natural key of the linked member"),
        column("location_id", BIGINT, "Natural key of the linked place"),
        column("order_date", DATE, "Natural key of the linked day"),
        *STG_ORDER_HEADER.pick("truck_id"),
        *STG_ORDER_DETAIL.pick("discount_id"),
        *STG_ORDER_HEADER.pick("order_channel"),
        *STG_ORDER_DETAIL.pick("line_number", "quantity", "unit_price"),
        column("line_price", MONEY, "Revenue of the line, in the order's currency"),
        column(
            "cogs_amount",
            MONEY,
            "Cost of the linked item version times quantity, in US dollars",
        ),
        column("discount_amount", MONEY, "Discount on the line"),
        *STG_ORDER_HEADER.pick("order_amount", "order_tax_amount", "order_total"),
        *AUDIT_FIELDS,
        *STG_ORDER_HEADER.pick("order_ts", "order_currency"),
        column(
            "source_menu_item_id", BIGINT, "Item that the line names, matched or not"
        ),
        column(
            "source_customer_id", BIGINT, "Member that the order names, matched or not"
        ),
        column(
            "_inserted_by_delivery",
            TIMESTAMP,
            "Correction delivery that brought the line, if any",
        ),
        column(
            "_updated_by_delivery",
            TIMESTAMP,
            "Correction delivery whose values the line holds, if any",
        ),
        column("order_month", DATE, "First day of the month of order_date"),
    ],
    key="order_detail_id",
    tags=SALES_TAGS,
    partition_by="order_month",
)

# Fact columns exposed to consumers; the remaining columns support later loads and analyses.
FACT_COLUMNS = FACT_ORDER_LINE.columns[
    : FACT_ORDER_LINE.columns.index("_dw_update_ts") + 1
]

FACT_SURROGATE_KEYS = (
    "dim_menu_sk",
    "dim_customer_sk",
    "dim_location_sk",
    "dim_date_sk",
)

# Business columns of an order line, excluding the load-dependent surrogate keys and audit columns.
SALE_COLUMNS = [
    name
    for name in FACT_COLUMNS
    if name not in FACT_SURROGATE_KEYS and not name.startswith("_")
]

FACT_FROZEN_COST = Table(
    "fact_frozen_cost",
    "Sales, one row per order line, costed once and for all by the load that first saw the line",
    [
        *FACT_ORDER_LINE.pick("order_detail_id", "dim_menu_sk"),
        *STG_ORDER_DETAIL.pick("menu_item_id"),
        *FACT_ORDER_LINE.pick("quantity", "line_price", "cogs_amount", "_dw_load_ts"),
    ],
    key="order_detail_id",
    tags=SALES_TAGS,
)

FACT_BACKFILLS = Table(
    "fact_backfills",
    "Order lines that gained a menu or member key in the latest backfill",
    [
        *FACT_ORDER_LINE.pick("order_detail_id"),
        column("menu_filled", BOOLEAN, "True if the line gained its menu key"),
        column("customer_filled", BOOLEAN, "True if the line gained its member key"),
        *FACT_ORDER_LINE.pick(
            "menu_item_id", "customer_id", "cogs_amount", "_dw_update_ts"
        ),
    ],
)


def rejects_table(name: str, fields: Sequence[StructField], key: str) -> Table:
    """Define the table that stores a load's rejected rows. PII tags are preserved."""
    reason = column(
        "reject_reason",
        TEXT,
        "null_key, conflict (rows of one key differ), no_header or late_delivery",
    )
    return Table(
        f"{name}_rejects",
        f"Rows set aside while loading {name}",
        [*fields, LOAD_TS, reason],
        key=key,
    )


INCREMENT = column(
    "_increment",
    BIGINT,
    "Increment that last judged the row; 0 for a load of all orders",
)

ORDER_HEADER_REJECTS = rejects_table(
    "order_header", [*STG_ORDER_HEADER.business_fields, INCREMENT], "order_id"
)
ORDER_LINE_REJECTS = rejects_table(
    "order_line", [*STG_ORDER_DETAIL.business_fields, INCREMENT], "order_detail_id"
)
CORRECTION_REJECTS = rejects_table(
    "line_correction", STG_ORDER_DETAIL.business_fields, "order_detail_id"
)

STAR_TABLES = (DIM_DATE, DIM_LOCATION, DIM_MENU, DIM_CUSTOMER, FACT_ORDER_LINE)
