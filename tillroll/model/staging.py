"""The staging layer: one row per raw row, with strings trimmed and columns cast to the correct types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructField

from tillroll.model import raw
from tillroll.model.table import BIGINT, BOOLEAN, MONEY, TEXT, TIMESTAMP, Table, column
from tillroll.model.tags import CUSTOMER_TAGS, PRODUCT_TAGS, SALES_TAGS

AUDIT_FIELDS = (
    column("_load_ts", TIMESTAMP, "Run time of the load that staged the row"),
    column("_source_table", TEXT, "Raw table that the row came from"),
)

HEALTH_METRICS_COLUMN = "menu_item_health_metrics_obj"

DIETARY_FLAGS = (
    "is_dairy_free_flag",
    "is_gluten_free_flag",
    "is_healthy_flag",
    "is_nut_free_flag",
)


@dataclass(frozen=True, eq=False, kw_only=True)
class StagedTable(Table):
    """A cleaned copy of `source`. Text columns are trimmed unless they are listed as `verbatim`."""

    source: Table
    verbatim: Sequence[str] = ()

    @property
    def source_label(self) -> str:
        return self.source.name.removeprefix("raw_").upper()


def staged(
    source: Table,
    fields: Sequence[StructField] | None = None,
    tags: Mapping[str, str] | None = None,
    verbatim: Sequence[str] = (),
) -> StagedTable:
    """Define the staging table for a raw table, using the raw columns and types by default."""
    return StagedTable(
        source.name.replace("raw_", "stg_", 1),
        f"{source.comment}, cleaned from {source.name}",
        [*(fields or source.fields), *AUDIT_FIELDS],
        key=source.key,
        tags=tags or {},
        source=source,
        verbatim=verbatim,
    )


STG_COUNTRY = staged(raw.RAW_COUNTRY, raw.RAW_COUNTRY.retyped(city_population=BIGINT))

STG_LOCATION = staged(raw.RAW_LOCATION)

STG_MENU = staged(
    raw.RAW_MENU,
    [
        *(
            field
            for field in raw.RAW_MENU.retyped(
                cost_of_goods_usd=MONEY, sale_price_usd=MONEY
            )
            if field.name != HEALTH_METRICS_COLUMN
        ),
        column("is_dairy_free_flag", BOOLEAN, "Declared free of dairy"),
        column("is_gluten_free_flag", BOOLEAN, "Declared free of gluten"),
        column("is_healthy_flag", BOOLEAN, "Declared healthy"),
        column("is_nut_free_flag", BOOLEAN, "Declared free of nuts"),
        column("ingredients", TEXT, "Ingredients in recipe order, joined by commas"),
    ],
    PRODUCT_TAGS,
)

STG_ORDER_HEADER = staged(
    raw.RAW_ORDER_HEADER,
    raw.RAW_ORDER_HEADER.retyped(
        location_id=BIGINT,
        served_ts=TIMESTAMP,
        order_amount=MONEY,
        order_tax_amount=MONEY,
        order_discount_amount=MONEY,
        order_total=MONEY,
    ),
    SALES_TAGS,
    verbatim=("shift_start_time", "shift_end_time"),
)

STG_ORDER_DETAIL = staged(
    raw.RAW_ORDER_DETAIL,
    raw.RAW_ORDER_DETAIL.retyped(
        quantity=BIGINT, unit_price=MONEY, price=MONEY, order_item_discount_amount=MONEY
    ),
    SALES_TAGS,
)

STG_CUSTOMER_LOYALTY = staged(
    raw.RAW_CUSTOMER_LOYALTY,
    raw.RAW_CUSTOMER_LOYALTY.retyped(children_count=BIGINT),
    CUSTOMER_TAGS,
)

STG_TRUCK = staged(raw.RAW_TRUCK)
STG_FRANCHISE = staged(raw.RAW_FRANCHISE)
STG_TRUCK_REVIEWS = staged(raw.RAW_TRUCK_REVIEWS)

# The tables that the star schema is built from.
SALES_STAGING = (
    STG_COUNTRY,
    STG_LOCATION,
    STG_MENU,
    STG_CUSTOMER_LOYALTY,
    STG_ORDER_HEADER,
    STG_ORDER_DETAIL,
)

OTHER_STAGING = (STG_TRUCK, STG_FRANCHISE, STG_TRUCK_REVIEWS)
