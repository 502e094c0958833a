"""The raw layer: source tables as delivered, including incorrect types and duplicate keys."""

from __future__ import annotations

from datetime import date, datetime

from tillroll.model.table import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SOURCE_MONEY,
    TEXT,
    TIMESTAMP,
    Table,
    column,
)

# Extraction time of raw_menu and raw_customer_loyalty, which have no load timestamp column.
INITIAL_LOAD_TIME = datetime(2022, 1, 1)

# The last month covered by the initial extract. A job's run time defaults to the end of that month.
LATEST_MONTH = date(2023, 1, 1)
DEFAULT_RUN_TIME = datetime(2023, 2, 1)

LOAD_TS = column(
    "load_ts", TIMESTAMP, "When the row was delivered; equal values form one delivery"
)

RAW_COUNTRY = Table(
    "raw_country",
    "Cities served, with their country, currency and population",
    [
        column("country_id", BIGINT, "Country; repeats for each of its cities"),
        column("country", TEXT, "Country name"),
        column("iso_currency", TEXT, "Three-letter code of the local currency"),
        column("iso_country", TEXT, "Two-letter code of the country"),
        column("city_id", BIGINT, "Identifies the city"),
        column("city", TEXT, "City name"),
        column("city_population", TEXT, "Residents of the city"),
    ],
    key="city_id",
)

RAW_FRANCHISE = Table(
    "raw_franchise",
    "Franchise owners",
    [
        column("franchise_id", BIGINT, "Identifies the owner"),
        column("first_name", TEXT, "Owner's given name"),
        column("last_name", TEXT, "Owner's family name"),
        column("city", TEXT, "City where the owner trades"),
        column("country", TEXT, "Country where the owner trades"),
        column("e_mail", TEXT, "Business e-mail address"),
        column("phone_number", TEXT, "Business phone number"),
    ],
    key="franchise_id",
)

RAW_LOCATION = Table(
    "raw_location",
    "Places where trucks sell",
    [
        column("location_id", BIGINT, "Identifies the selling place"),
        column("placekey", TEXT, "Code of the place in map data"),
        column("location_name", TEXT, "Name of the place"),
        column("city", TEXT, "City of the place"),
        column("region", TEXT, "State or province of the place"),
        column("iso_country_code", TEXT, "Two-letter code of the country"),
        column("country", TEXT, "Country of the place"),
    ],
    key="location_id",
)

RAW_MENU = Table(
    "raw_menu",
    "Menu items with prices, costs and health metrics",
    [
        column("menu_id", BIGINT, "Entry in the source system's menu list"),
        column("menu_type_id", BIGINT, "Cuisine, as trucks refer to it"),
        column("menu_type", TEXT, "Name of the cuisine"),
        column("truck_brand_name", TEXT, "Truck brand that sells the item"),
        column("menu_item_id", BIGINT, "Identifies the item"),
        column("menu_item_name", TEXT, "Name on the menu board"),
        column("item_category", TEXT, "Course, such as main or beverage"),
        column("item_subcategory", TEXT, "Finer grouping within the category"),
        column(
            "cost_of_goods_usd",
            SOURCE_MONEY,
            "What one unit costs to make, in US dollars",
        ),
        column("sale_price_usd", SOURCE_MONEY, "List price of one unit, in US dollars"),
        column(
            "menu_item_health_metrics_obj",
            TEXT,
            "Ingredients and dietary flags as JSON",
        ),
    ],
    key="menu_item_id",
)

RAW_TRUCK = Table(
    "raw_truck",
    "The fleet",
    [
        column("truck_id", BIGINT, "Identifies the truck"),
        column("menu_type_id", BIGINT, "Cuisine that the truck serves"),
        column("primary_city", TEXT, "Home city"),
        column("region", TEXT, "Home state or province"),
        column("iso_region", TEXT, "Code of the home region"),
        column("country", TEXT, "Home country"),
        column("iso_country_code", TEXT, "Two-letter code of the home country"),
        column("franchise_flag", BIGINT, "1 if run by a franchise, else 0"),
        column("vehicle_year", BIGINT, "Year of manufacture"),
        column("make", TEXT, "Manufacturer"),
        column("model", TEXT, "Vehicle model"),
        column("ev_flag", BIGINT, "1 if electric, else 0"),
        column("franchise_id", BIGINT, "Owner; null for the company's own trucks"),
        column("truck_opening_date", DATE, "First day of trading"),
    ],
    key="truck_id",
)

RAW_ORDER_HEADER = Table(
    "raw_order_header",
    "Orders",
    [
        column("order_id", BIGINT, "Identifies the order"),
        column("truck_id", BIGINT, "Truck that took the order"),
        column("location_id", DOUBLE, "Where the truck stood"),
        column("customer_id", BIGINT, "Loyalty member; null for guests"),
        column("discount_id", TEXT, "Discount code on the whole order"),
        column("shift_id", BIGINT, "Shift during which the order was taken"),
        column("shift_start_time", TEXT, "Start of the shift as HH:mm:ss"),
        column("shift_end_time", TEXT, "End of the shift as HH:mm:ss"),
        column("order_channel", TEXT, "How the order came in"),
        column("order_ts", TIMESTAMP, "Local time of ordering"),
        column("served_ts", TEXT, "Local time of serving"),
        column("order_currency", TEXT, "Currency of all amounts of the order"),
        column(
            "order_amount", SOURCE_MONEY, "Value of the order before tax and discount"
        ),
        column("order_tax_amount", TEXT, "Tax on the order"),
        column("order_discount_amount", TEXT, "Discount on the order"),
        column("order_total", SOURCE_MONEY, "What was paid for the order"),
    ],
    key="order_id",
)

RAW_ORDER_DETAIL = Table(
    "raw_order_detail",
    "Order lines",
    [
        column("order_detail_id", BIGINT, "Identifies the line"),
        column("order_id", BIGINT, "Order that the line belongs to"),
        column("menu_item_id", BIGINT, "Item sold"),
        column("discount_id", TEXT, "Discount code on the line"),
        column("line_number", BIGINT, "Position of the line in its order"),
        column("quantity", INT, "Units sold; negative for returns"),
        column(
            "unit_price", SOURCE_MONEY, "Price of one unit, in the order's currency"
        ),
        column(
            "price", SOURCE_MONEY, "Price of the whole line, in the order's currency"
        ),
        column("order_item_discount_amount", TEXT, "Discount on the line"),
    ],
    key="order_detail_id",
)

RAW_CUSTOMER_LOYALTY = Table(
    "raw_customer_loyalty",
    "Members of the loyalty programme",
    [
        column("customer_id", BIGINT, "Identifies the member"),
        column("first_name", TEXT, "Given name", pii="NAME"),
        column("last_name", TEXT, "Family name", pii="NAME"),
        column("city", TEXT, "Home city"),
        column("country", TEXT, "Home country"),
        column("postal_code", TEXT, "Home postal code, with any leading zeros"),
        column("preferred_language", TEXT, "Language for messages"),
        column("gender", TEXT, "Gender as stated by the member"),
        column("favourite_brand", TEXT, "Truck brand that the member likes best"),
        column("marital_status", TEXT, "Marital status as stated by the member"),
        column("children_count", TEXT, "Children as stated by the member"),
        column("sign_up_date", DATE, "Day of joining"),
        column("birthday_date", DATE, "Day of birth", pii="BIRTHDAY"),
        column("e_mail", TEXT, "Private e-mail address", pii="EMAIL"),
        column("phone_number", TEXT, "Private phone number", pii="PHONE_NUMBER"),
    ],
    key="customer_id",
)

RAW_TRUCK_REVIEWS = Table(
    "raw_truck_reviews",
    "What customers wrote about their orders",
    [
        column("order_id", BIGINT, "Order under review"),
        column("review_language", TEXT, "Language code as reported by the source"),
        column("review_source", TEXT, "Where the review was left"),
        column("review", TEXT, "Full text"),
        column("review_id", BIGINT, "Identifies the review"),
    ],
    key="review_id",
)

RAW_TRUCK_TELEMETRY = Table(
    "raw_truck_telemetry",
    "Order events that trucks upload as JSON",
    RAW_ORDER_HEADER.pick("order_id", "truck_id", "order_ts", "order_channel"),
)

RAW_MENU_RELOADS = Table(
    "raw_menu_reloads",
    "Later full deliveries of the menu",
    [*RAW_MENU.fields, LOAD_TS],
    key="menu_item_id",
)

RAW_CUSTOMER_RELOADS = Table(
    "raw_customer_reloads",
    "Later full deliveries of the members",
    [*RAW_CUSTOMER_LOYALTY.fields, LOAD_TS],
    key="customer_id",
)

RAW_ORDER_DETAIL_UPDATES = Table(
    "raw_order_detail_updates",
    "Deliveries of corrected and late order lines",
    [*RAW_ORDER_DETAIL.fields, LOAD_TS],
    key="order_detail_id",
)

# The tables that the star schema is built from.
SALES_SOURCES = (
    RAW_COUNTRY,
    RAW_LOCATION,
    RAW_MENU,
    RAW_CUSTOMER_LOYALTY,
    RAW_ORDER_HEADER,
    RAW_ORDER_DETAIL,
)

ALL_SOURCES = (*SALES_SOURCES, RAW_FRANCHISE, RAW_TRUCK, RAW_TRUCK_REVIEWS)

INCREMENTAL_SOURCES = (RAW_MENU_RELOADS, RAW_CUSTOMER_RELOADS, RAW_ORDER_DETAIL_UPDATES)

# These tables arrive as full snapshots and are overwritten; their reload tables retain every dated snapshot.
# For all other tables, new files are appended.
RELOADS = {
    RAW_MENU: RAW_MENU_RELOADS,
    RAW_CUSTOMER_LOYALTY: RAW_CUSTOMER_RELOADS,
    **{
        table: Table(
            f"{table.name}_reloads",
            f"Dated deliveries of {table.name}",
            [*table.fields, LOAD_TS],
            table.key,
        )
        for table in (RAW_COUNTRY, RAW_LOCATION, RAW_FRANCHISE, RAW_TRUCK)
    },
}
