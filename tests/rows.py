"""Factories for raw rows and helpers to write them to extract folders. All people and places are fictional."""

from __future__ import annotations

import csv
import json
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.model import raw

TABLES = {
    "cities": raw.RAW_COUNTRY,
    "places": raw.RAW_LOCATION,
    "items": raw.RAW_MENU,
    "members": raw.RAW_CUSTOMER_LOYALTY,
    "headers": raw.RAW_ORDER_HEADER,
    "lines": raw.RAW_ORDER_DETAIL,
    "owners": raw.RAW_FRANCHISE,
    "trucks": raw.RAW_TRUCK,
    "reviews": raw.RAW_TRUCK_REVIEWS,
    "item_reloads": raw.RAW_MENU_RELOADS,
    "member_reloads": raw.RAW_CUSTOMER_RELOADS,
    "corrections": raw.RAW_ORDER_DETAIL_UPDATES,
}


def city(city_id: int | None = 1, **values) -> dict:
    defaults = {
        "city": "Ashby",
        "country": "Norland",
        "iso_currency": "QNL",
        "city_population": "1000",
    }
    return {"city_id": city_id, **defaults, **values}


def place(location_id: int | None = 1, **values) -> dict:
    return {
        "location_id": location_id,
        "location_name": "Market",
        "city": "Ashby",
        "country": "Norland",
        **values,
    }


def metrics(*ingredients: str | None, **flags: str) -> str:
    return json.dumps(
        {"menu_item_health_metrics": [{"ingredients": ingredients, **flags}]}
    )


def item(menu_item_id: int | None = 1, cost: str | None = "1.00", **values) -> dict:
    defaults = {
        "menu_item_name": f"Dish {menu_item_id}",
        "truck_brand_name": "Rolling Pin",
        "item_category": "Main",
        "item_subcategory": "Warm",
        "cost_of_goods_usd": cost and Decimal(cost),
        "sale_price_usd": Decimal("5.00"),
        "menu_item_health_metrics_obj": metrics("Rice"),
    }
    return {"menu_item_id": menu_item_id, **defaults, **values}


def member(customer_id: int | None = 1, **values) -> dict:
    defaults = {
        "first_name": "Robin",
        "last_name": f"Sample{customer_id}",
        "city": "Ashby",
        "country": "Norland",
        "children_count": "0",
        "sign_up_date": date(2021, 6, 15),
        "birthday_date": date(1990, 1, 2),
        "e_mail": f"member{customer_id}@example.test",
    }
    return {"customer_id": customer_id, **defaults, **values}


def header(
    order_id: int | None = 1,
    order_ts: datetime | None = datetime(2022, 3, 10, 12),
    **values,
) -> dict:
    defaults = {
        "truck_id": 1,
        "location_id": 1.0,
        "customer_id": 1,
        "shift_id": 1,
        "order_channel": "app",
        "order_currency": "QNL",
        "order_total": Decimal("5.00"),
    }
    return {"order_id": order_id, "order_ts": order_ts, **defaults, **values}


def line(
    order_detail_id: int | None = 1,
    order_id: int | None = 1,
    price: str | None = "5.00",
    **values,
) -> dict:
    amount = price and Decimal(price)
    defaults = {
        "menu_item_id": 1,
        "line_number": 1,
        "quantity": 1,
        "unit_price": amount,
        "price": amount,
    }
    return {
        "order_detail_id": order_detail_id,
        "order_id": order_id,
        **defaults,
        **values,
    }


def delivery(load_ts: datetime, *rows: dict) -> list[dict]:
    return [{**row, "load_ts": load_ts} for row in rows]


def add_files(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table in an extract, and return the extract's path."""
    for name, rows in tables.items():
        table_dir = folder / f"{TABLES[name].name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLES[name].schema)
        )
        pq.write_table(
            arrow_table,
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(folder)


def write_extract(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a complete extract, leaving unspecified tables empty."""
    return add_files(folder, **{**dict.fromkeys(TABLES, ()), **tables})


def make_minimal_tables(**tables: Sequence[dict]) -> dict[str, Sequence[dict]]:
    """Return tables holding one order and the rows it references, with `tables` overriding the defaults."""
    defaults = {
        "cities": [city()],
        "places": [place()],
        "items": [item()],
        "members": [member()],
    }
    return {**defaults, "headers": [header()], "lines": [line()], **tables}


def write_minimal_extract(folder: Path, **tables: Sequence[dict]) -> str:
    return write_extract(folder, **make_minimal_tables(**tables))


def write_landing_file(folder: Path, name: str, **table: Sequence[dict]) -> str:
    """Write one table's rows to the CSV file `name` under a landing folder, and return the folder's path."""
    ((table_key, rows),) = table.items()
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    with (folder / name).open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, TABLES[table_key].columns, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return str(folder)


def write_landing_csvs(folder: Path, **tables: Sequence[dict]) -> str:
    """Add one CSV file per given table to a landing folder, and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_landing_file(
            folder,
            f"{TABLES[name].name}_{len(list(folder.iterdir())):03d}.csv",
            **{name: rows},
        )
    return str(folder)
