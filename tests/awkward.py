"""Generate a small extract of edge cases and dirty data. All values are synthetic and corrupted on purpose."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.rows import TABLES, add_files, delivery, metrics
from tillroll.model.table import BIGINT, DATE, SOURCE_MONEY, TEXT

EDGE_CASE_STRINGS = (
    "a",
    "A",
    " a ",
    "a\t",
    "\xa0a",
    "",
    "  ",
    "NULL",
    'say "hi", \\',
    "two\nlines",
    "～",
    "🌮",
    "007",
)
NUMERIC_STRINGS = (
    "1",
    " 1.005 ",
    "-1.005",
    "2.5",
    "-1",
    "+.5",
    "5.",
    "1e2",
    "1E-2",
    "99999999.995",
    "1e30",
    "0.00",
)
NON_NUMERIC_STRINGS = (
    "1,25",
    "$0.80",
    "N/A",
    "",
    " ",
    "\t1",
    "1\n",
    "NaN",
    "Infinity",
    "0x10",
    "1_000",
    "٣",
    "1d",
)
AMOUNTS = tuple(
    map(
        Decimal,
        ("0", "1.005", "1.0049", "-1.005", "3.5", "12", "99999999.99", "99999999.995"),
    )
)
CITIES = ("Ashby", "Ashby", " Ashby", "ashby", "Brindle", "Brindle", "")
COUNTRIES = ("Norland", "Norland", "Norland ", "Sudland")
BRANDS = ("Rolling Pin", " Rolling Pin", "rolling pin", "Éclair", "")

# Include negative and positive ids, and consecutive ids that collide when cast to double.
MEMBER_IDS = (-(2**63), *range(-2, 25), 2**53, 2**53 + 1, 2**63 - 1)
ORDER_IDS = (*range(-1, 120), 2**63 - 1)
LINE_IDS = (-(2**63), *range(500), 2**63 - 1)
ITEM_IDS = (-1, *range(4, 16))

RELOAD_TIMES = tuple(datetime(2022, month, 1, 3) for month in (2, 3, 5, 8, 11, 12))
CORRECTION_TIMES = tuple(
    datetime(2023, 2, day, 3, 0, 0, day % 2) for day in range(2, 6)
)

ORDER_TIMES = (
    *RELOAD_TIMES,
    *(timestamp - timedelta(microseconds=1) for timestamp in RELOAD_TIMES[:2]),
    datetime(2018, 12, 31, 23, 59, 59, 999999),
    datetime(2019, 1, 1),
    datetime(2021, 12, 31, 20),
    datetime(2022, 1, 2, 9),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 31, 23, 59, 59),
    datetime(2023, 2, 1),
    datetime(2025, 12, 31, 23),
    datetime(2026, 1, 1),
)

HEALTH_METRICS_DOCS = (
    metrics(
        "Rice",
        "Salt, coarse",
        " Rice ",
        None,
        "",
        is_healthy_flag="Y",
        is_nut_free_flag="y",
    ),
    metrics(
        "Leek", is_dairy_free_flag="Y", is_gluten_free_flag=" Y", is_nut_free_flag="Y"
    ),
    metrics("rice", is_gluten_free_flag="Y"),
    metrics(),
    metrics("Leek")[:-3],
    metrics("Leek") + " and more",
    json.dumps(
        {
            "menu_item_health_metrics": [
                {"is_healthy_flag": "Y"},
                {"ingredients": ["Oat"]},
            ]
        },
        indent=1,
    ),
    '{"menu_item_health_metrics": []}',
    '{"menu_item_health_metrics": [null]}',
    '{"menu_item_health_metrics": {"ingredients": ["Oat"]}}',
    '{"menu_item_health_metrics": [{"ingredients": "Oat", "is_healthy_flag": true}]}',
    "[]",
    "",
)

VALUES_BY_TYPE = {
    TEXT: EDGE_CASE_STRINGS,
    BIGINT: (0, 1, 2),
    SOURCE_MONEY: AMOUNTS,
    DATE: (date(1500, 2, 28), date(2021, 12, 31), date(2022, 3, 31), date(2030, 1, 1)),
}

VALUES_BY_COLUMN = {
    **dict.fromkeys(
        (
            "city_population",
            "children_count",
            "order_tax_amount",
            "order_discount_amount",
        ),
        NUMERIC_STRINGS * 2 + NON_NUMERIC_STRINGS,
    ),
    "order_item_discount_amount": NUMERIC_STRINGS + NON_NUMERIC_STRINGS,
    "city": CITIES,
    "country": COUNTRIES,
    "truck_brand_name": BRANDS,
    "favourite_brand": BRANDS,
    "item_category": ("Main", "Main ", "main", ""),
    "order_currency": ("QNL", "QNL", " qnl", "QSD", ""),
    "menu_item_health_metrics_obj": HEALTH_METRICS_DOCS,
    "e_mail": (
        "none",
        "",
        "É@example.test",
        "é@example.test",
        *(f"{name}@example.test" for name in "aAbBcdefghij"),
    ),
    "phone_number": (
        "none",
        "123456",
        *(
            template.format(n)
            for n in range(12)
            for template in ("555-01{:02}", "55501{:02}")
        ),
    ),
    "order_id": (*ORDER_IDS, *[7] * 40, 999),
    "customer_id": (*MEMBER_IDS, *[3] * 10, 999),
    "menu_item_id": (*ITEM_IDS, 999),
    "location_id": (*map(float, range(10)), 2.5, 3.49, -0.5, math.nan, math.inf, 1e19),
    "truck_id": range(9),
    "franchise_id": range(5),
    "quantity": (1, 1, 2, 3, 0, -1, 2**31 - 1),
    "order_ts": ORDER_TIMES,
    "served_ts": (
        *(
            "2022-03-13 02:45:00",
            " 2022-11-06T01:45:00.5 ",
            "2023-01-01 00:00:00.1234567",
            "2024-02-29 00:00:00",
        ),
        *(
            "2023-02-29 00:00:00",
            "2022-01-01 24:00:00",
            "2022-01-01 10:00:60",
            "2022-01-01",
            "2022-1-1 1:00:00",
        ),
        *("2022-01-01 10:00:00Z", "2022-01-01 10:00:00.", "now", ""),
    ),
}


class DirtyRowGenerator:
    """Generates random rows from the value pools above, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rows(self, table: str, keys: Iterable[int]) -> list[dict]:
        table_spec = TABLES[table]
        return [
            {
                **{column: self._value(table, column) for column in table_spec.columns},
                table_spec.key: key,
            }
            for key in keys
        ]

    def altered(self, table: str, row: Mapping) -> dict:
        column = self.random.choice(
            [column for column in row if column != TABLES[table].key]
        )
        return {**row, column: self._value(table, column, null_share=0.3)}

    def with_key_defects(self, table: str, rows: Sequence[dict]) -> list[dict]:
        """Append exact duplicates of some rows and conflicting versions of others under the same key."""
        return [
            *rows,
            *self.some(rows, 0.15),
            *(self.altered(table, row) for row in self.some(rows, 0.12)),
        ]

    def reloads(self, table: str, rows: Sequence[dict]) -> list[dict]:
        """Generate successive snapshots in which rows are updated, deleted and reinserted. One has a null key."""
        snapshot_rows = delivery(RELOAD_TIMES[2], *self.rows(table, [None]))
        for timestamp in RELOAD_TIMES:
            rows = [
                self.altered(table, row) if self.random.random() < 0.5 else row
                for row in rows
            ]
            snapshot_rows += delivery(
                timestamp, *self.with_key_defects(table, self.some(rows, 0.75))
            )
        return snapshot_rows

    def some(self, rows: Sequence, fraction: float) -> list:
        return [row for row in rows if self.random.random() < fraction]

    def _value(self, table: str, column: str, null_share: float = 0.08):
        pool = (
            VALUES_BY_COLUMN.get(column)
            or VALUES_BY_TYPE[TABLES[table].schema[column].dataType]
        )
        return None if self.random.random() < null_share else self.random.choice(pool)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = DirtyRowGenerator(seed)
    items = generator.rows("items", ITEM_IDS)
    members = generator.rows("members", MEMBER_IDS)
    keys_by_table = {
        "cities": range(6),
        "places": range(-1, 9),
        "headers": ORDER_IDS,
        "lines": LINE_IDS,
        "owners": range(4),
        "trucks": range(8),
        "reviews": range(60),
    }
    initial_load = {
        **{table: generator.rows(table, ids) for table, ids in keys_by_table.items()},
        "items": generator.some(items, 0.8),
        "members": generator.some(members, 0.8),
    }
    tables = {
        table: generator.with_key_defects(table, rows)
        + generator.rows(table, [None] * 2)
        for table, rows in initial_load.items()
    }
    tables["item_reloads"], tables["member_reloads"] = generator.reloads(
        "items", items
    ), generator.reloads("members", members)
    tables["corrections"] = []
    for timestamp in CORRECTION_TIMES:
        corrected_rows = generator.rows(
            "lines",
            generator.some([*range(480, 520), LINE_IDS[0], LINE_IDS[-1], None], 0.3),
        )
        tables["corrections"] += delivery(
            timestamp, *generator.with_key_defects("lines", corrected_rows)
        )
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables


def write_dirty_extract(output_dir: Path, seed: int = 1) -> str:
    """Write each table as two files so that rows with the same key are only co-located after a shuffle."""
    tables = generate_dirty_tables(seed)
    for file_index in (0, 1):
        add_files(
            output_dir, **{name: rows[file_index::2] for name, rows in tables.items()}
        )
    return str(output_dir)
