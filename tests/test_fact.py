"""Tests for fact table updates: new months, corrections, late-arriving dimensions and materialized report refreshes."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from tests.rows import (
    add_files,
    delivery,
    header,
    item,
    line,
    member,
    place,
    write_extract,
    write_minimal_extract,
)
from tests.support import stopped_before, values
from tillroll.functions.times import time_sql
from tillroll.jobs.corrections import upsert_fact_corrections
from tillroll.jobs.fact import load_fact, load_fact_order_line
from tillroll.jobs.periods import add_month_and_compare, add_month_incrementally
from tillroll.jobs.raw import build_copy_loads
from tillroll.jobs.relinking import (
    backfill_keys,
    backfill_missing_fact_keys,
    load_fact_frozen_cost,
)
from tillroll.jobs.report import refresh_report_months
from tillroll.model import star
from tillroll.model.raw import (
    RAW_ORDER_DETAIL,
    RAW_ORDER_DETAIL_UPDATES,
    RAW_ORDER_HEADER,
    SALES_SOURCES,
)
from tillroll.model.reporting import STORED_MONTHLY_MENU_SALES
from tillroll.model.star import FACT_ORDER_LINE
from tillroll.plans.sales import DerivedSales
from tillroll.quality.acceptance import validate_new_month
from tillroll.quality.reconciliation import revenue_tieback
from tillroll.sources.extract import Extract

FIRST_RUN, SECOND_DAY, THIRD_DAY = (datetime(2023, 2, day) for day in (1, 2, 3))

THREE_MONTHS = {
    "headers": [header(month, datetime(2022, month, 5)) for month in (3, 4, 5)],
    "lines": [line(month, month) for month in (3, 4, 5)],
}


def test_surrogate_keys_match_dimension_rows_and_load_is_idempotent(
    spark, warehouse, extracts
):
    fact_df = load_fact_order_line(spark, extracts["awkward"], warehouse.root)
    natural_key_by_dimension = {
        star.DIM_MENU: "menu_item_id",
        star.DIM_CUSTOMER: "customer_id",
        star.DIM_LOCATION: "location_id",
        star.DIM_DATE: "order_date",
    }
    for dimension, natural_key in natural_key_by_dimension.items():
        referenced_keys = set(values(fact_df, dimension.columns[0], natural_key))
        assert len(referenced_keys) > 1
        assert referenced_keys - set(
            values(warehouse.read(dimension), dimension.columns[0], dimension.key)
        ) == {(None, None)}
    assert values(
        load_fact_order_line(spark, extracts["awkward"], warehouse.root)
    ) == values(fact_df)


def test_new_month_appears_in_report_and_passes_validation(
    spark, warehouse, source, tmp_path
):
    prices = [
        "3.50",
        "7.00",
        "12.00",
        "2.00",
        "6.00",
        "3.50",
        "7.00",
        "2.00",
        "6.00",
        "3.50",
    ]
    january_tables = {
        "headers": [
            header(order_id, datetime(2023, 1, 15, order_id))
            for order_id in range(10, 15)
        ],
        "lines": [
            line(100 + index, 10 + index // 2, price)
            for index, price in enumerate(prices)
        ],
    }
    for load in build_copy_loads(
        warehouse, Extract(spark, write_minimal_extract(source)), SALES_SOURCES
    ):
        load.action()
    new_extract = Extract(spark, write_extract(tmp_path / "january", **january_tables))
    assert values(
        add_month_and_compare(
            warehouse,
            new_extract.read(RAW_ORDER_HEADER),
            new_extract.read(RAW_ORDER_DETAIL),
        )
    ) == [
        ("AFTER", 6, 11, 11, 2, Decimal("52.50")),
        ("BASELINE", 1, 1, 1, 1, Decimal("0.00")),
        ("RERUN", 6, 11, 11, 2, Decimal("52.50")),
    ]
    assert values(warehouse.read(FACT_ORDER_LINE), "_dw_load_ts") == [
        datetime(2023, 1, 1),
        *[FIRST_RUN] * 10,
    ]
    assert values(validate_new_month(spark, warehouse.root), "status") == ["PASS"] * 7


def test_moved_line_refreshes_only_its_old_and_new_month_partitions(
    spark, warehouse, source
):
    extract = write_minimal_extract(source, **THREE_MONTHS)
    refresh_report_months(spark, extract, warehouse.root)

    def list_march_files() -> list[list[str]]:
        return [
            warehouse.read(table, ["2022-03-01"]).inputFiles()
            for table in (FACT_ORDER_LINE, report_table)
        ]

    report_table = STORED_MONTHLY_MENU_SALES
    march_files_before = list_march_files()
    add_files(source, corrections=delivery(SECOND_DAY, line(4, 5, "7.00")))
    with stopped_before(warehouse, report_table):
        refresh_report_months(spark, extract, warehouse.root)
    assert (
        values(warehouse.read(report_table), "total_revenue") == [Decimal("5.00")] * 3
    )

    report_df = refresh_report_months(spark, extract, warehouse.root)
    assert values(report_df, "month_start_date", "total_revenue", "refreshed_ts") == [
        (date(2022, 3, 1), Decimal("5.00"), FIRST_RUN),
        (date(2022, 5, 1), Decimal("12.00"), SECOND_DAY),
    ]
    assert list_march_files() == march_files_before

    load_fact(warehouse, Extract(spark, extract), THIRD_DAY, delete_missing=True)
    corrected_df = warehouse.read(FACT_ORDER_LINE).filter("order_detail_id = 4")
    assert values(corrected_df, "order_id", "line_price", "_dw_update_ts") == [
        (4, Decimal("7.00"), SECOND_DAY)
    ]


def test_report_refreshes_per_delivery_by_default_and_matches_batched_refresh(
    spark, warehouse, extracts
):
    per_delivery_df = refresh_report_months(spark, extracts["awkward"], warehouse.root)
    changed_versions = [
        version
        for version in warehouse.history(FACT_ORDER_LINE)
        if version.details.get("touched")
    ]
    assert [len(version.details["outcomes"]) for version in changed_versions] == [
        1
    ] * len(changed_versions) and len(changed_versions) > 2
    assert warehouse.latest(STORED_MONTHLY_MENU_SALES).number == 1 + len(
        changed_versions
    )
    assert values(
        refresh_report_months(spark, extracts["awkward"], per_write=16)
    ) == values(per_delivery_df)


def test_city_rename_propagates_to_materialized_report_without_fact_changes(
    spark, warehouse, tmp_path
):
    refresh_report_months(
        spark, write_minimal_extract(tmp_path / "first"), warehouse.root
    )
    updated_extract = write_minimal_extract(
        tmp_path / "second", places=[place(city="Brindle")]
    )
    load_fact_order_line(spark, updated_extract, warehouse.root, SECOND_DAY)
    assert values(
        refresh_report_months(spark, updated_extract, warehouse.root), "city"
    ) == ["Brindle"]


def test_full_merge_rewrites_only_changed_partitions(spark, warehouse, tmp_path):
    def list_partition_files(month: int) -> list[str]:
        return warehouse.read(FACT_ORDER_LINE, [f"2022-0{month}-01"]).inputFiles()

    load_fact_order_line(
        spark,
        write_minimal_extract(tmp_path / "first", **THREE_MONTHS),
        warehouse.root,
        FIRST_RUN,
    )
    march_files_before = list_partition_files(3)
    updated_extract = write_minimal_extract(
        tmp_path / "second",
        headers=THREE_MONTHS["headers"],
        lines=[line(3, 3), line(4, 5), line(5, 5)],
    )
    fact_df = load_fact_order_line(spark, updated_extract, warehouse.root, SECOND_DAY)
    assert values(fact_df, "order_detail_id", "month(order_date)") == [
        (3, 3),
        (4, 5),
        (5, 5),
    ]
    assert (list_partition_files(3), list_partition_files(4)) == (
        march_files_before,
        [],
    )
    merged_version = warehouse.latest(FACT_ORDER_LINE)
    load_fact_order_line(spark, updated_extract, warehouse.root, THIRD_DAY)
    assert warehouse.latest(FACT_ORDER_LINE) == merged_version


def test_line_moved_by_correction_is_not_duplicated_when_old_partition_changes(
    spark, warehouse, source
):
    extract = write_minimal_extract(
        source, **THREE_MONTHS, corrections=delivery(SECOND_DAY, line(3, 5))
    )
    upsert_fact_corrections(spark, extract, warehouse.root)
    fact_df = load_fact_order_line(
        spark, add_files(source, lines=[line(6, 3)]), warehouse.root, THIRD_DAY
    )
    assert values(fact_df, "order_detail_id", "month(order_date)") == [
        (3, 5),
        (4, 4),
        (5, 5),
        (6, 3),
    ]


def test_incremental_month_load_is_append_only(spark, warehouse, source, tmp_path):
    for load in build_copy_loads(
        warehouse, Extract(spark, write_minimal_extract(source)), SALES_SOURCES
    ):
        load.action()
    new_extract = Extract(
        spark,
        write_extract(
            tmp_path / "new",
            headers=[header(2, datetime(2023, 1, 9))],
            lines=[line(2, 2)],
        ),
    )
    fact_df = add_month_incrementally(
        warehouse,
        new_extract.read(RAW_ORDER_HEADER),
        new_extract.read(RAW_ORDER_DETAIL),
    )
    assert values(fact_df, "order_detail_id") == [1, 2]
    assert (
        sum(version.rows_written for version in warehouse.history(FACT_ORDER_LINE)) == 2
    )


def test_revenue_reconciliation_detects_missing_report_month(
    spark, source, monkeypatch
):
    extract = write_minimal_extract(source, **THREE_MONTHS)
    original_report = DerivedSales.monthly_report

    def build_report_without_april(sales: DerivedSales):
        return (
            original_report(sales).filter("month_name != 'April'")
            if sales.tables.root == extract
            else original_report(sales)
        )

    monkeypatch.setattr(DerivedSales, "monthly_report", build_report_without_april)
    assert values(revenue_tieback(spark, extract)) == [
        ("FACT_TABLE", 15),
        ("REPORTING_VIEW", 10),
        ("STAGING", 15),
    ]


def test_backfill_updates_only_lines_with_missing_keys(spark, warehouse, source):
    extract = write_minimal_extract(
        source,
        headers=[header(1), header(2, customer_id=2)],
        lines=[
            line(1, 1),
            line(2, 1, menu_item_id=2, quantity=3),
            line(3, 2),
            line(4, 1, menu_item_id=3),
        ],
        item_reloads=delivery(datetime(2022, 6, 1), item(1, "9.00"), item(2, "2.00")),
        member_reloads=delivery(datetime(2022, 6, 1), member(2)),
    )
    backfilled_df = backfill_missing_fact_keys(spark, extract, warehouse.root)
    assert values(backfilled_df) == [
        (2, True, False, 2, 1, Decimal("6.00")),
        (3, False, True, 1, 2, Decimal("1.00")),
    ]
    assert backfill_keys(warehouse, THIRD_DAY).isEmpty()
    stored_rows = values(
        warehouse.read(FACT_ORDER_LINE), "order_detail_id", "_dw_update_ts"
    )
    assert stored_rows == [
        (1, FIRST_RUN),
        (2, SECOND_DAY),
        (3, SECOND_DAY),
        (4, FIRST_RUN),
    ]


def test_frozen_cost_is_preserved_on_reload_even_when_null(spark, warehouse, source):
    extract = write_minimal_extract(
        source,
        headers=[header(1, datetime(2022, 3, 5)), header(2, None)],
        lines=[line(1, 1), line(2, 1, menu_item_id=2), line(3, 2)],
        item_reloads=delivery(datetime(2022, 4, 1), item(1, "2.00"))
        + delivery(datetime(2022, 5, 1), item(2)),
    )
    frozen_costs = [(1, Decimal("2.00")), (2, None), (3, Decimal("2.00"))]
    assert (
        values(
            load_fact_frozen_cost(spark, extract, warehouse.root),
            "order_detail_id",
            "cogs_amount",
        )
        == frozen_costs
    )
    add_files(
        source,
        item_reloads=delivery(SECOND_DAY, item(1, "3.00")),
        lines=[line(4, 2), line(5, 1)],
    )
    reloaded_df = load_fact_frozen_cost(spark, extract, warehouse.root, THIRD_DAY)
    assert values(reloaded_df, "order_detail_id", "cogs_amount") == [
        *frozen_costs,
        (4, Decimal("3.00")),
        (5, Decimal("3.00")),
    ]
    assert values(reloaded_df, "order_detail_id", "_dw_load_ts")[3:] == [
        (4, THIRD_DAY),
        (5, SECOND_DAY),
    ]
