"""Tests for daily jobs on an already loaded warehouse: changed data, missed runs and late-arriving files."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.rows import (
    header,
    item,
    write_landing_csvs,
    write_landing_file,
    line,
    member,
    place,
    make_minimal_tables,
    write_minimal_extract,
)
from tests.support import stopped_before, values
from tillroll.jobs.backlog import catch_up_deliveries
from tillroll.jobs.dimensions import StaleRunTimeError
from tillroll.jobs.fact import load_fact_order_line
from tillroll.jobs.layers import load_extract, run_all_layers, run_extract
from tillroll.jobs.raw import LoadAbortedError, load_csv
from tillroll.jobs.runs import RunFailedError
from tillroll.model.raw import RAW_CUSTOMER_LOYALTY, RAW_MENU
from tillroll.model.star import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_MENU,
    FACT_ORDER_LINE,
    STAR_TABLES,
)
from tillroll.plans.dimensions import MENU

DAY = {day: datetime(2023, 2, day) for day in range(1, 9)}

CHANGED_TABLES = make_minimal_tables(
    items=[item(1, "2.00"), item(2, "3.00")],
    members=[member(2)],
    headers=[header(1), header(2, customer_id=2)],
    lines=[line(1, 1), line(2, 2, menu_item_id=2)],
)


def write_manifest(folder, table, day, *files):
    manifest = {"table": table.name, "load_ts": DAY[day].isoformat(), "files": files}
    (folder / f"{table.name}_{day}.delivery.json").write_text(json.dumps(manifest))


@pytest.mark.parametrize("job", [load_extract, load_fact_order_line, run_all_layers])
def test_dimension_changes_fail_with_stale_run_time_and_load_with_new_one(
    spark, warehouse, tmp_path, job
):
    def write_source(folder_name, tables):
        return (
            write_landing_csvs(tmp_path / "csv", **tables)
            if job is run_all_layers
            else write_minimal_extract(tmp_path / folder_name, **tables)
        )

    job(spark, write_source("first", make_minimal_tables()), warehouse.root, DAY[1])
    changed_source = write_source("second", CHANGED_TABLES)
    with pytest.raises(
        (StaleRunTimeError, RunFailedError), match="stg_menu has changed"
    ):
        job(spark, changed_source, warehouse.root, DAY[1])
    job(spark, changed_source, warehouse.root, DAY[2])
    assert values(warehouse.read(DIM_MENU), "menu_item_id", "valid_from") == [
        (1, DAY[1]),
        (1, DAY[2]),
        (2, DAY[2]),
    ]
    sales = values(
        warehouse.read(FACT_ORDER_LINE), "menu_item_id", "customer_id", "cogs_amount"
    )
    assert sales == [(1, None, 2), (2, 2, 3)]


def test_run_extract_returns_warehouse_metrics_and_is_idempotent(
    spark, warehouse, tmp_path
):
    first_metrics = run_extract(
        spark, write_minimal_extract(tmp_path / "first"), warehouse.root, DAY[1]
    )
    assert values(first_metrics) == [(DAY[1], 1, 1, 1, 0, 1, 1, 1, 5, 5, 1)]
    changed_source = write_minimal_extract(tmp_path / "second", **CHANGED_TABLES)
    expected = [(DAY[2], 3, 2, 1, 1, 2, 2, 1, 10, 10, 5)]
    assert (
        values(run_extract(spark, changed_source, warehouse.root, DAY[2])) == expected
    )
    versions_before = [warehouse.latest(table) for table in STAR_TABLES]
    assert (
        values(run_extract(spark, changed_source, warehouse.root, DAY[2])) == expected
    )
    assert [warehouse.latest(table) for table in STAR_TABLES] == versions_before


@pytest.mark.parametrize("incremental", [False, True])
def test_pending_deliveries_are_applied_in_order(spark, warehouse, source, incremental):
    run_all_layers(
        spark,
        write_landing_csvs(source, **make_minimal_tables()),
        warehouse.root,
        DAY[1],
        incremental=incremental,
    )
    write_landing_file(source, "menu_2023-02-02.csv", items=[item(1, "2.00")])
    write_landing_file(source, "2023-02-03/menu_part1.csv", items=[item(1)])
    write_landing_file(source, "location_20230202.csv", places=[place(1), place(2)])
    write_landing_file(source, "location_20230203.csv", places=[place(1), place(3)])
    report = run_all_layers(
        spark, str(source), warehouse.root, DAY[4], incremental=incremental
    )
    assert values(warehouse.read(DIM_MENU), "day(valid_from)", "cost_of_goods_usd") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert values(warehouse.read(DIM_LOCATION), "location_id", "iso_currency") == [
        (key, "QNL") for key in (1, 2, 3)
    ]
    assert values(report, "revenue", "cogs") == [(Decimal("5.00"), Decimal("1.00"))]


def test_backdated_files_are_applied_on_next_run_without_rejects(
    spark, warehouse, source
):
    run_all_layers(
        spark,
        write_landing_csvs(source, **make_minimal_tables()),
        warehouse.root,
        DAY[2],
    )
    for day in (1, 3):
        write_landing_file(
            source, f"menu_2023-02-0{day}.csv", items=[item(1, f"{day}.50")]
        )
        run_all_layers(spark, str(source), warehouse.root, DAY[day + 3])
    assert values(warehouse.read(DIM_MENU), "day(valid_from)") == [2, 4, 6]
    assert not warehouse.has_rows(MENU.rejects)


@pytest.mark.parametrize("stem", ["customer_loyalty_2023-02-02", "customer_loyalty_7"])
def test_late_part_file_does_not_soft_delete_delivered_members(
    spark, warehouse, source, stem
):
    run_all_layers(
        spark,
        write_landing_csvs(
            source, **make_minimal_tables(members=[member(1), member(2), member(3)])
        ),
        warehouse.root,
        DAY[1],
    )
    for part in (1, 2):
        write_landing_file(source, f"{stem}_part{part}.csv", members=[member(part)])
        run_all_layers(spark, str(source), warehouse.root, DAY[2 + part])
    assert values(warehouse.read(DIM_CUSTOMER), "customer_id", "is_deleted") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_raw_load_waits_for_manifest_and_all_listed_files(warehouse, source):
    def load_member_ids():
        load_csv(warehouse, RAW_CUSTOMER_LOYALTY, str(source))
        return values(warehouse.read(RAW_CUSTOMER_LOYALTY), "customer_id")

    write_landing_file(source, "a.csv", members=[member(1)])
    write_manifest(source, RAW_CUSTOMER_LOYALTY, 1, "a.csv", "b.csv")
    write_landing_file(source, "customer_loyalty_2023-02-02.csv", members=[member(3)])
    assert load_member_ids() == []
    write_landing_file(source, "b.csv", members=[member(2)])
    assert load_member_ids() == [1, 2]
    write_manifest(source, RAW_CUSTOMER_LOYALTY, 2, "customer_loyalty_2023-02-02.csv")
    assert load_member_ids() == [3]


def test_older_delivery_does_not_overwrite_and_undated_delivery_aborts_load(
    warehouse, source
):
    for day in (3, 2):
        load_csv(
            warehouse,
            RAW_MENU,
            write_landing_file(source, f"menu_2023-02-0{day}.csv", items=[item(day)]),
        )
    write_landing_file(source, "menu_2023-02-04.csv", items=[item(4)])
    with pytest.raises(LoadAbortedError, match="menu.csv has no date"):
        load_csv(
            warehouse, RAW_MENU, write_landing_file(source, "menu.csv", items=[item(5)])
        )
    assert values(warehouse.read(RAW_MENU), "menu_item_id") == [3]
    assert values(warehouse.read(MENU.reloads), "menu_item_id", "load_ts") == [
        (2, DAY[2]),
        (3, DAY[3]),
    ]


def test_undated_files_load_as_one_delivery_unless_they_are_separate_snapshots(
    warehouse, source
):
    write_landing_csvs(source, items=[item(1), item(2)])
    assert (
        load_csv(
            warehouse,
            RAW_MENU,
            write_landing_csvs(source, items=[item(2, "2.00"), item(3)]),
        )
        == 4
    )
    write_landing_csvs(source, items=[item(1), item(2)])
    with pytest.raises(LoadAbortedError, match="several deliveries"):
        load_csv(
            warehouse,
            RAW_MENU,
            write_landing_csvs(source, items=[item(1), item(2, "2.00")]),
        )


def test_catch_up_defers_incomplete_deliveries_and_resumes_after_interruption(
    spark, warehouse, source
):
    def run_catch_up():
        return values(
            catch_up_deliveries(spark, str(source), warehouse.root),
            "day(load_ts)",
            "status",
            "row_count",
        )

    for day in (2, 3, 4):
        write_landing_file(source, f"{day}a.csv", items=[item(1, f"{day}.00")])
        write_manifest(source, RAW_MENU, day, f"{day}a.csv", f"{day}b.csv")
    for day in (2, 4):
        write_landing_file(source, f"{day}b.csv", items=[item(2)])
    assert run_catch_up() == [
        (2, "APPLIED", 2),
        (3, "WAITING", None),
        (4, "WAITING", None),
    ]

    write_landing_file(source, "3b.csv", items=[item(2)])
    with stopped_before(warehouse, DIM_MENU, after_writes=1):
        run_catch_up()
    write_landing_file(source, "1.csv", items=[item(9)])
    write_manifest(source, RAW_MENU, 1, "1.csv")
    already_applied = [(day, "ALREADY_APPLIED", None) for day in (2, 3)]
    assert run_catch_up() == [
        (1, "SET_ASIDE", None),
        *already_applied,
        (4, "APPLIED", 4),
    ]
    assert values(warehouse.read(MENU.rejects), "menu_item_id", "reject_reason") == [
        (9, "late_delivery")
    ]
