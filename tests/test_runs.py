"""Tests for layer orchestration: execution order, skipping downstream loads on failure, and restarts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from tests.rows import (
    header,
    item,
    write_landing_csvs,
    line,
    member,
    make_minimal_tables,
    write_minimal_extract,
)
from tests.support import stopped_before, values
from tillroll.jobs.layers import run_all_layers, run_warehouse
from tillroll.jobs.raw import load_csv
from tillroll.jobs.runs import RunFailedError
from tillroll.jobs.staging import reload_staged, stage_new_rows, stage_sales_tables
from tillroll.model.raw import DEFAULT_RUN_TIME
from tillroll.model.reporting import LOAD_RUNS, TABLE_INVENTORY
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER
from tillroll.model.star import (
    DIM_CUSTOMER,
    DIM_MENU,
    FACT_ORDER_LINE,
    ORDER_LINE_REJECTS,
)
from tillroll.quality.loads import count_rejected_rows


def test_failed_header_load_skips_only_order_detail_load(spark, warehouse, source):
    extract_dir = write_minimal_extract(source)
    with stopped_before(warehouse, STG_ORDER_HEADER):
        stage_sales_tables(spark, extract_dir, warehouse.root)
    assert values(
        warehouse.read(LOAD_RUNS).filter("state != 'SUCCEEDED'"),
        "load_name",
        "state",
        "error",
    ) == [
        ("stg_order_detail", "SKIPPED", "stg_order_header did not succeed"),
        ("stg_order_header", "FAILED", "InterruptedError: stopped by the test"),
    ]
    assert not warehouse.exists(STG_ORDER_HEADER) and not warehouse.exists(
        STG_ORDER_DETAIL
    )
    assert (
        values(
            stage_sales_tables(spark, extract_dir, warehouse.root), "state", "row_count"
        )
        == [("SUCCEEDED", 1)] * 6
    )


def test_fact_load_requires_all_dimensions_and_restart_does_not_rewrite_them(
    spark, warehouse, source
):
    extract_dir = write_minimal_extract(source)
    with stopped_before(warehouse, DIM_CUSTOMER):
        run_warehouse(spark, extract_dir, warehouse.root)
    assert not warehouse.exists(FACT_ORDER_LINE)
    menu_version = warehouse.latest(DIM_MENU)
    restart_summary_df = run_warehouse(spark, extract_dir, warehouse.root).filter(
        "table_name != 'dim_date'"
    )
    assert (
        values(restart_summary_df, "state", "row_count", "live_count")
        == [("SUCCEEDED", 1, 1)] * 4
    )
    assert warehouse.latest(DIM_MENU) == menu_version


def test_malformed_file_fails_daily_job_before_staging(spark, warehouse, source):
    landing_dir = write_landing_csvs(source, **make_minimal_tables())
    # This row is malformed on purpose.
    (source / "order_detail.csv").write_text("header\n1,2,3\n")
    with pytest.raises(RunFailedError, match="raw_order_detail"):
        run_all_layers(spark, landing_dir, warehouse.root)
    existing_tables = values(
        warehouse.read(TABLE_INVENTORY).filter("is_present"), "table_name"
    )
    assert existing_tables == [
        "raw_country",
        "raw_customer_loyalty",
        "raw_location",
        "raw_menu",
        "raw_order_header",
    ]


@pytest.mark.parametrize(
    ("freeze_cost", "march_cost"), [(False, "2.00"), (True, "1.00")]
)
def test_daily_job_loads_next_day_after_interruption(
    spark, warehouse, source, freeze_cost, march_cost
):
    run_all_layers(
        spark,
        write_landing_csvs(source, **make_minimal_tables()),
        warehouse.root,
        datetime(2022, 4, 1),
    )
    new_order = {
        "headers": [header(2, datetime(2022, 4, 1, 12), customer_id=2)],
        "lines": [line(2, 2)],
    }
    landing_dir = write_landing_csvs(
        source, items=[item(cost="2.00")], members=[member(2)], **new_order
    )
    with stopped_before(warehouse, FACT_ORDER_LINE):
        run_all_layers(
            spark, landing_dir, warehouse.root, datetime(2022, 4, 2), freeze_cost
        )
    assert values(
        warehouse.read(FACT_ORDER_LINE), "order_detail_id", "cogs_amount"
    ) == [(1, Decimal("1.00"))]

    report_df = run_all_layers(
        spark, landing_dir, warehouse.root, datetime(2022, 4, 2), freeze_cost
    )
    expected = [
        (date(2022, 3, 1), 1, Decimal(march_cost)),
        (date(2022, 4, 1), 1, Decimal("2.00")),
    ]
    assert values(report_df, "month_start_date", "quantity", "cogs") == expected
    assert values(warehouse.read(DIM_CUSTOMER), "dim_customer_sk", "is_deleted") == [
        (1, True),
        (2, False),
    ]
    assert values(
        warehouse.read(FACT_ORDER_LINE), "day(_dw_load_ts)", "day(_dw_update_ts)"
    ) == [(1, 2), (2, 2)]


def test_incremental_run_preserves_existing_files_and_costs(spark, warehouse, source):
    run_all_layers(
        spark,
        write_landing_csvs(source, **make_minimal_tables()),
        warehouse.root,
        datetime(2022, 4, 1),
        incremental=True,
    )
    files_by_table = {
        table: set(warehouse.read(table).inputFiles())
        for table in (STG_ORDER_DETAIL, FACT_ORDER_LINE)
    }
    customer_version = warehouse.latest(DIM_CUSTOMER)
    landing_dir = write_landing_csvs(
        source, items=[item(cost="2.00")], lines=[line(1), line(2)]
    )
    run_all_layers(
        spark, landing_dir, warehouse.root, datetime(2022, 4, 2), incremental=True
    )
    assert all(
        initial_files < set(warehouse.read(table).inputFiles())
        for table, initial_files in files_by_table.items()
    )
    assert values(
        warehouse.read(FACT_ORDER_LINE), "order_detail_id", "cogs_amount"
    ) == [(1, 1), (2, 2)]
    assert warehouse.latest(DIM_CUSTOMER) == customer_version


def test_alternating_full_and_incremental_staging_creates_no_duplicates(
    warehouse, source
):
    full_load = partial(
        reload_staged, warehouse, warehouse, STG_ORDER_DETAIL, DEFAULT_RUN_TIME
    )
    incremental_load = partial(
        stage_new_rows, warehouse, STG_ORDER_DETAIL, DEFAULT_RUN_TIME
    )
    for count, load in enumerate(
        (incremental_load, full_load, incremental_load, incremental_load), start=1
    ):
        load_csv(
            warehouse,
            STG_ORDER_DETAIL.source,
            write_landing_csvs(source, lines=[line(count)]),
        )
        load()
        assert warehouse.read(STG_ORDER_DETAIL).count() == count
    assert incremental_load() == 0
