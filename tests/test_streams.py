"""Tests that streaming jobs match batch results regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tests.awkward import CORRECTION_TIMES, RELOAD_TIMES, generate_dirty_tables
from tests.rows import (
    add_files,
    delivery,
    header,
    line,
    member,
    write_extract,
    write_minimal_extract,
)
from tests.support import assert_matches_sql, side_by_side, stopped_before, values
from tillroll.model import star, streams
from tillroll.model.staging import STG_ORDER_HEADER
from tillroll.model.table import Table
from tillroll.plans.dimensions import MEMBERS
from tillroll.sources.warehouse import COMPACTION_FOLDER_THRESHOLD, Warehouse
from tillroll.streaming.batches import Pace
from tillroll.streaming.deliveries import (
    stream_dim_customer,
    stream_dim_menu,
    stream_fact_corrections,
)
from tillroll.streaming.fact import stream_fact_order_line
from tillroll.streaming.headers import (
    stream_order_quality,
    stream_stg_order_header,
    stream_truck_hourly_sales,
)
from tillroll.streaming.report import stream_monthly_menu_sales

ONE_FILE_PER_BATCH = Pace(bytes_per_batch=1)

DIRTY_TABLES = generate_dirty_tables()

RELOAD_GROUPS = (RELOAD_TIMES[:1], RELOAD_TIMES[1:4], RELOAD_TIMES[4:])


@pytest.fixture(scope="session")
def results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")

    def run_stream_with_restart(
        spark, job, arrivals: Sequence[dict], table: Table, statement: str
    ) -> DataFrame:
        """Process the first input batch, interrupt the second, and restart once the third has arrived."""
        source = folder / statement
        warehouse = Warehouse(spark)
        first, second, third = arrivals
        job(spark, write_extract(source, **{**DIRTY_TABLES, **first}), warehouse.root)
        with stopped_before(warehouse, table):
            job(spark, add_files(source, **second), warehouse.root)
        return job(
            spark, add_files(source, **third), warehouse.root, pace=ONE_FILE_PER_BATCH
        )

    with side_by_side(
        request, __name__, run_stream_with_restart, workers=1
    ) as pending_results:
        yield pending_results


def split_into_three_batches(*tables: str) -> list[dict]:
    return [
        {name: DIRTY_TABLES[name][offset::3] for name in tables} for offset in range(3)
    ]


def split_by_delivery(table: str, *groups: Sequence) -> list[dict]:
    return [
        {table: [row for row in DIRTY_TABLES[table] if row["load_ts"] in load_times]}
        for load_times in groups
    ]


@pytest.mark.parametrize(
    ("job", "arrivals", "table", "statement"),
    [
        (
            stream_dim_menu,
            split_by_delivery("item_reloads", *RELOAD_GROUPS),
            star.DIM_MENU,
            "menu_history",
        ),
        (
            stream_dim_customer,
            split_by_delivery("member_reloads", *RELOAD_GROUPS),
            star.DIM_CUSTOMER,
            "latest_members",
        ),
    ],
)
def test_restarted_dimension_stream_applies_each_delivery_exactly_once(
    result, extracts, job, arrivals, table, statement
):
    assert_matches_sql(result.drop(table.columns[0]), extracts["awkward"], statement)
    assert values(result, table.columns[0]) == list(range(1, result.count() + 1))
    assert result.schema == table.schema


def test_staged_headers_are_counted_per_batch(spark, warehouse, source):
    for count in (1, 2, 3):
        add_files(source, headers=[header()] * count)
    stream_stg_order_header(spark, str(source), warehouse.root, pace=ONE_FILE_PER_BATCH)
    assert sorted(
        version.rows_written for version in warehouse.history(STG_ORDER_HEADER, after=1)
    ) == [1, 2, 3]


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, warehouse, source
):
    session = spark.newSession()
    extract = write_minimal_extract(source)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_stg_order_header,
            session,
            extract,
            warehouse.root,
            pace=Pace(interval="1 second"),
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        for query in session.streams.active:
            query.processAllAvailable()
            # Files must appear atomically, so write this one elsewhere and hard-link it into place.
            add_files(source / "upload", headers=[header(2)])
            (uploaded_file,) = source.glob("upload/*/*.parquet")
            (source / uploaded_file.parent.name / "late.parquet").hardlink_to(
                uploaded_file
            )
            # Wait twice: the first call may return after a file listing that started before the link existed.
            for _ in range(2):
                query.processAllAvailable()
            query.stop()
    assert values(future.result(), "order_id") == [1, 2]


def test_line_is_loaded_when_header_arrives_and_retracted_on_header_conflict(
    spark, warehouse, source
):
    def ingest_and_get_state(**tables: list[dict]) -> tuple[list, list]:
        fact = stream_fact_order_line(
            spark, add_files(source, **tables), warehouse.root
        )
        return values(fact, "order_detail_id"), values(
            warehouse.read(star.ORDER_LINE_REJECTS), "reject_reason"
        )

    write_minimal_extract(source, headers=[], lines=[])
    assert ingest_and_get_state(lines=[line()]) == ([], ["no_header"])
    assert ingest_and_get_state(headers=[header()], lines=[line()]) == ([1], [])
    assert ingest_and_get_state(headers=[header(truck_id=2)]) == ([], ["no_header"])
    assert (
        values(warehouse.read(star.ORDER_HEADER_REJECTS), "reject_reason")
        == ["conflict"] * 2
    )


def test_replayed_batch_does_not_duplicate_null_key_rejects(spark, warehouse, source):
    run_stream = partial(
        stream_fact_order_line,
        spark,
        write_minimal_extract(source, lines=[line(), line(None)]),
        warehouse.root,
    )
    run_stream()
    add_files(source, lines=[line(None)])
    with stopped_before(warehouse, star.FACT_ORDER_LINE):
        run_stream()
    run_stream()
    assert (
        values(warehouse.read(star.ORDER_LINE_REJECTS), "reject_reason")
        == ["null_key"] * 2
    )


def test_retracted_line_is_removed_from_streaming_report_totals(
    spark, warehouse, source
):
    def ingest_and_get_totals(*lines: dict) -> list:
        report = stream_monthly_menu_sales(
            spark, add_files(source, lines=lines), warehouse.root
        )
        return values(report, "total_quantity_sold", "total_revenue")

    write_minimal_extract(source, lines=[])
    assert ingest_and_get_totals(line(1), line(2, price=None)) == [(2, 5)]
    assert ingest_and_get_totals(line(1, quantity=9), line(2, price=None)) == [
        (1, None)
    ]
    assert ingest_and_get_totals(line(1), line(2)) == []


@pytest.mark.parametrize("pace", [Pace(), ONE_FILE_PER_BATCH])
def test_multi_file_delivery_is_merged_as_a_unit_at_any_batch_size(
    spark, warehouse, source, pace
):
    write_minimal_extract(source, members=[member(1), member(2), member(9)])
    for customer_id, correction in enumerate(
        [line(5), line(6), line(5, price="9.00")], start=1
    ):
        add_files(source, member_reloads=delivery(RELOAD_TIMES[0], member(customer_id)))
        add_files(source, corrections=delivery(CORRECTION_TIMES[0], correction))
    assert values(
        stream_fact_corrections(spark, str(source), warehouse.root, pace=pace),
        "order_detail_id",
    ) == [6]
    members = stream_dim_customer(spark, str(source), warehouse.root, pace)
    assert values(members, "customer_id", "is_deleted") == [
        (1, False),
        (2, False),
        (3, False),
        (9, True),
    ]

    add_files(source, member_reloads=delivery(RELOAD_TIMES[0], member(4)))
    assert values(
        stream_dim_customer(spark, str(source), warehouse.root, pace)
    ) == values(members)
    assert values(warehouse.read(MEMBERS.rejects), "customer_id", "reject_reason") == [
        (4, "late_delivery")
    ]


def test_delivery_stream_rejects_batch_limit_with_processing_time_trigger(
    spark, source
):
    with pytest.raises(ValueError, match="cannot limit"):
        stream_dim_menu(spark, write_minimal_extract(source), pace=Pace(1, "1 second"))


def test_compaction_limits_folder_count_across_batches(spark, warehouse, source):
    for order_id in range(2 * COMPACTION_FOLDER_THRESHOLD + 4):
        add_files(source, headers=[header(order_id)])
    staged = stream_stg_order_header(
        spark, str(source), warehouse.root, pace=ONE_FILE_PER_BATCH
    )
    assert values(staged, "order_id") == list(
        range(2 * COMPACTION_FOLDER_THRESHOLD + 4)
    )
    assert (
        len(warehouse.latest(STG_ORDER_HEADER).folders)
        <= COMPACTION_FOLDER_THRESHOLD + 1
    )


def test_batch_rewrites_only_revalidated_rejects(spark, warehouse, source):
    def ingest_and_list_reject_files(**tables: list[dict]) -> set[str]:
        stream_fact_order_line(spark, add_files(source, **tables), warehouse.root)
        return set(warehouse.read(star.ORDER_LINE_REJECTS).inputFiles())

    write_minimal_extract(source)
    initial_files = ingest_and_list_reject_files(lines=[line(2, order_id=20)])
    assert initial_files < ingest_and_list_reject_files(lines=[line(3, order_id=30)])
    assert initial_files == ingest_and_list_reject_files(headers=[header(30)])
