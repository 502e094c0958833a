"""Tests that loads too large to broadcast match small-load results while limiting shuffle count and row width."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.rows import delivery, header, item, line, write_minimal_extract
from tests.support import settings, values
from tillroll.jobs.corrections import upsert_fact_corrections
from tillroll.jobs.dimensions import merge_staged
from tillroll.jobs.fact import (
    load_fact,
    open_or_load_star_schema,
    validate_staged_orders,
)
from tillroll.jobs.periods import delete_orders
from tillroll.model.raw import RAW_ORDER_DETAIL, RAW_ORDER_HEADER
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES
from tillroll.model.star import FACT_ORDER_LINE, ORDER_LINE_REJECTS
from tillroll.operators.key_sets import (
    build_key_set,
    rows_in_set_or_keyless,
    rows_outside_set,
)
from tillroll.operators.merge import partitions_changed_by
from tillroll.operators.repeats import split_duplicate_candidates
from tillroll.plans.dimensions import MENU
from tillroll.plans.fact import fact_digests
from tillroll.session import keep, create_local_dataframe, union_all
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SECOND_DAY = datetime(2023, 2, 2)
THIRD_DAY = datetime(2023, 2, 3)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def write_plans(monkeypatch, tmp_path) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table under `tmp_path`."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        if str(tmp_path) in path:
            plans[path.split("/")[-2]] = get_physical_plan(writer._df)
        return original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_initial_load_and_reload_do_not_shuffle_full_fact_rows(
    spark, source, warehouse, write_plans
):
    extract = Extract(spark, write_minimal_extract(source))
    with settings(spark, NO_BROADCAST_CONF):
        open_or_load_star_schema(extract, warehouse.root)
        initial_plan = write_plans[FACT_ORDER_LINE.name]
        load_fact(warehouse, extract, SECOND_DAY, restamp=True)
    assert not re.search(
        "REBALANCE|FullOuter", initial_plan + write_plans[FACT_ORDER_LINE.name]
    )
    assert values(warehouse.read(FACT_ORDER_LINE), "_dw_load_ts", "_dw_update_ts") == [
        (datetime(2023, 2, 1), SECOND_DAY)
    ]


def test_merge_results_match_with_and_without_broadcast(spark, tmp_path):
    headers = [header(month, datetime(2022, month, 5)) for month in range(1, 7)]
    headers += [header(7, None), header(8, datetime(2031, 1, 1))]
    initial_extract_dir = write_minimal_extract(
        tmp_path / "before",
        items=[item(1), item(2)],
        headers=headers,
        lines=[
            *(line(key, key) for key in range(1, 9)),
            line(9, 6, menu_item_id=2),
            line(10, 3),
        ],
        corrections=delivery(SECOND_DAY, line(5, 5, "9.00"), line(20, 3)),
    )
    # Line 2 is deleted, 3 moves to another order and partition, 8 is updated, 10 is orphaned, and 11 and 12 are new.
    lines = [
        line(1, 1),
        line(3, 4),
        line(4, 4),
        line(5, 5),
        line(6, 6),
        line(7, 7),
        line(8, 8, None),
    ]
    lines += [line(9, 6, menu_item_id=2), line(10, 99), line(11, 6), line(12, None)]
    items = [item(1), item(2, "2.00")]
    updated_extract = Extract(
        spark,
        write_minimal_extract(
            tmp_path / "after", items=items, headers=headers, lines=lines
        ),
    )

    def run_merges(warehouse_name: str) -> list:
        warehouse = Warehouse(spark, str(tmp_path / warehouse_name))
        results = []
        upsert_fact_corrections(spark, initial_extract_dir, warehouse.root)
        merge_staged(warehouse, updated_extract, MENU, THIRD_DAY)
        for options in ({"freeze_cost": True}, {"delete_missing": True}):
            written_count = load_fact(warehouse, updated_extract, THIRD_DAY, **options)
            results.append((written_count, values(warehouse.read(FACT_ORDER_LINE))))
        assert values(warehouse.read(ORDER_LINE_REJECTS), "order_detail_id") == [10, 12]
        return results

    broadcast_results = run_merges("small")
    assert [
        (written_count, len(rows)) for written_count, rows in broadcast_results
    ] == [(9, 12), (4, 10)]
    with settings(spark, NO_BROADCAST_CONF):
        assert run_merges("large") == broadcast_results


def test_detects_changed_partitions_without_row_level_join(spark, monkeypatch):
    schema = "id long, part string, value string"
    existing = [
        (1, "same", "a"),
        (2, "same", "stays"),
        (3, "swapped", "a"),
        (4, "swapped", "b"),
        (5, "left", "a"),
    ]
    existing = create_local_dataframe(
        spark, [*existing, (6, None, "a"), (7, "deleted", "a")], schema
    )
    incoming = [
        (1, "same", "a"),
        (3, "swapped", "b"),
        (4, "swapped", "a"),
        (5, "entered", "a"),
        (6, None, None),
    ]
    collected_dfs = []
    original_collect = type(existing).collect
    monkeypatch.setattr(
        type(existing),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    retained_keys = build_key_set(existing.filter("id = 2"), "id")
    changed_partitions = partitions_changed_by(
        existing,
        create_local_dataframe(spark, incoming, schema),
        "id",
        "part",
        [],
        retained_keys,
    )
    assert changed_partitions == {"swapped", "left", "entered", "deleted", None}
    (comparison_plan,) = (
        get_physical_plan(df) for df in collected_dfs if df.columns == ["part"]
    )
    assert not re.search(r"Join\S* \[id#", comparison_plan)


def test_deleting_orders_above_broadcast_threshold_does_not_shuffle_lines(
    spark, source, warehouse, write_plans
):
    lines = [line(1, 7), line(2, 19_999), line(3, 20_000), line(4, None)]
    extract = Extract(
        spark,
        write_minimal_extract(
            source, headers=[header(key) for key in range(20_001)], lines=lines
        ),
    )
    for table in (RAW_ORDER_HEADER, RAW_ORDER_DETAIL):
        warehouse.replace(table, extract.read(table))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        delete_orders(warehouse, F.expr("order_id < 20000"))
    assert "hashpartitioning" not in write_plans[RAW_ORDER_DETAIL.name]
    assert values(warehouse.read(RAW_ORDER_DETAIL), "order_detail_id") == [3, 4]


def test_corrections_do_not_rebalance_rewritten_partitions(
    spark, source, warehouse, write_plans
):
    extract_dir = write_minimal_extract(
        source,
        lines=[line(1), line(2)],
        corrections=delivery(SECOND_DAY, line(2, quantity=3)),
    )
    with settings(spark, NO_BROADCAST_CONF):
        fact_df = upsert_fact_corrections(spark, extract_dir, warehouse.root)
    assert "REBALANCE" not in write_plans[FACT_ORDER_LINE.name]
    assert values(fact_df, "order_detail_id", "quantity") == [(1, 1), (2, 3)]


def test_broadcast_duplicate_detection_uses_only_keys(spark):
    df = spark.range(2_000_000).selectExpr(
        "nullif(greatest(id, 1), 9) AS key", "string(id) AS value"
    )
    _, candidates_df = split_duplicate_candidates(df, "key")
    assert "xxhash64" not in get_physical_plan(candidates_df)
    assert values(candidates_df) == [(1, "0"), (1, "1"), (None, "9")]


@pytest.mark.parametrize(("limit", "scans"), [("10m", 1), ("-1", 2)])
def test_broadcast_key_set_filters_null_and_non_null_keys_in_one_scan(
    spark, limit, scans
):
    df = keep(
        create_local_dataframe(spark, zip([-1, 1, 1, 2, 65, None, None]), "id long")
    )
    key_set = keep(build_key_set(df.filter("id < 2"), "id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for filter_fn, expected in (
            (rows_outside_set, [2, 65]),
            (rows_in_set_or_keyless, [-1, 1, 1]),
        ):
            filtered_df = filter_fn(df, key_set, "id")
            assert (
                get_physical_plan(filtered_df).count("FileScan parquet [id#") == scans
            )
            assert values(filtered_df, "id") == [*expected, None, None]


def test_large_load_does_not_sort_by_customer_location_or_line_key(
    spark, source, warehouse, write_plans
):
    with settings(spark, NO_BROADCAST_CONF):
        open_or_load_star_schema(
            Extract(spark, write_minimal_extract(source)), warehouse.root
        )
    sort_nodes = " ".join(re.findall(r"Sort \[.*", write_plans[FACT_ORDER_LINE.name]))
    assert "order_month" in sort_nodes and not re.search(
        "customer_id|location_id|order_detail_id", sort_nodes
    )


def test_merge_detects_changes_without_building_full_fact_rows(
    spark, source, warehouse, monkeypatch
):
    extract = Extract(spark, write_minimal_extract(source))
    plans = []

    def changed_partitions_spy(existing_df, incoming_df, *args):
        plans.append(get_physical_plan(incoming_df))
        return partitions_changed_by(existing_df, incoming_df, *args)

    open_or_load_star_schema(extract, warehouse.root)
    monkeypatch.setattr(
        "tillroll.jobs.fact.partitions_changed_by", changed_partitions_spy
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert load_fact(warehouse, extract, SECOND_DAY) == 0
    post_join_plan, _ = re.split(r"Join\S* \[order_id#", plans[0])
    assert not re.search("unit_price|order_total", post_join_plan)


def test_digests_detect_changes_in_all_non_ignored_columns(spark, source, warehouse):
    extract = Extract(spark, write_minimal_extract(source))
    fact_df = open_or_load_star_schema(extract, warehouse.root).read(FACT_ORDER_LINE)
    orders = validate_staged_orders(extract, keep)
    ignored_columns = [
        "order_id",
        "cogs_amount",
        "_dw_load_ts",
        "_dw_update_ts",
        "_inserted_by_delivery",
    ]
    modified_df = union_all(
        fact_df.withColumn(
            name, F.expr(f"IF({name} IS NULL, CAST('2020' AS {dtype}), NULL)")
        )
        for name, dtype in fact_df.dtypes
    )
    old_digests, (new_digest,) = map(
        values,
        fact_digests(
            warehouse,
            modified_df,
            orders.lines.usable,
            orders.headers.usable,
            ignored_columns,
        ),
    )
    assert (len(old_digests), old_digests.count(new_digest)) == (
        len(fact_df.columns),
        len(ignored_columns),
    )


def test_report_sums_exact_integer_cents_without_grouping_by_labels(
    spark, source, warehouse
):
    prices = ["99999999.99", "99999999.99", "0.07", "-0.29", None]
    lines = [
        *(line(key, 1, price) for key, price in enumerate(prices)),
        line(9, 2, None),
    ]
    extract_dir = write_minimal_extract(
        source, headers=[header(1), header(2, datetime(2022, 4, 1))], lines=lines
    )
    open_or_load_star_schema(Extract(spark, extract_dir), warehouse.root).create(
        RPT_MONTHLY_MENU_SALES
    )
    report_df = warehouse.read(RPT_MONTHLY_MENU_SALES)
    (partial_agg_node,) = re.findall(
        r"keys=.*dim_location_sk#.*partial_sum.*", get_physical_plan(report_df)
    )
    assert not re.search(r"quarter|month_name|sum\(line_price", partial_agg_node)
    assert values(report_df, "quarter", "month_name", "total_revenue") == [
        ("Q1", "March", Decimal("199999999.76")),
        ("Q2", "April", None),
    ]
