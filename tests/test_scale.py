"""Tests for query plan properties that determine scalability on large and skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tests.rows import header, line, member, place, write_minimal_extract
from tests.support import settings, values
from tillroll.jobs.fact import load_fact_order_line
from tillroll.jobs.relinking import reload_fact_after_dim_changes
from tillroll.jobs.report import rpt_monthly_menu_sales
from tillroll.members.activity import member_lifetime_value
from tillroll.model.raw import DEFAULT_RUN_TIME, RAW_ORDER_HEADER
from tillroll.model.staging import (
    SALES_STAGING,
    STG_CUSTOMER_LOYALTY,
    STG_ORDER_DETAIL,
    STG_ORDER_HEADER,
)
from tillroll.model.star import FACT_SURROGATE_KEYS
from tillroll.operators.joins import lookup, filter_by_key_ranges, filter_by_keys
from tillroll.operators.repeats import split_duplicate_candidates
from tillroll.operators.salting import plan_salt
from tillroll.operators.screening import validate_keys, get_valid_rows
from tillroll.plans.staging import stage
from tillroll.quality.defects import find_duplicate_keys
from tillroll.quality.deliveries import dimension_merge_counts
from tillroll.quality.loads import count_rejected_rows
from tillroll.quality.reconciliation import explain_revenue_gap
from tillroll.reports.monthly import rpt_monthly_trend
from tillroll.sources.extract import Extract
from tillroll.streaming.batches import AVAILABLE_NOW, run_stream

# Simulate terabyte-scale behavior on kilobytes of data by disabling broadcast joins and lowering the skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df: DataFrame) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write an extract where one order has a third of the lines and one customer and location a third of the orders."""
    skewed_keys = {key: key if key % 3 else 0 for key in range(30_000)}
    return write_minimal_extract(
        tmp_path_factory.mktemp("skewed"),
        places=[place(key) for key in skewed_keys],
        members=[member(key) for key in skewed_keys],
        headers=[
            header(
                key, customer_id=skewed_keys[key], location_id=float(skewed_keys[key])
            )
            for key in skewed_keys
            if key % 100 != 1
        ],
        lines=[line(key, skewed_keys[key], str(key)) for key in skewed_keys],
    )


def create_skewed_df(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("table", SALES_STAGING, ids=lambda table: table.name)
def test_staging_uses_no_shuffles_or_python_udfs(spark, extracts, final_plan, table):
    plan = final_plan(
        stage(
            Extract(spark, extracts["sample"]).read(table.source),
            table,
            DEFAULT_RUN_TIME,
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_key_validation_uses_partial_aggregation_before_single_shuffle(
    spark, final_plan
):
    _, pre_shuffle_plan = final_plan(
        validate_keys(create_skewed_df(spark), "key")
    ).split("Exchange")
    assert "partial_min" in pre_shuffle_plan


@pytest.mark.parametrize("reused", [False, True])
@pytest.mark.parametrize(
    ("limit", "is_large"), [("10m", False), ("4k", True), ("10b", True)]
)
def test_large_table_deduplication_compares_only_candidate_rows(
    spark, final_plan, limit, is_large, reused
):
    # The first block of 64 IDs contains the hot key, so its other keys are also flagged as duplicate candidates.
    expected_unique_count = (
        sum(key % 3 > 0 for key in range(64, 90_000)) if is_large else 0
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        unique_df, candidates_df = split_duplicate_candidates(
            create_skewed_df(spark), "key", reused=reused
        )
        assert (unique_df.count(), candidates_df.count()) == (
            expected_unique_count,
            90_000 - expected_unique_count,
        )
        assert ("Exchange hashpartitioning" in final_plan(unique_df)) == (
            limit == "10b" and not reused
        )


def test_fact_load_without_broadcast_scans_lines_twice_and_joins_once(
    spark, skewed, warehouse
):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription("counting passes")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_fact_order_line(spark, skewed, warehouse.root)
    spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    load_executions = [
        execution
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == "counting passes"
    ]
    plans = [execution.physicalPlanDescription() for execution in load_executions]
    assert sum("raw_order_detail.parquet" in plan for plan in plans) == 2
    assert (
        sum(
            "unit_price#" in plan
            and bool(re.search(r"Left keys \S+ \[order_id#", plan))
            for plan in plans
        )
        == 1
    )


def test_outlier_keys_do_not_widen_key_range_filter(spark):
    history_df = spark.range(1_000_000)
    outliers_df = spark.range(-(10**15), 10**15, 10**14 + 7)
    keys_df = spark.range(5, 1006).union(spark.range(999_000, 999_010))
    assert (
        filter_by_key_ranges(history_df, keys_df.union(outliers_df), "id").count()
        == 1011
    )
    sparse_keys_df = spark.range(0, 30_000 * 64, 64)
    assert filter_by_keys(history_df, sparse_keys_df, "id").count() == 1_000_000 // 64


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_between_aggregations_on_join_key(
    spark, final_plan, how
):
    lookup_df = get_valid_rows(
        spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS other"), "key"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in final_plan(
            lookup(create_skewed_df(spark), lookup_df, "key", how).groupBy("key").max()
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_aqe_and_preserves_results(
    spark, how
):
    df = create_skewed_df(spark).selectExpr(
        "IF(key % 3 = 1, NULL, key) AS key", "value"
    )
    lookup_df = get_valid_rows(
        spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS other"), "key"
    )
    expected = values(df.join(lookup_df, "key", how))
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        salt = plan_salt(df, "key", "value")
        joined_rows = values(
            lookup(df, lookup_df, "key", how, salt), "*", "spark_partition_id()"
        )
    assert salt.slices.keys() == {0, None}
    assert [row[:-1] for row in joined_rows] == expected
    assert max(Counter(row[-1] for row in joined_rows).values()) < 0.05 * len(
        joined_rows
    )


def test_small_or_unskewed_tables_are_not_salted(spark):
    assert plan_salt(create_skewed_df(spark), "key", "value") is None
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            plan_salt(create_skewed_df(spark).filter("key > 0"), "key", "value") is None
        )
        assert (
            plan_salt(create_skewed_df(spark).filter("key < 0"), "key", "value") is None
        )


def test_streaming_micro_batches_use_aqe(spark, extracts, warehouse, final_plan):
    plans = []
    headers_df = Extract(spark, extracts["sample"]).stream(RAW_ORDER_HEADER)
    run_stream(
        "plans",
        headers_df,
        lambda batch_df, _: plans.append(final_plan(batch_df.distinct())),
        warehouse,
        [],
        AVAILABLE_NOW,
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_key_filter_is_pushed_down_to_parquet_scan(spark, extracts, final_plan):
    headers_df = Extract(spark, extracts["sample"]).read(RAW_ORDER_HEADER)
    plan = final_plan(
        filter_by_keys(headers_df, spark.range(7, 8).toDF("order_id"), "order_id")
    )
    assert (
        "GreaterThanOrEqual(order_id,7)" in plan
        and "LessThanOrEqual(order_id,7)" in plan
    )


def test_report_view_prunes_partitions_and_columns(spark, source, final_plan):
    # Dynamic partition pruning reuses the date dimension's broadcast, so the fact table must be the larger join side.
    lines = [line(key, 1 + key % 2, str(key)) for key in range(10_000)]
    extract_dir = write_minimal_extract(
        source, headers=[header(1), header(2, datetime(2023, 1, 1))], lines=lines
    )
    report_df = rpt_monthly_menu_sales(spark, extract_dir).filter("year = 2023")
    assert values(report_df, "month_name") == ["January"]
    fact_scan = next(
        node
        for node in final_plan(report_df).splitlines()
        if "FileScan" in node and "fact_order_line" in node
    )
    assert (
        "dynamicpruningexpression(order_month" in fact_scan
        and "order_detail_id" not in fact_scan
    )


def test_report_view_aggregates_lines_before_location_join(spark, source, final_plan):
    report_df = rpt_monthly_menu_sales(spark, write_minimal_extract(source))
    with settings(spark, LARGE_SCALE_CONF):
        _, pre_join_plan = re.split(
            r"Join\S* \[dim_location_sk#", final_plan(report_df)
        )
    assert "partial_sum(quantity" in pre_join_plan.partition("FileScan")[0]
