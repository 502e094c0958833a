"""Upsert corrected and late-arriving order lines into the fact table.

Cost scales with the corrections and the months they affect, not with the size of the fact table: only the
referenced headers and existing lines are looked up, and only the affected month partitions are rewritten.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.jobs.deliveries import (
    DELIVERIES_PER_WRITE,
    PendingBatch,
    list_delivery_times,
    iter_pending_batches,
    set_aside,
)
from tillroll.jobs.fact import (
    PRESERVED_COLUMNS,
    ValidatedOrders,
    open_or_load_star_schema,
)
from tillroll.model.raw import DEFAULT_RUN_TIME, RAW_ORDER_DETAIL_UPDATES
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER
from tillroll.model.star import (
    CORRECTION_REJECTS,
    FACT_COLUMNS,
    FACT_ORDER_LINE,
    FACT_SURROGATE_KEYS,
)
from tillroll.operators.joins import filter_by_keys
from tillroll.operators.merge import replace_rows
from tillroll.operators.screening import KeyValidation
from tillroll.operators.sizes import fits_broadcast
from tillroll.plans.fact import LINE_KEY, ORDER_KEY, fact_rows
from tillroll.plans.staging import clean, staged_rows
from tillroll.session import run_in_parallel, create_local_dataframe, scratch
from tillroll.sources.extract import TableSource, open_tables
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Merge outcomes for an incoming line. A line is superseded if a newer version of it was already merged.
OUTCOMES = ("inserted", "updated", "superseded")


def merge_corrections(
    warehouse: Warehouse,
    tables: TableSource,
    raw_lines: DataFrame,
    per_write: int = DELIVERIES_PER_WRITE,
    after_write: Callable[[Warehouse], object] | None = None,
) -> None:
    """Merge the unprocessed deliveries in `raw_lines` into the fact table, reading headers from `tables`.

    Each line takes the values from its latest delivery and keeps the order id and load time from its
    first appearance, so the result does not depend on the merge order or on how many deliveries are
    batched into one write.
    """
    lines = clean(raw_lines, STG_ORDER_DETAIL)
    merge_staged_corrections(
        warehouse, tables, lines, list_delivery_times(lines), per_write, after_write
    )


def merge_staged_corrections(
    warehouse: Warehouse,
    tables: TableSource,
    lines: DataFrame,
    times: Collection[datetime],
    per_write: int = DELIVERIES_PER_WRITE,
    after_write: Callable[[Warehouse], object] | None = None,
) -> None:
    """Merge already cleaned lines with known delivery `times`. See `merge_corrections`."""
    for batch in iter_pending_batches(warehouse, FACT_ORDER_LINE, times, per_write):
        _merge_correction_batch(
            warehouse, staged_rows(tables, STG_ORDER_HEADER), batch.among(lines), batch
        )
        if after_write:
            after_write(warehouse)


def get_correction_counts(warehouse: Warehouse) -> DataFrame:
    """Return the inserted, updated and superseded row counts for each merged delivery."""
    counts = [
        (
            datetime.fromisoformat(delivery),
            *(outcomes.get(name, 0) for name in OUTCOMES),
        )
        for version in warehouse.history(FACT_ORDER_LINE)
        for delivery, outcomes in version.details.get("outcomes", {}).items()
    ]
    return create_local_dataframe(
        warehouse.spark,
        counts,
        "load_ts timestamp_ntz, inserted long, updated long, superseded long",
    )


def upsert_fact_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    per_write: int = DELIVERIES_PER_WRITE,
) -> DataFrame:
    """Merge all corrections, after an initial load if needed, and return the fact table without surrogate keys."""
    tables = open_tables(spark, source)
    warehouse = open_or_load_star_schema(tables, target, run_time)
    merge_corrections(
        warehouse, tables, tables.read(RAW_ORDER_DETAIL_UPDATES), per_write
    )
    return (
        warehouse.read(FACT_ORDER_LINE)
        .selectExpr(*FACT_COLUMNS)
        .drop(*FACT_SURROGATE_KEYS)
    )


def fact_correction_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge all corrections, after an initial load if needed, and return the outcome counts per delivery."""
    warehouse = Warehouse(spark, target)
    upsert_fact_corrections(spark, source, warehouse.root, run_time)
    return get_correction_counts(warehouse)


def _merge_correction_batch(
    warehouse: Warehouse, all_headers: DataFrame, lines: DataFrame, batch: PendingBatch
) -> None:
    spark = warehouse.spark
    with scratch(spark) as save:
        validated_headers, validated_lines, existing_df = run_in_parallel(
            spark,
            lambda: KeyValidation(
                save(filter_by_keys(all_headers, lines, ORDER_KEY)), ORDER_KEY, save
            ),
            lambda: KeyValidation(lines, LINE_KEY, save, within=["load_ts"]),
            lambda: save(
                filter_by_keys(warehouse.read(FACT_ORDER_LINE), lines, LINE_KEY)
            ),
        )
        orders = ValidatedOrders(validated_headers, validated_lines)
        joined_df = orders.match(warehouse, save)
        incoming_df = fact_rows(
            warehouse, joined_df, F.col("load_ts"), is_correction=True
        )
        versions_df, _ = run_in_parallel(
            spark,
            lambda: save(_order_row_versions(existing_df, incoming_df)),
            lambda: set_aside(
                warehouse,
                CORRECTION_REJECTS,
                lambda: orders.rejected_lines(joined_df),
                batch.times,
            ),
        )
        outcomes, affected_months = _summarise_outcomes(versions_df, batch)
        affected_df = warehouse.read(FACT_ORDER_LINE, affected_months)
        merged_df = replace_rows(affected_df, versions_df.filter("is_result"), LINE_KEY)
        details = {
            "outcomes": outcomes,
            "touched": {
                month: load_ts for month, load_ts in affected_months.items() if month
            },
        }
        metadata = {"progress": batch.progress, "details": details}
        # Existing rows are already partitioned by month, so large months are rewritten without a shuffle.
        warehouse.replace(
            FACT_ORDER_LINE,
            merged_df,
            partitions=affected_months,
            regroup=fits_broadcast(affected_df),
            **metadata,
        )
    for delivery, counts in sorted(outcomes.items()):
        logger.info("corrections of %s: %s", delivery, counts)


def _order_row_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Order each line's existing and incoming versions by delivery time and label their merge outcomes.

    Expects at most one existing row per line id, and at most one row per line id in each delivery.
    `is_result` marks the version to write for each line id that has a valid incoming row.
    """
    versions_df = existing_df.withColumn("is_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("is_stored", F.lit(False))
    )
    delivery_window = Window.partitionBy(LINE_KEY).orderBy(
        F.asc_nulls_first("_updated_by_delivery")
    )
    insertion_window = Window.partitionBy(LINE_KEY).orderBy(
        F.asc_nulls_first("_inserted_by_delivery")
    )
    existing_is_newer = F.max("is_stored").over(
        delivery_window.rowsBetween(1, Window.unboundedFollowing)
    )
    is_oldest = F.row_number().over(delivery_window) == 1
    return versions_df.withColumns(
        {
            **{
                name: F.first(name).over(insertion_window) for name in PRESERVED_COLUMNS
            },
            "outcome": F.when(existing_is_newer, "superseded")
            .when(is_oldest, "inserted")
            .otherwise("updated"),
            "month_before": F.when(is_oldest, F.col("order_month")).otherwise(
                F.lag("order_month").over(delivery_window)
            ),
            "is_result": F.lead("is_stored").over(delivery_window).isNull()
            & ~(is_oldest & F.col("is_stored")),
            "stored_month": F.max_by("order_month", "is_stored").over(
                Window.partitionBy(LINE_KEY)
            ),
        }
    )


def _summarise_outcomes(
    versions_df: DataFrame, batch: PendingBatch
) -> tuple[dict[str, dict[str, int]], dict[str | None, str]]:
    """Return the outcome counts per delivery and the latest delivery for each affected month.

    Collects one row to the driver per delivery, outcome and pair of calendar months.
    """
    other_month_sql = "IF(outcome = 'superseded', stored_month, month_before)"
    changes_df = versions_df.filter("NOT is_stored").selectExpr(
        "_updated_by_delivery",
        "outcome",
        "CAST(order_month AS STRING)",
        f"CAST({other_month_sql} AS STRING) AS other",
    )
    outcomes = {load_ts.isoformat(): Counter() for load_ts in batch.times}
    affected_months = {}
    for load_ts, outcome, *months, count in (
        changes_df.groupBy(changes_df.columns).count().collect()
    ):
        delivery = load_ts.isoformat()
        outcomes[delivery][outcome] += count
        affected_months.update(
            {month: max(delivery, affected_months.get(month, "")) for month in months}
        )
    return {
        delivery: dict(counts) for delivery, counts in outcomes.items()
    }, affected_months
