"""Load the dimension tables. Each load task returns the number of rows written."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import END_OF_TIME, date_sql, time_literal, time_sql
from tillroll.governance.tagging import propagate_pii_tags
from tillroll.jobs.deliveries import (
    DELIVERIES_PER_WRITE,
    PendingBatch,
    as_late,
    make_bookmark,
    list_delivery_times,
    get_latest_delivery,
    iter_pending_batches,
    get_processed_deliveries,
    set_aside,
)
from tillroll.jobs.raw import COMPLETED_LATE, DELIVERED_AT
from tillroll.jobs.runs import LoadTask
from tillroll.model.raw import DEFAULT_RUN_TIME, INITIAL_LOAD_TIME, RAW_ORDER_HEADER
from tillroll.model.star import CALENDAR_END, CALENDAR_START, CUSTOMER_KEY_MAP, DIM_DATE
from tillroll.operators.changes import apply_type_1, apply_type_2, first_changes
from tillroll.operators.numbering import max_row_number, number_rows
from tillroll.operators.screening import KeyValidation
from tillroll.plans import dimensions as plans
from tillroll.plans.dimensions import Dimension
from tillroll.plans.staging import staged_rows
from tillroll.session import run_in_parallel, scratch
from tillroll.sources.extract import TableSource, open_tables
from tillroll.sources.warehouse import Metadata, Warehouse

logger = logging.getLogger(__name__)

EnrichFn = Callable[[DataFrame], DataFrame]
MergeFn = Callable[[Warehouse, TableSource, Dimension, datetime], int]


class InvalidScd2HistoryError(RuntimeError):
    """A key in an SCD Type 2 dimension does not have exactly one open version."""


class StaleRunTimeError(ValueError):
    """A staging table has changed, but the run time is not later than the dimension's latest delivery."""


def merge_deliveries(
    warehouse: Warehouse,
    dimension: Dimension,
    deliveries: DataFrame,
    times: Collection[datetime] | None = None,
    per_write: int = DELIVERIES_PER_WRITE,
    enrich: EnrichFn = lambda df: df,
    progress: Metadata | None = None,
) -> int:
    """Merge staged deliveries into the dimension in `load_ts` order, treating each as a separate full snapshot.

    Processed deliveries are skipped, and an unprocessed delivery older than the latest applied one is rejected
    in full. Closed versions, new versions and the bookmark are committed atomically, so an interruption never
    leaves a delivery partially applied. Rejected rows are written first, to the dimension's rejects table, which
    has its own bookmark. `enrich` adds attributes from other tables after key validation.
    """
    new_times = set(
        list_delivery_times(deliveries) if times is None else times
    ) - get_processed_deliveries(warehouse, dimension.table)
    for table in (dimension.table, dimension.rejects):
        propagate_pii_tags(warehouse, table, deliveries.schema)
    latest_time = get_latest_delivery(warehouse, dimension.table)
    rows_written = 0
    late_times = {load_ts for load_ts in new_times if load_ts < latest_time}
    if late_times - get_processed_deliveries(warehouse, dimension.rejects):
        logger.warning(
            "%s: setting aside %d deliveries older than that of %s",
            dimension.table.name,
            len(late_times),
            latest_time,
        )
        set_aside(
            warehouse, dimension.rejects, partial(as_late, deliveries), late_times
        )
    for batch in iter_pending_batches(
        warehouse, dimension.table, new_times - late_times, per_write
    ):
        batch_with_progress = PendingBatch(
            batch.times, {**batch.progress, **(progress or {})}
        )
        rows_written += _merge_dimension_batch(
            warehouse, dimension, batch.among(deliveries), batch_with_progress, enrich
        )
    return rows_written


def merge_staged(
    warehouse: Warehouse,
    tables: TableSource,
    dimension: Dimension,
    run_time: datetime,
    delivered_at: datetime | None = None,
) -> int:
    """Merge the dimension's staging table as one full snapshot, as of `delivered_at` if that is set and new.

    Otherwise the table is merged as of `run_time` if its content has changed. History cannot be backdated,
    so a change at or before the latest applied delivery raises `StaleRunTimeError` instead of being ignored.
    """
    table = dimension.table
    progress = {"content": plans.content_digest(tables, dimension)}
    latest_time = get_latest_delivery(warehouse, table)
    times = {*get_processed_deliveries(warehouse, table), delivered_at} - {None}
    if delivered_at is None or delivered_at <= latest_time:
        if progress["content"] == warehouse.latest(table).progress.get("content"):
            warehouse.bookmark(table, make_bookmark(times))
            return 0
        if run_time <= latest_time:
            raise StaleRunTimeError(
                f"{dimension.staged.name} has changed: give a run time later than {latest_time}"
            )
        # Mark the original delivery time as processed too, or it would later look like a missed delivery.
        delivered_at = run_time
        progress = {**progress, **make_bookmark({*times, run_time})}
    staged_df = plans.with_load_ts(staged_rows(tables, dimension.staged), delivered_at)
    enrich = _get_enrich_fn(tables, dimension)
    return merge_deliveries(
        warehouse,
        dimension,
        staged_df,
        [delivered_at],
        enrich=enrich,
        progress=progress,
    )


def merge_extracted(
    warehouse: Warehouse, tables: TableSource, dimension: Dimension, run_time: datetime
) -> int:
    """Merge an extract's table as of `run_time`, or `INITIAL_LOAD_TIME` for an initial load with later deliveries."""
    is_initial_load = not get_processed_deliveries(warehouse, dimension.table)
    precedes_reloads = (
        is_initial_load
        and tables.exists(dimension.reloads)
        and not tables.read(dimension.reloads).isEmpty()
    )
    return merge_staged(
        warehouse,
        tables,
        dimension,
        run_time,
        INITIAL_LOAD_TIME if precedes_reloads else None,
    )


def merge_landed(
    warehouse: Warehouse, tables: TableSource, dimension: Dimension, run_time: datetime
) -> int:
    """Merge the deliveries that the raw layer ingested from files: any missed ones first, then the staged one."""
    raw_progress = warehouse.latest(dimension.staged.source).progress
    rows_written = 0
    delivered_at = raw_progress.get(DELIVERED_AT) and datetime.fromisoformat(
        raw_progress[DELIVERED_AT]
    )
    if earlier_times := get_processed_deliveries(warehouse, dimension.reloads) - {
        delivered_at
    }:
        deliveries = plans.read_reloads(tables, dimension)
        rows_written = merge_deliveries(
            warehouse,
            dimension,
            deliveries,
            earlier_times,
            enrich=_get_enrich_fn(tables, dimension),
        )
    if raw_progress.get(COMPLETED_LATE) and dimension.rules.retire_absent:
        # Reactivate keys from a late-arriving part, which looked deleted when the other parts were merged.
        dimension = replace(
            dimension, rules=replace(dimension.rules, revive_unchanged=True)
        )
    if rows_written and delivered_at is None:
        # Other deliveries were just merged, so reapply the staging table even if its content is unchanged.
        delivered_at = run_time
    return rows_written + merge_staged(
        warehouse, tables, dimension, run_time, delivered_at
    )


def catch_up(
    warehouse: Warehouse,
    tables: TableSource,
    dimension: Dimension,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> int:
    """Merge an extract's initial and subsequent deliveries into the dimension, skipping those already processed.

    If the initial delivery's table has changed since it was merged, it is treated as a new delivery at `run_time`.
    """
    if not tables.exists(dimension.reloads):
        return merge_staged(warehouse, tables, dimension, run_time)
    merge_initial = partial(
        merge_staged, warehouse, tables, dimension, run_time, INITIAL_LOAD_TIME
    )
    merge_reloads = partial(
        merge_deliveries, warehouse, dimension, plans.read_reloads(tables, dimension)
    )
    if get_processed_deliveries(warehouse, dimension.table):
        return merge_reloads(enrich=_get_enrich_fn(tables, dimension)) + merge_initial()
    return merge_initial() + merge_reloads(enrich=_get_enrich_fn(tables, dimension))


def extend_calendar(
    warehouse: Warehouse,
    run_time: datetime,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> int:
    """Append missing dates to dim_date, keeping the range contiguous. Existing dates keep their surrogate keys."""
    if last_day < first_day:
        raise ValueError(
            f"the calendar cannot end on {last_day}, before it starts on {first_day}"
        )
    existing_span = [
        date.fromisoformat(iso_date)
        for iso_date in warehouse.latest(DIM_DATE).progress.get("span", ())
    ]
    span = [min([first_day, *existing_span]), max([last_day, *existing_span])]
    if span == existing_span:
        return 0
    dates_df = plans.build_calendar(warehouse.spark, *span)
    key_sql = "day_number"
    if existing_span:
        before_start = f"date < {date_sql(existing_span[0])}"
        after_end = f"date > {date_sql(existing_span[1])}"
        existing_day_count = (existing_span[1] - existing_span[0]).days + 1
        dates_df = dates_df.filter(f"{before_start} OR {after_end}")
        key_sql = f"day_number + IF({before_start}, {existing_day_count}, 0)"
    run_ts = time_literal(run_time)
    new_dates_df = dates_df.withColumns(
        {"dim_date_sk": F.expr(key_sql), "_dw_load_ts": run_ts, "_dw_update_ts": run_ts}
    )
    return warehouse.append(
        DIM_DATE, new_dates_df, progress={"span": [day.isoformat() for day in span]}
    ).rows_written


def build_dimension_loads(
    warehouse: Warehouse,
    tables: TableSource,
    run_time: datetime,
    merge_fn: MergeFn = merge_extracted,
) -> list[LoadTask]:
    """Return the load tasks for the four dimensions. `merge_fn` determines how deliveries are discovered."""
    dimensions = (plans.LOCATIONS, plans.MENU, plans.MEMBERS)
    return [
        LoadTask(DIM_DATE.name, partial(extend_calendar, warehouse, run_time)),
        *(
            LoadTask(
                dim.table.name, partial(merge_fn, warehouse, tables, dim, run_time)
            )
            for dim in dimensions
        ),
    ]


def check_one_open_version(versions_df: DataFrame, key: str) -> None:
    """Raise unless every key has exactly one current version, and only that version is open-ended."""
    flag_mismatch = f"is_current != (valid_to = {time_sql(END_OF_TIME)})"
    key_checks_df = versions_df.groupBy(key).agg(
        F.expr(f"count_if(is_current) != 1 OR any({flag_mismatch}) AS broken")
    )
    if violations := key_checks_df.filter("broken").take(5):
        raise InvalidScd2HistoryError(
            f"no single open version for {key} {[row[key] for row in violations]}"
        )


def load_dim_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Load the date dimension and return it with `order_rows`, the raw order count for each date."""
    warehouse = Warehouse(spark, target)
    extend_calendar(warehouse, run_time, first_day, last_day)
    order_counts_df = (
        open_tables(spark, source)
        .read(RAW_ORDER_HEADER)
        .groupBy(F.expr("CAST(order_ts AS DATE) AS date"))
        .count()
    )
    dates_df = warehouse.read(DIM_DATE).join(order_counts_df, "date", "left")
    return dates_df.selectExpr(*DIM_DATE.columns, "coalesce(count, 0) AS order_rows")


def load_dim_location(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load and return the location dimension, enriched with each city's currency and population."""
    warehouse = Warehouse(spark, target)
    merge_staged(warehouse, open_tables(spark, source), plans.LOCATIONS, run_time)
    return warehouse.read(plans.LOCATIONS.table)


def load_dim_menu(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the SCD Type 2 menu dimension. Deletions and changes to or from null are not detected."""
    versions_df = _catch_up_and_read(plans.MENU, spark, source, target)
    check_one_open_version(versions_df, plans.MENU.key)
    return versions_df


def load_dim_menu_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the SCD Type 2 menu dimension, using null-safe comparison and closing deleted items."""
    return _catch_up_and_read(plans.STRICT_MENU, spark, source, target)


def load_dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the customer dimension: upsert new and changed members, and soft-delete missing ones."""
    return _catch_up_and_read(plans.MEMBERS, spark, source, target)


def load_dim_customer_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the members as a mirror of the source: apply every change and reactivate returning members."""
    return _catch_up_and_read(plans.STRICT_MEMBERS, spark, source, target)


def load_dim_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 history of members' residence and favourite brand, and return it with version numbers."""
    return _catch_up_and_read(plans.MEMBER_HISTORY, spark, source, target).selectExpr(
        "customer_id",
        "row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS version_number",
        *plans.MEMBER_HISTORY.rules.tracked,
        "valid_from",
        "valid_to",
        "is_current",
    )


def assign_surrogate_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extend and return the mapping of member ids to surrogate keys 1 to n, ordered by first delivery, then id."""
    warehouse = Warehouse(spark, target)
    deliveries = plans.read_all_deliveries(
        open_tables(spark, source), plans.MEMBERS
    ).filter("customer_id IS NOT NULL")
    warehouse.create(CUSTOMER_KEY_MAP)
    for batch in iter_pending_batches(
        warehouse, CUSTOMER_KEY_MAP, list_delivery_times(deliveries)
    ):
        existing_df = warehouse.read(CUSTOMER_KEY_MAP)
        first_seen_df = (
            batch.among(deliveries)
            .groupBy("customer_id")
            .agg(F.min("load_ts").alias("first_load_ts"))
        )
        with scratch(spark) as save:
            new_members_df = save(
                first_seen_df.join(existing_df, "customer_id", "left_anti")
            )
            max_key = max_row_number(existing_df, "surrogate_key")
            keyed_df = number_rows(
                new_members_df,
                "surrogate_key",
                "customer_id",
                "first_load_ts",
                max_key,
                in_key_order=True,
            )
            warehouse.append(CUSTOMER_KEY_MAP, keyed_df, progress=batch.progress)
    return warehouse.read(CUSTOMER_KEY_MAP)


def _get_enrich_fn(tables: TableSource, dimension: Dimension) -> EnrichFn:
    return (
        partial(plans.with_city_facts, tables=tables)
        if dimension is plans.LOCATIONS
        else lambda df: df
    )


def _merge_dimension_batch(
    warehouse: Warehouse,
    dimension: Dimension,
    deliveries: DataFrame,
    batch: PendingBatch,
    enrich: EnrichFn,
) -> int:
    existing_df = (
        warehouse.read(dimension.table) if warehouse.has_rows(dimension.table) else None
    )
    apply_changes = apply_type_2 if dimension.keeps_history else apply_type_1
    with scratch(warehouse.spark) as save:
        validation = KeyValidation(deliveries, dimension.key, save, within=["load_ts"])
        validated_df = plans.select_dimension_columns(
            enrich(validation.verdicts), dimension
        )

        def build_merged_rows() -> DataFrame:
            if existing_df is None and len(batch.times) == 1:
                changes_df = first_changes(validated_df)
            else:
                changes_df = save(
                    plans.find_dimension_changes(validated_df, dimension, existing_df)
                )
            return apply_changes(
                existing_df, changes_df, dimension.key, dimension.surrogate_key
            )

        write_rejects = partial(
            set_aside, warehouse, dimension.rejects, validation.rejected, batch.times
        )
        merged_df, _ = run_in_parallel(
            warehouse.spark, build_merged_rows, write_rejects
        )
        return warehouse.replace(
            dimension.table, merged_df, progress=batch.progress
        ).rows_written


def _catch_up_and_read(
    dimension: Dimension, spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    catch_up(warehouse, open_tables(spark, source), dimension)
    return warehouse.read(dimension.table)
