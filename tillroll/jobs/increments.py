"""Incremental loading of the fact table, with cost proportional to the new orders rather than the full history.

An increment reprocesses its new order lines and any existing lines that belong to its new headers. These are
revalidated against all records received for their keys, so the fact table holds the same lines as an initial
load of all the data would. Unlike a full merge, this preserves the dimension keys and costs of existing lines.
A line without a header stays in the rejects table as `no_header` until its header arrives.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillroll.functions.times import time_literal
from tillroll.jobs.fact import validate_orders
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER, StagedTable
from tillroll.model.star import (
    FACT_ORDER_LINE,
    ORDER_HEADER_REJECTS,
    ORDER_LINE_REJECTS,
)
from tillroll.model.table import Table
from tillroll.operators.arrivals import Arrivals
from tillroll.operators.joins import lookup, filter_by_keys
from tillroll.plans.fact import (
    LINE_KEY,
    ORDER_KEY,
    fact_rows,
    add_reject_audit_columns,
    changed_months_note,
)
from tillroll.session import Save, run_in_parallel, scratch
from tillroll.sources.warehouse import WRITE_COLUMN, Warehouse, get_partition_values


def merge_increment(
    warehouse: Warehouse, headers: Arrivals, lines: Arrivals, run_time: datetime
) -> int:
    """Merge newly staged headers and lines into the fact and reject tables; return the number of lines inserted.

    Every step compares against the stored data, so an increment is idempotent and safe to retry after a failure.
    """
    with scratch(warehouse.spark) as save:
        reopened = lines.new.unionByName(lines.recall(headers.new, ORDER_KEY, save))
        affected_lines = lines.new.unionByName(lines.recall(reopened, LINE_KEY, save))
        order_ids = affected_lines.select(ORDER_KEY).union(
            headers.new.select(ORDER_KEY)
        )
        affected_headers = headers.new.unionByName(
            headers.recall(order_ids, ORDER_KEY, save)
        )
        orders = validate_orders(affected_headers, affected_lines, save)
        matched = orders.match(warehouse, save)
        valid = fact_rows(warehouse, matched, time_literal(run_time))

        def write_header_rejects() -> None:
            rejected_df = add_reject_audit_columns(
                orders.headers.rejected(), run_time, headers.number
            )
            _update_rejects(
                warehouse,
                ORDER_HEADER_REJECTS,
                affected_headers,
                rejected_df,
                headers.number,
            )

        def write_line_rejects() -> None:
            rejected_df = add_reject_audit_columns(
                orders.rejected_lines(matched), run_time, lines.number
            )
            _update_rejects(
                warehouse, ORDER_LINE_REJECTS, affected_lines, rejected_df, lines.number
            )

        update_fact = partial(_update_fact, warehouse, reopened, valid, run_time, save)
        return run_in_parallel(
            warehouse.spark, update_fact, write_header_rejects, write_line_rejects
        )[0]


def merge_newly_staged(warehouse: Warehouse, run_time: datetime) -> int:
    """Merge the orders staged since the last run and return the number of lines inserted."""
    merged_versions = warehouse.latest(FACT_ORDER_LINE).progress

    def read_arrivals(table: StagedTable) -> Arrivals:
        start_version = merged_versions.get(table.name, 0)
        new_df, history = warehouse.read_since(table, start_version)
        return Arrivals(
            new_df.selectExpr(*table.business_columns),
            history,
            0 if history is None else start_version,
        )

    staged_versions = {
        table.name: warehouse.latest(table).number
        for table in (STG_ORDER_HEADER, STG_ORDER_DETAIL)
    }
    if staged_versions.items() <= merged_versions.items():
        return 0
    inserted = merge_increment(
        warehouse,
        read_arrivals(STG_ORDER_HEADER),
        read_arrivals(STG_ORDER_DETAIL),
        run_time,
    )
    warehouse.bookmark(FACT_ORDER_LINE, staged_versions)
    return inserted


def _update_fact(
    warehouse: Warehouse,
    reopened: DataFrame,
    valid: DataFrame,
    run_time: datetime,
    save: Save,
) -> int:
    """Insert new `valid` lines and delete `reopened` lines that are no longer valid, unless they were corrected.

    Existing lines are never updated: an exact duplicate changes nothing, and a conflicting record invalidates
    the line. New lines are therefore appended, and a month partition is rewritten only to delete lines.
    """
    if not warehouse.has_rows(FACT_ORDER_LINE):
        return warehouse.replace(
            FACT_ORDER_LINE, valid, details=changed_months_note(None, run_time)
        ).rows_written
    warehouse.tidy(FACT_ORDER_LINE)
    fact_df = warehouse.read(FACT_ORDER_LINE).select(
        LINE_KEY, "_updated_by_delivery", "order_month"
    )
    existing_df = save(filter_by_keys(fact_df, reopened, LINE_KEY))
    deletes_df = existing_df.filter("_updated_by_delivery IS NULL").join(
        valid, LINE_KEY, "left_anti"
    )
    if months := get_partition_values(deletes_df, FACT_ORDER_LINE):
        remaining_df = warehouse.read(FACT_ORDER_LINE, months).join(
            save(deletes_df), LINE_KEY, "left_anti"
        )
        warehouse.replace(
            FACT_ORDER_LINE,
            remaining_df,
            partitions=months,
            details=changed_months_note(months, run_time),
        )
    details = changed_months_note(
        get_partition_values(valid, FACT_ORDER_LINE), run_time
    )
    return warehouse.append(
        FACT_ORDER_LINE, valid.join(existing_df, LINE_KEY, "left_anti"), details=details
    ).rows_written


def _update_rejects(
    warehouse: Warehouse,
    table: Table,
    affected_df: DataFrame,
    rejected_df: DataFrame,
    increment: int,
) -> None:
    """Insert new rejects and delete stale ones, which belong to revalidated keys or to a previous attempt.

    Only the write partitions that contain stale rows are rewritten.
    """
    if not increment:
        warehouse.replace(table, rejected_df)
        return
    warehouse.tidy(table)
    existing_df = warehouse.read_with_writes(table)
    stale_df = filter_by_keys(existing_df, affected_df, table.key).unionByName(
        existing_df.filter(f"_increment >= {increment}")
    )
    write_ids = {
        write_id for (write_id,) in stale_df.select(WRITE_COLUMN).distinct().collect()
    }
    previous_df = warehouse.read(table, write_ids).filter(f"_increment < {increment}")
    remaining_df = lookup(
        previous_df, affected_df.select(table.key).distinct(), table.key, "left_anti"
    )
    warehouse.replace(
        table, remaining_df.unionByName(rejected_df), partitions=write_ids
    )
