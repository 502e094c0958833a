"""Merge all staged orders into the order line fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import month_start, time_literal
from tillroll.jobs.deliveries import get_processed_deliveries
from tillroll.jobs.dimensions import build_dimension_loads
from tillroll.model.raw import DEFAULT_RUN_TIME
from tillroll.model.staging import STG_ORDER_DETAIL, STG_ORDER_HEADER
from tillroll.model.star import (
    DIM_DATE,
    FACT_COLUMNS,
    FACT_ORDER_LINE,
    ORDER_HEADER_REJECTS,
    ORDER_LINE_REJECTS,
)
from tillroll.operators.joins import link
from tillroll.operators.key_sets import (
    build_key_set,
    filter_by_key_set,
    rows_in_set_or_keyless,
    rows_outside_set,
)
from tillroll.operators.merge import partitions_changed_by, upsert
from tillroll.operators.screening import KeyValidation
from tillroll.operators.sizes import fits_broadcast
from tillroll.plans.fact import (
    HAS_HEADER,
    LINE_KEY,
    ORDER_KEY,
    fact_digests,
    fact_rows,
    get_orphan_lines,
    match_orders,
    add_reject_audit_columns,
    changed_months_note,
)
from tillroll.plans.staging import staged_rows
from tillroll.session import Save, run_in_parallel, scratch
from tillroll.sources.extract import TableSource, open_tables
from tillroll.sources.warehouse import Partitions, Warehouse, filter_to_partitions

# Columns preserved when an existing line is updated. The cost columns are also preserved with `freeze_cost`.
PRESERVED_COLUMNS = ("order_id", "_dw_load_ts", "_inserted_by_delivery")
COST_COLUMNS = ("dim_menu_sk", "menu_item_id", "cogs_amount")

IS_CORRECTED = "_updated_by_delivery IS NOT NULL"

# After a full merge, the next incremental run restarts from the first version of each staging table.
INITIAL_INCREMENT_BOOKMARK = {STG_ORDER_HEADER.name: 0, STG_ORDER_DETAIL.name: 0}


@dataclass(frozen=True)
class ValidatedOrders:
    headers: KeyValidation
    lines: KeyValidation

    def match(self, warehouse: Warehouse, save: Save) -> DataFrame:
        """Join lines to headers and materialise the result for reuse by both the fact rows and the rejects."""
        return save(
            match_orders(warehouse, self.lines.usable, self.headers.usable),
            split_by=HAS_HEADER,
        )

    def missing_orders(self, save: Save) -> DataFrame:
        """Return the key set of order ids that are referenced by valid lines but have no valid header."""
        return save(
            build_key_set(self.lines.usable, ORDER_KEY, unless_in=self.headers.usable)
        )

    def unmatched(self, missing_order_keys: DataFrame) -> DataFrame:
        """Return the orphan lines that `match` would find no header for, without joining the remaining lines."""
        return rows_in_set_or_keyless(
            self.lines.usable, missing_order_keys, ORDER_KEY
        ).withColumn(HAS_HEADER, F.lit(0))

    def rejected_lines(self, joined_df: DataFrame) -> DataFrame:
        """Return the lines excluded from the fact table because they failed validation or have no valid header."""
        rejected_df = self.lines.rejected()
        return rejected_df.union(
            get_orphan_lines(joined_df).select(rejected_df.columns)
        )


def validate_orders(
    headers: DataFrame, lines: DataFrame, save: Save
) -> ValidatedOrders:
    validation_tasks = (
        lambda: KeyValidation(headers, ORDER_KEY, save),
        lambda: KeyValidation(lines, LINE_KEY, save),
    )
    return ValidatedOrders(*run_in_parallel(lines.sparkSession, *validation_tasks))


def validate_staged_orders(tables: TableSource, save: Save) -> ValidatedOrders:
    return validate_orders(
        staged_rows(tables, STG_ORDER_HEADER),
        staged_rows(tables, STG_ORDER_DETAIL),
        save,
    )


def merge_orders(
    warehouse: Warehouse,
    orders: ValidatedOrders,
    missing_order_keys: DataFrame,
    run_time: datetime,
    save: Save,
    *,
    freeze_cost: bool = False,
    delete_missing: bool = False,
    restamp: bool = False,
) -> int:
    """Upsert order lines into the fact table and return the number of rows written.

    Updates recompute a line's dimension keys and cost from the current dimensions; `freeze_cost` preserves its
    original item version and cost. Existing lines with no valid staged row are retained unless `delete_missing`
    is set. Corrected lines are newer than their staged originals and are left unchanged. Month partitions where
    only the update timestamps would change are skipped, unless `restamp` is set to refresh them all.

    Fact rows are several times wider than order lines, so large loads are written without a shuffle after the join.
    """
    lines = orders.lines.usable
    headers = orders.headers.usable
    run_ts = time_literal(run_time)
    changed_months = None
    is_small_load = fits_broadcast(lines)
    if warehouse.has_rows(FACT_ORDER_LINE):
        existing_df = warehouse.read(FACT_ORDER_LINE)
        preserved_columns = PRESERVED_COLUMNS + (COST_COLUMNS if freeze_cost else ())
        if get_processed_deliveries(warehouse, FACT_ORDER_LINE):
            corrected_keys = save(
                build_key_set(existing_df.filter(IS_CORRECTED), LINE_KEY)
            )
            lines = rows_outside_set(lines, corrected_keys, LINE_KEY)
        matched_lines = rows_outside_set(
            lines.filter(f"{ORDER_KEY} IS NOT NULL"), missing_order_keys, ORDER_KEY
        )
        retained_keys = save(
            build_key_set(
                existing_df.filter(IS_CORRECTED) if delete_missing else existing_df,
                LINE_KEY,
                unless_in=matched_lines,
            )
        )
        if not restamp:
            digests = fact_digests(
                warehouse,
                existing_df,
                lines,
                headers,
                ignore=(*preserved_columns, "_dw_update_ts"),
            )
            changed_months = partitions_changed_by(
                *digests, LINE_KEY, "order_month", (), retained_keys
            )
            if not changed_months:
                warehouse.bookmark(FACT_ORDER_LINE, INITIAL_INCREMENT_BOOKMARK)
                return 0
            lines, headers = _filter_orders_by_month(
                warehouse, changed_months, lines, headers, save
            )
            existing_df = warehouse.read(FACT_ORDER_LINE, changed_months)
        if is_small_load and fits_broadcast(existing_df):
            fact_df = fact_rows(
                warehouse, match_orders(warehouse, lines, headers), run_ts
            )
            protected_condition = f"stored.{IS_CORRECTED}"
            fact_df = upsert(
                existing_df,
                fact_df,
                LINE_KEY,
                keep=preserved_columns,
                protected=protected_condition,
                delete_missing=delete_missing,
            )
        else:
            fact_df = _build_upsert_rows(
                warehouse, existing_df, preserved_columns, lines, headers, run_ts
            )
            if not retained_keys.isEmpty():
                fact_df = fact_df.unionByName(
                    filter_by_key_set(existing_df, retained_keys, LINE_KEY)
                )
    else:
        fact_df = fact_rows(warehouse, match_orders(warehouse, lines, headers), run_ts)
    metadata = {
        "progress": INITIAL_INCREMENT_BOOKMARK,
        "details": changed_months_note(changed_months, run_time),
    }
    return warehouse.replace(
        FACT_ORDER_LINE,
        fact_df,
        partitions=changed_months,
        regroup=is_small_load,
        **metadata,
    ).rows_written


def _filter_orders_by_month(
    warehouse: Warehouse,
    months: Partitions,
    lines: DataFrame,
    headers: DataFrame,
    save: Save,
) -> tuple[DataFrame, DataFrame]:
    """Filter headers to `months` and lines to a superset of their lines. Dates not in dim_date have a null month."""
    dates_df = warehouse.read(DIM_DATE).selectExpr("date AS order_date")
    dated_headers = link(
        headers.withColumn("order_date", F.expr("CAST(order_ts AS DATE)")),
        dates_df,
        "order_date",
    )
    dated_headers = dated_headers.withColumn("order_month", month_start("order_date"))
    headers = filter_to_partitions(dated_headers, FACT_ORDER_LINE, months).select(
        headers.columns
    )
    if not fits_broadcast(lines) and fits_broadcast(
        order_keys := save(build_key_set(headers, ORDER_KEY))
    ):
        lines = filter_by_key_set(lines, order_keys, ORDER_KEY)
    return lines, headers


def _build_upsert_rows(
    warehouse: Warehouse,
    existing_df: DataFrame,
    preserved_columns: Sequence[str],
    lines: DataFrame,
    headers: DataFrame,
    run_ts: Column,
) -> DataFrame:
    """Build the rows `upsert` would produce for `lines`, shuffling only existing rows' keys and preserved columns."""
    preserved_df = existing_df.selectExpr(
        LINE_KEY,
        "true AS _known",
        *(f"{name} AS _stored_{name}" for name in preserved_columns),
    )
    fact_df = fact_rows(
        warehouse,
        match_orders(warehouse, lines, headers, preserved_df),
        run_ts,
        carry=preserved_df.columns[1:],
    )
    preserved_exprs = {
        name: F.expr(f"IF(_known, _stored_{name}, {name})")
        for name in preserved_columns
    }
    return fact_df.withColumns(preserved_exprs).select(existing_df.columns)


def write_orders_and_rejects(
    warehouse: Warehouse,
    orders: ValidatedOrders,
    run_time: datetime,
    save: Save,
    **merge_options: bool,
) -> int:
    """Merge valid orders and write the rest to the rejects tables, which reflect only the latest load."""
    missing_order_keys, _ = run_in_parallel(
        warehouse.spark,
        lambda: orders.missing_orders(save),
        lambda: warehouse.replace(
            ORDER_HEADER_REJECTS,
            add_reject_audit_columns(orders.headers.rejected(), run_time),
        ),
    )
    rejected_df = orders.rejected_lines(orders.unmatched(missing_order_keys))
    return run_in_parallel(
        warehouse.spark,
        lambda: merge_orders(
            warehouse, orders, missing_order_keys, run_time, save, **merge_options
        ),
        lambda: warehouse.replace(
            ORDER_LINE_REJECTS, add_reject_audit_columns(rejected_df, run_time)
        ),
    )[0]


def load_fact(
    warehouse: Warehouse, tables: TableSource, run_time: datetime, **merge_options: bool
) -> int:
    """Load the fact table against the existing dimensions. `merge_options` are passed to `merge_orders`."""
    with scratch(warehouse.spark) as save:
        return write_orders_and_rejects(
            warehouse,
            validate_staged_orders(tables, save),
            run_time,
            save,
            **merge_options,
        )


def load_star_schema(
    warehouse: Warehouse, tables: TableSource, run_time: datetime
) -> int:
    """Load the dimensions from staging and validate the orders in parallel, then load the fact table."""
    dimension_loads = [
        task.action for task in build_dimension_loads(warehouse, tables, run_time)
    ]
    with scratch(warehouse.spark) as save:
        orders, *_ = run_in_parallel(
            warehouse.spark,
            lambda: validate_staged_orders(tables, save),
            *dimension_loads,
        )
        return write_orders_and_rejects(warehouse, orders, run_time, save)


def open_or_load_star_schema(
    tables: TableSource, target: str | None, run_time: datetime = DEFAULT_RUN_TIME
) -> Warehouse:
    """Open the warehouse at `target`, running an initial load if the fact table or its rejects tables are missing."""
    warehouse = Warehouse(tables.spark, target)
    if not all(
        map(
            warehouse.exists,
            (FACT_ORDER_LINE, ORDER_HEADER_REJECTS, ORDER_LINE_REJECTS),
        )
    ):
        load_star_schema(warehouse, tables, run_time)
    return warehouse


def load_fact_order_line(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the four dimensions and the fact table, and return one fact row per order line with a valid header."""
    warehouse = Warehouse(spark, target)
    load_star_schema(warehouse, open_tables(spark, source), run_time)
    return warehouse.read(FACT_ORDER_LINE).selectExpr(*FACT_COLUMNS)
