"""Streaming ingestion of deliveries, using the same merge logic as the batch jobs.

A micro-batch may contain only part of a delivery, so its rows are buffered. They are merged once all available
files have been read: after each batch or, if the batch size is limited, after the stream finishes.
Rows that arrive after their delivery was merged are rejected as `late_delivery`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.corrections import merge_staged_corrections
from tillroll.jobs.deliveries import (
    as_late,
    delivered_at,
    list_delivery_times,
    get_processed_deliveries,
)
from tillroll.jobs.dimensions import merge_deliveries, merge_staged
from tillroll.jobs.fact import open_or_load_star_schema
from tillroll.model.raw import (
    DEFAULT_RUN_TIME,
    INITIAL_LOAD_TIME,
    RAW_ORDER_DETAIL_UPDATES,
)
from tillroll.model.staging import STG_ORDER_DETAIL
from tillroll.model.star import CORRECTION_REJECTS, FACT_ORDER_LINE
from tillroll.model.table import Table
from tillroll.operators.screening import REJECT_REASON
from tillroll.plans.dimensions import MEMBERS, MENU, Dimension
from tillroll.plans.staging import clean
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.batches import AVAILABLE_NOW, Batch, Pace, run_stream


def stream_dim_menu(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge incoming full snapshots into the menu dimension and return it with its history."""
    return _stream_dimension(
        MENU, Extract(spark, source), Warehouse(spark, target), pace
    )


def stream_dim_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge incoming full snapshots into the customer dimension, applying soft deletes, and return it."""
    return _stream_dimension(
        MEMBERS, Extract(spark, source), Warehouse(spark, target), pace
    )


def stream_fact_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert corrections, which may arrive out of order, into the fact table and return the upserted lines."""
    extract = Extract(spark, source)
    warehouse = open_or_load_star_schema(extract, target, run_time)
    corrections = clean(
        extract.stream(RAW_ORDER_DETAIL_UPDATES, pace.bytes_per_batch), STG_ORDER_DETAIL
    )
    merge_fn = partial(merge_staged_corrections, warehouse, extract)
    _stream_deliveries(
        "corrections",
        corrections,
        merge_fn,
        warehouse,
        FACT_ORDER_LINE,
        CORRECTION_REJECTS,
        pace,
    )
    corrected_lines = warehouse.read(FACT_ORDER_LINE).filter(
        "_updated_by_delivery IS NOT NULL"
    )
    return corrected_lines.selectExpr(
        *(
            "order_detail_id",
            "menu_item_id",
            "quantity",
            "line_price",
            "cogs_amount",
            "_dw_update_ts",
        ),
        "_inserted_by_delivery IS NOT NULL AS is_new",
    )


def _stream_dimension(
    dimension: Dimension, extract: Extract, warehouse: Warehouse, pace: Pace
) -> DataFrame:
    if not get_processed_deliveries(warehouse, dimension.table):
        merge_staged(warehouse, extract, dimension, INITIAL_LOAD_TIME)
    deliveries = clean(
        extract.stream(dimension.reloads, pace.bytes_per_batch), dimension.staged
    )
    merge_fn = partial(merge_deliveries, warehouse, dimension)
    _stream_deliveries(
        dimension.table.name,
        deliveries,
        merge_fn,
        warehouse,
        dimension.table,
        dimension.rejects,
        pace,
    )
    return warehouse.read(dimension.table)


def _stream_deliveries(
    stream_name: str,
    staged_stream: DataFrame,
    merge_fn: Callable[[DataFrame, list[datetime]], object],
    warehouse: Warehouse,
    target_table: Table,
    rejects_table: Table,
    pace: Pace,
) -> None:
    if pace.bytes_per_batch and pace.interval:
        raise ValueError(
            "a stream that keeps running cannot limit its batches: no delivery would be known to be whole"
        )
    fields = [field for field in rejects_table.fields if field.name != REJECT_REASON]
    buffer_table = Table(
        f"arrived_{stream_name}",
        f"Delivered rows that wait to be merged into {target_table.name}",
        fields,
    )

    def has_merge_started() -> bool:
        return warehouse.latest(rejects_table).progress.get(
            stream_name
        ) == warehouse.latest(buffer_table).progress.get(stream_name)

    def merge_buffered_rows() -> None:
        if not warehouse.has_rows(buffer_table):
            return
        buffered_rows = warehouse.read(buffer_table)
        progress = {stream_name: warehouse.latest(buffer_table).progress[stream_name]}
        delivery_times = list_delivery_times(buffered_rows)
        # An already processed delivery time indicates late rows only if this merge has not started yet.
        late_times = (
            []
            if has_merge_started()
            else sorted(
                get_processed_deliveries(warehouse, target_table).intersection(
                    delivery_times
                )
            )
        )
        if late_times:
            warehouse.append(
                rejects_table,
                as_late(delivered_at(buffered_rows, late_times)),
                progress=progress,
            )
        warehouse.bookmark(rejects_table, progress)
        merge_fn(buffered_rows, delivery_times)
        warehouse.clear(buffer_table)

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        batch.append(buffer_table, rows)
        if pace.bytes_per_batch is None:
            merge_buffered_rows()

    if has_merge_started():
        merge_buffered_rows()
    run_stream(
        stream_name,
        staged_stream,
        process_batch,
        warehouse,
        [buffer_table, target_table],
        pace,
    )
    merge_buffered_rows()
