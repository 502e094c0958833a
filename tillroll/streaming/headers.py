"""Streaming jobs for order headers: staging, hourly sales aggregation and data quality monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import hour_start, month_start
from tillroll.model.raw import DEFAULT_RUN_TIME, RAW_ORDER_HEADER
from tillroll.model.staging import STG_CUSTOMER_LOYALTY, STG_LOCATION, STG_ORDER_HEADER
from tillroll.model.streams import (
    ARRIVED_TRUCK_ORDERS,
    DAILY_ORDER_QUALITY,
    TRUCK_HOURLY_SALES,
)
from tillroll.plans.sales import DerivedSales
from tillroll.plans.staging import clean, stage
from tillroll.session import cached, scratch, union_all
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.batches import AVAILABLE_NOW, Batch, Pace, run_stream

# The SQL predicate for each daily count; `sent` is the raw header before cleaning.
HEADER_COUNT_CONDITIONS = {
    "row_count": "true",
    "null_ids": "order_id IS NULL",
    "bad_served": "sent.served_ts IS NOT NULL AND served_ts IS NULL",
    "bad_amounts": """sent.order_tax_amount IS NOT NULL AND order_tax_amount IS NULL
                      OR sent.order_discount_amount IS NOT NULL AND order_discount_amount IS NULL""",
}

# The lookup table for each daily count of unmatched foreign keys.
REFERENCE_TABLES = {
    "unknown_members": STG_CUSTOMER_LOYALTY,
    "unknown_locations": STG_LOCATION,
}


def stream_stg_order_header(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming header to stg_order_header exactly once; the table history records row counts per batch."""
    warehouse = Warehouse(spark, target)
    staged_headers = stage(
        Extract(spark, source).stream(RAW_ORDER_HEADER, pace.bytes_per_batch),
        STG_ORDER_HEADER,
        run_time,
    )

    def append_batch(rows: DataFrame, batch: Batch) -> None:
        batch.append(STG_ORDER_HEADER, rows)

    run_stream(
        "staged_headers",
        staged_headers,
        append_batch,
        warehouse,
        [STG_ORDER_HEADER],
        pace,
    )
    return warehouse.read(STG_ORDER_HEADER)


def stream_truck_hourly_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return order counts and revenue per truck and hour. Duplicates are ignored however late they arrive."""
    warehouse = Warehouse(spark, target)
    headers = clean(
        Extract(spark, source).stream(RAW_ORDER_HEADER, pace.bytes_per_batch),
        STG_ORDER_HEADER,
    )
    orders = headers.select(ARRIVED_TRUCK_ORDERS.business_columns).dropna(
        subset=["order_id", "order_ts"]
    )

    def update_hourly_sales(rows: DataFrame, batch: Batch) -> None:
        arrivals = batch.remember(ARRIVED_TRUCK_ORDERS, rows)
        with scratch(spark) as materialize:
            incoming_orders = arrivals.new
            previous_orders = arrivals.recall(arrivals.new, "order_id", materialize)
            # Use groupBy instead of a join so partial aggregation reduces heavily duplicated orders before the shuffle.
            combined_orders = incoming_orders.withColumn(
                "is_new", F.lit(True)
            ).unionByName(previous_orders.withColumn("is_new", F.lit(False)))
            distinct_orders = combined_orders.groupBy(incoming_orders.columns).agg(
                F.every("is_new").alias("is_new")
            )
            deltas = distinct_orders.filter("is_new").select(
                "truck_id",
                hour_start("order_ts").alias("hour_start"),
                month_start("order_ts").alias("order_month"),
                F.lit(1).alias("order_count"),
                F.col("order_total").alias("takings"),
            )
            batch.add_to_totals(
                TRUCK_HOURLY_SALES, deltas, ["truck_id", "hour_start", "order_month"]
            )

    run_stream(
        "hourly_sales",
        orders,
        update_hourly_sales,
        warehouse,
        [ARRIVED_TRUCK_ORDERS, TRUCK_HOURLY_SALES],
        pace,
    )
    return warehouse.read(TRUCK_HOURLY_SALES).drop("order_month")


def stream_order_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return counts of headers with unparseable values or unmatched foreign keys, per order date."""
    extract = Extract(spark, source)
    warehouse = Warehouse(spark, target)
    reference_keys = union_all(
        DerivedSales(extract)
        .usable(table)
        .selectExpr(f"{table_index} AS link", f"{table.key} AS key", "true AS is_known")
        for table_index, table in enumerate(REFERENCE_TABLES.values())
    )

    def update_quality_metrics(rows: DataFrame, batch: Batch) -> None:
        batch.add_to_totals(
            DAILY_ORDER_QUALITY, _count_defects(rows, reference_keys), ["order_date"]
        )

    raw_headers = extract.stream(RAW_ORDER_HEADER, pace.bytes_per_batch)
    headers = clean(
        raw_headers.withColumn("sent", F.struct("*")), STG_ORDER_HEADER
    ).selectExpr(
        "CAST(order_ts AS DATE) AS order_date",
        *(table.key for table in REFERENCE_TABLES.values()),
        *(
            f"{condition} AS {name}"
            for name, condition in HEADER_COUNT_CONDITIONS.items()
        ),
    )
    with cached(reference_keys):
        run_stream(
            "order_quality",
            headers,
            update_quality_metrics,
            warehouse,
            [DAILY_ORDER_QUALITY],
            pace,
        )
    return warehouse.read(DAILY_ORDER_QUALITY)


def _count_defects(headers: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Count defects per day and key, aggregating before the lookup join so a skewed key has only one row per day."""
    key_columns = ", ".join(table.key for table in REFERENCE_TABLES.values())
    exploded_headers = headers.selectExpr(
        "*", f"posexplode(array({key_columns})) AS (link, key)"
    )
    count_exprs = (F.count_if(name).alias(name) for name in HEADER_COUNT_CONDITIONS)
    daily_key_counts = exploded_headers.groupBy("order_date", "link", "key").agg(
        *count_exprs
    )
    is_unknown = "key IS NOT NULL AND is_known IS NULL"
    return daily_key_counts.join(reference_keys, ["link", "key"], "left").selectExpr(
        "order_date",
        *(f"IF(link = 0, {name}, 0) AS {name}" for name in HEADER_COUNT_CONDITIONS),
        *(
            f"IF(link = {table_index} AND {is_unknown}, row_count, 0) AS {name}"
            for table_index, name in enumerate(REFERENCE_TABLES)
        ),
    )
