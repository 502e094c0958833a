"""Build order line fact rows from valid order lines and headers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cost_of_goods
from tillroll.functions.times import month_start, time_literal
from tillroll.model.star import DIM_DATE, FACT_ORDER_LINE
from tillroll.operators.joins import link, lookup
from tillroll.operators.merge import hash_columns
from tillroll.operators.salting import SaltPlan, plan_salt, plan_salts
from tillroll.operators.screening import REJECT_REASON
from tillroll.operators.sizes import fits_broadcast
from tillroll.plans.dimensions import MEMBERS, MENU, LOCATIONS, Dimension
from tillroll.session import run_in_parallel
from tillroll.sources.warehouse import Metadata, Partitions, Warehouse

LINE_KEY = "order_detail_id"
ORDER_KEY = "order_id"
NO_HEADER = "no_header"
HAS_HEADER = "has_header"

# Columns that each line inherits from its order header.
ORDER_COLUMNS = (
    "order_id",
    "truck_id",
    "location_id",
    "customer_id",
    "order_channel",
    "order_ts",
    "order_currency",
    "order_amount",
    "order_tax_amount",
    "order_total",
)

# Fact columns copied from the order header, and the order's customer, location and date dimension keys.
ORDER_VALUES = tuple(
    name
    for name in ORDER_COLUMNS
    if name not in (ORDER_KEY, "location_id", "customer_id")
)
ORDER_LINKS = (
    "source_customer_id",
    "customer_id",
    "dim_customer_sk",
    "location_id",
    "dim_location_sk",
    "order_date",
    "dim_date_sk",
)


def rename_line_measures(lines: DataFrame) -> DataFrame:
    """Rename the staged line amount columns to match the fact table."""
    return lines.withColumnsRenamed(
        {"price": "line_price", "order_item_discount_amount": "discount_amount"}
    )


def plan_order_salt(lines: DataFrame) -> SaltPlan | None:
    """Plan salting for skewed orders that have too many lines for one task."""
    return plan_salt(lines, ORDER_KEY, LINE_KEY)


def with_orders(
    lines: DataFrame, orders: DataFrame, salt: SaltPlan | None
) -> DataFrame:
    """Inner join staged lines to their orders."""
    return lookup(rename_line_measures(lines), orders, ORDER_KEY, "inner", salt)


def with_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Join lines to menu items and compute the cost of goods sold (COGS)."""
    return link(lines, items, "menu_item_id").withColumn("cogs_amount", cost_of_goods())


def get_active_keys(
    warehouse: Warehouse, dimension: Dimension, *columns: str
) -> DataFrame:
    """Return the natural key, surrogate key and extra `columns` of the dimension's active rows."""
    active_rows = warehouse.read(dimension.table).filter(dimension.live)
    return active_rows.select(dimension.key, dimension.surrogate_key, *columns)


def match_orders(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    line_attributes: DataFrame | None = None,
) -> DataFrame:
    """Left join valid lines to their orders and current dimension keys, adding a 0/1 `has_header` flag.

    Customer, location and date keys are looked up on the headers, which have several times fewer rows.
    Optional `line_attributes` are joined on the line key first, while the rows are still narrow.
    """
    order_salt, orders = run_in_parallel(
        warehouse.spark,
        lambda: plan_order_salt(lines),
        lambda: _join_order_dimensions(warehouse, headers, *ORDER_VALUES),
    )
    if line_attributes is not None:
        lines = lines.join(line_attributes, LINE_KEY, "left")
    return lookup(
        lines, orders.withColumn(HAS_HEADER, F.lit(1)), ORDER_KEY, salt=order_salt
    ).fillna({HAS_HEADER: 0})


def _join_order_dimensions(
    warehouse: Warehouse, headers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join headers to the dimensions, returning the order key, the given `columns` and `ORDER_LINKS`."""
    customer_salt, location_salt = plan_salts(
        headers, ["customer_id", "location_id"], ORDER_KEY
    )
    order_date = F.expr("CAST(order_ts AS DATE) AS order_date")
    orders = headers.select(
        ORDER_KEY, "location_id", "customer_id", order_date, *columns
    )
    for dimension, salt in ((MEMBERS, customer_salt), (LOCATIONS, location_salt)):
        keys = get_active_keys(warehouse, dimension)
        # Each partition of key pairs is small, so use a shuffle hash join to avoid sorting the orders.
        orders = link(
            orders,
            keys if fits_broadcast(keys) else keys.hint("shuffle_hash"),
            dimension.key,
            salt,
        )
    date_keys = warehouse.read(DIM_DATE).selectExpr("date AS order_date", "dim_date_sk")
    return link(orders, date_keys, "order_date").drop(
        "source_location_id", "source_order_date"
    )


def fact_rows(
    warehouse: Warehouse,
    joined_lines: DataFrame,
    written_at: Column,
    is_correction: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build a fact row for each line that has a header, computing COGS from the current menu.

    The `carry` columns are passed through after the fact columns.
    """
    matched_lines = rename_line_measures(joined_lines.filter(f"{HAS_HEADER} = 1"))
    delivery_ts = written_at if is_correction else time_literal(None)
    added_columns = {
        "order_month": month_start("order_date"),
        "_dw_load_ts": written_at,
        "_dw_update_ts": written_at,
        "_inserted_by_delivery": delivery_ts,
        "_updated_by_delivery": delivery_ts,
    }
    lines_with_cogs = with_items(
        matched_lines, get_active_keys(warehouse, MENU, "cost_of_goods_usd")
    )
    return lines_with_cogs.withColumns(added_columns).selectExpr(
        *FACT_ORDER_LINE.columns, *carry
    )


def fact_digests(
    warehouse: Warehouse,
    stored: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    ignore: Collection[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the key, month, line hash and order hash of the `stored` rows and of those `fact_rows` would build.

    The hashes cover all other columns except those in `ignore`. Lines and orders are hashed before the
    shuffle, so change detection never builds a full fact row.
    """
    excluded_columns = {*ignore, *ORDER_VALUES, *ORDER_LINKS, LINE_KEY, "order_month"}
    line_digest = hash_columns(
        [name for name in stored.columns if name not in excluded_columns]
    ).alias("line_digest")
    header_digest = hash_columns(ORDER_VALUES).alias("header_digest")
    order_digest = hash_columns(["header_digest", *ORDER_LINKS]).alias("order_digest")
    stored_digests = stored.select("*", header_digest).select(
        LINE_KEY, "order_month", line_digest, order_digest
    )

    order_salt, orders = run_in_parallel(
        warehouse.spark,
        lambda: plan_order_salt(lines),
        lambda: _join_order_dimensions(warehouse, headers, header_digest),
    )
    orders = orders.select(
        ORDER_KEY, month_start("order_date").alias("order_month"), order_digest
    )
    lines_with_cogs = with_items(
        rename_line_measures(lines),
        get_active_keys(warehouse, MENU, "cost_of_goods_usd"),
    )
    hashed_lines = lines_with_cogs.withColumn(
        "_updated_by_delivery", time_literal(None)
    ).select(LINE_KEY, ORDER_KEY, line_digest)
    return stored_digests, lookup(
        hashed_lines, orders, ORDER_KEY, "inner", order_salt
    ).select(stored_digests.columns)


def get_orphan_lines(joined_lines: DataFrame) -> DataFrame:
    """Return the lines excluded from the fact table because their order header is missing or rejected."""
    return joined_lines.filter(f"{HAS_HEADER} = 0").withColumn(
        REJECT_REASON, F.lit(NO_HEADER)
    )


def add_reject_audit_columns(
    rejected: DataFrame, run_time: datetime, increment: int = 0
) -> DataFrame:
    return rejected.withColumns(
        {"load_ts": time_literal(run_time), "_increment": F.lit(increment)}
    )


def changed_months_note(months: Partitions | None, changed_at: datetime) -> Metadata:
    """Build the fact write metadata that tells materialized reports which months to refresh; None means all."""
    if months is None:
        return {"reloaded_at": changed_at.isoformat()}
    return {"touched": {month: changed_at.isoformat() for month in months if month}}
