"""Catch up on missed runs using the full menu and member snapshots pending in the landing zone."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.deliveries import get_processed_deliveries
from tillroll.jobs.dimensions import merge_deliveries
from tillroll.jobs.raw import aborting_on_malformed
from tillroll.plans.dimensions import MEMBERS, MENU, Dimension, with_load_ts
from tillroll.plans.staging import clean
from tillroll.session import run_in_parallel, create_local_dataframe, scratch, union_all
from tillroll.sources.formats import read_csv
from tillroll.sources.landing import Delivery, LandingZone
from tillroll.sources.warehouse import Warehouse

APPLIED = "APPLIED"
ALREADY_APPLIED = "ALREADY_APPLIED"
WAITING = "WAITING"
SET_ASIDE = "SET_ASIDE"

OUTCOMES_SCHEMA = "dimension string, load_ts timestamp_ntz, status string, row_count long, live_count long"


def catch_up_deliveries(
    spark: SparkSession, landing_path: str, target: str | None = None
) -> DataFrame:
    """Apply pending deliveries one at a time, oldest first, and return the status of each.

    A delivery is complete once its manifest and all listed files have landed. An incomplete delivery is WAITING
    and blocks later deliveries for the same dimension. A delivery that arrives after a newer one was applied is
    SET_ASIDE in the rejects table. An APPLIED delivery reports the dimension's post-merge total and active row counts.
    """
    warehouse = Warehouse(spark, target)
    landing_zone = LandingZone(spark, landing_path)

    def process_dimension(dimension: Dimension) -> DataFrame:
        rows = [
            (dimension.table.name, *outcome)
            for outcome in _process_backlog(warehouse, landing_zone, dimension)
        ]
        return create_local_dataframe(spark, rows, OUTCOMES_SCHEMA)

    return union_all(
        run_in_parallel(
            spark, partial(process_dimension, MENU), partial(process_dimension, MEMBERS)
        )
    )


def _process_backlog(
    warehouse: Warehouse, landing_zone: LandingZone, dimension: Dimension
) -> Iterator[tuple[datetime | None, str, int | None, int | None]]:
    processed_times = get_processed_deliveries(warehouse, dimension.table)
    is_blocked = False
    for delivery in landing_zone.deliveries(dimension.staged.source):
        if delivery.declared and delivery.time in processed_times:
            yield delivery.time, ALREADY_APPLIED, None, None
        elif is_blocked or not (
            delivery.declared and all(map(landing_zone.has, delivery.files))
        ):
            is_blocked = True
            yield delivery.time, WAITING, None, None
        elif _apply(warehouse, landing_zone, dimension, delivery):
            counts = (
                warehouse.read(dimension.table)
                .selectExpr("count(*)", f"count_if({dimension.live})")
                .first()
            )
            yield delivery.time, APPLIED, *counts
        else:
            yield delivery.time, SET_ASIDE, None, None


def _apply(
    warehouse: Warehouse,
    landing_zone: LandingZone,
    dimension: Dimension,
    delivery: Delivery,
) -> bool:
    """Merge a delivery into the dimension and return whether it was applied."""
    spark = warehouse.spark
    source = dimension.staged.source
    with scratch(spark) as save:
        with aborting_on_malformed(source):
            raw_df = save(read_csv(spark, landing_zone.paths(delivery.files), source))
        staged_df = with_load_ts(clean(raw_df, dimension.staged), delivery.time)
        merge_deliveries(warehouse, dimension, staged_df, [delivery.time])
    return delivery.time in get_processed_deliveries(warehouse, dimension.table)
