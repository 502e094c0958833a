"""Ingestion into the raw layer from landing zone files or from tables in another folder."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import time_literal
from tillroll.jobs.deliveries import make_bookmark, get_processed_deliveries
from tillroll.jobs.runs import LoadTask, run_loads
from tillroll.model.raw import ALL_SOURCES, DEFAULT_RUN_TIME, RAW_ORDER_DETAIL, RELOADS
from tillroll.model.reporting import UNCLAIMED_FILES
from tillroll.model.table import Table
from tillroll.operators.columns import null_cells_sql
from tillroll.session import create_local_dataframe, union_all
from tillroll.sources.extract import TableSource
from tillroll.sources.formats import (
    describe_malformed_input,
    read_csv,
    read_json_arrays,
)
from tillroll.sources.landing import Delivery, LandingZone, Patterns, is_additional_part
from tillroll.sources.warehouse import Metadata, Warehouse

logger = logging.getLogger(__name__)

READERS = {"csv": read_csv, "json": read_json_arrays}

# Bookmark keys for full-snapshot tables: the timestamp and files of the currently loaded delivery,
# and whether any of those files arrived after the rest had been loaded.
DELIVERED_AT = "delivered_at"
DELIVERY_FILES = "delivery_files"
COMPLETED_LATE = "completed_late"

# Checkpoint the full list of loaded files every N writes, to limit how much history a load has to read.
WRITES_PER_FILE_LIST = 16


class LoadAbortedError(ValueError):
    """Raised when landing files are malformed. The table is unchanged and none of the files is marked as loaded."""


@contextmanager
def aborting_on_malformed(table: Table) -> Iterator[None]:
    """Re-raise errors caused by malformed input files as LoadAbortedError."""
    try:
        yield
    except (PySparkException, Py4JJavaError, ValueError) as error:
        if reason := describe_malformed_input(error):
            raise LoadAbortedError(f"{table.name} was not loaded: {reason}") from error
        raise


def load_files(warehouse: Warehouse, table: Table, landing: LandingZone) -> int:
    """Load a table's new files and return the row count. File names are committed together with their rows.

    Order and review files are appended atomically. The other tables arrive as full snapshots, which are
    loaded one delivery at a time, in order, stopping at the first incomplete delivery.
    """
    loaded_files = _get_loaded_files(warehouse, table)
    rows_loaded = 0
    with aborting_on_malformed(table):
        if table in RELOADS:
            for delivery in _iter_ready_deliveries(table, landing, loaded_files):
                rows_loaded += _load_delivery(warehouse, table, landing, delivery)
        elif new_files := [
            name for name in landing.files_of(table) if name not in loaded_files
        ]:
            df = _read_landing_files(landing, table, new_files)
            details = _build_file_metadata(warehouse, table, new_files)
            rows_loaded = warehouse.append(table, df, details=details).rows_written
    warehouse.create(table)
    return rows_loaded


def load_csv(
    warehouse: Warehouse,
    table: Table,
    *landing_dirs: str,
    patterns: Patterns | None = None,
) -> int:
    """Load a table's new CSV files from landing folders and return the number of rows loaded."""
    return load_files(
        warehouse, table, LandingZone(warehouse.spark, *landing_dirs, patterns=patterns)
    )


def load_json_arrays(
    warehouse: Warehouse,
    table: Table,
    *landing_dirs: str,
    patterns: Patterns | None = None,
) -> int:
    """Load a table's new JSON files from landing folders and return the number of rows loaded."""
    return load_files(
        warehouse,
        table,
        LandingZone(
            warehouse.spark, *landing_dirs, patterns=patterns, extension="json"
        ),
    )


def build_file_loads(
    warehouse: Warehouse, landing: LandingZone, tables: Sequence[Table]
) -> list[LoadTask]:
    return [
        LoadTask(table.name, partial(load_files, warehouse, table, landing))
        for table in tables
    ]


def build_copy_loads(
    warehouse: Warehouse, source: TableSource, tables: Sequence[Table]
) -> list[LoadTask]:
    """Return load tasks that copy raw tables into the warehouse, where rows can then be appended or deleted."""

    def copy_table(table: Table) -> int:
        return warehouse.replace(table, source.read(table)).rows_written

    return [LoadTask(table.name, partial(copy_table, table)) for table in tables]


def report_unclaimed_files(warehouse: Warehouse, landing: LandingZone) -> None:
    """Warn about files that match no source table and record them in unclaimed_files. The files are not moved."""
    names = landing.unclaimed(ALL_SOURCES)
    if names:
        logger.warning(
            "no table claims %d landed files, such as %s", len(names), names[0]
        )
    if names or warehouse.has_rows(UNCLAIMED_FILES):
        warehouse.replace(
            UNCLAIMED_FILES,
            create_local_dataframe(
                warehouse.spark, zip(names), UNCLAIMED_FILES.schema
            ).coalesce(1),
        )
    warehouse.create(UNCLAIMED_FILES)


def load_landing(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Load all nine source tables from a landing folder's new CSV files; return the rows loaded per table.

    `patterns` maps table names to regular expressions that override their default file path patterns.
    """
    if unknown_tables := (patterns or {}).keys() - {
        table.name for table in ALL_SOURCES
    }:
        raise ValueError(f"patterns name unknown tables: {sorted(unknown_tables)}")
    warehouse = Warehouse(spark, target)
    landing_zone = LandingZone(spark, landing, patterns=patterns)
    report_unclaimed_files(warehouse, landing_zone)
    return run_loads(
        warehouse, build_file_loads(warehouse, landing_zone, ALL_SOURCES), run_time
    )


def load_raw_by_pattern(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    patterns: Patterns | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Route landing files to the raw tables; return each table's row and null counts, plus any unmatched files."""
    warehouse = Warehouse(spark, target)
    load_landing(spark, landing, warehouse.root, run_time, patterns)
    loaded_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS name",
            "'LOADED' AS status",
            "count(*) AS row_count",
            null_cells_sql(table.columns),
        )
        for table in ALL_SOURCES
    )
    unclaimed_df = warehouse.read(UNCLAIMED_FILES).selectExpr(
        "path AS name", "'UNCLAIMED' AS status"
    )
    return loaded_df.unionByName(unclaimed_df, allowMissingColumns=True)


def attempt_line_loads(
    spark: SparkSession, attempts: Sequence[Sequence[str]], target: str | None = None
) -> DataFrame:
    """Load order lines from each list of landing folders in sequence, continuing after an aborted load.

    Returns each attempt's status and rows loaded, with the table's control totals after it.
    """
    warehouse = Warehouse(spark, target)
    warehouse.create(RAW_ORDER_DETAIL)

    def run_attempt(number: int, landing_dirs: Sequence[str]) -> DataFrame:
        try:
            status, rows_loaded = "LOADED", load_csv(
                warehouse, RAW_ORDER_DETAIL, *landing_dirs
            )
        except LoadAbortedError:
            status, rows_loaded = "ABORTED", 0
        return warehouse.read(RAW_ORDER_DETAIL).selectExpr(
            f"{number} AS attempt",
            f"'{status}' AS status",
            f"BIGINT({rows_loaded}) AS rows_loaded",
            "count(*) AS table_rows",
            "coalesce(sum(quantity), 0) AS quantity_sum",
        )

    return union_all(
        run_attempt(number, landing_dirs)
        for number, landing_dirs in enumerate(attempts, start=1)
    )


def _iter_ready_deliveries(
    table: Table, landing: LandingZone, loaded_files: set[str]
) -> Iterator[Delivery]:
    """Yield each ready delivery with only its new files. If the table uses manifests, unlisted files are deferred."""
    deliveries = landing.deliveries(table)
    pending = [
        delivery
        for delivery in deliveries
        if not loaded_files.issuperset(delivery.files)
    ]
    needs_manifest = any(delivery.declared for delivery in deliveries)
    if len(pending) > 1 and pending[-1].time is None and not needs_manifest:
        undated_file = pending[-1].files[-1]
        raise LoadAbortedError(
            f"{table.name} was not loaded: {undated_file} has no date to order it among the others"
        )
    for delivery in pending:
        new_files = [name for name in delivery.files if name not in loaded_files]
        if delivery.declared != needs_manifest or not all(map(landing.has, new_files)):
            logger.warning(
                "%s: the delivery of %s is incomplete; it and later ones wait",
                table.name,
                new_files[0],
            )
            return
        yield Delivery(delivery.time, new_files)


def _load_delivery(
    warehouse: Warehouse, table: Table, landing: LandingZone, delivery: Delivery
) -> int:
    """Overwrite the table with a newer delivery, or append late-arriving files of the current delivery.

    A dated delivery is first archived in the reloads table, from which dimensions replay missed deliveries.
    """
    df = _read_landing_files(landing, table, delivery.files)
    reloads_table = RELOADS[table]
    if delivery.is_guessed and _are_full_snapshots(df, table):
        raise LoadAbortedError(
            f"{table.name} was not loaded: its new files look like several deliveries; date them"
        )
    if delivery.time and (
        unarchived_files := sorted(
            set(delivery.files) - _get_loaded_files(warehouse, reloads_table)
        )
    ):
        archive_df = (
            df
            if len(unarchived_files) == len(delivery.files)
            else _read_landing_files(landing, table, unarchived_files)
        )
        warehouse.append(
            reloads_table,
            archive_df.withColumn("load_ts", time_literal(delivery.time)),
            progress=make_bookmark(
                {*get_processed_deliveries(warehouse, reloads_table), delivery.time}
            ),
            details=_build_file_metadata(warehouse, reloads_table, unarchived_files),
        )
    bookmark = warehouse.latest(table).progress
    delivery_ts = delivery.time and delivery.time.isoformat()
    current_files = bookmark.get(DELIVERY_FILES, [])
    details = _build_file_metadata(warehouse, table, delivery.files)
    if delivery_ts and delivery_ts < (bookmark.get(DELIVERED_AT) or delivery_ts):
        return warehouse.append(table, df.limit(0), details=details).rows_written
    is_late = delivery_ts == bookmark.get(DELIVERED_AT) and all(
        delivery_ts or is_additional_part(name, current_files)
        for name in delivery.files
    )
    files = [*current_files, *delivery.files] if is_late else delivery.files
    write_fn = warehouse.append if is_late else warehouse.replace
    progress = {
        DELIVERED_AT: delivery_ts,
        DELIVERY_FILES: files,
        COMPLETED_LATE: is_late,
    }
    return write_fn(table, df, progress=progress, details=details).rows_written


def _are_full_snapshots(rows: DataFrame, table: Table) -> bool:
    """Return whether the files look like separate snapshots: most keys span files, and some of those rows differ."""
    hashed_df = rows.selectExpr(
        table.key, "xxhash64(input_file_name()) AS file", "xxhash64(*) AS content"
    )
    key_stats = hashed_df.groupBy(table.key).agg(
        F.expr("min(file) != max(file) AS recurs"),
        F.expr("min(content) != max(content) AS changes"),
    )
    return key_stats.selectExpr(
        "2 * count_if(recurs) > count(*) AND any(recurs AND changes)"
    ).first()[0]


def _read_landing_files(
    landing: LandingZone, table: Table, names: Sequence[str]
) -> DataFrame:
    return READERS[landing.extension](landing.spark, landing.paths(names), table)


def _get_loaded_files(warehouse: Warehouse, table: Table) -> set[str]:
    loaded_files = set()
    for version in warehouse.history(table, newest_first=True):
        loaded_files.update(
            version.details.get("files", ()), version.details.get("earlier_files", ())
        )
        if "earlier_files" in version.details:
            break
    return loaded_files


def _build_file_metadata(
    warehouse: Warehouse, table: Table, names: Sequence[str]
) -> Metadata:
    if warehouse.latest(table).number % WRITES_PER_FILE_LIST:
        return {"files": names}
    return {
        "files": names,
        "earlier_files": sorted(_get_loaded_files(warehouse, table)),
    }
