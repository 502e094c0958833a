"""Erase member PII from every warehouse layer. Rows and keys are preserved, so sales totals are unaffected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model.table import Table
from tillroll.model.tags import PII
from tillroll.operators.joins import lookup
from tillroll.plans.dimensions import MEMBERS, read_all_deliveries
from tillroll.session import run_in_parallel, create_local_dataframe, scratch
from tillroll.sources.extract import TableSource
from tillroll.sources.warehouse import Warehouse

ERASURE_SCHEMA = "table_name string, column_name string, row_count long, erased_values long, remaining_values long"


class StaleCopiesError(RuntimeError):
    """Raised when PII is erased from the tables but may remain in superseded `folders` from earlier runs."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            "delete these folders, which no table reads, and run again:\n"
            + "\n".join(folders)
        )
        self.folders = folders


def find_former_members(tables: TableSource) -> DataFrame:
    """Return the member IDs that appear in an earlier delivery but not in the latest one."""
    deliveries = read_all_deliveries(tables, MEMBERS).select(MEMBERS.key, "load_ts")
    last_seen = (
        deliveries.dropna()
        .groupBy(MEMBERS.key)
        .agg(F.max("load_ts").alias("last_seen"))
    )
    return last_seen.filter(
        F.col("last_seen") < deliveries.select(F.max("load_ts")).scalar()
    ).select(MEMBERS.key)


def erase_members(warehouse: Warehouse, member_ids: DataFrame) -> DataFrame:
    """Set PII columns to null in every row whose `customer_id` is in `member_ids` and return counts per column.

    Covers all tables with that key and PII-tagged columns: raw, staging, dimension, reject and stream input tables.
    Each table is updated atomically, so a rerun completes an interrupted erasure. Superseded files written by this
    run are deleted. Jobs never delete files from earlier runs, so if superseded ones remain, StaleCopiesError
    lists their folders for the retention job, and the erasure does not report success until they are deleted.
    """
    spark = warehouse.spark
    tables = map(warehouse.declared, warehouse.table_names())
    pii_tables = [
        table
        for table in tables
        if MEMBERS.key in table.columns and _get_pii_columns(table)
    ]
    with scratch(spark) as materialize:
        ids_to_erase = materialize(
            member_ids.select(MEMBERS.key)
            .distinct()
            .withColumn("_is_erased", F.lit(True))
        )
        counts = run_in_parallel(
            spark,
            *(
                partial(_erase_from_table, warehouse, table, ids_to_erase)
                for table in pii_tables
            ),
        )
    for table in pii_tables:
        warehouse.remove_own_unused_folders(table)
    if stale_folders := [
        folder for table in pii_tables for folder in warehouse.unused_folders(table)
    ]:
        raise StaleCopiesError(stale_folders)
    return create_local_dataframe(
        spark, [row for rows in counts for row in rows], ERASURE_SCHEMA
    )


def erase_personal_data(
    spark: SparkSession, source: str, ids: str | None = None
) -> DataFrame:
    """Erase PII for each `customer_id` in the Parquet table `ids`, or for all former members by default."""
    warehouse = Warehouse(spark, source)
    if ids:
        return erase_members(warehouse, spark.read.parquet(ids))
    deleted_members = warehouse.read(MEMBERS.table).filter(f"NOT ({MEMBERS.live})")
    # A member who reappears unchanged stays soft-deleted, so exclude anyone in the latest delivery.
    return erase_members(
        warehouse,
        deleted_members.join(warehouse.read(MEMBERS.staged), MEMBERS.key, "left_anti"),
    )


def _get_pii_columns(table: Table) -> list[str]:
    return [
        field.name
        for field in table.fields
        if PII in field.metadata and field.name != MEMBERS.key
    ]


def _erase_from_table(
    warehouse: Warehouse, table: Table, listed: DataFrame
) -> list[tuple]:
    pii_columns = _get_pii_columns(table)
    with_erasure_flag = lookup(warehouse.read(table), listed, MEMBERS.key)
    erased_counts = (
        with_erasure_flag.filter("_is_erased").agg(*map(F.count, pii_columns)).first()
    )
    if any(erased_counts):
        redacted_columns = {
            name: F.when(F.isnull("_is_erased"), F.col(name)) for name in pii_columns
        }
        warehouse.replace(table, with_erasure_flag.withColumns(redacted_columns))
    row_count, *remaining_counts = (
        warehouse.read(table).agg(*map(F.count, ["*", *pii_columns])).first()
    )
    return [
        (table.name, name, row_count, *counts)
        for name, *counts in zip(pii_columns, erased_counts, remaining_counts)
    ]
