"""Tests that table writes are atomic and that intermediate data is stored in the shared folder."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import stopped_before, values
from tillroll.model.table import BIGINT, DATE, Table, View, column
from tillroll.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    keep,
    create_local_dataframe,
    scratch,
    get_shared_folder,
)
from tillroll.sources.folder import Folder
from tillroll.sources.warehouse import (
    COMPACTION_FOLDER_THRESHOLD,
    MissingTableError,
    Warehouse,
)

ID = column("id", BIGINT, "A number")
NUMBERS = Table("numbers", "Some numbers", [ID])
DOUBLED = View(
    "doubled", "Twice the numbers", [ID], sql="SELECT 2 * id AS id FROM {numbers}"
)
MONTHLY = Table(
    "monthly",
    "Numbers by month",
    [ID, column("month", DATE, "Its month")],
    partition_by="month",
)

MAY, JUNE = date(2022, 5, 1), date(2022, 6, 1)


def monthly(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, MONTHLY.schema)


def test_writes_report_row_counts_and_do_not_affect_earlier_snapshots(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(NUMBERS)
    assert warehouse.replace(NUMBERS, spark.range(3)).rows_written == 3
    snapshot = warehouse.read(NUMBERS)
    assert warehouse.replace(NUMBERS, snapshot.filter("id > 0")).rows_written == 2
    assert warehouse.append(NUMBERS, spark.range(2, 3)).rows_written == 1
    assert values(Warehouse(spark, warehouse.root).read("numbers"), "id") == [1, 2, 2]
    assert values(snapshot, "id") == [0, 1, 2]


def test_failed_or_interrupted_write_leaves_rows_and_progress_unchanged(
    spark, warehouse
):
    version_before = warehouse.replace(NUMBERS, spark.range(2), progress={"step": 1})
    with pytest.raises(Exception, match="the last row is bad"):
        warehouse.replace(
            NUMBERS,
            spark.range(8).selectExpr(
                "IF(id < 7, id, raise_error('the last row is bad')) id"
            ),
        )
    with stopped_before(warehouse, NUMBERS):
        warehouse.append(NUMBERS, spark.range(5), progress={"step": 2})
    assert warehouse.latest(NUMBERS) == version_before
    assert values(warehouse.read(NUMBERS), "id") == [0, 1]
    assert len(warehouse.unused_folders(NUMBERS)) == 2


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.replace(MONTHLY, monthly(spark, (1, MAY), (2, JUNE), (3, None)))
    may_files = warehouse.read(MONTHLY, [str(MAY)]).inputFiles()
    warehouse.replace(MONTHLY, monthly(spark, (4, None)), partitions=[str(JUNE), None])
    assert values(warehouse.read(MONTHLY)) == [(1, MAY), (4, None)]
    assert warehouse.read(MONTHLY, [str(MAY)]).inputFiles() == may_files
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace(MONTHLY, monthly(spark, (5, MAY)), partitions=[str(JUNE)])


def test_compaction_preserves_rows_and_progress(spark, warehouse):
    for number in range(3):
        warehouse.append(
            MONTHLY, monthly(spark, (number, MAY)), progress={"step": number}
        )
    compacted = warehouse.compact(MONTHLY)
    assert (len(compacted.folders), compacted.progress) == (1, {"step": 2})
    assert values(warehouse.read(MONTHLY), "id") == [0, 1, 2]


def test_view_reflects_table_changes_without_being_redefined(spark, warehouse):
    warehouse.create(NUMBERS)
    view_version = warehouse.create(DOUBLED)
    assert warehouse.read(DOUBLED).isEmpty()
    warehouse.append(NUMBERS, spark.range(1, 3))
    assert values(warehouse.read(DOUBLED), "id") == [2, 4]
    assert warehouse.create(DOUBLED) == view_version


def test_write_fails_when_declared_column_is_missing(spark, warehouse):
    with pytest.raises(ValueError, match="month"):
        warehouse.replace(MONTHLY, spark.range(1))


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    folder.remove_if_created()
    assert folder.read_text("note") == "first"


def test_scratch_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with scratch(spark) as materialize:
        scratch_file = Path.from_uri(materialize(spark.range(1)).inputFiles()[0])
        assert (
            scratch_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_materialized_tables_are_marked_for_deletion_on_exit(spark):
    folder = Folder(
        spark, str(Path.from_uri(keep(spark.range(1)).inputFiles()[0]).parents[1])
    )
    assert folder._file_system.cancelDeleteOnExit(folder._locate(""))


def test_tidy_compacts_only_small_folders(spark, warehouse):
    large_folders = warehouse.append(
        MONTHLY, monthly(spark, *((number, MAY) for number in range(20_000)))
    ).folders
    for number in range(COMPACTION_FOLDER_THRESHOLD):
        warehouse.append(
            MONTHLY, monthly(spark, (-number, MAY)), progress={"step": number}
        )
    compacted = warehouse.tidy(MONTHLY)
    assert (compacted.folders[:-1], compacted.progress) == (
        large_folders,
        {"step": COMPACTION_FOLDER_THRESHOLD - 1},
    )
    assert warehouse.read(MONTHLY).count() == 20_000 + COMPACTION_FOLDER_THRESHOLD


def test_shared_folder_must_be_configured_on_a_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
