"""Tests for erasing member PII from all layers. All personal data is synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import delivery, member, write_minimal_extract
from tests.support import stopped_before, values
from tillroll.governance.erasure import (
    StaleCopiesError,
    erase_members,
    erase_personal_data,
    find_former_members,
)
from tillroll.jobs.dimensions import catch_up
from tillroll.jobs.raw import build_copy_loads
from tillroll.jobs.staging import reload_staged
from tillroll.model.raw import DEFAULT_RUN_TIME
from tillroll.plans.dimensions import MEMBERS
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse


@pytest.fixture
def loaded(spark, warehouse, source) -> Warehouse:
    """Load a warehouse with former members 2 (same email as active member 1) and 3 (conflicting rows)."""
    active_members = [member(1, e_mail="member2@example.test"), member(None)]
    initial_members = [
        *active_members,
        member(2),
        member(2),
        member(3),
        member(3, city="Brindle"),
    ]
    extract = Extract(
        spark,
        write_minimal_extract(
            source,
            members=initial_members,
            member_reloads=delivery(datetime(2022, 5, 1), *active_members),
        ),
    )
    warehouse.annotate(
        MEMBERS.staged, "city", comment="Home town", tags={"PII": "NAME"}
    )
    for load in build_copy_loads(
        warehouse, extract, [MEMBERS.staged.source, MEMBERS.reloads]
    ):
        load.action()
    reload_staged(warehouse, extract, MEMBERS.staged, DEFAULT_RUN_TIME)
    catch_up(warehouse, extract, MEMBERS)
    return warehouse


def read_last_names_on_disk(warehouse: Warehouse) -> set[str | None]:
    files = Path(warehouse.root).rglob("*.parquet")
    return {
        name
        for file in files
        for name in pq.ParquetFile(file).read(["last_name"])[0].to_pylist()
    }


def test_erasure_removes_pii_from_all_files_after_interrupted_run(loaded):
    preserved_cols = (
        "dim_customer_sk",
        "customer_id",
        "country",
        "is_deleted",
        "_dw_load_ts",
        "_dw_update_ts",
    )
    rows_before = values(loaded.read(MEMBERS.table), *preserved_cols)
    version_before = loaded.latest(MEMBERS.staged)
    assert values(find_former_members(loaded), "customer_id") == [2, 3]
    with stopped_before(loaded, MEMBERS.staged):
        erase_members(loaded, find_former_members(loaded))
    counts_df = erase_members(loaded, find_former_members(loaded))
    counts_df = counts_df.filter(
        "erased_values > 0 AND column_name IN ('city', 'e_mail')"
    )
    assert values(counts_df) == [
        ("stg_customer_loyalty", name, 6, 4, 2) for name in ("city", "e_mail")
    ]
    assert read_last_names_on_disk(loaded) == {"Sample1", "SampleNone", None}
    assert values(loaded.read(MEMBERS.table), *preserved_cols) == rows_before
    version_after = loaded.latest(MEMBERS.staged)
    assert (version_after.comment, version_after.tags, version_after.fields) == (
        version_before.comment,
        version_before.tags,
        version_before.fields,
    )


def test_stale_copies_from_earlier_run_are_reported_but_not_deleted(
    spark, loaded, tmp_path
):
    ids_path = str(tmp_path / "ids")
    spark.range(2, 4).toDF("customer_id").write.parquet(ids_path)
    with pytest.raises(StaleCopiesError) as exc_info:
        erase_personal_data(spark, loaded.root, ids_path)
    assert values(loaded.read(MEMBERS.table), "last_name") == ["Sample1", None]
    assert "Sample2" in read_last_names_on_disk(loaded)
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    assert set(
        values(erase_personal_data(spark, loaded.root, ids_path), "erased_values")
    ) == {0}
    assert read_last_names_on_disk(loaded) == {"Sample1", "SampleNone", None}
