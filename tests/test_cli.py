"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.rows import write_minimal_extract
from tests.support import values
from tillroll.cli import build_parser, find_jobs, main
from tillroll.jobs.layers import run_all_layers


def test_jobs_and_options_are_derived_from_function_signatures():
    assert {
        "load_landing",
        "stream_dim_menu",
        "segment_members",
        "publish_to_catalog",
    } < find_jobs().keys()
    assert "open_sales" not in find_jobs()
    parser = build_parser()
    args = parser.parse_args(
        ["run_all_layers", "landing", "--run-time", "2023-03-01T06:00", "--freeze-cost"]
    )
    assert (args.job, args.run_time, args.freeze_cost) == (
        run_all_layers,
        datetime(2023, 3, 1, 6),
        True,
    )
    assert abs(
        parser.parse_args(["run_all_layers", "landing"]).run_time - datetime.now()
    ) < timedelta(minutes=1)
    assert parser.parse_args(
        ["validate_new_month", "folder", "--month", "2023-02-01"]
    ).month == date(2023, 2, 1)


def test_job_stores_unmasked_values_and_prints_masked_values(
    spark, warehouse, source, tmp_path, capsys
):
    main(
        [
            "load_stg_customer_loyalty",
            write_minimal_extract(source),
            "--target",
            warehouse.root,
        ]
    )
    stdout = capsys.readouterr().out
    assert "**MASKED**" in stdout and "Robin" not in stdout

    query = "SELECT first_name FROM stg_customer_loyalty"
    output_path = str(tmp_path / "result")
    main(
        [
            "query_warehouse",
            warehouse.root,
            query,
            "--role",
            "engineer",
            "--output",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path)) == [("Robin",)]
