"""Test that the acceptance suite passes on a valid warehouse and reports the failing checks on a corrupted one."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from tests.rows import header, line, write_minimal_extract
from tests.support import values
from tillroll.jobs.staging import load_stg_menu
from tillroll.model.reporting import CHECK_RESULTS
from tillroll.model.staging import STG_CUSTOMER_LOYALTY
from tillroll.model.star import FACT_ORDER_LINE
from tillroll.model.table import TEXT, column
from tillroll.quality.acceptance import validate_warehouse


def test_detects_data_and_metadata_corruption(spark, warehouse, source):
    months = range(1, 13)
    headers = [header(month, datetime(2022, month, 1)) for month in months]
    lines = map(line, months, months)
    extract = write_minimal_extract(source, headers=headers, lines=list(lines))
    assert (
        values(validate_warehouse(spark, extract, warehouse.root), "status")
        == ["PASS"] * 13
    )
    assert warehouse.read(CHECK_RESULTS).filter("status != 'PASS'").isEmpty()

    invalid_fields = {
        name: column(name, TEXT, "Untagged text")
        for name in ("first_name", "children_count")
    }
    fields = [
        invalid_fields.get(field.name, field) for field in STG_CUSTOMER_LOYALTY.fields
    ]
    warehouse.replace(
        replace(STG_CUSTOMER_LOYALTY, comment="", fields=fields),
        warehouse.read(STG_CUSTOMER_LOYALTY),
    )
    warehouse.replace(
        FACT_ORDER_LINE, warehouse.read(FACT_ORDER_LINE).filter("order_id != 12")
    )
    validate_warehouse(spark, extract, warehouse.root)
    assert values(
        warehouse.read(CHECK_RESULTS).filter("status = 'FAIL'"), "check_name"
    ) == [
        "fact_rows",
        "report_months",
        "stg_customer_loyalty has a comment",
        "stg_customer_loyalty.children_count is bigint",
        "stg_customer_loyalty.first_name is tagged PII",
        "unmasked_names",
    ]


def test_missing_tables_fail_their_checks_without_blocking_others(
    spark, warehouse, source
):
    load_stg_menu(spark, write_minimal_extract(source), warehouse.root)
    checks = validate_warehouse(spark, str(source), warehouse.root)
    assert checks.count() == 13
    assert values(checks.filter("status = 'PASS'"), "check_name") == ["stg_menu_rows"]
    passed_object_checks = warehouse.read(CHECK_RESULTS).filter(
        "kind = 'object' AND status = 'PASS'"
    )
    assert values(passed_object_checks, "check_name") == ["stg_menu exists"]
