"""Tests for tagging, PII masking and catalog views for SQL users. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.rows import add_files, delivery, header, line, member, write_minimal_extract
from tests.support import values
from tillroll.governance.catalog import (
    monthly_overview,
    publish_to_catalog,
    query_warehouse,
)
from tillroll.governance.masking import mask_pii, get_effective_roles
from tillroll.governance.tagging import build_tag_inventory
from tillroll.jobs.corrections import upsert_fact_corrections
from tillroll.jobs.dimensions import merge_staged
from tillroll.jobs.layers import build_layers, load_extract
from tillroll.jobs.staging import load_stg_customer_loyalty
from tillroll.model.reporting import RPT_MONTHLY_MENU_SALES
from tillroll.model.staging import STG_CUSTOMER_LOYALTY
from tillroll.model.table import TEXT, column
from tillroll.plans.dimensions import MEMBERS
from tillroll.sources.extract import Extract
from tillroll.sources.warehouse import Warehouse

MASKED_VALUES = ("**MASKED**", date(1900, 1, 1))
COMMENT = "The board's {monthly} \\ figures"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    source_dir = tmp_path_factory.mktemp("governed")
    members = [member(1), member(2, first_name=None, birthday_date=None), member(None)]
    source = write_minimal_extract(
        source_dir,
        members=members,
        headers=[header(1), header(2, None)],
        lines=[line(1, 1), line(2, 2)],
    )
    warehouse = Warehouse(spark, cost_center="MARKETS")
    warehouse.annotate(RPT_MONTHLY_MENU_SALES, comment=COMMENT)
    build_layers(warehouse, Extract(spark, source))
    return warehouse


def test_role_inheritance_is_one_way_and_handles_cycles():
    assert get_effective_roles("admin") == {"admin", "engineer", "analyst"}
    assert get_effective_roles("analyst") == {"analyst"}
    assert get_effective_roles("a", {"a": ["b"], "b": ["a", "c"]}) == {"a", "b", "c"}


def test_pii_including_nulls_is_masked_for_unprivileged_roles(loaded):
    def read_as_role(role: str, *grants: dict) -> list:
        return values(
            mask_pii(loaded.read(MEMBERS.table), role, *grants),
            "first_name",
            "birthday_date",
        )

    assert (
        read_as_role("analyst")
        == read_as_role("visitor")
        == read_as_role("Admin")
        == [MASKED_VALUES, MASKED_VALUES]
    )
    assert (
        read_as_role("engineer")
        == read_as_role("owner", {"owner": ["admin"]})
        == [("Robin", date(1990, 1, 2)), (None, None)]
    )


def test_invalid_tag_names_and_values_are_rejected(warehouse):
    with pytest.raises(ValueError, match="PII"):
        column("street", TEXT, "Home street", pii="ADDRESS")
    for tags in (
        {"DATA_DOMAIN": "Finance"},
        {"DATA_CLASSIFICATION": "Secret"},
        {"OWNER": "anyone"},
    ):
        with pytest.raises(ValueError):
            warehouse.annotate(STG_CUSTOMER_LOYALTY, tags=tags)
    assert not warehouse.exists(STG_CUSTOMER_LOYALTY)


def test_manual_tag_persists_across_reloads_and_propagates_to_dimension(
    spark, warehouse, source
):
    for name in ("city", "children_count"):
        warehouse.annotate(STG_CUSTOMER_LOYALTY, name, tags={"PII": "NAME"})
    load_stg_customer_loyalty(spark, write_minimal_extract(source), warehouse.root)
    merge_staged(warehouse, warehouse, MEMBERS, datetime(2023, 2, 1))
    masked_df = mask_pii(warehouse.read(MEMBERS.table), "analyst")
    assert values(masked_df, "city", "children_count", "country") == [
        ("**MASKED**", None, "Norland")
    ]


def test_configured_cost_center_is_preserved_by_later_writes(spark, loaded):
    Warehouse(spark, loaded.root).compact(STG_CUSTOMER_LOYALTY)
    assert (
        values(
            build_tag_inventory(loaded).filter("tag_name = 'COST_CENTER'"), "tag_value"
        )
        == ["MARKETS"] * 8
    )


def test_sql_cannot_filter_on_masked_pii_in_rejects_table(spark, loaded):
    query = "SELECT count(*) FROM dim_customer_rejects WHERE first_name = 'Robin'"
    assert values(
        query_warehouse(spark.newSession(), loaded.root, query, "engineer")
    ) == [(1,)]
    assert values(query_warehouse(spark.newSession(), loaded.root, query)) == [(0,)]


def test_catalog_views_match_table_rows_types_comments_and_tags(spark, loaded):
    published_df = publish_to_catalog(spark, loaded.root, "for_analysts")
    assert values(published_df, "view_name") == [
        f"for_analysts.{name}" for name in loaded.table_names()
    ]
    reader_session = spark.newSession()
    for name in (
        "dim_customer",
        "fact_order_line",
        "order_line_rejects",
        "rpt_monthly_menu_sales",
    ):
        view_df = reader_session.table(f"for_analysts.{name}")
        expected_df = mask_pii(loaded.read(name), "analyst")
        assert (view_df.dtypes, values(view_df)) == (
            expected_df.dtypes,
            values(expected_df),
        )
    assert values(
        reader_session.table("for_analysts.dim_customer"), "first_name", "birthday_date"
    ) == [MASKED_VALUES, MASKED_VALUES]
    assert (
        reader_session.catalog.getTable(
            "for_analysts.rpt_monthly_menu_sales"
        ).description
        == COMMENT
    )
    assert (
        reader_session.catalog.listColumns("for_analysts.dim_customer")[2].description
        == "Given name"
    )
    properties = dict(
        reader_session.sql("SHOW TBLPROPERTIES for_analysts.dim_customer").collect()
    )
    assert (properties["DATA_CLASSIFICATION"], properties["e_mail.PII"]) == (
        "Restricted",
        "EMAIL",
    )


def test_published_views_reflect_each_load_without_redefining_report_view(
    spark, warehouse, source
):
    reader_session = spark.newSession()
    databases = {"analyst": "live_analyst", "engineer": "live_engineer"}

    def read_overview() -> list[tuple]:
        overview_df = monthly_overview(reader_session, databases)
        return values(
            overview_df,
            "month(month_start_date)",
            "role_name",
            "revenue",
            "distinct_emails",
        )

    def describe_report_view() -> list:
        return reader_session.sql(
            "DESCRIBE EXTENDED live_analyst.rpt_monthly_menu_sales"
        ).collect()

    load_extract(spark, write_minimal_extract(source), warehouse.root)
    for role, database in databases.items():
        publish_to_catalog(spark, warehouse.root, database, role)
    march_rows = [(3, "analyst", 5, 1), (3, "engineer", 5, 1)]
    original_definition = describe_report_view()
    assert read_overview() == march_rows

    april_headers = [
        header(order_id, datetime(2022, 4, 2), customer_id=order_id - 1)
        for order_id in (2, 3)
    ]
    add_files(
        source,
        members=[member(2)],
        headers=april_headers,
        lines=[line(2, 2), line(3, 3)],
    )
    load_extract(spark, str(source), warehouse.root)
    assert read_overview() == [
        *march_rows,
        (4, "analyst", 10, 1),
        (4, "engineer", 10, 2),
    ]
    add_files(source, corrections=delivery(datetime(2023, 2, 2), line(1, 1, "8.00")))
    upsert_fact_corrections(spark, str(source), warehouse.root)
    assert (read_overview()[0], describe_report_view()) == (
        (3, "analyst", 8, 1),
        original_definition,
    )
    with pytest.raises(ValueError, match="another role"):
        publish_to_catalog(spark, warehouse.root, "live_analyst", "engineer")
