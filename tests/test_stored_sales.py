"""Tests that analyses return the same results from a loaded warehouse as from the raw tables."""

from __future__ import annotations

import pytest

from tests.support import values
from tillroll.jobs.dimensions import catch_up
from tillroll.jobs.layers import load_extract
from tillroll.jobs.relinking import load_fact_as_of_menu
from tillroll.members import recommendations
from tillroll.plans.dimensions import MEMBERS, MENU
from tillroll.quality import loads
from tillroll.reports import currency
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def first_load(spark, extracts) -> Warehouse:
    warehouse = Warehouse(spark)
    load_extract(spark, extracts["awkward"], warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def after_all_deliveries(spark, extracts) -> Warehouse:
    warehouse = Warehouse(spark)
    load_extract(spark, extracts["awkward"], warehouse.root)
    for dimension in (MENU, MEMBERS):
        catch_up(warehouse, warehouse, dimension)
    return warehouse


@pytest.mark.parametrize(
    "analysis", [recommendations.recommend_menu_items, currency.convert_revenue_to_usd]
)
def test_analyses_without_reference_sql_match_on_warehouse_and_extract(
    spark, extracts, first_load, analysis
):
    assert values(analysis(spark, first_load.root)) == values(
        analysis(spark, extracts["awkward"])
    )
