"""Check every job and report that has an equivalent SQL query against DuckDB's result for that query."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, side_by_side, values
from tillroll.governance import serving
from tillroll.jobs import (
    corrections,
    dimensions,
    fact,
    layers,
    periods,
    relinking,
    report,
    staging,
)
from tillroll.members import activity
from tillroll.model.star import FACT_SURROGATE_KEYS
from tillroll.quality import (
    acceptance,
    defects,
    deliveries,
    loads,
    profiles,
    reconciliation,
)
from tillroll.reports import baskets, cities, currency, fleet, menu, monthly, reviews
from tillroll.streaming import deliveries as delivery_streams
from tillroll.streaming import fact as fact_stream
from tillroll.streaming import headers as header_streams
from tillroll.streaming import report as report_stream

SQL_NAME_BY_JOB = {
    staging.load_stg_country: "staged_countries",
    staging.load_stg_location: "staged_places",
    staging.load_stg_menu: "staged_items",
    staging.load_stg_order_header: "staged_headers",
    staging.load_stg_order_detail: "staged_lines",
    staging.load_stg_customer_loyalty: "staged_members",
    staging.stage_remaining_tables: "trimming_effect",
    staging.stage_sales_tables_twice: "staging_totals",
    dimensions.load_dim_date: "calendar_with_orders",
    dimensions.load_dim_customer_history: "member_history",
    dimensions.assign_surrogate_keys: "member_keys",
    corrections.upsert_fact_corrections: "corrected_fact_lines",
    corrections.fact_correction_counts: "correction_outcomes",
    relinking.reload_fact_after_dim_changes: "relinked_fact_lines",
    relinking.backfill_missing_fact_keys: "backfilled_fact_lines",
    relinking.load_fact_frozen_cost: "frozen_cost_lines",
    relinking.load_fact_as_of_menu: "lines_as_of_sale",
    report.rpt_monthly_menu_sales: "monthly_menu_sales",
    report.refresh_report_months: "refreshed_monthly_menu_sales",
    layers.run_warehouse: "warehouse_totals",
    periods.cleanup_orders_and_rerun: "cleanup_phases",
    serving.mask_customers_for_analyst: "masked_members",
    serving.mask_members_by_role: "members_by_role",
    serving.governance_tag_inventory: "tag_coverage",
    acceptance.validate_warehouse: "warehouse_checks",
    acceptance.validate_new_month: "new_month_checks",
    reconciliation.revenue_tieback: "revenue_by_layer",
    reconciliation.explain_revenue_gap: "revenue_by_fate",
    reconciliation.reconcile_order_totals: "unreconciled_orders",
    reconciliation.check_fact_cogs: "cost_drift",
    loads.layer_row_counts: "rows_per_layer",
    loads.count_rejected_rows: "rejected_row_counts",
    loads.find_unmatched_keys: "unmatched_keys",
    defects.find_bad_casts: "bad_casts",
    defects.find_duplicate_keys: "duplicate_keys",
    defects.find_orphan_references: "orphan_references",
    profiles.profile_raw_tables: "column_profiles",
    profiles.detect_mistyped_columns: "column_looks",
    deliveries.dimension_merge_counts: "merge_counts",
    deliveries.diff_customer_deliveries: "member_differences",
    monthly.rpt_monthly_trend: "monthly_trend",
    monthly.rpt_top_margin_items: "top_margin_items",
    monthly.rpt_top_city_categories: "top_city_categories",
    monthly.category_growth_by_city: "category_growth",
    monthly.top_items_per_city_month: "best_sellers",
    monthly.sales_by_period_place_product: "sales_at_all_levels",
    cities.sales_by_weekday_hour: "weekday_hour_sales",
    cities.city_sales_per_resident: "revenue_per_resident",
    menu.dietary_sales_mix: "dietary_mix",
    menu.ingredient_demand: "ingredient_servings",
    menu.menu_version_sales: "version_sales",
    menu.margin_by_cost_basis: "margins_then_and_now",
    menu.discount_code_usage: "discount_usage",
    baskets.item_pair_affinity: "item_pairs",
    baskets.frequent_item_sets: "frequent_sets",
    currency.order_totals_by_currency: "currency_totals",
    fleet.franchise_monthly_sales: "owner_sales",
    fleet.truck_shift_summary: "shift_summaries",
    reviews.reviews_by_brand_language: "review_counts",
    activity.member_lifetime_value: "lifetime_values",
    activity.signup_cohort_activity: "cohort_activity",
    header_streams.stream_stg_order_header: "staged_headers",
    header_streams.stream_truck_hourly_sales: "hourly_truck_sales",
    header_streams.stream_order_quality: "daily_header_defects",
    delivery_streams.stream_fact_corrections: "latest_corrections",
    fact_stream.stream_fact_order_line: "streamed_fact_lines",
    report_stream.stream_monthly_menu_sales: "monthly_menu_sales",
    fact.load_fact_order_line: "fact_lines",
}

# These queries omit the first column, a surrogate key whose order within a delivery is unspecified.
SQL_NAME_BY_DIMENSION_JOB = {
    dimensions.load_dim_location: "places_with_city_facts",
    dimensions.load_dim_menu: "menu_history",
    dimensions.load_dim_menu_strict: "strict_menu_history",
    dimensions.load_dim_customer: "latest_members",
    dimensions.load_dim_customer_strict: "mirrored_members",
    delivery_streams.stream_dim_menu: "menu_history",
    delivery_streams.stream_dim_customer: "latest_members",
}

pytestmark = pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])


@pytest.fixture(scope="session")
def results(request, spark, extracts):
    def run_job(spark, job, extract):
        return job(spark, extracts[extract]).checkpoint()

    with side_by_side(request, __name__, run_job, workers=4) as job_runs:
        yield job_runs


@pytest.mark.parametrize("job", SQL_NAME_BY_DIMENSION_JOB)
def test_dimension_matches_sql_and_assigns_keys_in_delivery_order(
    result, extracts, job, extract
):
    surrogate_key = result.columns[0]
    assert_matches_sql(
        result.drop(surrogate_key), extracts[extract], SQL_NAME_BY_DIMENSION_JOB[job]
    )
    keys = [key for _, key in values(result, "_dw_load_ts", surrogate_key)]
    assert keys == list(range(1, len(keys) + 1))
