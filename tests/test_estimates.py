"""Tests that compare approximations with exact results and evaluate models on held-out sales."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.awkward import generate_dirty_tables
from tests.rows import header, item, line, write_extract, write_minimal_extract
from tests.support import connect, values
from tillroll.crosscheck import prepend_ctes
from tillroll.members.activity import approx_distinct_members
from tillroll.members.identity import link_duplicate_members
from tillroll.members.recommendations import recommend_menu_items
from tillroll.members.retention import predict_member_return
from tillroll.members.segments import segment_members
from tillroll.quality.profiles import estimate_column_cardinality
from tillroll.reports.currency import convert_revenue_to_usd, implied_exchange_rates
from tillroll.reports.fleet import approx_serve_time_percentiles
from tillroll.reports.forecast import forecast_city_demand
from tillroll.reports.reviews import review_sentiment_by_brand
from tillroll.session import create_local_dataframe

PURCHASES_SQL = (
    "SELECT * FROM fact_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"
)


@pytest.fixture(params=["sf0.01", "awkward"])
def extract(request, samples, extracts) -> str:
    return extracts.get(request.param, str(samples / request.param))


def run_exact_query(extract: str, query: str):
    return connect(extract).sql(prepend_ctes(query))


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.08 * exact, 2)


def test_cardinality_estimates_are_within_tolerance(spark, extract):
    query = "SELECT table_name, column_name, row_count - null_count, distinct_count FROM column_profiles"
    expected = run_exact_query(
        extract, f"{query} WHERE table_name != 'raw_menu' ORDER BY ALL"
    ).fetchall()
    for row, expected_row in zip(
        values(estimate_column_cardinality(spark, extract)), expected, strict=True
    ):
        assert (
            row[:3] == expected_row[:3]
            and row[3] <= row[2]
            and is_close(row[3], expected_row[3])
        )


def test_percentiles_are_observed_wait_times_within_rank_tolerance(spark, extract):
    query = "SELECT date_trunc('month', order_ts)::DATE, order_channel, list(wait) FROM order_waits"
    expected = run_exact_query(
        extract, f"{query} WHERE wait IS NOT NULL GROUP BY ALL ORDER BY ALL"
    ).fetchall()
    for row, (*group_key, wait_times) in zip(
        values(approx_serve_time_percentiles(spark, extract)), expected, strict=True
    ):
        assert row[:3] == (*group_key, len(wait_times))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in wait_times
            assert np.less(wait_times, estimate).mean() <= quantile + 0.005
            assert np.less_equal(wait_times, estimate).mean() >= quantile - 0.005


def test_member_linkage_matches_brute_force_comparison(spark, extract):
    clusters: list[tuple[set, set]] = []
    members = run_exact_query(
        extract, "SELECT customer_id, e_mail, phone_number FROM usable_members"
    )
    for customer_id, email, phone_number in members.fetchall():
        digits = re.sub("[^0-9]", "", phone_number or "")
        ids, contacts = {customer_id}, {digits} if len(digits) >= 7 else set()
        if "@" in (email or ""):
            contacts.add(email.encode().lower())
        for matched_cluster in [
            cluster for cluster in clusters if cluster[1] & contacts
        ]:
            clusters.remove(matched_cluster)
            ids, contacts = ids | matched_cluster[0], contacts | matched_cluster[1]
        clusters.append((ids, contacts))
    assert max(len(ids) for ids, _ in clusters) > 2
    expected = sorted(
        (customer_id, min(ids), len(ids)) for ids, _ in clusters for customer_id in ids
    )
    assert values(link_duplicate_members(spark, extract)) == expected


def test_small_menu_recommendations_include_unsold_and_unbranded_items(spark, source):
    extract = write_minimal_extract(
        source, items=[item(1), item(2, truck_brand_name=None), item(3)]
    )
    assert values(recommend_menu_items(spark, extract)) == [(1, 1, 3), (1, 2, 2)]


def test_forecast_outperforms_mean_baseline(spark, samples):
    forecast = forecast_city_demand(spark, str(samples / "sf0.1")).toPandas()
    assert (forecast.groupby(["city", "country"]).size() == 31).all() and (
        forecast.forecast_units >= 0
    ).all()
    errors = forecast[["forecast_units", "baseline_units"]].sub(
        forecast.actual_units, axis=0
    )
    daily_mae = errors.groupby(forecast.sales_date).sum().abs().mean()
    sum_squared_errors = (errors**2).sum()
    assert daily_mae.forecast_units <= 0.7 * daily_mae.baseline_units
    assert sum_squared_errors.forecast_units <= sum_squared_errors.baseline_units


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (forecast_city_demand, datetime(2023, 1, 1), "actual_units"),
        (predict_member_return, datetime(2022, 11, 1), "returned"),
        (recommend_menu_items, datetime(2022, 11, 1), ""),
    ],
)
def test_held_out_sales_do_not_leak_into_model(
    spark, extracts, source, model, cutoff, outcome
):
    tables = generate_dirty_tables()
    holdout_order_ids = {
        row["order_id"]
        for row in tables["headers"]
        if row["order_ts"] and row["order_ts"] >= cutoff
    }
    tables["headers"] = [
        row for row in tables["headers"] if row["order_id"] not in holdout_order_ids
    ]
    predictions = values(model(spark, extracts["awkward"]).drop(outcome))
    assert (
        predictions
        and values(model(spark, write_extract(source, **tables)).drop(outcome))
        == predictions
    )


@pytest.mark.parametrize(
    ("analysis", "rows_for_one_sale"),
    [
        (approx_distinct_members, 4),
        (link_duplicate_members, 1),
        (segment_members, 1),
        (predict_member_return, 1),
        (recommend_menu_items, 0),
        (forecast_city_demand, 31),
        (convert_revenue_to_usd, 1),
    ],
)
def test_analyses_handle_empty_and_single_sale_extracts(
    spark, extracts, source, analysis, rows_for_one_sale
):
    assert not analysis(spark, extracts["empty"]).collect()
    assert (
        len(analysis(spark, write_minimal_extract(source)).collect())
        == rows_for_one_sale
    )


def test_revenue_conversion_uses_provided_rates_and_falls_back_to_implied_rates(
    spark, source
):
    headers = [
        header(1, order_currency="QSD"),
        header(2, order_currency=" qsd\t"),
        header(3, order_currency=None),
    ]
    lines = [
        line(1, 1, "20.00"),
        line(2, 2, "20.00"),
        line(3, 1, "400.00"),
        line(4, 3, "20.00"),
    ]
    extract = write_minimal_extract(source, headers=headers, lines=lines)
    assert values(implied_exchange_rates(spark, extract)) == [("QSD", 4, 3)]
    metric_cols = (
        "total_revenue_local",
        "total_revenue_usd",
        "total_margin_usd",
        "estimated_lines",
        "unconverted_lines",
    )
    assert values(convert_revenue_to_usd(spark, extract), *metric_cols) == [
        (460, 115, 111, 4, 0)
    ]
    rates_df = create_local_dataframe(
        spark, [("QSD", 10.0)], "order_currency string, units_per_usd double"
    )
    assert values(convert_revenue_to_usd(spark, extract, rates_df), *metric_cols) == [
        (460, 49, 45, 1, 0)
    ]
    with pytest.raises(ValueError, match="one row per order_currency"):
        convert_revenue_to_usd(spark, extract, rates_df.union(rates_df))


def test_review_is_counted_once_per_brand_in_order(spark, source):
    # These reviews are synthetic.
    order_reviews = [
        (1, "Fresh and tasty"),
        (1, "Cold, but friendly and fast"),
        (1, None),
        (2, "Awful"),
    ]
    reviews = [
        {"review_id": review_id, "order_id": order_id, "review": text}
        for review_id, (order_id, text) in enumerate(order_reviews)
    ]
    extract = write_minimal_extract(
        source,
        items=[item(1), item(2, truck_brand_name="Soup Kettle")],
        lines=[line(1), line(2), line(3, menu_item_id=2)],
        reviews=reviews * 2,
    )
    brand_sentiment = (
        date(2022, 3, 1),
        3,
        2,
        0,
        1,
        Decimal("0.6667"),
        Decimal("66.67"),
    )
    expected = [
        ("Rolling Pin", *brand_sentiment),
        ("Soup Kettle", *brand_sentiment),
        (None, None, 1, 0, 1, 0, -1, -100),
    ]
    assert values(review_sentiment_by_brand(spark, extract)) == expected
