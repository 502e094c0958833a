"""Tests for dimension loads: change detection and surrogate key stability across reruns and interruptions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.rows import city, delivery, item, member, place, write_extract
from tests.support import assert_matches_sql, stopped_before, values
from tillroll.functions.times import END_OF_TIME
from tillroll.jobs import dimensions
from tillroll.model.star import DIM_DATE
from tillroll.plans.dimensions import (
    MEMBERS,
    MENU,
    LOCATIONS,
    STRICT_MEMBERS,
    STRICT_MENU,
    read_all_deliveries,
)
from tillroll.session import create_local_dataframe
from tillroll.sources.extract import Extract

JANUARY, FEBRUARY, MARCH = (datetime(2022, month, 1) for month in (1, 2, 3))


def test_menu_versions_open_on_non_null_changes_to_tracked_columns(
    spark, warehouse, source
):
    february = [
        item(1, "2.00"),
        item(2, "1.004", truck_brand_name="Other"),
        item(3, None),
        item(5),
        item(5, "9"),
    ]
    extract = write_extract(
        source,
        items=[item(1), item(2), item(3), item(4)],
        item_reloads=delivery(FEBRUARY, *february)
        + delivery(MARCH, item(1), item(2), item(3, None), item(4)),
    )
    repriced_versions = [
        (1, JANUARY, FEBRUARY),
        (1, FEBRUARY, MARCH),
        (1, MARCH, END_OF_TIME),
    ]
    lenient_df = dimensions.load_dim_menu(spark, extract, warehouse.root)
    assert values(lenient_df, "menu_item_id", "valid_from", "valid_to") == [
        *repriced_versions,
        *((key, JANUARY, END_OF_TIME) for key in (2, 3, 4)),
    ]
    assert values(
        dimensions.load_dim_menu_strict(spark, extract),
        "menu_item_id",
        "valid_from",
        "valid_to",
    ) == [
        *repriced_versions,
        (2, JANUARY, END_OF_TIME),
        *((3, JANUARY, FEBRUARY), (3, FEBRUARY, END_OF_TIME)),
        *((4, JANUARY, FEBRUARY), (4, MARCH, END_OF_TIME)),
    ]
    rejects = values(
        warehouse.read(MENU.rejects), "menu_item_id", "load_ts", "reject_reason"
    )
    assert rejects == [(5, FEBRUARY, "conflict")] * 2


def test_members_are_soft_deleted_when_missing_and_reactivated_on_change(spark, source):
    february = [
        member(3, birthday_date=date(2000, 1, 1)),
        member(4),
        member(4, city="Brindle"),
        member(5),
    ]
    march = [
        member(1),
        member(2, city="Brindle"),
        member(3, children_count=None),
        member(4),
        member(None),
    ]
    extract = write_extract(
        source,
        members=[member(key) for key in range(1, 6)],
        member_reloads=delivery(FEBRUARY, *february) + delivery(MARCH, *march),
    )
    state_cols = ("customer_id", "is_deleted", "month(_dw_update_ts)")
    lenient_df = dimensions.load_dim_customer(spark, extract)
    strict_df = dimensions.load_dim_customer_strict(spark, extract)
    assert values(lenient_df, *state_cols) == [
        (1, True, 2),
        (2, False, 3),
        (3, False, 3),
        (4, False, 1),
        (5, False, 1),
    ]
    assert values(strict_df, *state_cols) == [
        (1, False, 3),
        (2, False, 3),
        (3, False, 3),
        (4, False, 1),
        (5, True, 3),
    ]


@pytest.mark.parametrize(
    ("dimension", "statement"),
    [
        (MENU, "menu_history"),
        (STRICT_MENU, "strict_menu_history"),
        (MEMBERS, "latest_members"),
        (STRICT_MEMBERS, "mirrored_members"),
    ],
)
def test_batched_merge_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, extracts, dimension, statement
):
    deliveries = read_all_deliveries(Extract(spark, extracts["awkward"]), dimension)
    identity_cols = (dimension.surrogate_key, dimension.key, "_dw_load_ts")
    with stopped_before(warehouse, dimension.table, after_writes=1):
        dimensions.merge_deliveries(warehouse, dimension, deliveries, per_write=3)
    keys_before_resume = values(warehouse.read(dimension.table), *identity_cols)

    dimensions.merge_deliveries(warehouse, dimension, deliveries, per_write=2)
    assert_matches_sql(
        warehouse.read(dimension.table).drop(dimension.surrogate_key),
        extracts["awkward"],
        statement,
    )
    keys = values(warehouse.read(dimension.table), *identity_cols)
    assert keys[: len(keys_before_resume)] == keys_before_resume
    assert [surrogate_key for surrogate_key, _, _ in keys] == list(
        range(1, len(keys) + 1)
    )

    final_versions = warehouse.latest(dimension.table), warehouse.latest(
        dimension.rejects
    )
    assert dimensions.merge_deliveries(warehouse, dimension, deliveries) == 0
    assert (
        warehouse.latest(dimension.table),
        warehouse.latest(dimension.rejects),
    ) == final_versions


def test_late_delivery_is_rejected_only_once(spark, warehouse, source):
    dimensions.load_dim_menu(
        spark,
        write_extract(source, item_reloads=delivery(MARCH, item(1))),
        warehouse.root,
    )
    write_extract(source, item_reloads=delivery(FEBRUARY, item(2)))
    for _ in range(2):
        assert values(
            dimensions.load_dim_menu(spark, str(source), warehouse.root), "menu_item_id"
        ) == [1]
    assert values(warehouse.read(MENU.rejects), "menu_item_id", "reject_reason") == [
        (2, "late_delivery")
    ]


@pytest.mark.parametrize(
    "versions", [[(True, END_OF_TIME)] * 2, [(False, MARCH)], [(True, MARCH)]]
)
def test_scd2_history_requires_exactly_one_open_version(spark, versions):
    history_df = create_local_dataframe(
        spark, versions, "is_current boolean, valid_to timestamp_ntz"
    ).selectExpr("*", "7 AS id")
    with pytest.raises(dimensions.InvalidScd2HistoryError, match="7"):
        dimensions.check_one_open_version(history_df, "id")


def test_calendar_extends_in_both_directions_without_changing_keys(warehouse):
    assert (
        dimensions.extend_calendar(warehouse, MARCH, date(2022, 1, 3), date(2022, 1, 4))
        == 2
    )
    assert (
        dimensions.extend_calendar(warehouse, MARCH, date(2022, 1, 3), date(2022, 1, 4))
        == 0
    )
    assert (
        dimensions.extend_calendar(warehouse, MARCH, date(2022, 1, 1), date(2022, 1, 5))
        == 3
    )
    assert values(warehouse.read(DIM_DATE), "day_of_month", "dim_date_sk") == [
        (1, 3),
        (2, 4),
        (3, 1),
        (4, 2),
        (5, 5),
    ]


def test_location_keys_are_stable_and_city_join_does_not_duplicate_rows(
    spark, warehouse, source
):
    cities = [
        city(1),
        city(2),
        city(3, city="Brindle"),
        city(4, city="Brindle", city_population="2000"),
    ]
    extract = write_extract(
        source, cities=cities, places=[place(7), place(7), place(None)]
    )
    dimensions.load_dim_location(spark, extract, warehouse.root, FEBRUARY)
    assert values(warehouse.read(LOCATIONS.rejects), "reject_reason") == ["null_key"]
    write_extract(source, places=[place(3, city="Brindle")])
    locations_df = dimensions.load_dim_location(spark, extract, warehouse.root, MARCH)
    expected = [(1, 7, 1000, FEBRUARY), (2, 3, None, MARCH)]
    assert (
        values(
            locations_df,
            "dim_location_sk",
            "location_id",
            "city_population",
            "_dw_update_ts",
        )
        == expected
    )


def test_surrogate_key_map_is_append_only(spark, warehouse, source):
    extract = write_extract(
        source, members=[member(10), member(9), member(9, city="Brindle"), member(None)]
    )
    dimensions.assign_surrogate_keys(spark, extract, warehouse.root)
    write_extract(source, member_reloads=delivery(MARCH, member(10), member(-1)))
    for _ in range(2):
        key_map_df = dimensions.assign_surrogate_keys(spark, extract, warehouse.root)
        assert values(key_map_df) == [(-1, 3, MARCH), (9, 1, JANUARY), (10, 2, JANUARY)]
