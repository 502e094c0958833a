"""Tests for column functions on boundary and out-of-range values. The malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tests.rows import metrics
from tests.support import settings
from tests import opinions
from tillroll.functions import casts, health, money, times
from tillroll.functions.sentiment import score_sentiment
from tillroll.session import create_local_dataframe


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(
    spark: SparkSession, value_type: str, expr: Column, expected: dict
) -> None:
    """Assert that `expr` on the `value` column maps each key of `expected` to its value (null to null by default)."""
    expected = {None: None, **expected}
    result_df = create_local_dataframe(
        spark, [(value,) for value in expected], f"value {value_type}"
    ).select(expr)
    assert (
        dict(zip(expected, (result for (result,) in result_df.collect()))) == expected
    )


def test_trim_removes_only_leading_and_trailing_ascii_spaces(spark):
    expected = {"  a b ": "a b", "   ": "", "\ta\n": "\ta\n", "\xa0a ": "\xa0a"}
    assert_maps(spark, "string", casts.trim_spaces("value"), expected)


def test_parse_cents_rounds_half_away_from_zero(spark):
    typical_cases = {
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "1.0049999": "1",
        "+.5": "0.5",
        "5.": "5",
        "125E-3": "0.13",
    }
    edge_cases = {
        "99999999.994": "99999999.99",
        "0e99": "0",
        "1e-99999999999": "0",
        f"{'0' * 50}1.{'9' * 50}": "2",
    }
    expected = {
        text: Decimal(amount)
        for text, amount in {**typical_cases, **edge_cases}.items()
    }
    assert_maps(spark, "string", casts.parse_cents("value"), expected)


@pytest.mark.parametrize("parse", [casts.parse_cents, casts.parse_whole])
def test_malformed_or_out_of_range_numbers_parse_to_null(spark, parse):
    malformed = [
        "",
        " ",
        ".",
        "1,25",
        "$0.80",
        "5+",
        "two",
        "\t1",
        "1\n",
        "٣",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "1e",
    ]
    assert_maps(
        spark,
        "string",
        parse("value"),
        dict.fromkeys([*malformed, "1e19", "1e99999999999", "9" * 60]),
    )


def test_integer_parsing_rounds_and_preserves_64_bit_precision(spark):
    expected = {
        "3.7": 4,
        "2.5": 3,
        "-2.5": -3,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_maps(spark, "string", casts.parse_whole("value"), expected)


def test_doubles_are_rounded_not_truncated(spark):
    valid_cases = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2.0**62: 2**62,
        -(2.0**63): -(2**63),
    }
    invalid_cases = dict.fromkeys([math.nan, math.inf, -math.inf, 2.0**63, -1e19])
    assert_maps(
        spark, "double", casts.round_to_whole("value"), {**valid_cases, **invalid_cases}
    )


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    valid_cases = {
        " 2022-03-13 02:30:00 ": datetime(2022, 3, 13, 2, 30),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
    }
    out_of_range = [
        "2023-02-29 00:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01 10:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2022-01-01",
        "2022-1-1 1:00:00",
        "2022-01-01 10:00:00Z",
        "2022-01-01 10:00:00.",
        "now",
    ]
    assert_maps(
        spark,
        "string",
        casts.parse_time("value"),
        {**valid_cases, **dict.fromkeys(out_of_range + malformed)},
    )


def test_health_metrics_are_parsed_from_first_entry_of_valid_json(spark):
    valid_json = metrics("Lemons", "Sugar", "Water", is_healthy_flag="Y")
    expected = {
        valid_json: (True, "Lemons, Sugar, Water"),
        metrics(" Oat", None, "Salt, coarse", is_healthy_flag="y"): (
            False,
            " Oat, , Salt, coarse",
        ),
        metrics(is_healthy_flag=" Y"): (False, ""),
        '{"menu_item_health_metrics": [{"is_healthy_flag": "Y"}, {"ingredients": ["Oat"]}]}': (
            True,
            None,
        ),
        '{"menu_item_health_metrics": [{"ingredients": "Oat", "is_healthy_flag": "Y"}]}': (
            True,
            None,
        ),
        **dict.fromkeys(
            [
                None,
                "",
                valid_json[:-1],
                valid_json + "}",
                '{"menu_item_health_metrics": []}',
            ],
            (False, None),
        ),
    }
    parsed_df = create_local_dataframe(spark, zip(expected), "text string").withColumn(
        "metrics", health.parse_health_metrics("text")
    )
    flattened_df = parsed_df.select(
        "text",
        health.has_dietary_flag("metrics", "is_healthy_flag"),
        health.format_ingredients("metrics"),
    )
    assert {
        text: (flag, ingredients) for text, flag, ingredients in flattened_df.collect()
    } == expected


def test_percentages_avoid_double_rounding(spark):
    rng = random.Random(1)
    cents = [(1, 20_000), (-1, 20_000), (10**14 - 1, 2 * 10**18), (1, -3)]
    cents += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)) for _ in range(200)
    ]
    pairs = [
        (Decimal(part).scaleb(-2), Decimal(whole).scaleb(-2)) for part, whole in cents
    ]
    df = create_local_dataframe(
        spark,
        [*pairs, (Decimal(1), Decimal(0))],
        "part decimal(20, 2), whole decimal(20, 2)",
    )
    expected = [
        (100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for part, whole in pairs
    ]
    assert [
        percentage
        for (percentage,) in df.select(money.percent("part", "whole")).collect()
    ] == [*expected, None]


def test_cost_of_goods_is_null_on_overflow(spark):
    expected = {
        -2: Decimal("-5.00"),
        39_999_999: Decimal("99999997.50"),
        40_000_000: None,
        2**63 - 1: None,
    }
    assert_maps(
        spark,
        "long",
        money.cost_of_goods("CAST(2.5 AS DECIMAL(10, 2))", "value"),
        expected,
    )


def test_timestamp_ntz_functions_ignore_daylight_saving(spark):
    dst_gap_ts = datetime(2022, 3, 13, 2, 59, 59, 500000)
    assert_maps(
        spark,
        "timestamp_ntz",
        times.hour_start("value"),
        {dst_gap_ts: datetime(2022, 3, 13, 2)},
    )
    seconds_since_midnight = times.seconds_between(
        times.time_sql(datetime(2022, 3, 13)), "value"
    )
    assert_maps(
        spark,
        "timestamp_ntz",
        seconds_since_midnight,
        {dst_gap_ts: 10_799.5, datetime(2022, 3, 14): 86_400},
    )


def test_calendar_attributes_follow_iso_weeks(spark):
    attributes = F.struct(
        *times.day_attributes("value").values(), times.week_start("value")
    )
    sunday_attributes = (
        2021,
        "Q1",
        "January",
        date(2021, 1, 1),
        1,
        53,
        3,
        6,
        "Sunday",
        True,
        date(2020, 12, 28),
    )
    assert_maps(
        spark,
        "date",
        attributes,
        {date(2021, 1, 3): sunday_attributes, None: (None,) * len(sunday_attributes)},
    )


def test_sentiment_scores_full_text_in_five_languages(spark):
    # These reviews are synthetic.
    positive_reviews = [
        "Great tacos, friendly crew",
        "Sehr lecker!",
        "¡Delicioso!",
        "Service rapide",
        "最高でした",
        "Not bad",
    ]
    negative_reviews = [
        "COLD and greasy",
        "Nicht besonders gut",
        "Muy caro",
        "Pas très bon",
        "おいしくない",
    ]
    negative_reviews += [
        "Huge disappointment",
        "Got sick again",
        "I don’t love it",
        "Das Essen war fast roh",
        "Worst ever",
    ]
    expected = {
        **dict.fromkeys(positive_reviews, 1),
        **dict.fromkeys([*negative_reviews, "words " * 20_000 + "awful"], -1),
        "Tasty but slow": 0,
        "Badminton before breakfast": None,
        "": None,
    }
    assert_maps(spark, "string", score_sentiment("value"), expected)


def test_sentiment_accuracy_is_at_least_80_percent_on_held_out_reviews(spark):
    reviews = [(text, 1) for text in opinions.POSITIVE_REVIEWS] + [
        (text, -1) for text in opinions.NEGATIVE_REVIEWS
    ]
    labeled_df = create_local_dataframe(spark, reviews, "text string, verdict int")
    correct_count = labeled_df.filter(
        F.signum(score_sentiment("text")) == F.col("verdict")
    ).count()
    assert len(reviews) >= 100 and correct_count >= 0.8 * len(reviews)
