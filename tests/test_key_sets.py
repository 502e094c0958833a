from __future__ import annotations

from tests.support import values
from tillroll.operators.key_sets import (
    build_key_set,
    filter_by_key_set,
    rows_outside_set,
)
from tillroll.session import create_local_dataframe


def test_key_set_handles_null_duplicate_negative_and_extreme_keys(spark):
    def create_keys_df(*keys):
        return create_local_dataframe(spark, zip(keys), "id long")

    min_long, max_long = -(2**63), 2**63 - 1
    df = create_keys_df(
        min_long, -65, -64, -1, 0, 0, 1, 63, 64, 64, max_long, None, None
    )
    key_set = build_key_set(
        create_keys_df(min_long, -64, -1, 0, 1, 63, 63, max_long, None),
        "id",
        unless_in=create_keys_df(1, 2, None),
    )
    assert values(filter_by_key_set(df, key_set, "id"), "id") == [
        min_long,
        -64,
        -1,
        0,
        0,
        63,
        max_long,
    ]
    assert values(rows_outside_set(df, key_set, "id"), "id") == [
        -65,
        1,
        64,
        64,
        None,
        None,
    ]
