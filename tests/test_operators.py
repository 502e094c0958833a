"""Tests comparing the generic operators with row-by-row Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from tests.support import values
from tillroll.operators.changes import ChangeRules, find_initial_changes
from tillroll.operators.components import find_connected_components
from tillroll.operators.joins import link, lookup_as_of, filter_by_keys
from tillroll.operators.merge import replace_rows, upsert
from tillroll.operators.numbering import number_rows
from tillroll.operators.repeats import find_possible_duplicate_keys
from tillroll.operators.screening import KeyValidation, validate_keys, get_valid_rows
from tillroll.session import create_local_dataframe, scratch

EXTREME_KEYS = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]


def test_key_validation_deduplicates_and_rejects_conflicts_and_null_keys(spark):
    valid_rows = [(1, "a", "b"), (2, None, None)]
    conflicts = [
        (3, "a", None),
        (3, None, "a"),
        (4, "", "b"),
        (4, None, "b"),
        (4, None, "b"),
    ]
    conflicts += [(5, "a", "bc"), (5, "ab", "c")]
    null_key_rows = [(None, "a", "b"), (None, "a", "b")]
    df = create_local_dataframe(
        spark,
        [*valid_rows, *valid_rows, *conflicts, *null_key_rows],
        "id long, x string, y string",
    )
    assert values(get_valid_rows(df, "id")) == valid_rows
    with scratch(spark) as materialize:
        validation = KeyValidation(df, "id", materialize)
        assert values(validation.usable) == valid_rows
        assert values(validation.rejected()) == [
            *((*row, "conflict") for row in conflicts),
            *((*row, "null_key") for row in null_key_rows),
        ]


def test_flags_all_null_and_duplicate_keys_without_false_positives_from_pairs(spark):
    rng = random.Random(1)
    counts_up_to_two = {
        (key, 1): rng.choice([1, 1, 2]) for key in [*range(-200, 200), *EXTREME_KEYS]
    }
    counts_up_to_five = {
        (key, 2): rng.choice([*[1] * 60, 2, 3, 4, 5]) for key in range(-2000, 2000)
    }
    row_counts = {
        **counts_up_to_two,
        **counts_up_to_five,
        (EXTREME_KEYS[0], 2): 3,
        (EXTREME_KEYS[-1], 2): 2,
        (None, 2): 1,
    }
    df = create_local_dataframe(
        spark, Counter(row_counts).elements(), "id long, delivery int"
    ).repartition(3)
    candidates = set(
        values(find_possible_duplicate_keys(df, "id", within=["delivery"]))
    )
    assert (
        {row for row, count in row_counts.items() if count > 1} | {(None, 2)}
        <= candidates
        <= row_counts.keys()
    )
    assert candidates & counts_up_to_two.keys() == {
        row for row, count in counts_up_to_two.items() if count == 2
    }


@pytest.mark.parametrize("in_key_order", [False, True])
def test_row_numbers_are_gapless_ordered_by_batch_and_independent_of_partitioning(
    spark, in_key_order
):
    rows = [(1, key) for key in EXTREME_KEYS] + [
        (batch_id, key**3) for batch_id in (2, 3) for key in range(500)
    ]
    df = create_local_dataframe(spark, rows, "delivery int, id long")
    numbered_rows, repartitioned_rows = (
        values(
            number_rows(
                df.repartition(num_partitions),
                "number",
                "id",
                "delivery",
                after=10,
                in_key_order=in_key_order,
            )
        )
        for num_partitions in (2, 7)
    )
    assert numbered_rows == repartitioned_rows
    assert [row_number for row_number, _, _ in numbered_rows] == list(
        range(11, 11 + len(rows))
    )
    assert [batch_id for _, batch_id, _ in numbered_rows] == [
        batch_id for batch_id, _ in rows
    ]
    assert not in_key_order or [row[1:] for row in numbered_rows] == rows


def test_link_preserves_source_key_of_unmatched_rows(spark):
    df = create_local_dataframe(spark, [(1,), (2,), (None,)], "id long")
    dim_df = create_local_dataframe(
        spark, [(1, "one"), (None, "nobody")], "id long, name string"
    )
    assert values(link(df, dim_df, "id")) == [
        (1, 1, "one"),
        (2, None, None),
        (None, None, None),
    ]


@pytest.mark.parametrize("reach_back", [False, True])
def test_as_of_lookup_treats_valid_from_as_inclusive(spark, reach_back):
    expected = [
        (1, 5, 10 if reach_back else None),
        (1, 19, 10),
        (1, 20, 20),
        (1, 99, 20),
    ]
    expected += [(1, None, None), (2, 20, None), (None, 20, None)]
    df = create_local_dataframe(
        spark, [row[:2] for row in expected], "id long, moment int"
    )
    versions_df = create_local_dataframe(
        spark, [(1, 10), (1, 20)], "id long, valid_from int"
    )
    assert values(lookup_as_of(df, versions_df, "id", "moment", reach_back)) == expected


@pytest.mark.parametrize(
    "wanted", [[], [None], [7, 7], [*EXTREME_KEYS[::2], 2**63 - 1, 5, 7, 1000, None]]
)
def test_filter_by_keys_returns_exact_matches(spark, wanted):
    existing_keys = [*EXTREME_KEYS, *range(1, 20), 7, None]
    filtered_df = filter_by_keys(
        create_local_dataframe(spark, zip(existing_keys), "id long"),
        create_local_dataframe(spark, zip(wanted), "id long"),
        "id",
    )
    assert values(filtered_df, "id") == sorted(
        key for key in existing_keys if key is not None and key in wanted
    )


def test_upsert_overwrites_with_nulls_and_preserves_protected_rows_and_columns(spark):
    schema = "id long, value string, born int"
    existing_df = create_local_dataframe(
        spark, [(1, "old", 1), (2, "old", None), (3, "old", 1)], schema
    )
    incoming_df = create_local_dataframe(
        spark, [(1, None, 2), (2, "new", 2), (4, "new", 2)], schema
    )
    merged_df = upsert(existing_df, incoming_df, "id", keep=["born"])
    assert values(merged_df) == [
        (1, None, 1),
        (2, "new", None),
        (3, "old", 1),
        (4, "new", 2),
    ]
    assert values(
        upsert(existing_df, incoming_df, "id", delete_missing=True)
    ) == values(incoming_df)
    protected_merge_df = upsert(
        existing_df, incoming_df, "id", protected="stored.born = 1", delete_missing=True
    )
    assert values(protected_merge_df) == [
        (1, "old", 1),
        (2, "new", 2),
        (3, "old", 1),
        (4, "new", 2),
    ]
    assert values(replace_rows(existing_df, incoming_df, "id")) == values(
        upsert(existing_df, incoming_df, "id")
    )


def replay_deliveries(
    batches: dict[datetime, list[tuple]], rules: ChangeRules
) -> set[tuple]:
    """Apply batches of (key, tracked, untracked) rows in load order and return the expected change records."""

    def has_changed(old: int | None, new: int | None) -> bool:
        old, new = (
            rules.null_as.get("tracked") if value is None else value
            for value in (old, new)
        )
        return old != new and (rules.nulls_differ or None not in (old, new))

    state, changes = {}, set()
    for load_ts, rows in sorted(batches.items()):
        for key in {row[0] for row in rows} | state.keys():
            incoming_rows, (current_row, is_active) = {
                row for row in rows if row[0] == key
            }, state.get(key, (None, False))
            row = min(incoming_rows) if len(incoming_rows) == 1 else None
            if row and (
                current_row is None
                or has_changed(current_row[1], row[1])
                or (rules.revive_unchanged and not is_active)
            ):
                state[key] = row, True
            elif not incoming_rows and is_active and rules.retire_absent:
                state[key] = current_row, False
            else:
                continue
            changes.add((*state[key][0], load_ts, state[key][1]))
    return changes


@pytest.mark.parametrize(
    "rules",
    [
        ChangeRules(["tracked"]),
        ChangeRules(["tracked"], null_as={"tracked": -1}, retire_absent=True),
        ChangeRules(
            ["tracked"], nulls_differ=True, retire_absent=True, revive_unchanged=True
        ),
    ],
)
def test_multi_batch_change_detection_matches_sequential_replay(spark, rules):
    rng = random.Random(1)
    batches = {
        datetime(2022, month, 1): [
            (rng.randrange(60), rng.choice([None, -1, 1]), month) for _ in range(70)
        ]
        for month in range(1, 10)
    }
    all_rows = [(*row, load_ts) for load_ts, rows in batches.items() for row in rows]
    df = create_local_dataframe(
        spark, all_rows, "id long, tracked int, untracked int, load_ts timestamp_ntz"
    )
    snapshot_timestamps = list(batches) if rules.retire_absent else ()
    changes_df = find_initial_changes(
        validate_keys(df, "id", within=["load_ts"]), "id", rules, snapshot_timestamps
    )
    actual = values(changes_df, "id", "tracked", "untracked", "changed_at", "live")
    assert len(actual) == len(set(actual))
    assert set(actual) == replay_deliveries(batches, rules)


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(3000, 3300)),
        (7000, 7000),
        EXTREME_KEYS[::5],
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(
            find_connected_components(
                create_local_dataframe(spark, edges, "one long, other long")
            )
        )
        == expected
    )
