"""Slowly changing dimensions (SCD): detect changes in full snapshots and apply them as Type 1 or Type 2.

Whether a snapshot changes a key depends on the state left by earlier snapshots, so a window function
over the snapshots cannot detect changes. Each key's snapshots are folded in order instead. This
applies any number of snapshots in one shuffle, with the same result as merging them sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import END_OF_TIME, time_literal, time_sql
from tillroll.operators.numbering import max_row_number, number_rows
from tillroll.operators.screening import REJECT_REASON, accepted

CHANGE_COLUMNS = (
    "changed_at",
    "live",
    "inserted_at",
    "previous_change_at",
    "next_change_at",
)


@dataclass(frozen=True)
class ChangeRules:
    """Change detection rules for a dimension.

    `tracked` columns are compared with the key's current state. A null compares as unchanged, unless
    `nulls_differ` is set or `null_as` provides a numeric default. With `retire_absent`, a key missing
    from a snapshot is soft-deleted; `null_key_spares_absent` disables this for any snapshot that
    contains a null key. A soft-deleted key is reactivated when it changes or, with `revive_unchanged`,
    as soon as it reappears in a snapshot.
    """

    tracked: Sequence[str]
    nulls_differ: bool = False
    null_as: Mapping[str, int] = field(default_factory=dict)
    retire_absent: bool = False
    null_key_spares_absent: bool = False
    revive_unchanged: bool = False

    def differs(self, old: str, new: str) -> str:
        """Return a SQL condition that is true when the structs `old` and `new` differ in a tracked column."""

        def column_differs_sql(name: str) -> str:
            if name in self.null_as:
                return f"coalesce({old}.{name}, {self.null_as[name]}) != coalesce({new}.{name}, {self.null_as[name]})"
            return f"{old}.{name} {'IS DISTINCT FROM' if self.nulls_differ else '!='} {new}.{name}"

        return " OR ".join(map(column_differs_sql, self.tracked))


def find_initial_changes(
    validated_df: DataFrame,
    key: str,
    rules: ChangeRules,
    retirement_times: Sequence[datetime] = (),
    current_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row for each change that the snapshots make to a key.

    `validated_df` has one row per key and `load_ts`; a rejected key counts as present but causes no change.
    `retirement_times` are the load timestamps of the snapshots that soft-delete missing keys. `current_df`
    has each key's stored attributes and `live` flag.

    Each change has the key's new attributes, `changed_at`, `live` (false for a soft delete), the timestamps
    of the key's previous and next changes, and `inserted_at`, which is null if the key was already stored.
    A key's timeline holds one entry per snapshot, regardless of how many source rows have that key.
    """
    attributes = f"struct({', '.join(name for name in validated_df.columns if name not in (key, 'load_ts', REJECT_REASON))})"
    events_df = validated_df.filter(f"{key} IS NOT NULL").selectExpr(
        key,
        f"{_timeline_entry_sql('load_ts', f'IF({REJECT_REASON} IS NULL, true, NULL)', attributes)} AS event",
    )
    if current_df is not None:
        events_df = events_df.union(
            current_df.selectExpr(
                key, _timeline_entry_sql(time_sql(None), "live", attributes)
            )
        )

    timeline = "events"
    if retirement_times:
        absent_times = f"array_except(array({', '.join(map(time_sql, retirement_times))}), events.at)"
        timeline = f"concat(events, transform({absent_times}, moment -> {_timeline_entry_sql('moment', 'false', 'NULL')}))"

    # `states` is the key's history, newest first. The stored state has a null timestamp, so it starts the timeline.
    last_state = "get(states, 0)"
    is_reactivated = f"NOT {last_state}.live" if rules.revive_unchanged else "false"
    is_changed = rules.differs(f"{last_state}.attributes", "event.attributes")
    fold_sql = f"""
        aggregate(timeline, slice(timeline, 1, 0), (states, event) -> CASE
            WHEN event.at IS NULL OR event.live AND (size(states) = 0 OR {is_reactivated} OR {is_changed})
            THEN array_prepend(states, event)
            WHEN NOT event.live AND {last_state}.live
            THEN array_prepend(states, {_timeline_entry_sql("event.at", "false", f"{last_state}.attributes")})
            ELSE states END)"""
    return (
        events_df.groupBy(key)
        .agg(F.collect_list("event").alias("events"))
        .selectExpr(key, f"sort_array({timeline}) AS timeline")
        .selectExpr(key, f"{fold_sql} AS states")
        .selectExpr(
            key, "states.at AS times", "posexplode_outer(states) AS (age, state)"
        )
        .filter("state.at IS NOT NULL")
        .selectExpr(
            key,
            "state.attributes.*",
            "state.at AS changed_at",
            "state.live",
            "element_at(times, -1) AS inserted_at",
            "get(times, age + 1) AS previous_change_at",
            "get(times, age - 1) AS next_change_at",
        )
    )


def first_changes(validated_df: DataFrame) -> DataFrame:
    """Return the result of `find_initial_changes` for one snapshot and an empty dimension, without a shuffle."""
    null_ts = time_literal(None)
    values = (F.col("load_ts"), F.lit(True), F.col("load_ts"), null_ts, null_ts)
    return (
        accepted(validated_df)
        .withColumns(dict(zip(CHANGE_COLUMNS, values)))
        .drop("load_ts")
    )


def opened_versions(changes: DataFrame) -> DataFrame:
    """Return the SCD Type 2 versions created by the changes, each valid until the key's next change."""
    scd_columns = {
        "valid_from": F.col("changed_at"),
        "valid_to": F.expr(f"coalesce(next_change_at, {time_sql(END_OF_TIME)})"),
        "is_current": F.expr("next_change_at IS NULL"),
        "_dw_load_ts": F.col("changed_at"),
        "_dw_update_ts": F.expr("coalesce(next_change_at, changed_at)"),
    }
    return changes.filter("live").withColumns(scd_columns).drop(*CHANGE_COLUMNS)


def get_final_states(changes: DataFrame) -> DataFrame:
    """Return the final SCD Type 1 row for each changed key; `_dw_load_ts` is null for keys already stored."""
    audit_columns = {
        "is_deleted": ~F.col("live"),
        "_dw_load_ts": F.col("inserted_at"),
        "_dw_update_ts": F.col("changed_at"),
    }
    return (
        changes.filter("next_change_at IS NULL")
        .withColumns(audit_columns)
        .drop(*CHANGE_COLUMNS)
    )


def apply_type_2(
    stored: DataFrame | None, changes: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Apply changes as SCD Type 2: expire the current version of each changed key and append its new versions."""
    new_versions_df = opened_versions(changes)
    if stored is None:
        return number_rows(new_versions_df, surrogate_key, key, "valid_from")
    expirations_df = changes.filter(
        "inserted_at IS NULL AND previous_change_at IS NULL"
    ).select(key, "changed_at")
    should_expire = "is_current AND changed_at IS NOT NULL"
    updated_df = stored.join(expirations_df, key, "left").withColumns(
        {
            "valid_to": F.expr(f"IF({should_expire}, changed_at, valid_to)"),
            "_dw_update_ts": F.expr(f"IF({should_expire}, changed_at, _dw_update_ts)"),
            "is_current": F.expr("is_current AND changed_at IS NULL"),
        }
    )
    added_df = number_rows(
        new_versions_df,
        surrogate_key,
        key,
        "valid_from",
        max_row_number(stored, surrogate_key),
    )
    return updated_df.drop("changed_at").unionByName(added_df)


def apply_type_1(
    stored: DataFrame | None, changes: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Apply changes as SCD Type 1: overwrite changed keys, flag soft-deleted keys and insert new keys."""
    final_df = get_final_states(changes)
    if stored is None:
        return number_rows(final_df, surrogate_key, key, "_dw_load_ts")
    updates_df = final_df.filter("_dw_load_ts IS NULL").selectExpr(
        key, "struct(*) AS latest"
    )
    immutable_columns = (surrogate_key, key, "_dw_load_ts")
    exprs = (
        (
            name
            if name in immutable_columns
            else f"IF(latest IS NULL, {name}, latest.{name})"
        )
        for name in stored.columns
    )
    updated_df = (
        stored.join(updates_df, key, "left").selectExpr(*exprs).toDF(*stored.columns)
    )
    inserts_df = final_df.filter("_dw_load_ts IS NOT NULL")
    added_df = number_rows(
        inserts_df,
        surrogate_key,
        key,
        "_dw_load_ts",
        max_row_number(stored, surrogate_key),
    )
    return updated_df.unionByName(added_df.select(stored.columns))


def _timeline_entry_sql(timestamp: str, live: str, attributes: str) -> str:
    """Return the SQL struct for a timeline entry. `live` is true if accepted, false if absent and null if rejected."""
    return (
        f"named_struct('at', {timestamp}, 'live', {live}, 'attributes', {attributes})"
    )
