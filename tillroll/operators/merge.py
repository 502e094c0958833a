"""Merge incoming rows into a stored table. Keys are unique and non-null on both sides, so joins are not skewed."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.key_sets import rows_outside_set


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    *,
    keep: Collection[str] = (),
    protected: str = "false",
    delete_missing: bool = False,
) -> DataFrame:
    """Return the table with new keys inserted and matched keys overwritten, even by null values.

    Matched rows retain their stored values in the `keep` columns. Stored rows with no incoming match
    are retained unless `delete_missing` is set. Rows that satisfy the SQL condition `protected`, which
    references columns as `stored.<column>`, are neither updated nor deleted.
    """
    joined_df = stored_df.alias("stored").join(
        incoming_df.alias("incoming"), F.expr(f"stored.{key} = incoming.{key}"), "full"
    )
    if delete_missing:
        joined_df = joined_df.filter(f"incoming.{key} IS NOT NULL OR {protected}")

    def merge_column_sql(name: str) -> str:
        use_stored = (
            f"stored.{key} IS NOT NULL"
            if name in keep
            else f"incoming.{key} IS NULL OR {protected}"
        )
        return f"IF({use_stored}, stored.{name}, incoming.{name}) AS {name}"

    return joined_df.selectExpr(*map(merge_column_sql, stored_df.columns))


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. `xxhash64` skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def partitions_changed_by(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    partition: str,
    ignored_columns: Collection[str],
    retained_keys: DataFrame,
) -> set[str | None]:
    """Return the partitions in which an upsert would insert, delete or change a row, disregarding `ignored_columns`.

    `retained_keys` is the key set of the stored rows that have no incoming match and will not be deleted.
    Partitions are compared only by row count and the sums of the high and low halves of the 64-bit row hashes.
    """
    row_hash = hash_columns(
        [name for name in stored_df.columns if name not in ignored_columns]
    ).alias("digest")
    old_hashes_df = rows_outside_set(
        stored_df.select(key, partition, row_hash, F.lit(-1).alias("sign")),
        retained_keys,
        key,
    )
    hashes_df = old_hashes_df.union(
        incoming_df.select(key, partition, row_hash, F.lit(1))
    )
    terms = (
        "sign",
        "sign * shiftright(digest, 32)",
        "sign * shiftright(shiftleft(digest, 32), 32)",
    )
    diff_df = hashes_df.groupBy(partition).agg(
        F.expr(" OR ".join(f"sum({term}) != 0" for term in terms)).alias("differs")
    )
    return {
        value
        for (value,) in diff_df.filter("differs")
        .selectExpr(f"CAST({partition} AS STRING)")
        .collect()
    }


def replace_rows(
    stored_df: DataFrame, replacements_df: DataFrame, key: str
) -> DataFrame:
    """Upsert whole rows by key. `stored_df` is not shuffled if the replacement keys can be broadcast."""
    return stored_df.join(replacements_df.select(key), key, "left_anti").unionByName(
        replacements_df.select(stored_df.columns)
    )
