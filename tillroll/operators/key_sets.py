"""Sets of integer keys, stored as one bitmap row per block of 64 keys.

Membership is exact for any keys. For dense IDs a set is dozens of times smaller than a list of keys, so a
materialized set can be broadcast and the table it filters is not shuffled. Null is never a member of a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import allow_skew_split
from tillroll.operators.sizes import fits_broadcast


def build_key_set(
    rows: DataFrame, key: str, unless_in: DataFrame | None = None
) -> DataFrame:
    """Build a bitmap set of the keys in `rows`, excluding any that occur in `unless_in`."""
    block_sql = f"shiftright({key}, 6) AS _block"
    bit_sql = f"shiftleft(1L, INT({key} & 63))"
    bits_df = rows.selectExpr(block_sql, f"{bit_sql} AS present", "0L AS excluded")
    if unless_in is not None:
        bits_df = bits_df.union(unless_in.selectExpr(block_sql, "0L", bit_sql))
    blocks = bits_df.filter("_block IS NOT NULL").groupBy("_block")
    return blocks.agg(F.expr("bit_or(present) & ~bit_or(excluded) AS _bits")).filter(
        "_bits != 0"
    )


def filter_by_key_set(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return _join_key_set(rows.filter(f"{key} IS NOT NULL"), keys, key, "left_semi")


def rows_in_set_or_keyless(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in the set or null, in one scan if the set can be broadcast."""
    if fits_broadcast(keys):
        return (
            _join_key_set(rows, keys, key, "left")
            .filter(f"_block IS NOT NULL OR {key} IS NULL")
            .select(rows.columns)
        )
    return filter_by_key_set(rows, keys, key).union(rows.filter(f"{key} IS NULL"))


def rows_outside_set(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in the set. Rows with null keys bypass any shuffle to avoid skew."""
    if fits_broadcast(keys):
        return _join_key_set(rows, keys, key, "left_anti")
    return _join_key_set(
        rows.filter(f"{key} IS NOT NULL"), keys, key, "left_anti"
    ).union(rows.filter(f"{key} IS NULL"))


def _join_key_set(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    is_member = F.expr(
        f"shiftright({key}, 6) = _block AND getbit(_bits, INT({key} & 63)) = 1"
    )
    return rows.join(allow_skew_split(keys, "_block"), is_member, how)
