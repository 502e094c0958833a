"""Skew-resistant many-to-one joins that avoid processing a hot key in a single task.

None of them forces a broadcast: Spark broadcasts a side whose measured or estimated size is within
the session's threshold, and shuffles otherwise. A shuffle join is salted if a `SaltPlan` is given,
and adaptive query execution (AQE) can split oversized partitions either way.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.salting import SALT_COLUMN, SaltPlan

# Maximum number of key ranges that `filter_by_key_ranges` pushes down to the Parquet reader.
KEY_RANGES = 32

# Ranges are built from at most KEY_BLOCKS key blocks. BLOCK_BITS lists the block widths to try, as powers of two.
KEY_BLOCKS = 20_000
BLOCK_BITS = (6, 10, 14, 18, 24, 32, 42, 52)


def allow_skew_split(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a plan that lets AQE split a skewed join on `key`.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. A side
    already grouped by the key would reuse its partitioning, unless the key is a new expression.
    """
    return df.withColumn(key, F.expr(f"greatest({key}, {key})"))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    salt: SaltPlan | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup table with one or a few rows per key."""
    if salt:
        return (
            salt.scatter(df, key)
            .join(salt.repeat(lookup_df, key), [key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )
    # Wrap the output too: Spark won't split a join if a downstream step relies on its partitioning by the key.
    return allow_skew_split(df.join(allow_skew_split(lookup_df, key), key, how), key)


def link(
    df: DataFrame, dimension_df: DataFrame, key: str, salt: SaltPlan | None = None
) -> DataFrame:
    """Left join a dimension's columns onto `df`.

    For unmatched rows these columns are null, including `key`; `source_<key>` preserves the original key.
    """
    source_key = f"source_{key}"
    return lookup(
        df.withColumnRenamed(key, source_key),
        dimension_df.selectExpr("*", f"{key} AS {source_key}"),
        source_key,
        salt=salt,
    )


def lookup_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_column: str,
    reach_back: bool = False,
) -> DataFrame:
    """As-of join each row to its key's latest version with `valid_from` at or before `time_column`.

    A null timestamp or an unknown key yields nulls. So does a timestamp before the key's first version,
    unless `reach_back` is set, in which case it matches the first version.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    is_backdated = (F.row_number().over(window) == 1) & reach_back
    intervals_df = versions_df.withColumns(
        {"reaches_back": is_backdated, "next_from": F.lead("valid_from").over(window)}
    )
    join_condition = F.expr(
        f"""given.{key} = span.{key} AND given.{time_column} IS NOT NULL
            AND (span.reaches_back OR span.valid_from <= given.{time_column})
            AND (span.next_from IS NULL OR given.{time_column} < span.next_from)"""
    )
    version_columns = [f"span.{name}" for name in versions_df.columns if name != key]
    return (
        df.alias("given")
        .join(allow_skew_split(intervals_df, key).alias("span"), join_condition, "left")
        .select("given.*", *version_columns)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to exactly the rows whose numeric `key` occurs in the smaller `keys_df`."""
    return lookup(
        filter_by_key_ranges(df, keys_df, key),
        keys_df.select(key).distinct(),
        key,
        "left_semi",
    )


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to ranges of a numeric `key` that cover `keys_df`; other keys in those ranges also pass.

    IDs increase over time, so a batch's keys fall in a few narrow ranges. Ranges are split at the widest
    gaps, so an outlier ID takes its own range instead of widening another. The filter lets the reader skip
    the rest of the table using min/max statistics. `keys_df` is evaluated eagerly.
    """
    blocks = _collect_key_blocks(keys_df.select(key).dropna(), key)
    if not blocks:
        return df.limit(0)
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: KEY_RANGES - 1]), len(blocks)]
    predicates = (
        f"({key} >= {blocks[start][0]} AND {key} <= {blocks[end - 1][1]})"
        for start, end in pairwise(splits)
    )
    return df.filter(" OR ".join(predicates))


def _collect_key_blocks(keys_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Collect each block's min and max key, using the smallest block width that yields at most KEY_BLOCKS blocks."""
    for bits in BLOCK_BITS:
        blocks_df = keys_df.groupBy(F.shiftright(key, bits).alias("block")).agg(
            F.min(key), F.max(key)
        )
        bounds = blocks_df.orderBy("block").drop("block").take(KEY_BLOCKS + 1)
        if len(bounds) <= KEY_BLOCKS:
            break
    return bounds
