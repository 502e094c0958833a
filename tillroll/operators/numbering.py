"""Generate gapless surrogate keys without moving all rows to a single partition."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered within up to this many buckets per batch, each small enough for one task to sort.
BUCKETS = 8192


def number_rows(
    df: DataFrame,
    id_column: str,
    key: str,
    batch_column: str,
    after: Column | int = 0,
    in_key_order: bool = False,
) -> DataFrame:
    """Add sequential IDs as `id_column`, starting at `after` + 1, in ascending order of `batch_column`.

    `key` must be unique within a batch. A batch's rows are numbered in an arbitrary but deterministic
    order, or by key with `in_key_order`, which costs an extra pass. IDs depend only on row values, not
    on partitioning, so a retried task assigns the same IDs.

    Only the bucket counts, at most BUCKETS rows per batch, pass through a single task and are broadcast.
    """
    bucketed_df = (
        _with_range_buckets(df, key) if in_key_order else _with_hash_buckets(df, key)
    )
    bucket_keys = [batch_column, "_bucket"]
    preceding_window = Window.orderBy(*bucket_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (preceding_count + after).alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(key))
    numbered_df = bucketed_df.withColumn("_place", row_number).join(
        F.broadcast(offsets_df), bucket_keys
    )
    return numbered_df.selectExpr(f"_offset + _place AS {id_column}", *df.columns)


def max_row_number(df: DataFrame, id_column: str) -> Column:
    """Return a scalar subquery for the highest ID, or 0 if there is none, to pass to `number_rows` as `after`."""
    return df.selectExpr(f"coalesce(max({id_column}), 0)").scalar()


def _with_hash_buckets(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_bucket", F.expr(f"pmod(xxhash64({key}), {BUCKETS})"))


def _with_range_buckets(df: DataFrame, key: str) -> DataFrame:
    """Bucket a numeric key by quantile, so that buckets are balanced regardless of the key distribution."""
    num_buckets = min(
        BUCKETS, 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    quantiles = df.approxQuantile(
        key, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    return Bucketizer(splits=splits, inputCol=key, outputCol="_bucket").transform(df)
