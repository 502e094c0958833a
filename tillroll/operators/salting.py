"""Salt hot join keys to distribute their rows across tasks.

Sampling determines only which keys are salted and into how many buckets. Each matching pair of rows
is still joined exactly once, so the join result does not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizes import fits_broadcast

SALT_COLUMN = "_salt"

SAMPLE_FRACTION = 0.01

# With fewer sampled rows than this, a key's frequency cannot be estimated reliably.
MIN_SAMPLED_ROWS = 20

# Only the hottest keys are salted; adaptive query execution handles the rest.
MAX_SALTED_KEYS = 64

# Salt buckets are this many times smaller than an average partition, so that they distribute evenly.
SALT_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each hot key. Rows are assigned to buckets by hashing the `unique` column."""

    slices: Mapping[int | None, int]
    unique: str

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(
            SALT_COLUMN, F.expr(f"pmod(hash({self.unique}), {self._slices_sql(key)})")
        )

    def repeat(self, lookup_df: DataFrame, key: str) -> DataFrame:
        return lookup_df.withColumn(
            SALT_COLUMN, F.expr(f"explode(sequence(0, {self._slices_sql(key)} - 1))")
        )

    def _slices_sql(self, key: str) -> str:
        cases = (
            f"WHEN {key} <=> {'NULL' if hot_key is None else hot_key} THEN {count}"
            for hot_key, count in self.slices.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"


def plan_salt(df: DataFrame, key: str, unique_column: str) -> SaltPlan | None:
    """Plan salting for the values of an integer `key`, including null, that each exceed an average shuffle partition.

    Unless `df` is small, its key column is scanned eagerly, so pass a table rather than the result of a shuffle.
    """
    return plan_salts(df, [key], unique_column)[0]


def plan_salts(
    df: DataFrame, keys: Sequence[str], unique_column: str
) -> list[SaltPlan | None]:
    """Return the `plan_salt` result for each key column, using a single sample."""
    if fits_broadcast(df):
        return [None] * len(keys)
    sample_df = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=1)
        .select(F.posexplode(F.array(*keys)).alias("key", "value"))
    )
    counts_df = sample_df.groupingSets([["key", "value"], []], "key", "value").agg(
        F.count("*").alias("sampled")
    )
    top_counts = counts_df.orderBy(F.desc("sampled")).take(
        MAX_SALTED_KEYS * len(keys) + 1
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (
        max((row.sampled for row in top_counts), default=0) / len(keys) / num_partitions
    )
    bucket_counts: list[dict] = [{} for _ in keys]
    for key_index, value, sample_count in top_counts:
        if key_index is not None and sample_count > max(
            rows_per_partition, MIN_SAMPLED_ROWS
        ):
            bucket_counts[key_index][value] = math.ceil(
                SALT_BUCKETS_PER_PARTITION * sample_count / rows_per_partition
            )
    return [
        SaltPlan(counts, unique_column) if counts else None for counts in bucket_counts
    ]
