"""Key validation and deduplication for sources that do not enforce primary keys.

Identical rows are deduplicated using null-safe equality. Rows with a null key are rejected, as are
all rows of a key with conflicting values, because there is no way to tell which one is correct.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.repeats import split_duplicate_candidates
from tillroll.session import Save, keep

REJECT_REASON = "reject_reason"
NULL_KEY = "null_key"
CONFLICT = "conflict"


def validate_keys(
    rows: DataFrame,
    key: str,
    within: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per key with a `reject_reason` column, which is null if the row is valid.

    Keys are validated separately for each value of the `within` columns. `measures` adds aggregates
    over all rows of the key.

    A key's rows are identical if and only if their min equals their max. Both are partially aggregated
    before the shuffle, so even a key that covers a third of the table emits only one row per task.
    """
    group_columns = [key, *within]
    measures = measures or {}
    value_struct = F.expr(
        f"struct({', '.join(name for name in rows.columns if name not in group_columns)})"
    )
    min_max_df = rows.groupBy(*group_columns).agg(
        F.min(value_struct).alias("lowest"),
        F.max(value_struct).alias("highest"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    reason_sql = f"CASE WHEN {key} IS NULL THEN '{NULL_KEY}' WHEN lowest != highest THEN '{CONFLICT}' END AS {REJECT_REASON}"
    return min_max_df.selectExpr(*group_columns, "lowest.*", *measures, reason_sql)


def validate_table_keys(
    rows: DataFrame, key: str, within: Sequence[str] = (), save: Save = keep
) -> DataFrame:
    """Return the same result as `validate_keys` for an integer key, comparing only the duplicate candidates."""
    unique_df, candidates_df = split_duplicate_candidates(rows, key, within, save)
    return validate_keys(candidates_df, key, within).unionByName(
        unique_df, allowMissingColumns=True
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed key validation."""
    return validated_df.filter(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)


def get_valid_rows(rows: DataFrame, key: str, save: Save = keep) -> DataFrame:
    """Return one row for each non-null key whose rows are all identical."""
    return accepted(
        validate_table_keys(rows.filter(f"{key} IS NOT NULL"), key, save=save)
    )


class KeyValidation:
    """Reusable key validation results for a table. Intermediate results that need a shuffle are materialized."""

    def __init__(
        self, rows: DataFrame, key: str, save: Save, within: Sequence[str] = ()
    ):
        unique_df, self._doubtful = split_duplicate_candidates(
            rows, key, within, save, reused=True
        )
        validated_df = save(validate_keys(self._doubtful, key, within))
        self.verdicts = validated_df.unionByName(unique_df, allowMissingColumns=True)
        self.usable = accepted(self.verdicts)
        self._conflicts = validated_df.filter(f"{REJECT_REASON} = '{CONFLICT}'").select(
            key, *within
        )
        self._key = key

    def rejected(self) -> DataFrame:
        """Return every row with a rejected key, along with its `reject_reason`."""
        null_key_df = self._doubtful.filter(f"{self._key} IS NULL").withColumn(
            REJECT_REASON, F.lit(NULL_KEY)
        )
        conflicting_df = self._doubtful.join(
            self._conflicts, self._conflicts.columns, "left_semi"
        )
        return null_key_df.unionByName(
            conflicting_df.withColumn(REJECT_REASON, F.lit(CONFLICT))
        )
