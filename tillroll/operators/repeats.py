"""Find the few rows with duplicate keys in a large table without shuffling the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizes import fits_broadcast
from tillroll.session import Save, keep

MAYBE_DUPLICATE = "is_doubtful"


def split_duplicate_candidates(
    df: DataFrame,
    key: str,
    within: Sequence[str] = (),
    save: Save = keep,
    reused: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `key` is known to be unique and duplicate candidates.

    No rows are shuffled if the candidate keys can be broadcast; otherwise the split takes one join. With
    `reused`, expensive intermediate results are materialized. All rows of a small table are candidates.
    """
    if fits_broadcast(df):
        return df.limit(0), df
    candidate_keys_df = save(find_possible_duplicate_keys(df, key, within))
    needs_shuffle = not fits_broadcast(candidate_keys_df)
    flagged_df = _flag_duplicate_candidates(
        df, candidate_keys_df, key, within, needs_shuffle
    )
    if reused and needs_shuffle:
        flagged_df = save(flagged_df, split_by=MAYBE_DUPLICATE)
        return flagged_df.filter(f"{MAYBE_DUPLICATE} = 0").drop(
            MAYBE_DUPLICATE
        ), flagged_df.filter(f"{MAYBE_DUPLICATE} = 1").drop(MAYBE_DUPLICATE)
    unique_df = (
        df.dropna(subset=[key, *within])
        .join(candidate_keys_df, [key, *within], "left_anti")
        .select(df.columns)
    )
    candidates_df = flagged_df.filter(f"{MAYBE_DUPLICATE} = 1").drop(MAYBE_DUPLICATE)
    return unique_df, save(candidates_df) if reused else candidates_df


def _flag_duplicate_candidates(
    df: DataFrame,
    candidate_keys_df: DataFrame,
    key: str,
    within: Sequence[str],
    needs_shuffle: bool,
) -> DataFrame:
    """Flag rows with candidate keys. Rows with null keys are always flagged, so can join on a row hash to avoid skew.

    Hashing forces Spark to evaluate every column of every row, so it is used only if `needs_shuffle` is set.
    """
    prefixed_df = candidate_keys_df.toDF(
        *(f"suspect_{name}" for name in candidate_keys_df.columns)
    )
    join_key = F.coalesce(key, F.xxhash64(*df.columns)) if needs_shuffle else F.col(key)
    join_conditions = [join_key == F.col(f"suspect_{key}")]
    join_conditions += [F.col(name) == F.col(f"suspect_{name}") for name in within]
    flag_conditions = [
        f"suspect_{key} IS NOT NULL",
        *(f"{name} IS NULL" for name in (key, *within)),
    ]
    return df.join(prefixed_df, join_conditions, "left").selectExpr(
        *df.columns, f"INT({' OR '.join(flag_conditions)}) AS {MAYBE_DUPLICATE}"
    )


def find_possible_duplicate_keys(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return every null or duplicate key per `within` group, with occasional false positives from the same block.

    IDs are dense, so aggregating them into bitmaps of 64 leaves very little to shuffle. A block has one
    row for each ID in `seen`, and at least one more for each ID that occurs an `even` number of times.
    If that matches its row count, only the IDs in `even` are duplicated. Otherwise all its IDs are candidates.
    """
    bit_sql = f"shiftleft(1L, INT({key} & 63))"
    blocks_df = df.groupBy(F.expr(f"shiftright({key}, 6) AS block"), *within).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"bit_or({bit_sql}) AS seen"),
        F.expr(f"bit_or({bit_sql}) & ~bit_xor({bit_sql}) AS even"),
    )
    candidate_bits = F.expr(
        "CASE WHEN block IS NULL THEN 1L WHEN row_count = bit_count(seen) + bit_count(even) THEN even ELSE seen END"
    )
    return (
        blocks_df.withColumn("suspects", candidate_bits)
        .filter("suspects != 0")
        .withColumn("place", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(suspects, place) = 1")
        .selectExpr(f"shiftleft(block, 6) + place AS {key}", *within)
    )
