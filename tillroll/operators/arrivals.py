"""Incremental input split into new rows and historical rows for lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.operators.joins import filter_by_keys
from tillroll.session import Save


@dataclass(frozen=True)
class Arrivals:
    """An incremental batch and its history. `earlier` is None on the first run, which skips all lookups.

    `number` is 0 on the first run, increases with each increment and is unchanged when one is rerun.
    """

    new: DataFrame
    earlier: DataFrame | None = None
    number: int = 0

    def recall(self, keys_df: DataFrame, key: str, save: Save) -> DataFrame:
        """Return the historical rows whose `key` appears in `keys_df`, with the same columns as `new`."""
        if self.earlier is None:
            return self.new.limit(0)
        return save(
            filter_by_keys(self.earlier, keys_df, key).selectExpr(*self.new.columns)
        )
