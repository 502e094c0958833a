"""Micro-batch stream processing with exactly-once writes.

Spark replays an interrupted micro-batch. Each table commits its last processed batch ID atomically
with the data, so a replay skips the tables that already committed the batch and writes the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model.table import Table
from tillroll.operators.arrivals import Arrivals
from tillroll.session import scratch
from tillroll.sources.warehouse import Metadata, Warehouse, get_partition_values


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval. With an `interval`, the stream runs until stopped."""

    bytes_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a named stream, with idempotent writes to a warehouse."""

    warehouse: Warehouse
    stream: str
    number: int

    @property
    def progress(self) -> Metadata:
        """The bookmark to commit with this batch's final write to a table."""
        return {self.stream: self.number}

    def is_due(self, table: Table) -> bool:
        return self.warehouse.latest(table).progress.get(self.stream, -1) < self.number

    def append(self, table: Table, df: DataFrame) -> None:
        if self.is_due(table):
            self.warehouse.tidy(table)
            self.warehouse.append(table, df, progress=self.progress)

    def remember(self, table: Table, df: DataFrame) -> Arrivals:
        """Append `df` to a state table and return the stored rows, split into this batch and previous batches."""
        self.append(table, df.withColumn("_batch", F.lit(self.number)))
        state_df = self.warehouse.read(table)
        previous_df = (
            state_df.filter(f"_batch < {self.number}") if self.number else None
        )
        return Arrivals(
            state_df.filter(f"_batch = {self.number}").drop("_batch"),
            previous_df,
            self.number,
        )

    def add_to_totals(
        self,
        table: Table,
        increments_df: DataFrame,
        keys: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Add the non-key columns of `increments_df` to the table's running totals by `keys`, then apply `finish`.

        For a partitioned table, only the affected partitions are read and overwritten.
        """
        if not self.is_due(table):
            return
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in keys
        ]
        with scratch(self.warehouse.spark) as materialize:
            affected_partitions = None
            if table.partition_by and self.warehouse.has_rows(table):
                increments_df = materialize(
                    increments_df.groupBy(*keys).agg(*sum_exprs)
                )
                affected_partitions = get_partition_values(increments_df, table)
            existing_df = self.warehouse.read(table, affected_partitions).select(
                increments_df.columns
            )
            totals_df = finish(
                existing_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs)
            )
            self.warehouse.replace(
                table, totals_df, partitions=affected_partitions, progress=self.progress
            )


def run_stream(
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], object],
    warehouse: Warehouse,
    tables: Sequence[Table],
    pace: Pace,
) -> None:
    """Create `tables` and call `batch_handler` on each micro-batch. The checkpoint is stored in the warehouse."""
    for table in tables:
        warehouse.create(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, Batch(warehouse, name, batch_id))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(
        checkpointLocation=warehouse.folder.path(f"_checkpoints/{name}")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
