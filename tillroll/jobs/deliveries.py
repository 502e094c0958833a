"""Exactly-once processing of deliveries per table. A delivery is the set of rows sharing a `load_ts`."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import time_sql
from tillroll.model.table import Table
from tillroll.operators.screening import REJECT_REASON
from tillroll.sources.warehouse import Metadata, Warehouse

# Maximum deliveries per batch when processing a backlog. The table is rewritten once per batch,
# and this also caps the number of rows per key in one merge.
DELIVERIES_PER_WRITE = 16


@dataclass(frozen=True)
class PendingBatch:
    """A batch of deliveries not yet applied to a table, and the bookmark to commit with them."""

    times: Sequence[datetime]
    progress: Metadata

    def among(self, rows: DataFrame) -> DataFrame:
        return delivered_at(rows, self.times)


def delivered_at(rows: DataFrame, times: Sequence[datetime]) -> DataFrame:
    return rows.filter(f"load_ts IN ({', '.join(map(time_sql, times))})")


def as_late(rows: DataFrame) -> DataFrame:
    """Set the reject reason for rows that arrived after their own delivery, or a newer full snapshot, was applied."""
    return rows.withColumn(REJECT_REASON, F.lit("late_delivery"))


def list_delivery_times(rows: DataFrame) -> list[datetime]:
    """Return the distinct delivery times in ascending order. Collects one row per delivery to the driver."""
    return sorted(load_ts for (load_ts,) in rows.select("load_ts").distinct().collect())


def get_processed_deliveries(warehouse: Warehouse, table: Table) -> set[datetime]:
    return set(
        map(
            datetime.fromisoformat,
            warehouse.latest(table).progress.get("deliveries", ()),
        )
    )


def get_latest_delivery(warehouse: Warehouse, table: Table) -> datetime:
    return max(get_processed_deliveries(warehouse, table), default=datetime.min)


def make_bookmark(times: Collection[datetime]) -> Metadata:
    return {"deliveries": [load_ts.isoformat() for load_ts in sorted(times)]}


def iter_pending_batches(
    warehouse: Warehouse,
    table: Table,
    times: Collection[datetime],
    per_write: int = DELIVERIES_PER_WRITE,
) -> Iterator[PendingBatch]:
    """Yield batches of deliveries not yet applied to the table, oldest first."""
    processed_times = get_processed_deliveries(warehouse, table)
    for batch_times in batched(sorted(set(times) - processed_times), per_write):
        processed_times.update(batch_times)
        yield PendingBatch(batch_times, make_bookmark(processed_times))


def set_aside(
    warehouse: Warehouse,
    rejects: Table,
    rejected: Callable[[], DataFrame],
    times: Collection[datetime],
) -> None:
    """Append the given deliveries' rejected rows to `rejects`, skipping deliveries an earlier attempt wrote."""
    for batch in iter_pending_batches(warehouse, rejects, times, len(times)):
        warehouse.tidy(rejects)
        warehouse.append(rejects, batch.among(rejected()), progress=batch.progress)
