"""Run a layer's loads concurrently and record each result in the run log."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tillroll.model.reporting import LOAD_RUNS
from tillroll.session import create_local_dataframe
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class LoadTask:
    """An action that returns the number of rows written, and the names of the loads that must succeed first."""

    name: str
    action: Callable[[], int]
    after: Sequence[str] = ()


@dataclass(frozen=True)
class LoadResult:
    name: str
    state: str
    row_count: int | None = None
    error: str | None = None
    seconds: float | None = None


class RunFailedError(RuntimeError):
    """Raised when any load in a run fails. `outcomes` holds the result of every load."""

    def __init__(self, outcomes: Sequence[LoadResult]):
        super().__init__(
            "; ".join(
                f"{result.name}: {result.error}"
                for result in outcomes
                if result.state == FAILED
            )
        )
        self.outcomes = outcomes


def chain_layers(*layers: Sequence[LoadTask]) -> list[LoadTask]:
    """Chain layers of loads so that each starts only after the entire previous layer has succeeded."""
    return [
        replace(
            load, after=(*load.after, *(upstream.name for upstream in previous_layer))
        )
        for previous_layer, layer in zip(((), *layers), layers)
        for load in layer
    ]


def run_loads(
    warehouse: Warehouse, loads: Sequence[LoadTask], run_time: datetime
) -> DataFrame:
    """Run `loads`, which must be in dependency order, and return the rows appended to load_runs.

    A failure skips only its downstream loads. `RunFailedError` is raised after all results are recorded.
    """
    futures: dict[str, Future[LoadResult]] = {}
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        for load in loads:
            thread_target = inheritable_thread_target(warehouse.spark)(_try_load)
            futures[load.name] = pool.submit(
                thread_target, load, [futures[name] for name in load.after]
            )
    outcomes = [future.result() for future in futures.values()]

    run_number = warehouse.latest(LOAD_RUNS).progress.get("runs", 0) + 1
    log_rows = [(run_number, run_time, *astuple(result)) for result in outcomes]
    log_df = create_local_dataframe(warehouse.spark, log_rows, LOAD_RUNS.schema)
    warehouse.tidy(LOAD_RUNS)
    warehouse.append(LOAD_RUNS, log_df.coalesce(1), progress={"runs": run_number})
    if warehouse.is_shared:
        # Each write already refreshes its own view; this repairs views left stale by an interrupted run.
        warehouse.refresh_views(*warehouse.table_names())
    if any(result.state == FAILED for result in outcomes):
        raise RunFailedError(outcomes)
    return log_df


def _try_load(
    load: LoadTask, prerequisites: Sequence[Future[LoadResult]]
) -> LoadResult:
    unmet = [
        future.result().name
        for future in prerequisites
        if future.result().state != SUCCEEDED
    ]
    if unmet:
        return LoadResult(
            load.name, SKIPPED, error=f"{', '.join(unmet)} did not succeed"
        )
    start = time.monotonic()
    try:
        result = LoadResult(load.name, SUCCEEDED, load.action())
    except Exception as error:
        logger.exception("%s failed", load.name)
        result = LoadResult(load.name, FAILED, error=f"{type(error).__name__}: {error}")
    return replace(result, seconds=round(time.monotonic() - start, 3))
