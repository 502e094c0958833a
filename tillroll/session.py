"""Spark helpers shared by all jobs: session setup, scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Protocol, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.folder import Folder

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


class Save(Protocol):
    """Materializes a DataFrame as a table, optionally partitioned by `split_by`, and reads it back."""

    def __call__(self, rows: DataFrame, split_by: str | None = None) -> DataFrame: ...


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which holds intermediate data and must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/tillroll/{prefix}-{uuid.uuid4().hex}"


def keep(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize `rows` under the checkpoint directory. The files are deleted when the application exits."""
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "kept"))
    folder.create(until_exit=True)
    return _write_and_read(folder, rows, split_by)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that materializes a DataFrame as a temporary table and reads it back.

    A materialized table survives executor loss, supports column pruning and has accurate size statistics for
    join planning. All temporary tables are deleted when the context exits.
    """
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    folder.create()
    try:
        yield partial(_write_and_read, folder)
    finally:
        folder.remove_if_created()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a static DataFrame within the context so that a stream does not recompute it for each micro-batch."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small local collection, such as job results, without using Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = list(rows)
    if not records:
        return spark.range(0).drop("id").to(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, map(list, zip(*records))))), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _write_and_read(
    folder: Folder, rows: DataFrame, split_by: str | None = None
) -> DataFrame:
    path = folder.path(uuid.uuid4().hex)
    rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
