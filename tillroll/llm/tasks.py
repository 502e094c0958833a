"""Running block-wise Python inside Spark tasks, and the working space that multi-step operators share."""

from __future__ import annotations

import ctypes
import io
import math
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.arrays import to_binary_array, get_bytes_and_sizes, runs, slices
from tillroll.llm.files import new_file
from tillroll.session import Save, new_scratch_path, scratch
from tillroll.sources.folder import Folder

Batches = Iterator[pa.RecordBatch]

# Text that a task works on at once. Its working arrays are some twenty times as large.
BLOCK_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def create_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Create a new folder and return its URI. By default it is a shared one that ends with the application."""
    created = Folder(spark, folder or new_scratch_path(spark, label))
    created.create(until_exit=folder is None)
    return created.uri()


def prepare_executors(spark: SparkSession) -> None:
    """Send the library's code to the executors, once, and have them hand Python two blocks of data at a time.

    Spark's default batches are eight times as large and are held several times over. A size that the session
    has set itself is left alone.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, int(1.9 * BLOCK_BYTES))
    package = Path(__file__).parents[1]
    with _prepare_lock:
        # A library that is no folder was submitted as an archive, which the executors have too.
        if spark.sparkContext not in _prepared_contexts and package.is_dir():
            path = (
                f"{create_output_folder(spark, None, 'code')}/{package.name}-code.zip"
            )
            with new_file(path) as file:
                file.write(_zip_package(package))
            spark.sparkContext.addPyFile(path)
            _prepared_contexts.add(spark.sparkContext)


def _zip_package(package: Path) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    return content.getvalue()


def map_batches(
    rows: DataFrame, work: Callable[..., Batches], schema: str, *arguments: object
) -> DataFrame:
    """Apply `work(batches, *arguments)` to each partition."""
    prepare_executors(rows.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from work(batches, *arguments)
        _release_memory()

    apply.__name__ = work.__name__
    return rows.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Give freed memory back to the system. Workers outlive their tasks, and their allocators would keep it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[..., Batches],
    schema: str,
    *arguments: object,
) -> DataFrame:
    """Like `map_batches`, with each key's rows brought together for `groups` to stream."""
    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), work, schema, *arguments
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that saves temporary tables, and free each step's shuffle files once it is written."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch(spark) as save:
            yield save
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def partition_count(total: float | None, each: float) -> int:
    return max(1, math.ceil((total or 0) / each))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Batches:
    """Cut batches so that `column` holds at most `limit` bytes in each, or a single larger value."""
    for batch in batches:
        for part in slices(get_bytes_and_sizes(batch[column])[1] + 1, limit):
            yield batch[part]


def coalesce_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Batches:
    """Join small batches until each holds at least `limit` bytes."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Stream the groups of a partition that is sorted by an integer key, without holding a whole group."""
    pieces = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(*runs(batch[key].to_numpy()))
    )
    return groupby(pieces, lambda piece: piece[key][0].as_py())


def to_shards(entries: np.ndarray, hashes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack fixed-size records into one row of (`shard`, `entries`) per shard, which shuffles faster than a row each."""
    shard = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    starts, sizes = runs(shard[order])
    content = to_binary_array(
        np.asarray(entries)[order].view(np.uint8), sizes * entries.itemsize
    )
    return pa.record_batch(
        {"shard": shard[order[starts]].astype(np.int64), "entries": content}
    )


def from_shards(batches: Batches, record: np.dtype) -> Iterator[np.ndarray]:
    """Undo `to_shards` in a partition that is sorted by shard: yield all records of one shard at a time."""
    for _, pieces in iter_groups(batches, "shard"):
        yield np.concatenate(
            [get_bytes_and_sizes(piece["entries"])[0] for piece in pieces]
        ).view(record)
