"""Helpers for collecting results, comparing them with DuckDB and injecting write failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll.crosscheck import get_reference_sql
from tillroll.model.table import Table
from tillroll.sources.folder import Folder
from tillroll.sources.warehouse import Warehouse

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

_publish = Folder.publish_text
_writes_until_failure: dict[str, int] = {}


def connect(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each raw table in an extract folder."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(source).glob("raw_*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual: DataFrame, source: str | Path, query_name: str) -> None:
    """Assert that `actual` matches the result of the named reference query on the same extract."""
    assert_same_rows(actual, connect(source).sql(get_reference_sql(query_name)))


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared to 12 significant digits."""
    actual_types = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    expected_types = list(zip(expected.columns, map(str, expected.types)))
    assert actual_types == expected_types, [
        pair for pair in zip(actual_types, expected_types) if pair[0] != pair[1]
    ]
    actual_rows = _count_normalised_rows(actual.collect())
    expected_rows = _count_normalised_rows(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples with nulls last, or as scalars if a single column or expression is given."""
    collected = (rows.selectExpr(*columns) if columns else rows).collect()
    sorted_rows = sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stoppable_writes() -> Iterator[None]:
    """Patch `Folder.publish_text` so that `stopped_before` can inject write failures. Safe to nest."""

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        table_path = folder.path(name.partition("/")[0])
        if table_path in _writes_until_failure:
            if not _writes_until_failure[table_path]:
                raise InterruptedError("stopped by the test")
            _writes_until_failure[table_path] -= 1
        _publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield


@contextmanager
def stopped_before(
    warehouse: Warehouse, table: Table, after_writes: int = 0
) -> Iterator[None]:
    """Inject a failure between writing and publishing the files for `table`, and assert that the block raises."""
    _writes_until_failure[warehouse.folder.path(table.name)] = after_writes
    with pytest.raises(Exception, match="stopped by the test"):
        yield
    del _writes_until_failure[warehouse.folder.path(table.name)]


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, module: str, run: Callable, workers: int
) -> Iterator[dict]:
    """Call `run(spark, **params)` concurrently for each selected test in `module` that uses the `result` fixture.

    Jobs over a few rows leave most cores idle, so running them concurrently makes the suite much faster.
    They share a separate SparkSession, which isolates them from config changes made by other tests.
    """
    spark = request.getfixturevalue("spark").newSession()
    tests = [
        test
        for test in request.session.items
        if test.module.__name__ == module and "result" in test.fixturenames
    ]
    with ThreadPoolExecutor(workers) as pool:
        yield {
            test.nodeid: pool.submit(run, spark, **test.callspec.params)
            for test in tests
        }
        pool.shutdown(cancel_futures=True)


def _count_normalised_rows(rows: list) -> Counter:
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
