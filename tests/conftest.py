"""Shared pytest fixtures: a single Spark session and the extracts used by multiple test modules."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_dirty_extract
from tests.rows import write_extract
from tests.support import stoppable_writes
from tillroll.session import CHECKPOINT_SETTING, build_session
from tillroll.sources.warehouse import Warehouse


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Reorder tests to start concurrent jobs first and check them last, so other tests run in the meantime."""
    concurrent_tests = [test for test in items if "result" in test.fixturenames]
    first_test_by_module = {test.module: test for test in reversed(concurrent_tests)}
    items.sort(
        key=lambda test: (
            test is not first_test_by_module.get(test.module),
            test in concurrent_tests,
        )
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        CHECKPOINT_SETTING: str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The tests run thousands of tiny jobs, which don't benefit from large buffers or the slower C2 JIT compiler.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with stoppable_writes():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder of the sample extracts")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.001"),
        "awkward": write_dirty_extract(tmp_path_factory.mktemp("awkward")),
        "empty": write_extract(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def result(request: pytest.FixtureRequest, results: dict):
    """Return the result of this test's job, which the module's `results` fixture runs via `side_by_side`."""
    return results[request.node.nodeid].result()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def source(tmp_path: Path) -> Path:
    """Return the directory where a test writes its own extract."""
    return tmp_path / "source"
