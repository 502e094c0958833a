from __future__ import annotations

import pytest

from tests.llm.corpus import write_odd_tables, write_tables


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of corpus tables containing the smallest sample, edge-case rows, or no rows."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.001")
    write = write_odd_tables if request.param == "odd" else write_tables
    return write(tmp_path_factory.mktemp(request.param))
