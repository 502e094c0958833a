"""Reference SQL queries for validating job and report results against a second engine.

Each package stores its queries in `sql/`, written in DuckDB's dialect against views named after the raw
tables. They are naive implementations of the business rules and share no code with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_reference_sql(name: str) -> str:
    """Return the named reference query with its dependencies included as CTEs."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each reference query that `query` depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in SQL_FILES and name not in dependencies:
                statement = SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(statement)
                dependencies[name] = statement

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{statement})"
        for name, statement in {**dependencies, "result": f"{query}\n"}.items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM result"
