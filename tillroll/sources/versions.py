"""Table version metadata and the SQL for catalog views that expose a version with role-based masking."""

from __future__ import annotations

from dataclasses import dataclass, field
from string import Formatter
from typing import Any

from pyspark.sql.types import StructType

from tillroll.governance.masking import get_column_masks
from tillroll.model.tags import PII

# The catalog view property that stores the result of `build_view_signature`.
VERSION_PROPERTY = "tillroll.version"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table or view.

    `progress` holds load bookmarks and carries over to later versions; `details` applies only to this
    commit. `annotations` holds manually set comments and tags, keyed by column ('' for the table itself).
    """

    number: int = 0
    comment: str = ""
    tags: dict[str, str] = field(default_factory=dict)
    fields: list[dict] = field(default_factory=list)
    sql: str | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    rows_written: int = 0
    progress: dict[str, Any] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)
    annotations: dict[str, dict[str, str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"type": "struct", "fields": self.fields})

    @property
    def inputs(self) -> list[str]:
        """The names of a view's upstream tables."""
        return [name for _, name, _, _ in Formatter().parse(self.sql or "") if name]

    @property
    def all_tags(self) -> list[tuple[str | None, str, str]]:
        """All tags as (column, tag, value); the column is None for table-level tags."""
        column_tags = [
            (column.name, PII, column.metadata[PII])
            for column in self.schema
            if PII in column.metadata
        ]
        return [(None, name, value) for name, value in self.tags.items()] + column_tags


def build_view_signature(version: TableVersion, table_uri: str, role: str) -> str:
    """Return a signature of a view's version, location and role. A view whose signature matches needs no refresh."""
    return f"version {version.number} of {table_uri} for {role}"


def build_catalog_view_sql(
    database: str, name: str, version: TableVersion, table_uri: str, role: str
) -> str:
    """Return the DDL for the view `database.name` over a version stored at `table_uri`, masked for `role`."""
    schema = version.schema
    masks = get_column_masks(schema, role)
    column_defs = (
        f"`{column.name}` COMMENT {_quote_sql_literal(column.metadata['comment'])}"
        for column in schema
    )
    select_exprs = (
        f"CAST({masks.get(column.name, f'`{column.name}`')} AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    properties = {
        f"{column}.{tag}" if column else tag: value
        for column, tag, value in version.all_tags
    }
    properties[VERSION_PROPERTY] = build_view_signature(version, table_uri, role)
    qualified_names = {table: f"{database}.{table}" for table in version.inputs}
    return f"""
        CREATE OR REPLACE VIEW {database}.{name} ({", ".join(column_defs)}) COMMENT {_quote_sql_literal(version.comment)}
        TBLPROPERTIES ({", ".join(f"{_quote_sql_literal(key)} = {_quote_sql_literal(value)}" for key, value in properties.items())})
        AS SELECT {", ".join(select_exprs)}
        FROM ({version.sql.format(**qualified_names) if version.sql else _build_parquet_scan_sql(table_uri, version)})"""


def _build_parquet_scan_sql(table_uri: str, version: TableVersion) -> str:
    if not version.folders:
        return f"SELECT {', '.join(f'NULL AS `{name}`' for name in version.schema.names)} WHERE false"
    options = (
        f" WITH (basePath = {_quote_sql_literal(table_uri)})"
        if version.partition_by
        else ""
    )
    return (
        f"SELECT * FROM parquet.`{table_uri}/{{{','.join(version.folders)}}}`{options}"
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
