"""A warehouse of versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so a write never modifies existing files. It writes to a new folder
and then commits a small JSON version file that lists the table's data folders, comments, tags and
load progress:

    <root>/<table>/write=v000007-3fa85f64/[<partition>=<date>/]part-*.parquet
    <root>/<table>/_versions/000007.json

Readers use the latest version. An interrupted job leaves an orphaned folder that is never read, and
because data and progress are committed together, a restart resumes exactly from the last commit.
Each table supports one writer at a time.

SQL users query the tables through catalog views, which are refreshed on each commit. `<root>/_shared/<database>`
stores the role that the views in that database are masked for.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.model.table import Table, View
from tillroll.model.tags import COST_CENTER, DEFAULT_COST_CENTER, validate_tag
from tillroll.session import new_scratch_path, create_local_dataframe
from tillroll.sources.folder import Folder
from tillroll.sources.versions import (
    VERSION_PROPERTY,
    TableVersion,
    build_catalog_view_sql,
    build_view_signature,
)

logger = logging.getLogger(__name__)

Metadata = Mapping[str, Any]
Partitions = Collection[str | None]

WRITE_COLUMN = "write"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# `tidy` compacts a table or partition whose folder count exceeds the threshold, aiming for the target file size.
COMPACTION_FOLDER_THRESHOLD = 8
TARGET_FILE_BYTES = 128 << 20

# A partition is written in blocks of this many consecutive keys.
KEYS_PER_FILE = 1 << 21

# Even at its fastest level, Zstandard compresses IDs, timestamps and amounts much better than Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


def get_partition_values(rows: DataFrame, table: Table) -> set[str | None]:
    """Return the distinct values of the table's partition column in `rows`, cast to strings."""
    return {
        value
        for (value,) in rows.select(F.col(table.partition_by).cast("string"))
        .distinct()
        .collect()
    }


def filter_to_partitions(
    rows: DataFrame, table: Table, partitions: Partitions
) -> DataFrame:
    """Filter `rows` to the given partitions of `table`."""
    values = [NULL_PARTITION if value is None else value for value in partitions]
    return rows.filter(
        F.coalesce(
            F.col(table.partition_by).cast("string"), F.lit(NULL_PARTITION)
        ).isin(values)
    )


class Warehouse:
    """Storage for the tables of all layers. `root` defaults to a new folder under the checkpoint directory.

    Tables that declare tags are also tagged with `cost_center` on write; if it is omitted, they keep their current one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        cost_center: str | None = None,
    ):
        self.spark = spark
        self.cost_center = cost_center
        self.root = str(root or new_scratch_path(spark, "warehouse"))
        self.folder = Folder(spark, self.root)
        self._versions_seen: dict[str, int] = {}
        self._own_folders: dict[str, Folder] = {}

    @property
    def is_shared(self) -> bool:
        return bool(self._shares())

    def table_names(self) -> list[str]:
        return [name for name in self.folder.names("*") if self.exists(name)]

    def exists(self, table: Table | str) -> bool:
        return self._version_count(table) > 0

    def has_rows(self, table: Table) -> bool:
        return bool(self.latest(table).folders)

    def latest(self, table: Table | str) -> TableVersion:
        """Return the current version; its number is 0 if the table has never been written."""
        version_number = self._version_count(table)
        return (
            self._version(table, version_number) if version_number else TableVersion()
        )

    def history(
        self, table: Table | str, after: int = 0, newest_first: bool = False
    ) -> Iterator[TableVersion]:
        numbers = range(after + 1, self._version_count(table) + 1)
        return (
            self._version(table, number)
            for number in (reversed(numbers) if newest_first else numbers)
        )

    def declared(self, name: str) -> Table:
        """Return a stored table's definition, including its comments and tags."""
        version = self.latest(name)
        return Table(
            name,
            version.comment,
            version.schema.fields,
            tags=version.tags,
            partition_by=version.partition_by,
        )

    def read(
        self, table: Table | str, partitions: Partitions | None = None
    ) -> DataFrame:
        """Return an unmasked snapshot of a table or view. Later writes do not affect the result."""
        version = self.latest(table)
        if not version.number:
            raise MissingTableError(
                f"{_get_table_name(table)} does not exist in {self.root}"
            )
        if version.sql:
            input_dfs = {name: self.read(name) for name in version.inputs}
            return self.spark.sql(version.sql, **input_dfs).to(version.schema)
        folders = [
            name
            for name in version.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        return self._read_folders(table, version, folders)

    def read_with_writes(self, table: Table) -> DataFrame:
        """Read an unpartitioned table with a `write` column of write IDs, which can be passed as `partitions`."""
        path = F.col("_metadata.file_path") if self.has_rows(table) else F.lit("")
        return self.read(table).withColumn(
            WRITE_COLUMN, F.regexp_extract(path, "=([^/]+)/[^/]+$", 1)
        )

    def read_since(
        self, table: Table, version_number: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows appended since a version, and that version's rows. After a rewrite, return (all rows, None)."""
        latest = self.latest(table)
        previous_folders = set(
            self._version(table, version_number).folders if version_number else ()
        )
        if not previous_folders or not previous_folders.issubset(latest.folders):
            return self.read(table), None
        new_folders = set(latest.folders) - previous_folders
        return self._read_folders(table, latest, new_folders), self._read_folders(
            table, latest, previous_folders
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        partitions: Partitions | None = None,
        progress: Metadata | None = None,
        details: Metadata | None = None,
        regroup: bool = True,
    ) -> TableVersion:
        """Overwrite the whole table, or only the given partitions, with `rows`.

        Pass `regroup=False` to skip repartitioning when the rows are already evenly distributed. This avoids a shuffle
        and the sort by key, and each task writes one file per table partition that it holds.
        """
        current = self.latest(table)
        folders, row_count = self._write(table, rows, current, regroup)
        if partitions is not None:
            if table.partition_by and (
                unexpected_partitions := {
                    _parse_partition_value(name) for name in folders
                }
                - set(partitions)
            ):
                raise ValueError(
                    f"{table.name}: rows fall outside the partitions being replaced: {unexpected_partitions}"
                )
            folders += [
                name
                for name in current.folders
                if _parse_partition_value(name) not in partitions
            ]
        return self._publish(table, current, folders, row_count, progress, details)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        progress: Metadata | None = None,
        details: Metadata | None = None,
    ) -> TableVersion:
        current = self.latest(table)
        folders, row_count = self._write(table, rows, current)
        return self._publish(
            table, current, current.folders + folders, row_count, progress, details
        )

    def create(self, table: Table) -> TableVersion:
        """Create or update a table or view definition, including comments and tags. Existing rows are preserved."""
        current = self.latest(table)
        is_unchanged = self._describe(table, current) == current
        return (
            current
            if is_unchanged
            else self._publish(table, current, current.folders, 0, None, None)
        )

    def bookmark(self, table: Table, progress: Metadata) -> TableVersion:
        """Record progress without changing any rows."""
        current = self.latest(table)
        is_recorded = current.number and progress.items() <= current.progress.items()
        return (
            current
            if is_recorded
            else self._publish(table, current, current.folders, 0, progress, None)
        )

    def clear(self, table: Table) -> TableVersion:
        """Truncate a table, preserving its bookmarks."""
        return self._publish(table, self.latest(table), [], 0, None, None)

    def annotate(
        self,
        table: Table,
        column: str = "",
        *,
        comment: str | None = None,
        tags: Mapping[str, str] | None = None,
    ) -> TableVersion:
        """Set the comment or tags of a table, view or column, even before its first load. They persist across reloads."""
        for name, value in (tags or {}).items():
            validate_tag(name, value)
        if column and column not in table.columns:
            raise ValueError(f"{table.name} has no column {column!r}")
        current = self.latest(table)
        overrides = {
            **current.annotations.get(column, {}),
            **(tags or {}),
            **({"comment": comment} if comment else {}),
        }
        annotated = replace(
            current, annotations={**current.annotations, column: overrides}
        )
        return self._publish(table, annotated, current.folders, 0, None, None)

    def compact(self, table: Table) -> TableVersion:
        """Rewrite the whole table to compact the small files left by frequent appends."""
        df = self.read(table)
        return self.replace(table, df if table.partition_by else df.hint("rebalance"))

    def tidy(self, table: Table) -> TableVersion:
        """Incrementally compact small folders left by appends, so the folder count grows logarithmically with table size.

        To limit write amplification, folders are merged only if their total size is at least twice that of the largest.
        """
        current = self.latest(table)
        folders_by_partition = defaultdict(list)
        small_folder_sizes = {}
        for name in current.folders:
            folders_by_partition[
                table.partition_by and _parse_partition_value(name)
            ].append(name)
        for candidates in (
            names
            for names in folders_by_partition.values()
            if len(names) > COMPACTION_FOLDER_THRESHOLD
        ):
            sizes, names = zip(
                *sorted(
                    (self.folder.size(f"{table.name}/{name}"), name)
                    for name in candidates
                )
            )
            mergeable_counts = [
                count
                for count, total in enumerate(accumulate(sizes), 1)
                if total >= 2 * sizes[count - 1]
            ]
            small_folder_sizes.update(
                zip(names[: max(mergeable_counts, default=0)], sizes)
            )
        if not small_folder_sizes:
            return current
        df = self._read_folders(table, current, small_folder_sizes).coalesce(
            math.ceil(sum(small_folder_sizes.values()) / TARGET_FILE_BYTES)
        )
        folders = self._write(table, df, current)[0] + [
            name for name in current.folders if name not in small_folder_sizes
        ]
        return self._publish(table, current, folders, 0, None, None)

    def share(self, database: str, role: str) -> None:
        """Expose every table as a view in a catalog database, masked for `role` and refreshed on each commit."""
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is not a plain database name")
        if database not in self._shares():
            self.folder.publish_text(f"_shared/{database}", role)
        if self._shares()[database] != role:
            raise ValueError(f"{database} is already shared with another role")
        self.refresh_views(*self.table_names())

    def refresh_views(self, *names: str) -> None:
        """Refresh any stale shared views of the given tables and their direct inputs."""
        for database, role in self._shares().items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            for name in dict.fromkeys(
                table_name
                for name in names
                for table_name in (*self.latest(name).inputs, name)
            ):
                self._refresh_view(database, name, role)

    def unused_folders(self, table: Table | str) -> list[str]:
        """List data folders not referenced by the current version, for a retention job to delete."""
        referenced = {name.partition("/")[0] for name in self.latest(table).folders}
        data_folders = self.folder.names(f"{_get_table_name(table)}/{WRITE_COLUMN}=*")
        return [
            self.folder.path(f"{_get_table_name(table)}/{name}")
            for name in data_folders
            if name not in referenced
        ]

    def remove_own_unused_folders(self, table: Table) -> None:
        """Delete unreferenced folders written by this instance. This invalidates DataFrames read from older versions."""
        for path in self._own_folders.keys() & set(self.unused_folders(table)):
            self._own_folders.pop(path).remove_if_created()

    def _refresh_view(self, database: str, name: str, role: str) -> None:
        version = self.latest(name)
        view = f"{database}.{name}"
        table_uri = self.folder.uri(name)
        view_exists = self.spark.catalog.tableExists(view)
        stored_signature = (
            view_exists
            and self.spark.sql(f"SHOW TBLPROPERTIES {view} ('{VERSION_PROPERTY}')")
            .first()
            .value
        )
        if stored_signature != build_view_signature(version, table_uri, role) and all(
            map(self.exists, (name, *version.inputs))
        ):
            self.spark.sql(
                build_catalog_view_sql(database, name, version, table_uri, role)
            )

    def _shares(self) -> dict[str, str]:
        databases = [name for name in self.folder.names("_shared/*") if "." not in name]
        return {
            database: self.folder.read_text(f"_shared/{database}")
            for database in databases
        }

    def _read_folders(
        self, table: Table | str, version: TableVersion, folders: Collection[str]
    ) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], version.schema)
        base_path = self.folder.path(_get_table_name(table))
        reader = self.spark.read.schema(version.schema)
        paths = [f"{base_path}/{name}" for name in sorted(folders)]
        if version.partition_by:
            return (
                reader.option("basePath", base_path).parquet(*paths).drop(WRITE_COLUMN)
            )
        return reader.parquet(*paths)

    def _write(
        self, table: Table, rows: DataFrame, current: TableVersion, regroup: bool = True
    ) -> tuple[list[str], int]:
        """Write rows to a new folder without committing. Return the new data folders and the row count."""
        if missing_columns := set(table.columns) - set(rows.columns):
            raise ValueError(
                f"rows for {table.name} lack the columns {sorted(missing_columns)}"
            )
        name = f"{WRITE_COLUMN}=v{current.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows = rows.to(table.schema)
        if table.partition_by and regroup:
            # Cluster each partition into files by sorted key range, so that a large partition is spread across
            # many tasks and later key lookups can skip most files and pages.
            key_block = (
                F.shiftright(table.key, KEYS_PER_FILE.bit_length() - 1)
                if table.key
                else F.lit(0)
            )
            rows = (
                rows.withColumn("_block", key_block)
                .hint("rebalance", table.partition_by, "_block")
                .drop("_block")
            )
        if table.partition_by:
            # Spark can sort on a single date column without row comparisons; a second sort column would require them.
            rows = rows.sortWithinPartitions(
                *filter(None, (table.partition_by, regroup and table.key))
            )
        observation = Observation()
        folder = Folder(self.spark, self.folder.path(f"{table.name}/{name}"))
        folder.create()
        self._own_folders[folder.root] = folder
        writer = rows.observe(observation, F.expr("count(*) AS written")).write.options(
            **PARQUET_OPTIONS
        )
        writer.parquet(folder.root, mode="append", partitionBy=table.partition_by)
        row_count = observation.get["written"]
        logger.info("%s: %d rows loaded", table.name, row_count)
        if not table.partition_by:
            return [name] if row_count else [], row_count
        return [
            f"{name}/{partition}"
            for partition in self.folder.names(f"{table.name}/{name}/*=*")
        ], row_count

    def _describe(self, table: Table, current: TableVersion) -> TableVersion:
        """Merge the table definition with manually set comments and tags, which take precedence."""
        overrides = current.annotations
        table_overrides = dict(overrides.get("", {}))
        cost_center = self.cost_center or current.tags.get(
            COST_CENTER, DEFAULT_COST_CENTER
        )
        cost_center_tag = {COST_CENTER: cost_center} if table.tags else {}
        return replace(
            current,
            comment=table_overrides.pop("comment", table.comment),
            tags={**table.tags, **cost_center_tag, **table_overrides},
            fields=[
                {
                    **field.jsonValue(),
                    "metadata": {**field.metadata, **overrides.get(field.name, {})},
                }
                for field in table.fields
            ],
            sql=table.sql if isinstance(table, View) else None,
            partition_by=table.partition_by,
        )

    def _publish(
        self,
        table: Table,
        current: TableVersion,
        folders: list[str],
        rows_written: int,
        progress: Metadata | None,
        details: Metadata | None,
    ) -> TableVersion:
        version = replace(
            self._describe(table, current),
            number=current.number + 1,
            folders=sorted(folders),
            rows_written=rows_written,
            progress={**current.progress, **(progress or {})},
            details=dict(details or {}),
        )
        self.folder.publish_text(
            _get_version_path(table, version.number), json.dumps(asdict(version))
        )
        self.refresh_views(table.name)
        return version

    def _version_count(self, table: Table | str) -> int:
        """Count a table's versions. Streams add one per micro-batch, so list once and then check only for newer ones."""
        name = _get_table_name(table)
        count = self._versions_seen.get(name) or self.folder.count(
            f"{name}/_versions/*.json"
        )
        while self.folder.exists(_get_version_path(name, count + 1)):
            count += 1
        self._versions_seen[name] = count
        return count

    def _version(self, table: Table | str, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(
                self.folder.read_text(_get_version_path(table, version_number))
            )
        )


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _get_version_path(table: Table | str, version_number: int) -> str:
    return f"{_get_table_name(table)}/_versions/{version_number:06d}.json"


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value
