"""Match landing zone files to tables and group them into deliveries."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import SparkSession

from tillroll.model.table import Table
from tillroll.sources.folder import Folder

# Maps a table name to a regex, which must fully match a file's path relative to the landing folder.
Patterns = Mapping[str, str]

# A manifest declares a delivery: {"table": "raw_menu", "load_ts": "2023-02-01T06:00:00", "files": [paths]}.
MANIFEST_SUFFIX = ".delivery.json"

_TIMESTAMP_IN_NAME = re.compile(
    r"(?<!\d)(?:19|20)\d\d(-?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])(?:T(?:[01]\d|2[0-3])(?:[0-5]\d){0,2})?(?!\d)"
)
_PART_NUMBER = re.compile(r"[-_]part[-_]?\d+|\.csv_[\d_]+(?=\.csv)")


@dataclass(frozen=True)
class Delivery:
    """The files that make up one full snapshot of a table. `declared` is true if a manifest lists them."""

    time: datetime | None
    files: Sequence[str]
    declared: bool = False

    @property
    def is_guessed(self) -> bool:
        """Whether multiple files were grouped only because they arrived together, with no timestamp or part number."""
        return (
            self.time is None
            and len(self.files) > 1
            and not any(map(_PART_NUMBER.search, self.files))
        )


class LandingZone:
    """A point-in-time file listing of the landing folders. Each file is identified by its path relative to its root."""

    def __init__(
        self,
        spark: SparkSession,
        *roots: str,
        patterns: Patterns | None = None,
        extension: str = "csv",
    ):
        self.spark = spark
        self.extension = extension
        self._patterns = patterns or {}
        folders = [Folder(spark, root) for root in roots]
        self._folders = dict(
            sorted(
                {name: folder for folder in folders for name in folder.files()}.items()
            )
        )

    def paths(self, names: Collection[str]) -> list[str]:
        return [self._folders[name].path(name) for name in names]

    def has(self, name: str) -> bool:
        return name in self._folders

    def files_of(self, table: Table) -> list[str]:
        pattern = re.compile(
            self._patterns.get(table.name)
            or build_default_pattern(table, self.extension)
        )
        return [
            name
            for name in self._folders
            if pattern.fullmatch(name) and not name.endswith(MANIFEST_SUFFIX)
        ]

    def unclaimed(self, tables: Sequence[Table]) -> list[str]:
        """List the data files not covered by the patterns or manifests of `tables`."""
        matched_files = {name for table in tables for name in self.files_of(table)}
        matched_files |= {
            name
            for table in tables
            for delivery in self._manifests[table.name]
            for name in delivery.files
        }
        return [
            name
            for name in self._folders
            if name not in matched_files and not name.endswith(MANIFEST_SUFFIX)
        ]

    def deliveries(self, table: Table) -> list[Delivery]:
        """Group a table's files by manifest, falling back to the path timestamp. Sort oldest first, undated last."""
        manifest_deliveries = self._manifests[table.name]
        files_by_timestamp = defaultdict(list)
        declared_files = {
            name for delivery in manifest_deliveries for name in delivery.files
        }
        for name in self.files_of(table):
            if name not in declared_files:
                timestamp_match = _TIMESTAMP_IN_NAME.search(name)
                files_by_timestamp[
                    timestamp_match and datetime.fromisoformat(timestamp_match[0])
                ].append(name)
        deliveries = [
            *manifest_deliveries,
            *(
                Delivery(timestamp, files)
                for timestamp, files in files_by_timestamp.items()
            ),
        ]
        return sorted(deliveries, key=lambda delivery: delivery.time or datetime.max)

    @cached_property
    def _manifests(self) -> dict[str, list[Delivery]]:
        deliveries_by_table = defaultdict(list)
        for name, folder in self._folders.items():
            if name.endswith(MANIFEST_SUFFIX):
                manifest = json.loads(folder.read_text(name))
                load_ts = datetime.fromisoformat(manifest["load_ts"])
                deliveries_by_table[manifest["table"]].append(
                    Delivery(load_ts, manifest["files"], declared=True)
                )
        return deliveries_by_table


def build_default_pattern(table: Table, extension: str) -> str:
    """Build a regex matching `[<number>_][raw_]<table>[_[part]<number>...].<extension>[.gz]` in any subfolder.

    A suffix must be a number, a date or a part number, so raw_truck matches truck_part1.csv, 2023_truck.csv and
    truck.csv_0_0_0.csv, but not truck_reviews.csv.
    """
    base_name = re.escape(table.name.removeprefix("raw_"))
    suffix = rf"[-_](part[-_]?)?\d[^/]*|\.{extension}_[\d_]+"
    return rf"(.*/)?(\d[-\dT]*_)?(raw_)?{base_name}({suffix})?\.{extension}(\.gz)?"


def is_additional_part(name: str, previous_names: Collection[str]) -> bool:
    """Return whether a file name matches any of `previous_names`, ignoring part numbers."""
    return _PART_NUMBER.sub("", name) in {
        _PART_NUMBER.sub("", other) for other in previous_names
    }
