"""Read source system tables from a folder of Parquet extracts."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillroll.model.table import Table
from tillroll.sources.folder import Folder
from tillroll.sources.warehouse import Warehouse


class TableSource(Protocol):
    """Interface for reading tables from an extract folder or a warehouse."""

    spark: SparkSession

    def exists(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


class Extract:
    """A read-only folder that stores each raw table as `<name>.parquet`, either a single file or a folder of files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def exists(self, table: Table) -> bool:
        return Folder(self.spark, self.root).exists(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.root}/{table.name}.parquet"
        )

    def stream(self, table: Table, bytes_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. Without `bytes_per_batch`, each micro-batch reads all new files."""
        reader = self.spark.readStream.schema(table.schema)
        if bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # A literal path must be a folder; a glob also accepts a single file or a path that does not exist yet.
        return reader.parquet(f"{self.root}/{{{table.name}}}.parquet")


def open_tables(spark: SparkSession, root: str) -> TableSource:
    """Open `root` as a warehouse if it contains table version metadata, otherwise as an extract."""
    is_warehouse = Folder(spark, root).count("*/_versions") > 0
    return Warehouse(spark, root) if is_warehouse else Extract(spark, root)
