"""Types and helpers for defining tables and views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.model.tags import PII, validate_tag

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
SOURCE_MONEY = DecimalType(38, 4)
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def column(
    name: str, data_type: DataType, comment: str, pii: str | None = None
) -> StructField:
    """Define a nullable column. `pii` tags it as personal data for masking."""
    metadata = {"comment": comment}
    if pii is not None:
        validate_tag(PII, pii)
        metadata[PII] = pii
    return StructField(name, data_type, True, metadata)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `key` is the natural key column; uniqueness is not enforced. `partition_by` is a date column
    that must come last in the schema; each partition is stored and overwritten independently.
    """

    name: str
    comment: str
    fields: Sequence[StructField]
    key: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    def __post_init__(self) -> None:
        for name, value in self.tags.items():
            validate_tag(name, value)
        if self.partition_by not in (None, self.columns[-1]):
            raise ValueError(f"{self.name}: the partition column must be declared last")

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def business_fields(self) -> list[StructField]:
        """All fields except audit and other internal columns, which start with an underscore."""
        return [f for f in self.fields if not f.name.startswith("_")]

    @property
    def business_schema(self) -> StructType:
        return StructType(self.business_fields)

    @property
    def business_columns(self) -> list[str]:
        return [f.name for f in self.business_fields]

    def pick(self, *names: str) -> list[StructField]:
        """Return the named fields, with their comments and tags, for reuse in another table."""
        schema = self.schema
        return [schema[name] for name in names]

    def retyped(self, **types: DataType) -> list[StructField]:
        """Return all fields with the given type overrides applied, preserving comments and tags."""
        return [
            StructField(f.name, types.get(f.name, f.dataType), True, f.metadata)
            for f in self.fields
        ]


@dataclass(frozen=True, eq=False)
class View(Table):
    """A view definition. `sql` references tables as `{name}` placeholders, which are resolved on each read."""

    sql: str = ""
