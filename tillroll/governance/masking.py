"""Role-based PII masking. Masks are applied at read time; stored values are never masked."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.model.table import DATE, TEXT
from tillroll.model.tags import PII, validate_tag

ADMIN = "admin"
ENGINEER = "engineer"
ANALYST = "analyst"

# Role hierarchy: maps each role to the roles granted to it.
GRANTS = {ADMIN: (ENGINEER,), ENGINEER: (ANALYST,), ANALYST: ()}

PRIVILEGED_ROLES = frozenset({ADMIN, ENGINEER})

# SQL mask expressions by column type. All other types are masked as null.
MASKS = {TEXT: "'**MASKED**'", DATE: "DATE '1900-01-01'"}


def get_effective_roles(
    role: str, grants: Mapping[str, Collection[str]] = GRANTS
) -> set[str]:
    """Return `role` and every role granted to it, directly or transitively."""
    effective_roles, to_visit = set(), [role]
    while to_visit:
        current = to_visit.pop()
        effective_roles.add(current)
        to_visit.extend(set(grants.get(current, ())) - effective_roles)
    return effective_roles


def get_column_masks(
    schema: StructType, role: str, grants: Mapping[str, Collection[str]] = GRANTS
) -> dict[str, str]:
    """Return the SQL mask expression for each column hidden from `role`. Unknown roles have no privileges."""
    pii_fields = [field for field in schema if PII in field.metadata]
    for field in pii_fields:
        validate_tag(PII, field.metadata[PII])
    if get_effective_roles(role, grants) & PRIVILEGED_ROLES:
        return {}
    return {
        field.name: MASKS.get(
            field.dataType, f"CAST(NULL AS {field.dataType.simpleString()})"
        )
        for field in pii_fields
    }


def mask_pii(
    df: DataFrame, role: str, grants: Mapping[str, Collection[str]] = GRANTS
) -> DataFrame:
    """Mask the PII columns of `df` unless `role` is privileged.

    Every PII-tagged column is masked on every row, so the result does not reveal which values were null.
    Apply this directly after reading a table: derived columns do not inherit the PII tag.
    """
    return df.withColumns(
        {
            name: F.expr(mask_sql)
            for name, mask_sql in get_column_masks(df.schema, role, grants).items()
        }
    )
