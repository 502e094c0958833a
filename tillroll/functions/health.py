"""Parse menu item health metrics from JSON. Malformed JSON is treated as a missing document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_health_metrics(document: str) -> Column:
    """Return the first entry of the metrics array as a variant. Only that entry describes the item."""
    # The parser stops after the first value, so wrap the document in an object to reject trailing garbage.
    wrapped_json = f"""'{{"document":' || {document} || ',"complete":true}}'"""
    parsed = F.expr(f"try_parse_json({wrapped_json})")
    return F.when(
        F.try_variant_get(parsed, "$.complete", "boolean"),
        F.try_variant_get(parsed, "$.document.menu_item_health_metrics[0]", "variant"),
    )


def has_dietary_flag(metrics: str, flag: str) -> Column:
    """Return true if the flag is the string 'Y' and false otherwise, never null."""
    return F.expr(f"try_variant_get({metrics}, '$.{flag}', 'STRING') <=> 'Y'")


def extract_ingredients(metrics: str) -> Column:
    """Return the ingredients array, including null entries, or null if there is no array."""
    return F.expr(f"try_variant_get({metrics}, '$.ingredients', 'ARRAY<STRING>')")


def format_ingredients(metrics: str) -> Column:
    """Join the ingredients with ', ', replacing null entries with empty strings."""
    return F.array_join(extract_ingredients(metrics), ", ", "")
