"""Safe casts that return null for invalid values instead of failing the load.

Spark's built-in casts are too permissive (tabs, non-ASCII digits, date-only strings, zone offsets), so strings are
validated against a regex first. All rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted integer, decimal and timestamp formats; leading and trailing spaces are allowed.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMERIC_PATTERN = r"\A *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
TIMESTAMP_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)? *\z"


def trim_spaces(text: str) -> Column:
    """Trim leading and trailing U+0020 spaces, preserving tabs and non-breaking spaces."""
    return F.expr(f"trim({text})")


def is_numeric_string(text: str) -> Column:
    return F.expr(f"{text} RLIKE r'{NUMERIC_PATTERN}'")


def is_integer_string(text: str) -> Column:
    return F.expr(f"{text} RLIKE r'{INTEGER_PATTERN}'")


def parse_cents(text: str) -> Column:
    """Parse a numeric string as decimal(10,2): ' 1.005 ' becomes 1.01 and '1,25' becomes null."""
    return F.expr(_decimal_cast_sql(text, "DECIMAL(10, 2)"))


def parse_whole(text: str) -> Column:
    """Parse a numeric string as a rounded bigint: '3.7' becomes 4 and '5+' becomes null."""
    return F.expr(f"try_cast({_decimal_cast_sql(text, 'DECIMAL(38, 0)')} AS BIGINT)")


def parse_time(text: str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as TIMESTAMP_NTZ, allowing a space or T separator and fractional seconds."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def round_to_cents(amount: str) -> Column:
    """Round a decimal to decimal(10,2), returning null on overflow."""
    return F.expr(f"try_cast({amount} AS DECIMAL(10, 2))")


def round_to_whole(number: str) -> Column:
    """Round a double to bigint, returning null for NaN and out-of-range values."""
    # Spark rounds doubles via a string conversion, so skip round() in the common case of an integral value.
    rounded_sql = f"IF(rint({number}) = {number}, {number}, round({number}))"
    return F.expr(
        f"CASE WHEN {number} < {2.0**63:.16E} THEN try_cast({rounded_sql} AS BIGINT) END"
    )


def widen(number: str) -> Column:
    return F.expr(f"CAST({number} AS BIGINT)")


def _decimal_cast_sql(text: str, decimal_type: str) -> str:
    # The decimal cast fails on '0e99' and is very slow on '1e-99999999'; casting to double detects both as zero.
    return f"""
        CASE WHEN NOT {text} RLIKE r'{NUMERIC_PATTERN}' THEN NULL
             WHEN (contains({text}, 'e') OR contains({text}, 'E')) AND abs(try_cast({text} AS DOUBLE)) < 1E-9
             THEN CAST(0 AS {decimal_type})
             ELSE try_cast({text} AS {decimal_type}) END"""
