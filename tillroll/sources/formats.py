"""Strict CSV and JSON readers that fail the load rather than drop or alter malformed rows."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from tillroll.model.table import DATE, TEXT, TIMESTAMP, Table
from tillroll.session import create_local_dataframe, union_all

# CSV dialect: header row, optional double quotes, embedded quotes escaped by doubling, whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "mode": "FAILFAST",
}

# An explicit encoding makes the reader replace invalid bytes with U+FFFD instead of failing.
JSON_OPTIONS = {"multiLine": True, "encoding": "UTF-8", "mode": "FAILFAST"}

# Required date and timestamp formats. Spark's own parser accepts a bare year and ignores trailing text.
_DATE_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?",
}

# With escaped (doubled) quotes removed, these match an opening quote at field start and a closing quote at field end.
_OPENING = r'"(?<![^,\r]")'
_CLOSING = r'"(?![^,\r])'

# Error message substrings that indicate malformed data rather than an infrastructure failure.
MALFORMED_INPUT_MARKERS = (
    "MALFORMED_RECORD_IN_PARSING",
    "TextParsingException",
    "malformed value in",
)


def describe_malformed_input(error: Exception) -> str | None:
    """Return a message locating the malformed input, or None for other errors. Omits values, which may contain PII."""
    error_text = f"{error} {getattr(error, '_stackTrace', '')}"
    if not any(marker in error_text for marker in MALFORMED_INPUT_MARKERS):
        return None
    location_match = re.search(
        r"(?:malformed value in|while reading file) (\S+)[.:] ", error_text
    )
    return (
        f"malformed data in {location_match[1] if location_match else 'a landed file'}"
    )


def read_csv(spark: SparkSession, paths: Sequence[str], table: Table) -> DataFrame:
    """Read CSV files by column position; empty fields are null and any malformed row fails the job.

    Multiline CSV is not splittable, so each file is read by one task. Deliver large tables as multiple files.
    """
    # Parse these from strings: the reader is lenient with dates, loads "1,25" as 125 and accepts one spelling of infinity.
    strict_fields = [
        field
        for field in table.fields
        if isinstance(field.dataType, FractionalType)
        or field.dataType in _DATETIME_PATTERNS
    ]
    schema = StructType(table.retyped(**{field.name: TEXT for field in strict_fields}))
    dfs = [
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(_escape_glob_paths(files), lineSep=line_sep)
        for line_sep, files in _prescan_csv_files(spark, paths).items()
    ]
    df = union_all(dfs) if dfs else create_local_dataframe(spark, [], schema)
    return df.withColumns(
        {field.name: _parse_or_raise(field, table) for field in strict_fields}
    )


def read_json_arrays(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Read JSON files, optionally gzipped, that each contain a top-level array. Return one row per element."""
    return (
        spark.read.schema(table.schema)
        .options(**JSON_OPTIONS)
        .json(_escape_glob_paths(paths))
    )


def _parse_or_raise(field: StructField, table: Table) -> Column:
    raw = F.col(field.name)
    parsed = raw.try_cast(field.dataType)
    if field.dataType in _DATETIME_PATTERNS:
        parsed = F.when(raw.rlike(rf"\A{_DATETIME_PATTERNS[field.dataType]}\z"), parsed)
    error = F.raise_error(
        f"malformed value in {table.name}.{field.name}: not a {field.dataType.simpleString()}"
    )
    return F.when(raw.isNotNull(), F.coalesce(parsed, error))


def _prescan_csv_files(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str | None, list[str]]:
    """Reject files with unclosed quotes and group the paths by the `lineSep` option to read them with.

    This works around two CSV reader issues. An unclosed quote silently consumes the rest of the file. Also,
    auto-detected CRLF is normalized to LF inside quoted fields unless `lineSep` is set, so the separator is
    detected from each file's header line. At most one row per file is collected to the driver.
    """
    if not paths:
        return {}
    lines_df = spark.read.text(_escape_glob_paths(paths), lineSep="\n").select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.expr(r"endswith(value, '\r') AND instr(value, '\r') = length(value)").alias(
            "crlf"
        ),
        F.replace("value", F.lit('""')).alias("text"),
    )
    quote_count = F.when(
        F.contains("text", F.lit('"')),
        F.regexp_count("text", F.lit(f"{_OPENING}|{_CLOSING}")),
    )
    # Line IDs increase within a file block, and their lower 33 bits are the row number within the task.
    line_position = F.expr(
        "IF(quotes > 0, CAST(block AS DECIMAL(19)) * shiftleft(1L, 33) + line % shiftleft(1L, 33), NULL)"
    )
    has_open_quote = F.when(
        F.col("quotes") > 0, F.col("text").rlike(rf'{_OPENING}[^",\r][^"]*+\z')
    )
    file_stats_df = (
        lines_df.withColumn("quotes", quote_count)
        .groupBy("file_path")
        .agg(
            F.expr("min_by(crlf, IF(block = 0, line, NULL))"),
            (F.sum("quotes") % 2 == 1) | F.max_by(has_open_quote, line_position),
        )
    )
    paths_by_line_sep = defaultdict(list)
    for path, is_crlf, has_unclosed_quote in sorted(file_stats_df.collect()):
        if has_unclosed_quote:
            raise ValueError(f"malformed value in {path}: a quote is never closed")
        paths_by_line_sep["\r\n" if is_crlf else None].append(unquote(path))
    return paths_by_line_sep


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
