"""Write web pages to WARC archives, and read archives that may be corrupt.

Tasks stream whole files, one record at a time. The writer's Parquet `manifest` lists the committed files, so
orphan files from failed or retried tasks never produce duplicates.
"""

from __future__ import annotations

import hashlib
import logging
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.files import new_file, open_file
from tillroll.llm.frames import get_shuffle_partitions, text_bytes
from tillroll.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    split_batches,
    map_batches,
    create_output_folder,
    workspace,
)
from tillroll.llm.warc_records import (
    MAX_BLOCK_BYTES,
    OVERSIZED,
    Gap,
    Record,
    parse_digest,
    format_record,
    format_sha1_digest,
    recover_records,
)

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.binary(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    level: int | None = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row into a new folder and return the manifest of `path`s.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. Null ids rank lowest, and rows that tie for the largest
    id are all responses. Null html becomes an empty payload, and a null URL becomes `about:blank`.
    Other columns are ignored, and empty input produces no archives.
    Each record is a gzip member compressed at `level` (uncompressed if None) and dated `captured_at` (default: now).
    The write fails if a page is too large to be read back.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder, "archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("payload"),
    )
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    rows = rows.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "check": F.xxhash64("payload")}
    )
    with workspace(spark) as save:
        revisits = save(
            _find_revisits(
                save(
                    rows.where(F.length("payload") >= min_revisit_bytes).drop("payload")
                )
            )
        )
        # The join key includes the page id, so even a payload shared by a third of all pages causes no skew.
        join_condition = F.expr(
            "page_id <=> revisit.page_id AND digest = revisit.digest AND check = revisit.check"
        )
        with_revisits = rows.join(revisits, join_condition, "left").drop(
            "revisit", "check"
        )
        schema = "path string, n_records long, n_bytes long"
        map_batches(
            with_revisits, _write_files, schema, folder, date, file_bytes, level
        ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc*"
) -> DataFrame:
    """Recursively list the archive `path`s in `folder`, for use when there is no manifest."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def read_archives(files: DataFrame, most_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """Return one row per valid record and per quarantined byte range (gap) in the files listed in `path`.

    Every row has `path` and the byte offsets `start` and `end`. Gaps have the failure reason in `damage` and are logged.
    Records have `record_type`, `headers` (with lowercase names), `payload_digest` and `payload`.
    A record larger than `most_bytes`, by default roughly the maximum row size, is reported as a gap.
    """
    partitioned_paths = files.select("path").repartition(
        get_shuffle_partitions(files), "path"
    )
    return map_batches(
        partitioned_paths,
        _read_files,
        from_arrow_schema(_ENTRY_SCHEMA).toDDL(),
        most_bytes,
    )


def extract_pages(entries: DataFrame) -> DataFrame:
    """Convert records written by `write_archives` back to pages. A revisit has the size and digest of its response.

    Corrupt ranges are skipped, but a record quarantined only for being oversized raises an error.
    """
    oversized_error = F.raise_error(
        F.format_string(f"%s: {OVERSIZED} at byte %d", "path", "start")
    )
    is_page = F.when(F.col("damage") == OVERSIZED, oversized_error).otherwise(
        F.col("record_type").isin("response", "revisit")
    )
    return entries.where(is_page).selectExpr(
        "try_cast(headers['page-id'] AS long) AS page_id",
        "headers['warc-target-uri'] AS url",
        "record_type",
        "if(record_type = 'revisit', try_cast(headers['payload-length'] AS long), length(payload)) AS payload_bytes",
        "lower(hex(payload_digest)) AS payload_digest",
        "try_cast(headers['refers-to-page-id'] AS long) AS refers_to",
        "if(record_type = 'response', cast(payload AS string), null) AS html",
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    canonical_page = F.expr("max(struct(page_id, url)) AS response")
    responses = pages.groupBy("digest", "check").agg(
        canonical_page, F.count("*").alias("n")
    )
    duplicates = pages.join(responses.where("n > 1"), ["digest", "check"]).where(
        "NOT page_id <=> response.page_id"
    )
    return duplicates.selectExpr(
        "struct(page_id, digest, check) AS revisit", "response"
    ).distinct()


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: bytes) -> str:
    name = f"{page['page_id']} {_escape_target_uri(page['url'])} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_record(page: dict, date: str, level: int | None) -> bytes:
    response = page["response"]
    payload = page["payload"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if response:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response, digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(response["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
            "Payload-Length": len(payload),
        }
    return format_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if response else payload),
        level,
    )


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int | None
) -> Batches:
    records = (
        _format_page_record(page, date, level)
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc{'' if level is None else '.gz'}"
        count = size = 0
        with new_file(path) as file:
            for record in chain([first_record], records):
                count, size = count + 1, size + file.write(record)
                if size >= file_bytes:
                    break
        yield pa.record_batch({"path": [path], "n_records": [count], "n_bytes": [size]})


def _read_entries(path: str, most_bytes: int) -> Iterator[dict]:
    with open_file(path) as file:
        for entry in recover_records(file, most_bytes):
            if isinstance(entry, Gap):
                log.warning("%s: quarantined bytes %d to %d: %s", path, *entry)
            details = (
                {"damage": entry.reason}
                if isinstance(entry, Gap)
                else _record_details(entry)
            )
            yield {"path": path, "start": entry.start, "end": entry.end, **details}


def _record_details(record: Record) -> dict:
    digest_header = record.headers.get("warc-payload-digest")
    payload = record.payload
    return {
        "record_type": record.headers["warc-type"],
        "headers": list(record.headers.items()),
        "payload_digest": (
            parse_digest(digest_header)
            if digest_header
            else hashlib.sha1(payload).digest()
        ),
        "payload": payload,
    }


def _read_files(batches: Batches, most_bytes: int) -> Batches:
    buffer, buffered_bytes = [], 0
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    for entry in (entry for path in paths for entry in _read_entries(path, most_bytes)):
        buffer.append(entry)
        buffered_bytes += len(entry.get("payload", b"")) + 1024
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
