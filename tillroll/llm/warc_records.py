"""The WARC record format (ISO 28500), and a reader that recovers valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import tempfile
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern
)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 22
# A gzip member that decompresses to more than this spills to a temporary file.
_MEMBER_BYTES_IN_MEMORY = 16 << 20

# Spark and Arrow limit a value or batch to under 2 GB; leave headroom for headers and other rows.
MAX_BLOCK_BYTES = (2 << 30) - (32 << 20)
OVERSIZED = "oversized record"


class Record(NamedTuple):
    """A validated record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


class Gap(NamedTuple):
    """A quarantined byte range, and the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(digest_header: str) -> bytes | None:
    """Decode a base32 or hexadecimal digest header. Return None if it cannot be parsed."""
    algorithm, _, value = digest_header.partition(":")
    try:
        is_hex = len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size
        return (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except (TypeError, ValueError):
        return None


def format_record(
    headers: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record with its length and block digest, as a gzip member at `level` (uncompressed if None).

    Raises ValueError if the record is too large for `recover_records` to read back.
    """
    integrity_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **integrity_headers}.items()
        if value is not None
    ]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode() + _HEADER_TERMINATOR
    if len(raw_header) > _MAX_HEADER_BYTES or len(block) > MAX_BLOCK_BYTES:
        raise ValueError(
            f"a record of {len(raw_header)} header bytes and {len(block)} block bytes is too large to read back"
        )
    record = b"".join([raw_header, block, _HEADER_TERMINATOR])
    return record if level is None else zlib.compress(record, level, _GZIP_WINDOW)


def recover_records(
    file: pa.NativeFile, most_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped file and the gaps between them; together they cover the file.

    After a validation failure, reading resumes at the next gzip member or version line that starts a valid
    record. A member may be of any size, and its entries are reported with the member's byte range. Records are
    read one at a time; a record whose block exceeds `most_bytes` is reported as a separate gap.
    """
    offset = 0
    file_size = file.size()
    pending_gap = None
    while offset < file_size:
        with ExitStack() as exit_stack:
            try:
                if file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC:
                    content, end = _read_gzip_member(file, offset, exit_stack)
                    entries = recover_records(content, most_bytes)
                else:
                    entries = [_read_record(file, offset, most_bytes)]
                    end = entries[0].end
            except _CorruptRecordError as error:
                pending_gap = pending_gap or Gap(offset, file_size, str(error))
                offset = _find_next_record_start(file, offset + 1)
                continue
            if pending_gap:
                yield pending_gap._replace(end=offset)
            for entry in entries:
                yield entry._replace(start=offset, end=end)
        offset, pending_gap = end, None
    if pending_gap:
        yield pending_gap


def _find_next_record_start(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), _CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            file.read_at(_CHUNK_BYTES + 16, start)
        ):
            return start + match.start()
    return file.size()


def _read_gzip_member(
    file: pa.NativeFile, start: int, exit_stack: ExitStack
) -> tuple[pa.NativeFile, int]:
    """Decompress and CRC-check one gzip member. Return its content (open until `exit_stack` closes) and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    buffer = bytearray()
    spill_file = None
    offset = start
    while not decompressor.eof:
        if not (chunk := file.read_at(_CHUNK_BYTES, offset)):
            raise _CorruptRecordError("truncated member")
        try:
            buffer += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt member") from error
        if spill_file or len(buffer) > _MEMBER_BYTES_IN_MEMORY:
            spill_file = spill_file or exit_stack.enter_context(
                tempfile.TemporaryFile()
            )
            spill_file.write(buffer)
            buffer.clear()
        offset += len(chunk)
    content = pa.PythonFile(spill_file, "r") if spill_file else pa.BufferReader(buffer)
    if content.read_at(len(_GZIP_MAGIC), 0) in (b"", _GZIP_MAGIC):
        raise _CorruptRecordError("member without a record")
    return content, offset - len(decompressor.unused_data)


def _read_record(file: pa.NativeFile, start: int, most_bytes: int) -> Record | Gap:
    headers, block_start = _read_headers(file, start)
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed header")
    length = int(headers["content-length"])
    end = block_start + length + len(_HEADER_TERMINATOR)
    if end > file.size():
        raise _CorruptRecordError("truncated record")
    if (
        file.read_at(len(_HEADER_TERMINATOR), block_start + length)
        != _HEADER_TERMINATOR
    ):
        raise _CorruptRecordError("wrong length")
    if length > most_bytes:
        return Gap(start, end, OVERSIZED)
    record = Record(start, end, headers, file.read_at(length, block_start))
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], record.block)
    if (
        "warc-payload-digest" in headers
        and headers["warc-type"] != "revisit"
        and "warc-truncated" not in headers
    ):
        _check_digest(headers["warc-payload-digest"], record.payload)
    return record


def _read_headers(file: pa.NativeFile, start: int) -> tuple[dict[str, str], int]:
    raw_header = file.read_at(_CHUNK_BYTES, start)
    if not _VERSION_PATTERN.match(raw_header):
        raise _CorruptRecordError("no version line")
    if _HEADER_TERMINATOR not in raw_header:
        raw_header = file.read_at(_MAX_HEADER_BYTES, start)
    raw_header, terminator, _ = raw_header.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.partition(":") for line in lines]
    names = [name.lower() for name, _, _ in fields]
    # A truncated header runs into the next record's header, which shows up as a duplicate field.
    if (
        not terminator
        or not all(colon for _, colon, _ in fields)
        or any(names.count(name) != 1 for name in _REQUIRED_HEADERS)
    ):
        raise _CorruptRecordError("malformed header")
    return {
        name: value.strip() for name, (_, _, value) in zip(names, fields)
    }, start + len(raw_header) + len(terminator)


def _check_digest(digest_header: str, content: bytes) -> None:
    algorithm = digest_header.partition(":")[0].lower()
    if (
        algorithm in _DIGEST_ALGORITHMS
        and parse_digest(digest_header) != hashlib.new(algorithm, content).digest()
    ):
        raise _CorruptRecordError("digest mismatch")
