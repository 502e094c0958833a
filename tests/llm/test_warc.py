"""WARC read and write tests. All archives are synthetic, and most are deliberately corrupted."""

from __future__ import annotations

import gzip
from hashlib import sha1
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import assert_rows, generate_text, read_rows
from tillroll.llm.queries import archive_round_trip
from tillroll.llm.warc import (
    extract_pages,
    list_archives,
    read_archives,
    write_archives,
)
from tillroll.llm.warc_records import Gap, Record, format_record, recover_records
from tillroll.session import create_local_dataframe

BLOCKS = [generate_text(seed, 12).encode() for seed in range(4)]
parametrize_compression = pytest.mark.parametrize("level", [None, 6])


def make_records(level, blocks=BLOCKS):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return [format_record(headers, block, level) for block in blocks]


def recover_blocks(content, **limits):
    """Return the recovered blocks and the gaps, checking that they cover the file without overlap."""
    entries = list(recover_records(pa.BufferReader(content), **limits))
    bounds = [
        (0, 0),
        *dict.fromkeys(entry[:2] for entry in entries),
        (len(content), None),
    ]
    assert all(prev[1] == curr[0] for prev, curr in pairwise(bounds))
    return [e.block for e in entries if isinstance(e, Record)], [
        e for e in entries if isinstance(e, Gap)
    ]


def test_every_page_round_trips_as_response_or_revisit(spark, tables):
    pages = [
        (i, (html or "").encode())
        for i, html in read_rows(tables, "pages", "page_id", "html")
    ]
    expected = []
    for page_id, payload in pages:
        max_id = max(
            (i for i, other in pages if other == payload and i is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(archive_round_trip(spark, tables), expected)


def test_files_roll_over_and_revisits_reference_original_response(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", generate_text(n % 20, 300)) for n in range(30)
    ]
    pages = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    entries = read_archives(
        write_archives(pages, str(tmp_path / "my archives"), file_bytes=1)
    )
    files = list((tmp_path / "my archives").glob("*.warc.gz"))
    assert len(files) == 30 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    assert_rows(
        extract_pages(entries)
        .filter("refers_to IS NULL")
        .select("page_id", "url", "html"),
        rows[10:],
    )
    headers = {row.headers["page-id"]: row.headers for row in entries.collect()}
    assert all(
        headers[str(n)]["warc-refers-to"] == headers[str(n + 20)]["warc-record-id"]
        for n in range(10)
    )


def test_reports_gaps_alongside_records_for_external_archives(spark, tmp_path):
    first, second, *rest = make_records(6)
    (tmp_path / "crawl one.warc.gz").write_bytes(first + second[:40] + b"".join(rest))
    (tmp_path / "empty.warc").write_bytes(b"")
    entries = read_archives(list_archives(spark, str(tmp_path)))
    assert_rows(
        entries.filter("damage IS NOT NULL").select("start", "end"),
        [(len(first), len(first) + 40)],
    )
    assert_rows(
        entries.filter("damage IS NULL").select("payload"),
        [(BLOCKS[n],) for n in (0, 2, 3)],
    )


@parametrize_compression
def test_truncated_record_does_not_affect_other_records(level):
    first, second, *rest = make_records(level)
    for offset in range(1, len(second)):
        blocks, gaps = recover_blocks(first + second[:offset] + b"".join(rest))
        assert blocks == [BLOCKS[0], *BLOCKS[2:]]
        assert [gap[:2] for gap in gaps] == [(len(first), len(first) + offset)]
        assert recover_blocks(first + second[:offset])[0] == BLOCKS[:1]


@parametrize_compression
def test_flipped_byte_never_yields_corrupt_block(level):
    first, second, *rest = make_records(level)
    for offset in range(len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0x41]) + second[offset + 1 :]
        )
        assert recover_blocks(first + flipped + b"".join(rest))[0] in (
            BLOCKS,
            [BLOCKS[0], *BLOCKS[2:]],
        )


@parametrize_compression
def test_junk_containing_magic_bytes_yields_single_gap(level):
    junk = (b"\x1f\x8b\x08 no member WARC/1.0\r\nno header\r\n\r\n" + bytes(9000)) * 3
    first, *rest = make_records(level)
    blocks, gaps = recover_blocks(first + junk + b"".join(rest))
    assert blocks == BLOCKS and [gap[:2] for gap in gaps] == [
        (len(first), len(first) + len(junk))
    ]


def test_size_limit_applies_per_record_in_multi_record_gzip_member():
    member = gzip.compress(b"".join(make_records(None)))
    assert recover_blocks(member) == (BLOCKS, [])
    assert recover_blocks(member, most_bytes=500) == (BLOCKS, [])
    member = gzip.compress(b"".join(make_records(None, [bytes(501), *BLOCKS])))
    assert recover_blocks(member, most_bytes=500) == (
        BLOCKS,
        [Gap(0, len(member), "oversized record")],
    )


def test_reads_all_records_from_gzip_member_with_very_large_record(spark, tmp_path):
    blocks = [BLOCKS[0], bytes(129 << 20), BLOCKS[1]]
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(make_records(None, blocks)), 1)
    )
    entries = read_archives(list_archives(spark, str(tmp_path)))
    assert_rows(
        entries.selectExpr("sha1(payload)"),
        [(sha1(block).hexdigest(),) for block in blocks],
    )


def test_oversized_pages_raise_instead_of_being_dropped(spark):
    pages = create_local_dataframe(
        spark,
        [(1, "https://example.org/", generate_text(1, 300))],
        "page_id long, url string, html string",
    )
    with pytest.raises(Exception, match="oversized record at byte 0"):
        extract_pages(read_archives(write_archives(pages), most_bytes=500)).collect()
    with pytest.raises(ValueError, match="too large to read back"):
        format_record({"WARC-Target-URI": "x" * (5 << 20)}, b"", None)
