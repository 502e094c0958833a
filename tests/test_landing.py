"""Tests for ingesting CSV and JSON landing files. The data is synthetic, and some is intentionally malformed."""

from __future__ import annotations

import csv
import gzip
import random
from collections import Counter
from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest

from tests.awkward import generate_dirty_tables
from tests.rows import (
    TABLES,
    header,
    item,
    write_landing_csvs,
    write_landing_file,
    line,
    member,
)
from tests.support import settings, stopped_before, values
from tillroll.jobs import raw
from tillroll.jobs.raw import (
    LoadAbortedError,
    attempt_line_loads,
    load_csv,
    load_json_arrays,
    load_landing,
    load_raw_by_pattern,
)
from tillroll.model.raw import (
    ALL_SOURCES,
    RAW_MENU,
    RAW_ORDER_DETAIL,
    RAW_TRUCK,
    RAW_TRUCK_REVIEWS,
    RAW_TRUCK_TELEMETRY,
)
from tillroll.quality.profiles import compute_control_totals
from tillroll.sources.landing import LandingZone
from tillroll.sources.warehouse import Warehouse


def test_all_source_tables_round_trip_through_csv(spark, warehouse, source):
    tables = {
        name: rows
        for name, rows in generate_dirty_tables().items()
        if TABLES[name] in ALL_SOURCES
    }
    log_df = load_landing(spark, write_landing_csvs(source, **tables), warehouse.root)
    assert dict(values(log_df, "load_name", "row_count")) == {
        TABLES[name].name: len(tables[name]) for name in tables
    }

    def normalize_nan(value: object) -> object:
        return "NaN" if value != value else value

    for name, rows in tables.items():
        columns = TABLES[name].columns
        expected = Counter(
            tuple(
                None if row[column] == "" else normalize_nan(row[column])
                for column in columns
            )
            for row in rows
        )
        assert (
            Counter(
                tuple(map(normalize_nan, row))
                for row in warehouse.read(TABLES[name]).collect()
            )
            == expected
        )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_preserves_arbitrary_text_and_maps_columns_by_position(
    warehouse, tmp_path, quoting, line_end
):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "NULL",
        "\\N",
        "🌮",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(2000)] + [
        'long "text",\n' * 20_000
    ]
    with (tmp_path / "truck_reviews.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file, quoting=quoting, lineterminator=line_end)
        writer.writerow(["c1", "c2", "c3", "c4", "c5"])
        writer.writerows(
            (None, "en", text, text, review_id) for review_id, text in enumerate(texts)
        )
    load_csv(warehouse, RAW_TRUCK_REVIEWS, str(tmp_path))
    loaded = values(
        warehouse.read(RAW_TRUCK_REVIEWS),
        "review_id",
        "order_id",
        "review_source",
        "review",
    )
    assert loaded == [
        (review_id, None, text or None, text or None)
        for review_id, text in enumerate(texts)
    ]
    totals = (
        compute_control_totals(warehouse, [RAW_TRUCK_REVIEWS])
        .filter("column_name = 'review'")
        .first()
    )
    assert totals[2:] == (len(texts), texts.count(""), sum(map(len, texts)))


@pytest.mark.parametrize("numbers", list(permutations([1, 2, 3])))
def test_csv_load_supports_mixed_line_endings_and_compression(
    warehouse, tmp_path, numbers
):
    crlf_path, lf_path, cr_path = (
        tmp_path / f"truck_reviews_{number} [é] 100%.csv" for number in numbers
    )
    crlf_path.with_suffix(".csv.gz").write_bytes(
        gzip.compress(b"a" * 9000 + b',b,c,d,e\r\n,,,"one\r\ntwo",1\r\n')
    )
    lf_path.write_bytes(b"a,b,c,d,e\n,,,three,2\n")
    cr_path.write_bytes(b'a,b,c,d,e\r,,,"four",3\r')
    (tmp_path / "truck_reviews_4.csv").touch()
    load_csv(warehouse, RAW_TRUCK_REVIEWS, str(tmp_path))
    assert values(warehouse.read(RAW_TRUCK_REVIEWS), "review") == [
        "four",
        "one\r\ntwo",
        "three",
    ]


def test_file_is_validated_across_input_splits(spark, warehouse, tmp_path):
    content = b"a,b,c,d,e\r\n" + b',,,"one\ntwo\r\nthree",1\r\n' * 300
    (tmp_path / "truck_reviews_1.csv").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert load_csv(warehouse, RAW_TRUCK_REVIEWS, str(tmp_path)) == 300
        (tmp_path / "truck_reviews_2.csv").write_bytes(content + b',,,last,"2')
        with pytest.raises(LoadAbortedError):
            load_csv(warehouse, RAW_TRUCK_REVIEWS, str(tmp_path))
    assert set(values(warehouse.read(RAW_TRUCK_REVIEWS), "review")) == {
        "one\ntwo\r\nthree"
    }


def test_landing_zone_lists_only_files_matching_table(spark, tmp_path):
    matched = [
        "2023_truck.csv",
        "raw_truck.csv",
        "raw_truck_2023-02-01.csv.gz",
        "truck.csv_0_0_0.csv",
        "truck_part1.csv",
    ]
    unmatched = ["old_truck.csv", "raw_truck.csv.part"]
    for name in [*matched, *unmatched, "raw_truck_reviews.csv", "truck_reviews_1.csv"]:
        (tmp_path / name).touch()
    landing_zone = LandingZone(spark, str(tmp_path))
    assert (landing_zone.files_of(RAW_TRUCK), landing_zone.unclaimed(ALL_SOURCES)) == (
        matched,
        unmatched,
    )
    with pytest.raises(FileNotFoundError):
        LandingZone(spark, str(tmp_path / "misspelt"))


def test_routes_files_by_pattern_and_reports_unmatched_files(spark, warehouse, source):
    write_landing_file(source, "till/Lines-A.txt", lines=[line(1), line(1)])
    write_landing_file(source, "till/lines-b.txt", lines=[line(2)])
    write_landing_file(source, "menu_part1.csv", items=[item(1)])
    for _ in range(2):
        result_df = load_raw_by_pattern(
            spark, str(source), warehouse.root, {"raw_order_detail": "till/Lines.*"}
        )
        assert values(result_df.filter("row_count IS DISTINCT FROM 0")) == [
            ("raw_menu", "LOADED", 1, 3),
            ("raw_order_detail", "LOADED", 2, 4),
            ("till/lines-b.txt", "UNCLAIMED", None, None),
        ]


@pytest.mark.parametrize(
    "rows",
    [
        {"members": [member(sign_up_date="2021")]},
        {"members": [member(birthday_date="1990-01-05 rubbish")]},
        {"members": [member(birthday_date="1990-02-30")]},
        {"headers": [header(order_ts="2022")]},
        {"headers": [header(order_ts="2022-03-10 12:00:00+02:00")]},
    ],
)
def test_dates_and_timestamps_are_parsed_strictly(warehouse, source, rows):
    (table,) = map(TABLES.get, rows)
    with pytest.raises(
        LoadAbortedError, match=rf"malformed data in {table.name}\.\w+$"
    ):
        load_csv(warehouse, table, write_landing_csvs(source, **rows))
    assert not warehouse.exists(table)


def test_loaded_file_tracking_reads_only_recent_versions(
    warehouse, source, monkeypatch
):
    monkeypatch.setattr(raw, "WRITES_PER_FILE_LIST", 2)
    for line_id in range(4):
        load_csv(
            warehouse,
            RAW_ORDER_DETAIL,
            write_landing_csvs(source, lines=[line(line_id)]),
        )
    Path(warehouse.root, "raw_order_detail/_versions/000001.json").write_text(
        "no longer readable"
    )
    assert (
        load_csv(
            warehouse, RAW_ORDER_DETAIL, write_landing_csvs(source, lines=[line(4)])
        )
        == 1
    )


@pytest.mark.parametrize(
    "bad_row",
    [
        pytest.param("1,2,3", id="short"),
        pytest.param("1,2,3,,1,1,2.5,2.5,0,extra", id="long"),
        pytest.param("1,abc,3,,1,1,2.5,2.5,0", id="text for an id"),
        pytest.param('1,2,3,,1,1,"1,25",2.5,0', id="decimal comma"),
        pytest.param('1,2,3,"a"b",1,1,1,1,0', id="stray quote"),
        pytest.param(
            '1,2,3,,1,1,1,1,"0\n2,2,3,,1,1,1,1,0\n3,2,3,,1,1,1,1,0', id="unclosed quote"
        ),
        pytest.param(
            '1,2,3,,1,1,1,1,"0\n2,2,3,"",1,1,1,1,0',
            id="unclosed quote before doubled ones",
        ),
        pytest.param(
            '1,2,3,12",1,1,1,1,0\n2,2,3,,1,1,1,1,"0\n3,2,3,,1,1,1,1,0',
            id="unclosed after inches",
        ),
    ],
)
def test_malformed_row_aborts_entire_load(warehouse, source, bad_row):
    landing_dir = write_landing_csvs(source, lines=[line(1), line(2)])
    (source / "raw_order_detail_9.csv").write_text(
        f"{','.join(RAW_ORDER_DETAIL.columns)}\n{bad_row}\n"
    )
    with pytest.raises(
        LoadAbortedError,
        match=r"malformed data in \S*raw_order_detail(_9\.csv|\.unit_price)$",
    ):
        load_csv(warehouse, RAW_ORDER_DETAIL, landing_dir)
    assert not warehouse.exists(RAW_ORDER_DETAIL)


def test_each_file_is_loaded_exactly_once_across_aborts_and_restarts(
    spark, warehouse, source, tmp_path
):
    valid_dir = write_landing_csvs(
        source, lines=[line(1, quantity=2), line(1, quantity=2)]
    )
    (tmp_path / "raw_order_detail_9.csv").write_text("header\n1,2,3\n")
    attempts_df = attempt_line_loads(
        spark, [[valid_dir, str(tmp_path)], [valid_dir], [valid_dir]], warehouse.root
    )
    assert values(attempts_df) == [
        (1, "ABORTED", 0, 0, 0),
        (2, "LOADED", 2, 2, 4),
        (3, "LOADED", 0, 2, 4),
    ]

    write_landing_csvs(source, lines=[line(2)])
    with stopped_before(warehouse, RAW_ORDER_DETAIL):
        load_csv(warehouse, RAW_ORDER_DETAIL, valid_dir)
    assert load_csv(Warehouse(spark, warehouse.root), RAW_ORDER_DETAIL, valid_dir) == 1
    assert values(warehouse.read(RAW_ORDER_DETAIL), "order_detail_id") == [1, 1, 2]


def test_full_snapshot_overwrites_previous_snapshot(warehouse, source):
    load_csv(warehouse, RAW_MENU, write_landing_csvs(source, items=[item(1), item(2)]))
    load_csv(warehouse, RAW_MENU, write_landing_csvs(source, items=[item(2), item(3)]))
    assert values(warehouse.read(RAW_MENU), "menu_item_id") == [2, 3]


def test_json_arrays_load_as_rows_despite_invalid_utf8(warehouse, tmp_path):
    record = b'{"order_id": 9007199254740993, "order_ts": "2022-03-13T02:30:00.000001", "order_channel": ""}'
    arrays = [
        b"[\n" + record + b",\n" + record + b",\n{}\n]",
        b"[]",
        b'[{"order_channel": "a\xffb"}]',
    ]
    for number, content in enumerate(arrays):
        (tmp_path / f"truck_telemetry_{number}.json.gz").write_bytes(
            gzip.compress(content)
        )
    assert load_json_arrays(warehouse, RAW_TRUCK_TELEMETRY, str(tmp_path)) == 4

    (tmp_path / "truck_telemetry_3.json").write_bytes(b'[{"order_id": 1}, {"order_id"')
    with pytest.raises(LoadAbortedError):
        load_json_arrays(warehouse, RAW_TRUCK_TELEMETRY, str(tmp_path))
    duplicate_row = (2**53 + 1, None, datetime(2022, 3, 13, 2, 30, 0, 1), "")
    expected = [
        duplicate_row,
        duplicate_row,
        (None, None, None, "a\ufffdb"),
        (None, None, None, None),
    ]
    assert values(warehouse.read(RAW_TRUCK_TELEMETRY)) == expected
