"""Tests for reading and writing external formats. All files are synthetic, and some are deliberately malformed."""

import json
import random
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closebook.operators.quotes import get_latest_trade_date, get_valid_records
from closebook.schema import (
    CLOSE,
    KEY_COLUMNS,
    MANIFEST_SCHEMA,
    OBJECTS_SCHEMA,
    PAYLOADS_SCHEMA,
    TRADING_SCHEMA,
    VALUE,
    VOLUME,
)
from closebook.session import staged, with_setting
from closebook.sources import export_files
from closebook.sources.folders import Folder
from closebook.sources.manifest import parse_manifest, read_manifest, write_manifest
from closebook.sources.mounted import repartition_files
from closebook.sources.object_store import FolderStore
from closebook.sources.snapshots import parse_payloads, read_payload_files
from closebook.sources.workbooks import sheet_as_csv
from tests.builders import (
    DAY,
    SHORT_HEADER,
    make_csv_bytes,
    make_df,
    payload,
    stored,
    make_stored_object,
    make_workbook,
    make_workbook_from_xml,
)
from tests.compare import collect_multiset, collect_tuples


def scan(spark, name, content, **options):
    return export_files.scan_files_balanced(
        make_df(spark, OBJECTS_SCHEMA, [make_stored_object(name, content)]), **options
    )


def cells(scanned_df):
    return collect_tuples(
        export_files.select_records(scanned_df), "daily_date", "share_code", VALUE
    )


def test_csv_unquoting_preserves_field_values(spark):
    rows = [["a,b", ' "c" ', "line\r\nbreak"], ['"', '""', ","], [" NA", "\\", "$1"]]
    assert cells(scan(spark, "a.csv", make_csv_bytes([SHORT_HEADER, *rows]))) == list(
        map(tuple, rows)
    )


def test_short_rows_are_null_padded_and_overlong_rows_are_rejected(spark):
    scanned_df = scan(
        spark,
        "a.csv",
        b'Share Code,Daily Date,Share Code\nA\n\n""\n \n"N/A",b,c\nA,b,c,\n',
    )
    assert cells(scanned_df) == [
        (None, "A", None),
        (None, None, None),
        (None, " ", None),
        ("b", None, None),
    ]
    assert collect_tuples(
        export_files.overlong_rows(scanned_df), "line_no", "overlong_row"
    ) == [(5, "A,b,c,")]


def test_unmatched_quote_does_not_consume_later_records(spark):
    scanned_df = scan(
        spark, "a.csv", b'Daily Date,Share Code\n1,5" disk\n2,6" disk\n3,"open\n4,D'
    )
    assert [code for _, code, _ in cells(scanned_df)] == [
        '5" disk',
        '6" disk',
        '"open',
        "D",
    ]


def test_long_cell_is_not_truncated(spark):
    long_text = 'a "quoted", line\n' * 50_000
    assert cells(
        scan(spark, "a.csv", make_csv_bytes([SHORT_HEADER, ["1", long_text, "2"]]))
    ) == [("1", long_text, "2")]


def test_large_file_is_split_across_partitions(spark):
    content = make_csv_bytes(
        [SHORT_HEADER, *([index, "A\nB", "1,5"] for index in range(60_000))]
    )
    partitioned_df = scan(spark, "a.csv", content, large_file_bytes=1000)
    assert sorted(cells(partitioned_df)) == sorted(cells(scan(spark, "a.csv", content)))
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() > 1


def test_workbook_cells(spark):
    rows = [
        [],
        [None, *SHORT_HEADER],
        [None, DAY, " a ", Decimal("1.50")],
        [""],
        [None, DAY, None, "N/A", "beyond"],
    ]
    midnight = "2024-01-05 00:00:00"
    assert cells(scan(spark, "a.xlsx", make_workbook(rows))) == [
        (midnight, " a ", "1.50"),
        (midnight, None, None),
    ]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', "AB"),
        ('<c s="1"><v>45296.75</v></c>', "2024-01-05 18:00:00"),
        ('<c s="2"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>1e30</v></c>', "1e30"),
        ('<c s="3"><v>45296</v></c>', "45296"),
        ('<c s="1" t="str"><f>A2</f><v>5</v></c>', "5"),
        ('<c t="d"><v>2024-01-05T09:30:00.000Z</v></c>', "2024-01-05 09:30:00"),
        ('<c t="b"><v>1</v></c>', "True"),
    ],
)
def test_workbook_cell_types(cell, text):
    shared_strings = (
        "<si><r><rPr/><t>A</t></r><r><t>B</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert (
        sheet_as_csv(
            make_workbook_from_xml(f"<row>{cell}</row>", shared_strings)
        ).strip('"\r\n')
        == text
    )


def test_workbook_supports_1904_date_system():
    content = make_workbook_from_xml(
        '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert "1904-01-02 00:00:00" in sheet_as_csv(content)


@pytest.mark.parametrize("damage", ["<row><c>", '<row><c t="s"><v>7</v></c></row>'])
def test_partially_corrupt_workbook_returns_none(damage):
    assert (
        sheet_as_csv(make_workbook_from_xml("<row><c><v>1</v></c></row>" + damage))
        is None
    )


def test_folder_store_includes_hidden_and_empty_files(spark, tmp_path):
    root = tmp_path / "a b%20[1]"
    contents = {
        "h/_a.csv": b"1",
        "h/empty.csv": b"",
        "h/1/_2/3/é +%20[x].gz": b"22",
        "h/.a": b"3",
        "here.csv": b"4",
    }
    for key, content in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    store = FolderStore(spark, str(root))
    assert (
        dict(collect_tuples(store.contents().objects, "object_key", "file_bytes"))
        == contents
    )
    expected_sizes = {
        key: len(content) for key, content in contents.items() if key != "here.csv"
    }
    assert (
        dict(collect_tuples(store.listing("h/"), "object_key", "size_bytes"))
        == expected_sizes
    )
    assert store.listing("absent/").isEmpty()
    with pytest.raises(FileNotFoundError):
        FolderStore(spark, str(tmp_path / "mistyped")).listing("h/")


@pytest.mark.parametrize("by_content", [False, True])
def test_executor_scan_of_mounted_folder_matches_spark_readers(
    spark, tmp_path, monkeypatch, by_content
):
    small_csv, large_csv = (
        b"Daily Date,Share Code\n" + b"1,A\n" * row_count for row_count in (1, 50)
    )
    contents = {
        "h/a.csv": small_csv,
        "h/_b/é %20.csv": small_csv,
        "h/_b/long.csv": large_csv,
        "h/c/d/empty.csv": b"",
    }
    for key, content in {
        **contents,
        "h/.gone.csv.crc": b"0",
        "other/a.csv": small_csv,
    }.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(content)

    def list_and_scan(options):
        store = FolderStore(
            spark, str(tmp_path), by_content, whole_bytes=100, options=options
        )
        listing_df = store.listing("h/")
        return collect_multiset(listing_df), collect_multiset(
            store.contents("h/").scan(listing_df).drop("line_no")
        )

    expected = list_and_scan(export_files.ScanOptions(workbooks=False))
    monkeypatch.setattr(
        "closebook.storage.filesystem.files_below",
        lambda *_: pytest.fail("Walked outside the tasks"),
    )
    assert list_and_scan(export_files.DEFAULT_SCAN_OPTIONS) == expected
    assert {key for key, *_ in expected[0]} == set(contents)


def test_file_partition_count_is_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    listing = [(f"h/{index}.csv", 1024**2) for index in range(70 * num_cores)]
    files_df = spark.createDataFrame(listing, "object_key string, size_bytes long")
    assert repartition_files(files_df).rdd.getNumPartitions() == 2 * num_cores


@pytest.mark.parametrize("part_bytes", [97, 128, 1000])
def test_split_csv_read_matches_whole_file_read(spark, tmp_path, part_bytes):
    rows = [[str(index), 'é"\n😀' * (index % 4), "1,5\r\n"] for index in range(300)]
    content = b"\xef\xbb\xbf\r\n" + make_csv_bytes([SHORT_HEADER, *rows]).rstrip()
    (tmp_path / "good.csv").write_bytes(content)
    (tmp_path / "invalid.csv").write_bytes(content.replace(b"250", b"\xc3"))
    (tmp_path / "stray.csv").write_bytes(
        b'Daily Date,Share Code\n0,5" disk\n' + b"1,A\n" * 1000
    )
    tokens = [
        '5" disk',
        '"',
        '""',
        ",",
        ",",
        "a",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"two\nlines"',
    ]
    for name, suffix in (("mixed.csv", ""), ("unclosed.csv", '"\n1,"open\n2,""\n3,C')):
        random_text = "".join(random.Random(part_bytes).choices(tokens, k=1500))
        (tmp_path / name).write_bytes(
            f"Daily Date,Share Code\n{random_text}{suffix}".encode()
        )

    def scan_with_threshold(whole_bytes):
        store = FolderStore(spark, str(tmp_path), whole_bytes=whole_bytes)
        return staged(store.contents().scan(store.listing()), "scan")

    whole_df = scan_with_threshold(10**9)
    with (
        with_setting(spark, "spark.sql.files.maxPartitionBytes", part_bytes),
        with_setting(spark, "spark.sql.files.maxPartitionNum", 8),
    ):
        split_df = scan_with_threshold(0)
    assert collect_multiset(split_df.drop("start", "line_no")) == collect_multiset(
        whole_df.drop("start", "line_no")
    )
    assert collect_multiset(
        export_files.select_records(split_df), "source_file"
    ).items() >= {(("good.csv",), 300), (("stray.csv",), 1001)}
    assert collect_tuples(
        export_files.select_rejected_files(split_df), "object_key", "status"
    ) == [("invalid.csv", "unreadable")]
    assert split_df.select("start").distinct().count() > 3


def test_unquoted_json_numbers_preserve_precision(spark):
    json_text = '[{"name": "\\"price\\": 1", "price": 1.00004999999999999999, "volume" : 9007199254740993.25}]'
    records_df = get_valid_records(
        make_df(spark, PAYLOADS_SCHEMA, [payload(1, json_text)])
    )
    assert collect_tuples(records_df, "share_code", CLOSE, VOLUME) == [
        ('"PRICE":1', Decimal(1), Decimal("9007199254740993.25"))
    ]


def test_payload_must_be_well_formed_array_of_objects(spark):
    invalid_payloads = [
        "[{}]]",
        "[{}],[]",
        "[{},]",
        "[{'name': 'A'}]",
        '[{"price": 01}]',
        '[{"price": 1.}]',
        '["A"]',
        "[{},1]",
    ]
    invalid_payloads += [
        '[{"name":"A","price":1,"volume":2}],[]] junk',
        '[{}],[{"name":""}]]',
        "]",
        "",
    ]
    valid_payloads = ["[]", " [ {} ]\n", '[{"price": NaN}]']
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [payload(0, text) for text in invalid_payloads + valid_payloads],
    )
    errors = dict(collect_tuples(parse_payloads(payloads_df), "payload", "problem"))
    assert errors == dict.fromkeys(invalid_payloads, "bad_payload") | dict.fromkeys(
        valid_payloads
    )


def test_latest_trade_date_ignores_invalid_payloads(spark):
    payloads = [
        payload(1, [], requested_date="2024-1-2"),
        payload(2, "cut", requested_date="2024-1-3"),
    ]
    assert get_latest_trade_date(make_df(spark, PAYLOADS_SCHEMA, payloads)) == date(
        2024, 1, 2
    )
    assert get_latest_trade_date(make_df(spark, PAYLOADS_SCHEMA, payloads[1:])) is None


def test_saved_api_responses_are_read_as_payloads(spark, tmp_path):
    (tmp_path / "_live.json").write_text(
        json.dumps([{"name": "aa", "price": 2, "volume": 3}], indent=2)
    )
    folder = Folder.as_it_is_now(spark, str(tmp_path))
    records_df = get_valid_records(
        read_payload_files(spark.read, folder, "feed.example", "2024-1-5")
    )
    assert collect_tuples(records_df, *KEY_COLUMNS, VALUE, "source_file") == [
        (DAY, "AA", 6, "api:feed.example:2024-01-05")
    ]


def test_manifest_round_trips_as_json_keyed_by_file(spark, warehouse):
    assert read_manifest(warehouse.manifest).isEmpty()
    entry = {
        "object_key": 'a/é "b".csv',
        "etag": "x",
        "row_count": 3,
        "processed_at": "2024-01-05T12:00:00",
    }
    write_manifest(make_df(spark, MANIFEST_SCHEMA, [entry]), warehouse.manifest)
    manifest = json.loads(
        b"".join(
            part.read_bytes()
            for part in Path(warehouse.manifest.current()).glob("part-*")
        )
    )
    assert manifest == {
        'a/é "b".csv': {"etag": "x", "rows": 3, "processed_at": "2024-01-05T12:00:00"}
    }

    indented_df = spark.createDataFrame(
        [(json.dumps(manifest, indent=2),)], "value string"
    )
    assert (
        collect_tuples(parse_manifest(indented_df))
        == collect_tuples(read_manifest(warehouse.manifest))
        == [tuple(entry.values())]
    )
