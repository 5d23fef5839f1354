"""End-to-end tests for the command-line interface."""

import json
import os
from datetime import timedelta

import pytest

from closebook.cli import main
from closebook.streaming.snapshots import FEED_HEALTH, WATCH_LIST
from tests.builders import NOON, SHORT_HEADER, make_csv_bytes
from tests.compare import collect_tuples


def test_queries_and_streams_run_by_name(spark, warehouse, awkward, tmp_path):
    main(
        [
            "query",
            "yearly_summary",
            "--landing",
            str(awkward),
            "--output",
            str(tmp_path / "years"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "years")).count() == 3
    main(
        [
            "stream",
            "watch-codes",
            "--landing",
            str(awkward),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert ("AXC",) in collect_tuples(warehouse.report(WATCH_LIST), "share_code")


def test_streams_ingest_raw_files(warehouse, tmp_path):
    exports_dir = tmp_path / "a store" / "historical"
    payloads_dir = tmp_path / "answers"
    exports_dir.mkdir(parents=True)
    payloads_dir.mkdir()
    file_names = ["A +.csv", "_b.csv", "é %20.csv"]
    for index, modified_at in enumerate(
        (NOON, NOON - timedelta(days=400), NOON - timedelta(days=800))
    ):
        export_path = exports_dir / file_names[index]
        payload_path = payloads_dir / f"{file_names[index]}.json"
        export_path.write_bytes(
            make_csv_bytes([SHORT_HEADER, ["05/01/2024", f"S{index}", 1]])
        )
        payload_path.write_text(json.dumps([{"name": "AA"}]))
        for path in (export_path, payload_path):
            os.utime(path, (modified_at.timestamp(),) * 2)
        main(
            [
                "stream",
                "archive-files",
                "--warehouse",
                warehouse.root,
                "--raw-files",
                str(exports_dir.parent),
            ]
        )
        main(
            [
                "stream",
                "monitor-feed",
                "--warehouse",
                warehouse.root,
                "--raw-files",
                str(payloads_dir),
            ]
        )
    source_files = sorted(collect_tuples(warehouse.archive.read(), "source_file"))
    assert source_files == [(f"historical/{name}",) for name in file_names]
    assert collect_tuples(warehouse.report(FEED_HEALTH), "mapped") == [(1,)] * 3


def test_rejects_invalid_date_argument():
    with pytest.raises(SystemExit):
        main(
            [
                "ingest",
                "--warehouse",
                "unused",
                "--payloads",
                "unused",
                "--date",
                "05/01/2024",
            ]
        )
