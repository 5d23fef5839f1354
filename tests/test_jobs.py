"""Tests for batch jobs on a persistent warehouse: outputs, reports and failure recovery."""

import json
import math
import os
from datetime import UTC, date, datetime
from hashlib import md5
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from closebook.plans.consolidate import (
    EarlierRuns,
    FileCounts,
    consolidate,
    rebuild,
    bootstrap_warehouse,
)
from closebook.plans.refresh import refresh
from closebook.plans.table import set_up_table
from closebook.schema import (
    KNOWN_CODES_SCHEMA,
    MEASURES,
    PAYLOADS_SCHEMA,
    TRADING_SCHEMA,
    VALUE,
)
from closebook.sources.manifest import read_manifest
from closebook.sources.object_store import FolderStore
from closebook.storage import filesystem
from closebook.storage.warehouse import Warehouse
from closebook.streaming.snapshots import merge_snapshots
from tests.builders import NOON, SHORT_HEADER, make_csv_bytes, make_df, payload, stored
from tests.compare import collect_multiset, collect_tuples

LATER = datetime(2024, 2, 1, tzinfo=UTC)


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "store" / "historical"
    folder.mkdir(parents=True)
    return folder


@pytest.fixture
def store(spark, exports):
    return FolderStore(spark, str(exports.parent))


def export(**values_by_code):
    return make_csv_bytes(
        [
            SHORT_HEADER,
            *(["05/01/2024", code, value] for code, value in values_by_code.items()),
        ]
    )


def text_archive(*rows):
    lines = (["05/01/2024", code, *[""] * 10, value, "old.csv"] for code, value in rows)
    return make_csv_bytes([["date", "share_code", *MEASURES, "source_file"], *lines])


def values(table):
    return dict(collect_tuples(table.read(), "share_code", VALUE))


def list_paths(folder):
    return set(Path(folder).rglob("*"))


def fail_next_publish(monkeypatch, dataset_name):
    """Inject a one-time failure into the next publish of the given warehouse dataset."""
    create_text = filesystem.create_text

    def failing_create_text(spark, location, text):
        if f"/{dataset_name}/published/" in location:
            monkeypatch.undo()
            raise InterruptedError
        create_text(spark, location, text)

    monkeypatch.setattr(filesystem, "create_text", failing_create_text)


def test_consolidation_is_incremental(spark, warehouse, store, exports):
    (exports / "a.csv").write_bytes(export(AA=250, BB=1, HUGE="1e16") + b"1,2,3,4\n")
    (exports / "broken.csv").write_bytes(b"\xff")
    known_codes_df = make_df(spark, KNOWN_CODES_SCHEMA, [{"share_code": "AA"}])
    assert consolidate(
        warehouse, store, known_codes=known_codes_df, run_time=NOON
    ).files == FileCounts(2, 0, 1, 1, 2)
    assert collect_multiset(warehouse.report("unknown_export_codes"), "share_code") == {
        ("BB",): 1,
        ("HUGE",): 1,
    }
    assert collect_tuples(warehouse.quarantined("export_records"), VALUE, "reason") == [
        ("1e16", "large_measure")
    ]
    assert collect_tuples(warehouse.quarantined("overlong_rows"), "overlong_row") == [
        ("1,2,3,4",)
    ]

    paths_before = list_paths(warehouse.root)
    assert consolidate(
        warehouse, store, known_codes=known_codes_df
    ).files == FileCounts(2, 1, 0, 1, 0)
    assert list_paths(warehouse.root) == paths_before
    assert (warehouse.archive.version(), warehouse.manifest.version()) == (1, 1)
    assert collect_tuples(warehouse.quarantined("export_files"), "status") == [
        ("unreadable",)
    ]

    (exports / "a.csv").write_bytes(export(AA=200))
    (exports / "broken.csv").write_bytes(export(CC=3))
    consolidate(warehouse, store, run_time=LATER)
    assert values(warehouse.archive) == {"AA": 250, "BB": 1, "CC": 3}
    assert collect_multiset(
        read_manifest(warehouse.manifest), "row_count", "processed_at"
    ) == {(1, "2024-02-01T00:00:00"): 2}

    rebuild(warehouse, store)
    assert values(warehouse.archive) == {"AA": 200, "CC": 3}
    with pytest.raises(FileNotFoundError, match="no usable export"):
        rebuild(warehouse, store, "mistyped/")
    assert (
        len(values(warehouse.archive)) == read_manifest(warehouse.manifest).count() == 2
    )
    rebuild(warehouse, store, "mistyped/", allow_empty=True)
    assert values(warehouse.archive) == {}


def test_content_hash_detects_edits_and_ignores_mtime_changes(
    spark, warehouse, exports
):
    store = FolderStore(spark, str(exports.parent), by_content=True)
    for run, (value, expected_counts) in enumerate(
        [(1, FileCounts(2, 0, 2, 0, 2)), (2, FileCounts(2, 1, 1, 0, 1))]
    ):
        for name, content, mtime in (
            ("_edited.csv", export(AA=value), 9),
            ("same.csv", export(BB=1), 9 + run),
        ):
            (exports / name).write_bytes(content)
            os.utime(exports / name, (mtime, mtime))
        assert consolidate(warehouse, store).files == expected_counts
    assert values(warehouse.archive) == {"AA": 2, "BB": 1}
    assert (md5(export(AA=2)).hexdigest(),) in collect_tuples(
        read_manifest(warehouse.manifest), "etag"
    )


def test_consolidation_recovers_from_failure_between_archive_and_manifest_writes(
    warehouse, store, exports, monkeypatch
):
    (exports / "a.csv").write_bytes(export(AA=1))
    fail_next_publish(monkeypatch, "manifest")
    with pytest.raises(InterruptedError):
        consolidate(warehouse, store)
    rows_after_failure = collect_multiset(warehouse.archive.read())
    assert consolidate(warehouse, store).files.taken == 1
    assert (
        collect_multiset(warehouse.archive.read()) == rows_after_failure
        and len(rows_after_failure) == 1
    )


def test_manifest_is_not_written_when_quarantine_fails(
    warehouse, store, exports, monkeypatch
):
    def failing_quarantine(*_):
        raise InterruptedError

    (exports / "a.csv").write_bytes(export(HUGE="1e16"))
    monkeypatch.setattr(Warehouse, "quarantine", failing_quarantine)
    with pytest.raises(InterruptedError):
        consolidate(warehouse, store)
    assert not warehouse.manifest.exists()


def test_consolidation_fails_on_corrupt_manifest(spark, warehouse, store, exports):
    (exports / "a.csv").write_bytes(export(AA=1))
    # Synthetic JSON, deliberately truncated.
    warehouse.manifest.replace(
        spark.createDataFrame(
            [('{"historical/a.csv": {"et',)], "value string"
        ).write.text
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        consolidate(warehouse, store)
    assert not warehouse.archive.exists()


def test_consolidation_resumes_after_bootstrap_from_csv_archive(
    warehouse, store, exports
):
    assert EarlierRuns.found_in(store) is None
    (exports / "a.csv").write_bytes(export(AA=5))
    (exports / "complete_data.csv").write_bytes(
        text_archive(("AA", "2.0"), ("bb*", "nan"), ("", "1.0"))
    )
    entry = {"etag": "x", "rows": 2, "processed_at": "2023-01-01T00:00:00"}
    (exports / ".processed_manifest.json").write_text(
        json.dumps({"old.csv": entry}, indent=2)
    )
    earlier_runs = EarlierRuns.found_in(store)
    assert bootstrap_warehouse(warehouse, earlier_runs) and not bootstrap_warehouse(
        warehouse, earlier_runs
    )
    summary_df = consolidate(warehouse, store).summary
    assert collect_tuples(
        summary_df, "stored_rows", "incoming_rows", "duplicates_removed", "total_rows"
    ) == [(2, 1, 1, 2)]
    assert collect_tuples(warehouse.quarantined("text_archive"), VALUE, "reason") == [
        ("1.0", "no_code")
    ]
    assert values(warehouse.archive) == {"AA": 5, "bb*": None}
    row_counts = dict(
        collect_tuples(read_manifest(warehouse.manifest), "object_key", "row_count")
    )
    assert row_counts == {"old.csv": 2, "historical/a.csv": 1}


def test_table_setup_is_idempotent(spark, warehouse):
    assert set_up_table(
        warehouse,
        make_df(spark, TRADING_SCHEMA, [stored(1, "😀" * 20), stored(2, "X" * 21)]),
    )
    assert not set_up_table(
        warehouse, make_df(spark, TRADING_SCHEMA, [stored(3, "BB")])
    )
    assert collect_tuples(warehouse.trading.read(), "id") == [(1,)]
    assert collect_tuples(warehouse.quarantined("table_rows"), "id", "reason") == [
        ("2", "long_code")
    ]


def test_table_setup_nulls_non_finite_values_and_quarantines_overflow(spark, warehouse):
    float_values = F.lit([1.5, math.nan, -math.inf, 1e16])
    df = make_df(
        spark, TRADING_SCHEMA, [stored(index, f"S{index}") for index in range(4)]
    )
    set_up_table(warehouse, df.withColumn(VALUE, float_values[F.col("id")]))
    assert values(warehouse.trading) == {"S0": 1.5, "S1": None, "S2": None}
    assert collect_tuples(
        warehouse.quarantined("table_rows"), "share_code", "reason"
    ) == [("S3", "large_measure")]


@pytest.mark.parametrize(
    "stopped_at", ["daily_trading", "archive", "manifest", "yearly_summary"]
)
def test_refresh_can_be_retried_after_publish_failure(
    spark, warehouse, store, exports, monkeypatch, stopped_at
):
    set_up_table(
        warehouse, make_df(spark, TRADING_SCHEMA, [stored(1, "aa*", 1000, "api:old")])
    )
    (exports / "a.csv").write_bytes(export(AA=10))
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [
            payload(
                1, [{"name": name, "price": 2, "volume": 3} for name in ("AA", "BB")]
            )
        ],
    )
    fail_next_publish(monkeypatch, stopped_at)
    with pytest.raises(InterruptedError):
        refresh(warehouse, store, payloads_df)
    assert "BB" not in values(warehouse.trading)
    assert collect_tuples(refresh(warehouse, store, payloads_df)) == [
        (2024, 2, 1, 2, 3, 16, 1)
    ]
