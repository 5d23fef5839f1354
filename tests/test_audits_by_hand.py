"""Test audits and dry runs on small synthetic datasets against hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from closebook.queries import exports, feed, files, table
from closebook.schema import CLOSE, VALUE
from tests.awkward import write_tables
from tests.builders import DAY, make_line, payload, stored, make_stored_object
from tests.compare import assert_same_rows, collect_tuples

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 9, tzinfo=UTC) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *args, **tables):
        write_tables(tmp_path, tables)
        return collect_tuples(query(spark, str(tmp_path), *args))

    return run_query


def make_redelivered_lines():
    """Build three deliveries of one file. The last has a single line with a placeholder share code."""
    deliveries = {
        JANUARY: [
            ("AA", "10"),
            ("AA", "4"),
            ("BB", "5"),
            ("CC", None),
            ("DD", "1"),
            ("EE", "2"),
        ],
        FEBRUARY: [
            ("aa*", "10.0"),
            ("BB", "3"),
            ("CC", "7"),
            ("EE", None),
            ("FF", "6"),
        ],
        MARCH: [("-", "99")],
    }
    return [
        make_line(line_no, *cells, landed_at=ts)
        for ts, rows in deliveries.items()
        for line_no, cells in enumerate(rows)
    ]


def stored_row_on_day(day: int, row_id: int, code: str, **overrides) -> dict:
    return stored(row_id, code, trade_date=date(2024, 1, day), **overrides)


def test_redelivery_diff(run):
    feb_diff = [
        ("BB", "changed", 5, 3),
        ("CC", "changed", None, 7),
        ("EE", "changed", 2, None),
    ]
    feb_diff += [("DD", "removed", 1, None), ("FF", "added", None, 6)]
    mar_diff = [
        (code, "removed", old_value, None)
        for code, old_value in {"AA": 10, "BB": 3, "CC": 7, "EE": None, "FF": 6}.items()
    ]
    expected = [
        ("a.csv", ts, DAY, *row)
        for ts, rows in ((FEBRUARY, feb_diff), (MARCH, mar_diff))
        for row in rows
    ]
    assert_same_rows(
        run(exports.redelivery_diff, export_rows=make_redelivered_lines()), expected
    )


def test_replay_consolidation_runs(run):
    expected = [(5, 5, 0, 5, 18), (5, 1, 1, 6, 31), (0, 0, 0, 6, 31)]
    replayed = sorted(
        run(exports.replay_consolidation_runs, export_rows=make_redelivered_lines())
    )
    assert replayed == [
        (date(2024, month, 1), *metrics) for month, metrics in enumerate(expected, 1)
    ]


def test_ignored_corrections(run):
    expected = [
        (DAY, "BB", 5, 3, "a.csv", FEBRUARY),
        (DAY, "EE", 2, None, "a.csv", FEBRUARY),
    ]
    assert_same_rows(
        run(exports.ignored_corrections, export_rows=make_redelivered_lines()), expected
    )


def test_snapshot_revisions(run):
    captures = [
        (1, MARCH, [1]),
        (2, JANUARY, [9, 1]),
        (3, FEBRUARY, ["1.00001"]),
        (4, FEBRUARY, [2]),
    ]
    payloads = [
        payload(
            payload_id,
            [{"name": "AA", "price": price} for price in prices],
            captured_at=ts,
            requested_date=str(DAY),
        )
        for payload_id, ts, prices in captures
    ]
    assert sorted(run(feed.snapshot_revisions, snapshot_payloads=payloads)) == [
        (DAY, "AA", 1, 1, None, None, 2, JANUARY, FEBRUARY),
        (DAY, "AA", 2, 2, None, None, 1, FEBRUARY, MARCH),
        (DAY, "AA", 3, 1, None, None, 1, MARCH, None),
    ]


def test_coverage_gaps(run):
    rows = [stored_row_on_day(day, day, "ALL") for day in (1, 2, 3, 8, 9, 10, 11)]
    rows += [
        stored_row_on_day(1, 21, "AA"),
        stored_row_on_day(6, 22, "AA", source="api:x"),
        stored_row_on_day(9, 23, "a a"),
        stored_row_on_day(10, 24, "AA"),
    ]
    assert run(table.coverage_gaps, daily_trading=rows) == [
        ("AA", date(2024, 1, 2), date(2024, 1, 8), 3)
    ]


def test_close_continuity_audit(run):
    def make_row(day, code, prev_close, close, **overrides):
        return stored_row_on_day(
            day,
            10 * day + len(code),
            code,
            prev_closing_vwap=prev_close,
            **{CLOSE: close},
            **overrides
        )

    rows = [
        make_row(4, "A", 1, 2),
        make_row(5, "A", 2, 3),
        make_row(6, "A", 3, 9, source="api:x"),
        make_row(8, "A", 9, 4),
    ]
    rows += [make_row(4, "BB", 1, 1), make_row(8, "BB", 7, 7)]
    assert run(table.close_continuity_audit, daily_trading=rows) == [
        (81, date(2024, 1, 8), "A", 9, DAY, 3, 6)
    ]


def test_measure_parse_profile(run):
    cells = [None, " \t", "n/a", "(1)", "1e8", "1,5", "-0.00005", "99999999.99995"]
    lines = [
        make_line(line_no, None, **{CLOSE: cell}) for line_no, cell in enumerate(cells)
    ]
    profile = {
        measure: metrics
        for measure, *metrics in run(
            exports.measure_parse_profile, export_rows=lines + lines[-3:]
        )
    }
    assert profile[CLOSE] == [2, 2, 2, 2, Decimal("-0.0001"), 15, Decimal("14.9999")]
    assert len(profile) == 11 and profile[VALUE] == [8, 0, 0, 0, None, None, None]


def test_repair_conflicts(run):
    rows = [stored(1, "AA", 0), stored(2, "aa"), stored(3, "A*A", -1)]
    rows += [stored(4, "b", 1), stored(5, "B*", 1), stored_row_on_day(9, 6, "aa")]
    expected = [(2, DAY, "aa", None, 1, "AA", 0, 1), (3, DAY, "A*A", -1, 1, "AA", 0, 3)]
    assert_same_rows(run(table.repair_conflicts, daily_trading=rows), expected)


def test_load_change_set(run):
    existing_rows = [
        stored(1, "SAME", 5),
        stored(2, "FEED", 5, "api:x"),
        stored(3, "FIX", 9, year_high=1),
        stored(4, "new", 5),
    ]
    lines = [
        make_line(1, "same", "5.00"),
        make_line(2, "FEED", "5"),
        make_line(4, "FIX", "2"),
        make_line(3, "FIX", "9"),
        make_line(5, "new", "5"),
    ]
    expected = [
        ("SAME", "unchanged", 1, 0),
        ("FEED", "settle", 2, 0),
        ("FIX", "correct", 3, 2),
        ("NEW", "insert", None, None),
    ]
    assert_same_rows(
        run(table.load_change_set, daily_trading=existing_rows, archive_rows=lines),
        [(DAY, *row) for row in expected],
    )


def test_detect_changed_files_reports_counts_by_status(run, warehouse):
    objects = [make_stored_object(name, b"x") for name in ("a.csv", "b.csv", "c.csv")]
    manifest = [
        {
            "object_key": "historical/a.csv",
            "etag": "old",
            "row_count": 0,
            "processed_at": "",
        }
    ]
    run(
        files.detect_changed_files,
        warehouse,
        export_files=objects,
        manifest_entries=manifest,
    )
    assert dict(collect_tuples(warehouse.report("files_by_status"))) == {
        "changed": 1,
        "new": 2,
    }


def test_reconcile_inventories_reports_counts_by_action(run, warehouse):
    staging_files = [
        {"rel_path": name, "size_bytes": 1} for name in ("a.csv", "b.csv", "notes.txt")
    ]
    run(
        files.reconcile_inventories,
        warehouse,
        staging_files=staging_files,
        export_files=[make_stored_object("a.csv", b"x")],
    )
    assert dict(collect_tuples(warehouse.report("files_by_action"))) == {
        "skip": 1,
        "new": 1,
    }


def test_yearly_summary_reports_table_size(run, warehouse):
    run(
        table.yearly_summary,
        warehouse,
        daily_trading=[stored(1, "AA"), stored(2, "BB")],
    )
    assert collect_tuples(warehouse.report("table_size")) == [(2,)]
