"""Compare queries that cannot be expressed in SQL with a row-by-row Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from closebook.queries import exports, files
from closebook.schema import (
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    LINE_KEY,
    MANIFEST_SCHEMA,
    TRADING_SCHEMA,
    VALUE,
)
from tests import plain
from tests.compare import assert_same_rows, collect_tuples


def select_columns(rows, columns):
    return [tuple(row[name] for name in columns) for row in rows]


def export_files(folder):
    return plain.find_pending_files(
        plain.read_landing_table(folder, "export_files"), []
    )


def load_pending_files(folder):
    return plain.find_pending_files(
        plain.read_landing_table(folder, "export_files"),
        plain.read_landing_table(folder, "manifest_entries"),
    )


def rows_of(source_files):
    return [row for file in source_files for row in plain.read_valid_rows(file)]


def load_archived_rows(folder):
    return plain.archive_rows(
        plain.read_landing_table(folder, "archive_rows"), read_code=lambda code: code
    )


def build_expected_archive(folder):
    return plain.consolidate(
        load_archived_rows(folder), rows_of(load_pending_files(folder))
    )


def assert_same_fact_rows(actual_df, expected, folder):
    """Assert that the rows match, ignoring newly assigned IDs, which must be non-null and not already in use."""
    rows = actual_df.toArrow().to_pylist()
    existing_ids = {
        row["id"] for row in plain.read_landing_table(folder, "daily_trading")
    }
    assert actual_df.schema.simpleString() == TRADING_SCHEMA.simpleString()
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    masked_rows = [
        row if row["id"] in existing_ids else {**row, "id": None} for row in rows
    ]
    assert_same_rows(
        select_columns(masked_rows, TRADING_SCHEMA.names),
        select_columns(expected, TRADING_SCHEMA.names),
    )


def test_file_admission(spark, folder):
    expected = [
        (file["object_key"], plain.parse_export_file(file)[0])
        for file in export_files(folder)
    ]
    assert_same_rows(collect_tuples(files.file_admission(spark, str(folder))), expected)


def test_scan_csv_and_workbook_exports(spark, folder):
    records = [
        record
        for file in export_files(folder)
        for record in plain.parse_export_file(file)[2]
    ]
    for query, suffix in (
        (files.scan_csv_exports, ".csv"),
        (files.scan_workbook_exports, ".xlsx"),
    ):
        expected = [
            record
            for record in records
            if record["source_file"].lower().endswith(suffix)
        ]
        assert_same_rows(
            collect_tuples(query(spark, str(folder))),
            select_columns(expected, ["source_file", *EXPORT_COLUMNS]),
        )


def test_header_drift(spark, folder):
    mtimes_by_header = defaultdict(list)
    known_columns = set(EXPORT_HEADERS.values())
    for file in export_files(folder):
        status, header, _ = plain.parse_export_file(file)
        if status == "accepted":
            mtimes_by_header[tuple(header)].append(file["modified_at"])
    expected = [
        (
            "|".join(names),
            len(mtimes),
            min(mtimes),
            max(mtimes),
            len(known_columns - set(names)),
            sum(n not in known_columns for n in names),
        )
        for names, mtimes in mtimes_by_header.items()
    ]
    assert_same_rows(collect_tuples(files.header_drift(spark, str(folder))), expected)


def test_update_manifest(spark, folder):
    entries = {
        entry[0]: entry
        for entry in select_columns(
            plain.read_landing_table(folder, "manifest_entries"), MANIFEST_SCHEMA.names
        )
    }
    for file in load_pending_files(folder):
        if plain.parse_export_file(file)[0] == "accepted":
            row_keys = set(map(plain.key_of, plain.read_valid_rows(file)))
            object_key = file["object_key"]
            etag = file["etag"].strip('"')
            entries[object_key] = (
                object_key,
                etag,
                len(row_keys),
                "2027-01-01T00:00:00",
            )
    assert_same_rows(
        collect_tuples(files.update_manifest(spark, str(folder))),
        list(entries.values()),
    )


def test_consolidation_run_summary(spark, folder):
    file_count = len(export_files(folder))
    pending_files = load_pending_files(folder)
    archive = build_expected_archive(folder)
    accepted_count = sum(
        plain.parse_export_file(file)[0] == "accepted" for file in pending_files
    )
    incoming_count = len(
        {(row["source_file"], plain.key_of(row)) for row in rows_of(pending_files)}
    )
    stored_count = len(load_archived_rows(folder))
    trade_dates = {row["trade_date"] for row in archive}
    assert collect_tuples(files.consolidation_run_summary(spark, str(folder))) == [
        (
            file_count,
            file_count - len(pending_files),
            accepted_count,
            len(pending_files) - accepted_count,
        )
        + (
            incoming_count,
            stored_count,
            stored_count + incoming_count - len(archive),
            len(archive),
        )
        + (
            min(trade_dates, default=None),
            max(trade_dates, default=None),
            len({row["share_code"] for row in archive}),
            len(trade_dates),
        )
    ]


def test_rebuild_preview(spark, folder):
    rebuilt_values = {
        plain.key_of(row): row[VALUE]
        for row in plain.consolidate([], rows_of(export_files(folder)))
    }
    expected = []
    for row in plain.consolidate(
        plain.archive_rows(plain.read_landing_table(folder, "archive_rows")), []
    ):
        key, old_value = plain.key_of(row), row[VALUE]
        if key not in rebuilt_values:
            expected.append((*key, "retracted", old_value, None))
        elif old_value is not None and (
            rebuilt_values[key] is None or rebuilt_values[key] < old_value
        ):
            expected.append((*key, "lowered", old_value, rebuilt_values[key]))
    assert_same_rows(
        collect_tuples(files.rebuild_preview(spark, str(folder))), expected
    )


@pytest.fixture
def small(data_root):
    return data_root / "sf0.001"


def test_unknown_code_suggestions(spark, folder):
    known_codes = {
        row["share_code"] for row in plain.read_landing_table(folder, "known_codes")
    }
    distinct_lines = set(
        select_columns(
            plain.read_landing_table(folder, "export_rows"), ["share_code", *LINE_KEY]
        )
    )
    expected = []
    for code, count in Counter(
        plain.export_code(line[0]) for line in distinct_lines
    ).items():
        if code and code not in known_codes:
            candidates = [
                known_code
                for known_code in known_codes
                if plain.one_edit_apart(code, known_code)
            ]
            expected.append(
                (code, count, len(candidates), min(candidates, default=None))
            )
    assert_same_rows(
        collect_tuples(exports.unknown_code_suggestions(spark, str(folder))), expected
    )


def test_code_alias_groups(spark, folder):
    known_codes = {
        row["share_code"] for row in plain.read_landing_table(folder, "known_codes")
    }
    all_codes = known_codes | {
        row["share_code"]
        for row in map(
            plain.export_row, plain.read_landing_table(folder, "export_rows")
        )
        if row
    }
    groups = {code: {code} for code in all_codes}
    for code in all_codes - known_codes:
        for other_code in all_codes:
            if plain.one_edit_apart(code, other_code):
                merged_group = groups[code] | groups[other_code]
                groups.update(dict.fromkeys(merged_group, merged_group))
    expected = [
        (code, code in known_codes, min(group), len(group))
        for code, group in groups.items()
        if len(group) > 1
    ]
    assert_same_rows(
        collect_tuples(exports.code_alias_groups(spark, str(folder))), expected
    )
