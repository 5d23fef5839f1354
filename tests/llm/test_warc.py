"""WARC read and write tests using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.warc import read_warc, resolve_revisits, write_warc
from closebook.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)
from tests.llm.corpus import with_conflicting_columns

NOW = datetime(2027, 1, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    b"first",
    b"",
    b"WARC/1.0\r\n\r\n\x1f\x8b\x08 decoys",
    random.Random(0).randbytes(300),
    b"last",
]


def make_warc_records(compressed: bool) -> list[bytes]:
    records = [
        format_record(
            {
                "WARC-Type": "resource",
                "WARC-Record-ID": f"<urn:n:{index}>",
                "WARC-Date": "2027",
            },
            payload,
        )
        for index, payload in enumerate(PAYLOADS)
    ]
    return (
        [gzip.compress(record, mtime=0) for record in records]
        if compressed
        else records
    )


@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 600),
    st.integers(0, 600),
    st.binary(max_size=20),
)
@settings(deadline=None, max_examples=400)
def test_recovery_keeps_intact_records_and_covers_every_byte(
    compressed, index, offset, num_deleted, inserted
):
    parts = make_warc_records(compressed)
    offset %= len(parts[index])
    parts[index] = (
        parts[index][:offset] + inserted + parts[index][offset + num_deleted :]
    )
    entries = list(recover_records(b"".join(parts)))
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    assert payloads in (PAYLOADS, PAYLOADS[:index] + PAYLOADS[index + 1 :])
    assert [entry.start for entry in entries] + [sum(map(len, parts))] == [0] + [
        entry.end for entry in entries
    ]


@pytest.mark.parametrize(
    ("compressed", "damage", "reason"),
    [
        (True, lambda part: part[:-8] + bytes(8), "corrupt gzip member"),
        (False, lambda part: part.replace(b"first", b"fir5t"), "digest mismatch"),
        (
            False,
            lambda part: part.replace(b"Length: 5", b"Length: 9999"),
            "block does not end at its stated length",
        ),
        (
            False,
            lambda part: part.replace(b"Length: 5", b"Length: -5"),
            "malformed length",
        ),
        (
            False,
            lambda part: part.replace(b"WARC-Type:", b"WARC-Type"),
            "malformed header",
        ),
        (False, lambda part: part[:52], "header runs into the next record"),
        (False, lambda part: part[1:], "no version line"),
    ],
)
def test_corrupt_range_reports_failure_reason(compressed, damage, reason):
    first, *rest = make_warc_records(compressed)
    corrupt_range, *records = recover_records(b"".join([damage(first), *rest]))
    assert (
        corrupt_range == CorruptRange(0, len(damage(first)), reason)
        and [record.payload for record in records] == PAYLOADS[1:]
    )


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "\0\r\n\r\nWARC/1.1\r\n" * 1_200_000
    rows = [
        (1, "http://a/\r\né", large),
        (7, None, large),
        (3, "", large),
        (3, "", large),
        (None, "u", large),
    ]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (6, "u", None),
        (-8, "u", ""),
        (9, "u", huge),
    ]
    write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(tmp_path / "out"),
        NOW,
        file_bytes=500,
    )
    entries_df = read_warc(spark, str(tmp_path / "out"))

    def build_expected_row(page_id, _url, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 3)
        return (
            page_id,
            "revisit" if is_revisit else "response",
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            7 if is_revisit else None,
        )

    assert Counter(
        map(tuple, resolve_revisits(entries_df).drop("url").collect())
    ) == Counter(build_expected_row(*row) for row in rows)
    stored_rows = (
        entries_df.filter("page_id in (1, 7)")
        .orderBy("page_id")
        .select("url", "payload")
        .collect()
    )
    assert stored_rows == [
        ("http://a/%0D%0A%C3%A9", b""),
        ("about:blank", large.encode()),
    ]
    files = list((tmp_path / "out").rglob("part*.warc.gz"))
    assert len(files) > 1 and sum(
        gzip.decompress(file.read_bytes()).count(b"WARC-Type:") for file in files
    ) == len(rows)


def test_read_warc_recovers_records_and_reports_corrupt_ranges(spark, tmp_path):
    parts = make_warc_records(True)
    corrupted_parts = [
        parts[0],
        b"junk",
        parts[1],
        parts[2][:40],
        parts[3],
        parts[4][:-3],
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(corrupted_parts))
    entries = read_warc(spark, str(tmp_path)).collect()
    assert [row.end - row.start for row in entries] == list(map(len, corrupted_parts))
    assert [row.payload for row in entries] == [
        PAYLOADS[0],
        None,
        PAYLOADS[1],
        None,
        PAYLOADS[3],
        None,
    ]
    assert (entries[1].damage, entries[5].damage) == (
        "no version line",
        "truncated gzip member",
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"), NOW)
    assert resolve_revisits(read_warc(spark, str(tmp_path / "out"))).isEmpty()
