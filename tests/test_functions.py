"""Tests for the column functions that parse and clean individual values."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from closebook.functions.codes import clean_code, export_code, is_dirty, repaired_code
from closebook.functions.dates import parse_date, parse_iso_date, to_utc_date
from closebook.functions.numbers import (
    estimate_traded_value,
    extract_number_text,
    overflows,
    parse_number,
    remove_thousands_separators,
)
from closebook.functions.paths import is_export_name, unquoted
from closebook.operators.cleaning import EXPORT_RULES
from closebook.schema import (
    ARCHIVE_SCHEMA,
    CLOSE,
    EXPORT_LINES_SCHEMA,
    PRICE,
    build_schema,
)
from tests import plain
from tests.builders import make_df, make_line
from tests.compare import assert_same_rows, collect_tuples

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def read(spark, column_func, *columns):
    """Apply a column function to lists of strings, one list per input column, and collect the results."""
    names = [f"cell_{index}" for index in range(len(columns))]
    rows = [dict(zip(names, row)) for row in zip(*columns)]
    df = make_df(spark, build_schema(**dict.fromkeys(names, StringType())), rows)
    return [
        value
        for (value,) in collect_tuples(
            df.select(column_func(*map(F.col, names)).alias("value"))
        )
    ]


def test_share_code_normalization(spark):
    expected = {
        "**abc**": ("ABC", "ABC", "ABC"),
        " a*b c ": ("ABC", "ABC", "ABC"),
        "\tabc\xa0": ("ABC", "ABC", "\tABC\xa0"),
        "a\tb": ("A\tB", "A\tB", "A\tB"),
        "ABC\n": ("ABC", "ABC", "ABC\n"),
        "straße": ("STRASSE", "STRASSE", "STRASSE"),
        " n/a ": ("", "N/A", "N/A"),
        "NONE": ("", "NONE", "NONE"),
        "*nan*": ("NAN", "NAN", "NAN"),
        "***": ("", "", ""),
        None: ("", None, None),
    }
    cleaned = (
        read(spark, cleaner, list(expected))
        for cleaner in (export_code, clean_code, repaired_code)
    )
    assert dict(zip(expected, zip(*cleaned))) == expected


def test_is_dirty_ignores_tabs(spark):
    assert (
        read(spark, is_dirty, ["AB", "AB\t", "", "A B", "A*", "é"])
        == [False] * 3 + [True] * 3
    )


@few_large_examples
@given(
    st.lists(
        st.text("anNAoeE/-* \t\n\x1f\x85\xa0 ​éß1", max_size=6),
        min_size=200,
        max_size=300,
    )
)
def test_export_code_matches_reference(spark, cells):
    assert read(spark, export_code, cells) == list(map(plain.export_code, cells))


def test_parses_valid_numbers(spark):
    expected = {
        "1,234.50": "1234.5",
        "1,5": "15",
        "\xa0-0.05\t": "-0.05",
        "+7.": "7",
        ".5": "0.5",
        "1e3": "1000",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.000049999999999999999999999999999999999999999": "1",
        "99999999.99994": "99999999.9999",
        "0e99": "0",
        "1e-99999999999": "0",
        "1e0000000002": "100",
    }
    parsed = read(
        spark,
        lambda col: parse_number(remove_thousands_separators(col), PRICE),
        list(expected),
    )
    assert parsed == list(map(Decimal, expected.values()))


def test_non_numeric_values_parse_to_null_without_overflow(spark):
    cells = [
        "",
        "-",
        ".",
        "NaN",
        "inf",
        "(1.20)",
        "1_000",
        "1.5d",
        "٣",
        "1 2",
        "1e",
        "1e3e5",
        "0x10",
        "\x001",
    ]
    assert set(read(spark, lambda col: parse_number(col, PRICE), cells)) == {None}
    assert not any(read(spark, lambda col: overflows(col, PRICE), cells))
    assert all(
        read(
            spark,
            lambda col: overflows(col, PRICE),
            ["99999999.99995", "-1e8", "1e99999999999", "9" * 60],
        )
    )


def test_number_parsing_matches_reference_for_all_short_strings(spark):
    cells = [
        "".join(chars)
        for length in range(6)
        for chars in product("09.,-+e", repeat=length)
    ]
    lines = [
        dict.fromkeys(EXPORT_LINES_SCHEMA.names)
        | make_line(0, f"S{cell}", **{CLOSE: cell})
        for cell in cells
    ]
    expected = [
        tuple(map(row.get, ARCHIVE_SCHEMA.names))
        for row in map(plain.export_row, lines)
        if row
    ]
    assert_same_rows(
        collect_tuples(
            EXPORT_RULES.clean(make_df(spark, EXPORT_LINES_SCHEMA, lines)),
            *ARCHIVE_SCHEMA.names,
        ),
        expected,
    )


def estimate(price, volume):
    return estimate_traded_value(
        extract_number_text(price), extract_number_text(volume)
    )


def test_estimated_value_is_rounded_once(spark):
    expected = {
        ("1.5", "1000"): Decimal(1500),
        ("0.00004", "1e4"): Decimal("0.4"),
        ("0.0000499999999999999999", "1"): Decimal(0),
        ("-0.000025", "2"): Decimal("-0.0001"),
        ("+.5E1", "7."): Decimal(35),
        ("1e-20", "5e15"): Decimal("0.0001"),
        ("1." + "0" * 40, "2." + "0" * 40): Decimal(2),
        ("0.00004999999999999999999999", "1.00000000000000000000"): Decimal(0),
        ("0.0000" + "4" + "9" * 60, "1." + "0" * 70 + "1"): Decimal(0),
        ("-0.0000" + "4" + "9" * 60, "1." + "0" * 50 + "1"): Decimal("-0.0001"),
        ("3." + "3" * 45, "-" + "9" * 45 + "e-40"): Decimal("-333333.3333"),
        ("0", "9" * 50 + "e99"): Decimal(0),
        ("10000000", "1000000000"): None,
        ("1", None): None,
        ("1,000", "1"): None,
    }
    assert read(spark, estimate, *zip(*expected)) == list(expected.values())


@few_large_examples
@given(
    st.lists(
        st.tuples(st.floats(-1e7, 1e7), st.floats(0, 1e8)), min_size=100, max_size=150
    )
)
def test_estimated_value_is_exact_for_double_inputs(spark, pairs):
    prices, volumes = ([repr(value) for value in column] for column in zip(*pairs))
    expected = [
        plain.round_to_scale(plain.estimate_value(Decimal(price), Decimal(volume)))
        for price, volume in zip(prices, volumes)
    ]
    assert read(spark, estimate, prices, volumes) == expected


def test_dates_are_parsed_day_first(spark):
    date_strings = [
        "05/01/2024",
        " 5/1/2024\t",
        "05-01-2024",
        "5.1.2024",
        "5-jAN-2024",
        "05/01/24",
        "2024-1-5 0:00:00",
    ]
    assert set(read(spark, parse_date, date_strings)) == {date(2024, 1, 5)}
    assert read(spark, parse_date, ["29/02/2024", "1/1/99"]) == [
        date(2024, 2, 29),
        date(2099, 1, 1),
    ]


def test_invalid_dates_parse_to_null(spark):
    cells = [
        "29/02/2023",
        "01/13/2024",
        "00/01/2024",
        "01/01/0000",
        "5/1-2024",
        "5-January-2024",
        "5-1-24",
        "45321",
    ]
    assert set(
        read(
            spark,
            parse_date,
            [*cells, "2024-01-05 24:00:00", "2024-01-05T00:00:00", "", None],
        )
    ) == {None}


def test_parses_date_skipped_by_session_time_zone(spark):
    assert set(
        read(spark, parse_date, ["31/12/1994", "31-Dec-1994", "1994-12-31 12:00:00"])
    ) == {date(1994, 12, 31)}


def test_parse_date_matches_reference(spark):
    days = ("0", "5", "29", "31", "005")
    months = ("2", "02", "12", "13", "feb", "anF")
    years = ("24", "2023", "0001")
    cells = [
        sep.join(parts[::step])
        for parts in product(days, months, years)
        for sep in "/-."
        for step in (1, -1)
    ]
    cells = [
        cell + time
        for cell in cells
        for time in ("", " ", " 9:05:59", " 23:60:00", " 9:5:00")
    ]
    assert read(spark, parse_date, cells) == list(map(plain.day, cells))


def test_parse_iso_date_requires_exact_match(spark):
    cells = [
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 15:30",
        "2024-02-30",
    ]
    assert read(spark, parse_iso_date, cells) == [
        date(2024, 1, 5),
        None,
        None,
        None,
        None,
    ]


def test_converts_timestamp_to_utc_date(spark):
    timestamps = [
        datetime(2024, 1, 5, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    dates = (
        spark.range(1).select(*(to_utc_date(F.lit(ts)) for ts in timestamps)).first()
    )
    assert list(dates) == [ts.date() for ts in timestamps]


def test_export_name_filter_and_etag_unquoting(spark):
    valid_names = ["a/b.CSV", "_a.xlsx", "a.xls", ".a/b.csv", "Complete_data.csv"]
    invalid_names = ["a/complete_data.csv", "a/.b.csv", "a.csv.bak", "a.csv/", "csv"]
    assert (
        list(map(bool, read(spark, is_export_name, valid_names + invalid_names)))
        == [True] * 5 + [False] * 5
    )
    assert read(spark, unquoted, ['""a"b"', "a"]) == ['a"b', "a"]
