"""Date parsing and formatting, independent of the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.text import PADDING_PATTERN

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d?-\d\d?"
_SECONDS_PER_DAY = 86_400

# Maps the regex for each supported numeric date format to the replacement that rewrites it as yyyy-M-d.
DATE_FORMAT_PATTERNS = {
    rf"(\d\d?)([/.-])(\d\d?)\2({_YEAR_PATTERN})": "$4-$3-$1",  # d/M/yyyy, d.M.yyyy and d-M-yyyy
    r"(\d\d?)/(\d\d?)/(\d\d)": "20$3-$2-$1",  # d/M/yy
    rf"({_ISO_DATE_PATTERN})(?: (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?": "$1",  # yyyy-M-d and yyyy-M-d H:mm:ss
}


def parse_date(
    cell: Column, spellings: Mapping[str, str] = DATE_FORMAT_PATTERNS
) -> Column:
    """Parse a cell as a date, assuming day-first order. Return null for unsupported formats and invalid dates or times.

    In addition to the formats in `spellings`, the archive format (dd/MM/yyyy) and d-MMM-yyyy (with a case-insensitive
    English month) are always accepted.
    """
    # Fast path: the archive format is by far the most common, and substrings are cheaper than a regex replacement.
    year_month_day = cell.substr(7, 4), cell.substr(4, 2), cell.substr(1, 2)
    iso = F.when(
        cell.rlike(rf"\A\d\d/\d\d/{_YEAR_PATTERN}\z"), F.concat_ws("-", *year_month_day)
    )
    for pattern, replacement in spellings.items():
        iso = iso.when(
            cell.rlike(_build_padded_pattern(pattern)),
            F.regexp_replace(cell, _build_padded_pattern(pattern), replacement),
        )

    # Spark's parser returns a timestamp. Parse it as UTC to avoid gaps (e.g. DST) in the session time zone.
    month_name_pattern = _build_padded_pattern(
        rf"(\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN})"
    )
    midnight_utc = F.try_to_timestamp(
        F.regexp_replace(cell, month_name_pattern, "$1Z"), F.lit("d-MMM-yyyyX")
    )
    return F.coalesce(
        iso.try_cast("date"),
        F.when(cell.rlike(month_name_pattern), to_utc_date(midnight_utc)),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-M-d` format. Return null for anything else."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def format_archive_date(date: Column) -> Column:
    """Format a date as dd/MM/yyyy."""
    iso = date.cast("string")
    return F.concat(
        iso.substr(-2, 2),
        F.lit("/"),
        iso.substr(-5, 2),
        F.lit("/"),
        F.substring_index(iso, "-", 1),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def _build_padded_pattern(pattern: str) -> str:
    return rf"\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z"
