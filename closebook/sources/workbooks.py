"""Extract the first sheet of an `.xlsx` file, the only step of reading exports that Spark cannot do natively.

The sheet is returned as CSV text so that both formats share the same header, record and cell parsing.
"""

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in number format IDs for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Parts of a number format that are not format codes: quoted text, escaped and padding characters, [colour] or [locale] tags.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def first_sheet_to_csv(content: Column) -> Column:
    """Convert the first sheet of each workbook to CSV text. Return null for null input or an unreadable workbook."""

    @F.pandas_udf("string")
    def first_sheet(workbooks: pd.Series) -> pd.Series:
        return workbooks.map(sheet_as_csv, na_action="ignore")

    return first_sheet(content)


def sheet_as_csv(content: bytes) -> str | None:
    """Convert the first sheet's non-empty rows to CSV, padded or truncated to the width of the first such row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL)
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            width = 0
            for row in _iter_first_sheet_rows(archive):
                width = width or max(row) + 1
                writer.writerow(
                    [row.get(column_index, "") for column_index in range(width)]
                )
    except _CORRUPT_WORKBOOK_ERRORS:
        return None
    return buffer.getvalue()


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[dict[int, str]]:
    """Yield each non-empty row of the first sheet as a mapping from column index to text."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    part_paths = _resolve_part_paths(archive)
    shared_strings = [
        _flatten_rich_text(item)
        for item in _iter_elements(archive, part_paths.get("sharedStrings"), "si")
    ]
    date_styles = _find_date_styles(archive, part_paths.get("styles"))
    uses_1904_epoch = any(
        properties.get("date1904") in ("1", "true")
        for properties in workbook.iterfind("{*}workbookPr")
    )
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    [relationship_id] = (
        value for name, value in first_sheet.items() if name.endswith("}id")
    )

    for row in _iter_elements(archive, part_paths[relationship_id], "row"):
        namespace = row.tag.removesuffix("row")
        values, column_index = {}, -1
        for cell in row.findall(namespace + "c"):
            column_index = (
                _parse_column_index(cell.get("r"))
                if cell.get("r")
                else column_index + 1
            )
            cell_type, value = cell.get("t", "n"), cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                value = "".join(map(_flatten_rich_text, cell.findall(namespace + "is")))
            elif value and cell_type == "s":
                value = shared_strings[int(value)]
            elif value and cell_type == "b":
                value = str(value == "1")
            elif value and cell_type == "d":
                value = value.replace("T", " ")[: len("yyyy-MM-dd HH:mm:ss")]
            elif value and cell_type == "n" and cell.get("s", "0") in date_styles:
                value = _format_serial_date(value, uses_1904_epoch)
            if value:
                values[column_index] = value
        if values:
            yield values


def _resolve_part_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the paths of the workbook's parts, keyed by both relationship ID and relationship type."""
    part_paths = {
        part_type: f"xl/{part_type}.xml"
        for part_type in ("sharedStrings", "styles")
        if f"xl/{part_type}.xml" in archive.namelist()
    }
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_paths[
            posixpath.basename(relationship.get("Type", ""))
        ] = path
    return part_paths


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str | None, tag_name: str
) -> Iterator[ElementTree.Element]:
    """Stream the `tag_name` elements of a workbook part, clearing each after use to free memory."""
    if part_path is None:
        return
    tag_suffix = "}" + tag_name
    with archive.open(part_path) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _flatten_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's rich text runs, excluding phonetic hints."""
    visible_children = (child for child in item if not child.tag.endswith("}rPh"))
    fragments = (
        child.text if child.tag.endswith("}t") else child.findtext("{*}t")
        for child in visible_children
    )
    return "".join(fragment or "" for fragment in fragments)


def _find_date_styles(archive: zipfile.ZipFile, part_path: str | None) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    if part_path is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part_path))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_codes = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        )
        is_date_format[custom_format.get("numFmtId")] = (
            re.search("[dmyhs]", format_codes, re.IGNORECASE) is not None
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference, e.g. 27 for `AB12`."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _format_serial_date(serial: str, uses_1904_epoch: bool) -> str:
    """Format an Excel serial date as `yyyy-MM-dd HH:mm:ss`. Invalid or out-of-range values are returned unchanged."""
    try:
        days = float(serial)
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if uses_1904_epoch
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
