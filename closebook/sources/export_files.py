"""Read CSV and workbook export files, resolving columns from each file's own header.

Spark's CSV source maps the columns of all files by position, so it silently swaps values when headers differ. This
module instead holds each file's bytes in a binary column, locates the known columns from its header, and explodes its
records into rows. Everything runs in the JVM except workbook extraction, which uses Python.
"""

import math
from codecs import BOM_UTF8
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.evaluation import built_once, isolate_codegen
from closebook.functions.paths import suffix
from closebook.functions.text import strip
from closebook.operators.tuning import prevent_filter_pushdown
from closebook.schema import EXPORT_COLUMNS, EXPORT_HEADERS, REQUIRED_EXPORT_COLUMNS
from closebook.sources.csv_text import (
    RECORD_PATTERN,
    split_headers_and_records,
    split_cells,
    unescape_quotes,
)
from closebook.sources.workbooks import first_sheet_to_csv

ACCEPTED = "accepted"

_POSITION_COLUMNS = ["source_file", "etag", "start", "line_no"]

# Cell values parsed as null, whether quoted or not. These are the pandas default missing-value markers.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Bounds on the input bytes per core, which is the default large-file threshold.
_MIN_TASK_BYTES = 4 * 1024**2
_MAX_TASK_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class ScanOptions:
    """Options for reading export files.

    `renamed` maps header aliases to their canonical headers. If `workbooks` is false, no Python UDFs run and
    workbooks are reported as unreadable.
    """

    renamed: Mapping[str, str] = field(default_factory=dict)
    workbooks: bool = True


DEFAULT_SCAN_OPTIONS = ScanOptions()


def validate_files(
    files_df: DataFrame, options: ScanOptions = DEFAULT_SCAN_OPTIONS
) -> DataFrame:
    """Check whether each file can be consolidated.

    `files_df` must have `object_key` and `file_bytes`. The bytes are replaced by `header` (the trimmed header names)
    and `status`: 'unsupported', 'unreadable', 'empty', 'missing_columns' or 'accepted'.
    """
    return prevent_filter_pushdown(
        _decode_files(files_df, options).drop("text"), "header", "status"
    )


def scan_files(
    files_df: DataFrame, options: ScanOptions = DEFAULT_SCAN_OPTIONS
) -> DataFrame:
    """Parse files into rows of string cells with canonical column names, without a shuffle.

    Every file yields one row with `line_no` 0 and null cells, which carries its `status` even if it has no records.
    Accepted files also yield one row per record. A row with more cells than the header has null cells and its raw
    text in `overlong_row`.
    """
    return _parse_cells(_explode_lines(files_df, options))


def scan_files_balanced(
    files_df: DataFrame,
    options: ScanOptions = DEFAULT_SCAN_OPTIONS,
    listing: DataFrame | None = None,
    large_file_bytes: int | None = None,
) -> DataFrame:
    """Parse files like `scan_files`, but first repartition the lines of large files to avoid skew.

    A file is large if it exceeds `large_file_bytes`, which defaults to the input bytes per core. Pass `listing` if it
    is a cheaper source of file sizes than `files_df`. Sizes are unknown for a stream, so its plan always includes the
    large-file branch.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    file_size = F.col("size_bytes")
    total_bytes, max_file_bytes = 0, math.inf
    if not files_df.isStreaming:
        total_bytes, max_file_bytes = (
            (listing or files_df)
            .agg(F.zeroifnull(F.sum(file_size)), F.zeroifnull(F.max(file_size)))
            .first()
        )
    threshold = large_file_bytes or min(
        max(total_bytes // num_cores, _MIN_TASK_BYTES), _MAX_TASK_BYTES
    )
    if max_file_bytes <= threshold:
        return scan_files(files_df, options)
    small_df = _explode_lines(files_df.where(file_size <= threshold), options)
    large_df = _explode_lines(files_df.where(file_size > threshold), options)
    num_partitions = max(num_cores, total_bytes // _MAX_TASK_BYTES)
    return _parse_cells(
        small_df.unionByName(
            large_df.repartition(num_partitions, "source_file", "line_no")
        )
    )


def scan_large_files(
    lines_df: DataFrame, listing: DataFrame, options: ScanOptions = DEFAULT_SCAN_OPTIONS
) -> DataFrame:
    """Parse `text_lines` output for a few listed CSV files like `scan_files`. `line_no` is relative to the split's `start`."""
    headers_df, body_df = split_headers_and_records(lines_df)
    files_df = headers_df.select(
        "object_key",
        F.when(F.col("is_utf8"), F.col("header").cast("binary")).alias("file_bytes"),
    )
    header_rows_df = _explode_lines(
        files_df.join(listing.select("object_key", "etag"), "object_key"), options
    )
    layouts_df = header_rows_df.where(F.col("status") == ACCEPTED).drop(
        "start", "line_no", "line"
    )
    records_df = body_df.withColumnRenamed("object_key", "source_file").join(
        F.broadcast(layouts_df), "source_file"
    )
    return _parse_cells(header_rows_df.unionByName(records_df.drop("part")))


def select_records(scanned_df: DataFrame) -> DataFrame:
    """Return the well-formed data records, with `source_file` and the export columns."""
    rows_df = prevent_filter_pushdown(scanned_df, "overlong_row")
    return rows_df.where(
        (F.col("line_no") > 0) & F.col("overlong_row").isNull()
    ).select("source_file", *EXPORT_COLUMNS)


def overlong_rows(scanned_df: DataFrame) -> DataFrame:
    """Return the position and raw text of rows that have more cells than their header."""
    rows_df = prevent_filter_pushdown(
        scanned_df.select(*_POSITION_COLUMNS, "overlong_row"), "overlong_row"
    )
    return rows_df.where(F.col("overlong_row").isNotNull())


def select_rejected_files(scanned_df: DataFrame) -> DataFrame:
    """Return the `object_key`, `etag` and `status` of each rejected file."""
    return scanned_df.where(F.col("status") != ACCEPTED).select(
        F.col("source_file").alias("object_key"), "etag", "status"
    )


def _decode_files(files_df: DataFrame, options: ScanOptions) -> DataFrame:
    extension = suffix(F.col("object_key"))
    content = F.col("file_bytes")
    has_bom = F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8)
    without_bom = F.when(
        has_bom, F.substr(content, F.lit(len(BOM_UTF8) + 1))
    ).otherwise(content)
    text = F.when(extension == "csv", F.try_validate_utf8(without_bom.cast("string")))
    if options.workbooks:
        text = text.otherwise(first_sheet_to_csv(F.when(extension == "xlsx", content)))

    first_record = F.col("first_record")
    header_names = F.transform(
        split_cells(first_record), lambda name: strip(unescape_quotes(name))
    )
    if options.renamed:
        alias_map = F.map_from_arrays(
            F.lit(list(options.renamed)), F.lit(list(options.renamed.values()))
        )
        header_names = F.transform(
            header_names, lambda name: F.coalesce(alias_map[name], name)
        )
    required_headers = F.lit([EXPORT_HEADERS[name] for name in REQUIRED_EXPORT_COLUMNS])
    status = (
        F.when(~extension.isin("csv", "xlsx"), "unsupported")
        .when(F.col("text").isNull(), "unreadable")
        .when(F.col("header").isNull(), "empty")
        .when(F.size(F.array_except(required_headers, "header")) > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    return (
        files_df.withColumn("text", text)
        .withColumn("first_record", F.regexp_extract("text", RECORD_PATTERN, 0))
        .withColumn("header", F.when(first_record != "", header_names))
        .withColumn("status", status)
        .drop("file_bytes", "first_record")
    )


def _explode_lines(files_df: DataFrame, options: ScanOptions) -> DataFrame:
    """Explode files into one row per line, with the header's `width` and the `positions` of the known columns."""
    known_headers = F.lit(list(EXPORT_HEADERS.values()))
    all_lines = F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0)
    decoded_df = _decode_files(files_df, options).select(
        F.col("object_key").alias("source_file"),
        "etag",
        F.lit(0).cast("long").alias("start"),
        "status",
        F.size("header").alias("width"),
        F.transform(
            known_headers, lambda name: F.array_position("header", name).cast("int") - 1
        ).alias("positions"),
        F.when(F.col("status") == ACCEPTED, all_lines)
        .otherwise(F.lit([""]))
        .alias("lines"),
    )
    return decoded_df.select(
        *decoded_df.columns[:-1], F.posexplode_outer("lines").alias("line_no", "line")
    )


def _parse_cells(lines_df: DataFrame) -> DataFrame:
    for projection in _cell_projections():
        lines_df = lines_df.withColumns(projection)
    return lines_df.select(
        *_POSITION_COLUMNS, "status", "overlong_row", *EXPORT_COLUMNS
    )


@built_once
def _cell_projections() -> list[dict[str, Column]]:
    """Build the projections that parse `line` into named columns. Each depends on the output of the previous one."""
    fits_header = F.size("cells") <= F.col("width")
    cells_by_name = {
        name: F.when(fits_header, F.get("cells", F.col("positions")[index]))
        for index, name in enumerate(EXPORT_COLUMNS)
    }
    return [
        {"cells": F.when(F.col("line_no") > 0, split_cells(F.col("line")))},
        {**cells_by_name, "overlong_row": F.when(~fits_header, F.col("line"))},
        {
            name: isolate_codegen(
                F.when(~F.col(name).isin(*NULL_MARKERS), unescape_quotes(F.col(name)))
            )
            for name in EXPORT_COLUMNS
        },
    ]
