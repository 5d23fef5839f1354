"""CSV parsing with Spark expressions, including record splitting for files too large for a single column value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.session import create_literal_df

# A quote opens a quoted cell only at the start of a cell, and only if it is closed. Any other quote is a literal.
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
RECORD_PATTERN = rf"(?=[^\r\n])(?:{_QUOTED_CELL_PATTERN})?+(?:[^\"\r\n]++|(?<=,){_QUOTED_CELL_PATTERN}|\")*+"
_ENDS_OUTSIDE_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\r]){_QUOTED_CELL_PATTERN}|(?<=[^,\r])")*+\z'
)
# Group 1 captures the contents of a well-formed quoted cell, or otherwise the whole cell.
_CELL_AFTER_COMMA_PATTERN = r',"?((?<=")(?:[^"]++|"")*+(?="(?:,|\z))|(?<=,)[^,]*+)'

_POSITION_COLUMNS = ["start", "line_no"]
_SHORT_HEADER_BYTES = 16 * 1024


def split_cells(record: Column) -> Column:
    """Split a record into cells and strip their enclosing quotes. Embedded quotes remain escaped (doubled)."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def unescape_quotes(cell: Column) -> Column:
    return F.replace(cell, F.lit('""'), F.lit('"'))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as lines, adding the byte offset of each line's input split as `start`."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.withColumn("start", F.col("_metadata.file_block_start"))


def split_headers_and_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `text_lines` output with an `object_key` into per-file headers (`header`, `is_utf8`) and data records.

    Each record's text is in `line`; sorting by `start`, `line_no` and `part` restores file order. Per-file metadata is
    collected to the driver, so the file count must be modest. Only files with line breaks inside quotes are shuffled,
    to merge their multiline records.
    """
    text = F.col("value")
    # The row counter only needs to increase within a split, which holds regardless of how splits are scheduled.
    line_no = (
        (F.monotonically_increasing_id() % (1 << 33) + 1).cast("int").alias("line_no")
    )
    # The header starts on the first non-blank line, so no other line needs to be parsed to find it.
    is_header_candidate = (F.col("start") == 0) & text.rlike(r"[^\r\n]")
    header = F.regexp_extract(
        F.min_by(text, F.when(is_header_candidate, F.col("line_no"))), RECORD_PATTERN, 0
    )
    short_header = F.when(F.octet_length(header) <= _SHORT_HEADER_BYTES, header)
    issue = (
        F.when(~F.is_valid_utf8(text), "encoding")
        .when(_ends_in_quotes(text), "wraps")
        .alias("flaw")
    )
    flagged_df = lines_df.select("object_key", "start", line_no, text, issue).filter(
        F.col("flaw").isNotNull() | is_header_candidate
    )
    # With collect_set, Spark finds each file's first line by hash aggregation. With boolean flags it would sort all lines.
    file_summaries = (
        flagged_df.groupBy("object_key")
        .agg(short_header, F.collect_set("flaw"))
        .collect()
    )

    is_multiline = F.col("object_key").isin(
        [key for key, _, issues in file_summaries if "wraps" in issues]
    )
    single_line_df, multiline_df = (
        lines_df.filter(condition).select("object_key", "start", line_no, text)
        for condition in (~is_multiline, is_multiline)
    )
    merged_df = _merge_multiline_records(multiline_df)
    line_records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    single_line_records = F.when(text.contains("\r"), line_records).when(
        text != "", F.array(text)
    )
    records_df = _explode_records(single_line_df, single_line_records).unionByName(
        _explode_records(merged_df, line_records)
    )

    header_candidates_df = single_line_df.unionByName(merged_df).filter(
        is_header_candidate
    )
    header_positions_df = header_candidates_df.groupBy("object_key").agg(
        F.min("line_no").alias("header_no")
    )
    is_header = (
        (F.col("start") == 0)
        & (F.col("line_no") == F.col("header_no"))
        & (F.col("part") == 0)
    )
    body_df = records_df.join(F.broadcast(header_positions_df), "object_key").filter(
        ~is_header
    )

    # A second pass is only needed for headers that may span lines or were too long to collect.
    collected_headers = {
        key: header_text
        for key, header_text, issues in file_summaries
        if header_text and "wraps" not in issues
    }
    unresolved_df = header_candidates_df.filter(
        F.col("object_key").isin(
            [key for key, _, _ in file_summaries if key not in collected_headers]
        )
    )
    headers_df = create_literal_df(
        lines_df.sparkSession,
        list(collected_headers.items()),
        "object_key string, header string",
    )
    headers_df = headers_df.unionByName(
        unresolved_df.groupBy("object_key").agg(header.alias("header"))
    )
    is_utf8 = ~F.col("object_key").isin(
        [key for key, _, issues in file_summaries if "encoding" in issues]
    )
    return headers_df.withColumn("is_utf8", is_utf8), body_df.drop("header_no")


def _explode_records(lines_df: DataFrame, line_records: Column) -> DataFrame:
    return lines_df.select(
        "object_key",
        *_POSITION_COLUMNS,
        F.posexplode_outer(line_records).alias("part", "line"),
    ).dropna(subset="line")


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted cell with the preceding line.

    Each line either sets the in-quotes state unconditionally, preserves it, or toggles it.
    """
    text = F.col("value")
    line_window = Window.partitionBy("object_key").orderBy(*_POSITION_COLUMNS)
    ends_quoted_from_outside = _ends_in_quotes(text)
    ends_quoted_from_inside = _ends_in_quotes(F.concat(F.lit('"'), text))
    states_df = lines_df.withColumns(
        {"opens": ends_quoted_from_outside, "stays": ends_quoted_from_inside}
    )
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    toggle_count = F.col("flips")
    states_df = states_df.withColumn(
        "flips", F.count_if(opens_quote & ~stays_quoted).over(line_window)
    )
    parity_offset = F.last(
        F.when(opens_quote == stays_quoted, toggle_count + opens_quote.cast("int")),
        ignorenulls=True,
    ).over(line_window)
    states_df = states_df.withColumn(
        "ends_inside", (toggle_count + F.zeroifnull(parity_offset)) % 2 == 1
    )

    # Treat a quote as a literal if it is still open after the last line that could close it.
    position = F.struct(*_POSITION_COLUMNS)
    last_state_change = F.max(F.when(opens_quote | ~stays_quoted, position)).over(
        Window.partitionBy("object_key")
    )
    is_continuation = F.lag("ends_inside", default=False).over(line_window) & (
        position <= last_state_change
    )
    record_start = F.last(F.when(~F.col("continues"), position), ignorenulls=True).over(
        line_window
    )
    grouped_lines = (
        states_df.withColumn("continues", is_continuation)
        .withColumn("first", record_start)
        .groupBy("object_key", "first")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*_POSITION_COLUMNS, text)))["value"], "\n"
    )
    return grouped_lines.agg(merged_text.alias("value")).select(
        "object_key", "first.*", "value"
    )
