"""Read landed responses from the live feed: JSON arrays with one record per stock."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closebook.functions.dates import parse_iso_date, to_utc_date
from closebook.functions.evaluation import built_once, let
from closebook.sources.folders import Folder

BAD_DATE = "bad_date"
BAD_PAYLOAD = "bad_payload"

# All record fields are read as strings because the feed sends both quoted and unquoted numbers.
RECORD_SCHEMA = "struct<name: string, price: string, change: string, volume: string>"

_UNQUOTED_NUMBER_PATTERN = r'("(?:price|change|volume)"\s*+:\s*+)(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)'


def read_payload_files(
    reader: DataFrameReader | DataStreamReader,
    folder: Folder,
    provider: str,
    trade_date: str | None = None,
) -> DataFrame:
    """Read saved feed responses as one payload per file, using the file modification time as the capture time.

    `reader` is `spark.read` or a `file_stream_reader`. Responses contain no date, so `trade_date` applies to all of
    them. If it is omitted, each payload falls back to its capture date.
    """
    return folder.read(
        lambda path: reader.text(path, wholetext=True, recursiveFileLookup=True)
    ).select(
        F.xxhash64(F.lit(folder.location), "object_key").alias("payload_id"),
        F.col("modified_at").alias("captured_at"),
        F.lit(trade_date).cast("string").alias("requested_date"),
        F.lit(provider).alias("provider"),
        F.col("value").alias("payload"),
    )


def payload_trade_date() -> Column:
    """Return a payload's trade date: the requested date, or the UTC capture date if none was requested."""
    requested_date = F.col("requested_date")
    return F.when(requested_date.isNull(), to_utc_date(F.col("captured_at"))).otherwise(
        parse_iso_date(requested_date)
    )


def is_payload_for_date(trade_date: date) -> Column:
    """Check that `payload_trade_date` equals `trade_date`, with a predicate that can be pushed down to a Parquet scan."""
    requested_date = F.col("requested_date")
    captured_at = F.col("captured_at")
    date_strings = {
        f"{trade_date.year:04}-{trade_date.month:0{month_width}}-{trade_date.day:0{day_width}}"
        for month_width in (1, 2)
        for day_width in (1, 2)
    }
    day_start, day_end = (
        datetime.combine(trade_date, time_of_day, UTC)
        for time_of_day in (time.min, time.max)
    )
    return requested_date.isin(sorted(date_strings)) | (
        requested_date.isNull() & captured_at.between(day_start, day_end)
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add `trade_date`, `records` and `problem`. Invalid payloads have an error code in `problem` and null `records`."""
    error_code = F.when(F.col("trade_date").isNull(), BAD_DATE).when(
        F.col("records").isNull(), BAD_PAYLOAD
    )
    return (
        payloads_df.withColumn("trade_date", payload_trade_date())
        .withColumn(
            "records", F.when(F.col("trade_date").isNotNull(), _parse_records())
        )
        .withColumn("problem", error_code)
    )


@built_once
def _parse_records() -> Column:
    """Parse the payload into records, returning null unless it is exactly one JSON array of objects."""
    # Spark parses unquoted numbers as doubles, so quote them to preserve precision.
    quoted_payload = F.regexp_replace("payload", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    # Spark also accepts a single object as an array and ignores trailing content. To reject both, append a sentinel
    # array and require the payload to be the first of exactly two arrays. The sentinel holds the payload's own digest,
    # so the payload cannot forge it.
    sentinel = F.md5("payload")
    wrapped_json = F.concat(
        F.lit("["), quoted_payload, F.lit(',[{"name":"'), sentinel, F.lit('"}]]')
    )
    parsed_arrays = F.from_json(
        wrapped_json, f"array<array<{RECORD_SCHEMA}>>", {"allowSingleQuotes": "false"}
    )

    def extract_records_if_valid(arrays: Column) -> Column:
        is_complete = (F.size(arrays) == 2) & (
            F.get(F.get(arrays, 1), 0)["name"] == sentinel
        )
        return F.when(is_complete & F.forall(F.get(arrays, 0), F.isnotnull), arrays[0])

    return let(parsed_arrays, extract_records_if_valid)
