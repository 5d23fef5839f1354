"""Report share codes missing from the known code list. The list is advisory, so their rows are never dropped."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.cleaning import EXPORT_RULES, LOAD_RULES, extract_share_codes
from closebook.operators.quotes import extract_payload_codes
from closebook.schema import LINE_KEY

# The known code list grows with the market, so only broadcast it up to this many codes (a few tens of megabytes).
MAX_BROADCAST_CODES = 500_000


def count_unknown_codes(
    inspected_df: DataFrame, known_codes_df: DataFrame
) -> DataFrame:
    """Count the `occurrences` of each unknown code in inspected rows or feed records, including invalid ones."""
    return _exclude_known_codes(
        _count_by_code(extract_share_codes(inspected_df)), known_codes_df
    )


def unknown_export_codes(exports_df: DataFrame, known_codes_df: DataFrame) -> DataFrame:
    """Count the `occurrences` of each unknown code in raw export rows. A line ingested twice is counted once."""
    candidates_df = _prefilter_unknown_codes(
        EXPORT_RULES.codes(exports_df, *LINE_KEY), known_codes_df
    )
    return _exclude_known_codes(
        _count_by_code(candidates_df.distinct()), known_codes_df
    )


def count_unknown_codes_by_origin(
    exports_df: DataFrame,
    archive_df: DataFrame,
    payloads_df: DataFrame,
    known_codes_df: DataFrame,
) -> DataFrame:
    """Count the `occurrences` of each unknown code per `origin`: 'export', 'archive' or 'snapshot'."""
    counts_by_origin = {
        "export": unknown_export_codes(exports_df, known_codes_df),
        "archive": _exclude_known_codes(
            _count_by_code(LOAD_RULES.codes(archive_df)), known_codes_df
        ),
        "snapshot": _exclude_known_codes(
            _count_by_code(extract_payload_codes(payloads_df)), known_codes_df
        ),
    }
    labelled_dfs = (
        counts_df.select(F.lit(origin).alias("origin"), "*")
        for origin, counts_df in counts_by_origin.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def summarize_unknown_feed_codes(
    payloads_df: DataFrame, known_codes_df: DataFrame
) -> DataFrame:
    """Return each unknown code's first and last capture times and `payloads` count. Also supports streaming input."""
    candidates_df = _prefilter_unknown_codes(
        extract_payload_codes(payloads_df, once_per_payload=True), known_codes_df
    )
    code_stats_df = candidates_df.groupBy("share_code").agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count("*").alias("payloads"),
    )
    return _exclude_known_codes(code_stats_df, known_codes_df)


def _exclude_known_codes(
    code_stats_df: DataFrame, known_codes_df: DataFrame
) -> DataFrame:
    """Anti-join against the known codes. Expects input aggregated to one row per code to avoid join skew."""
    return code_stats_df.join(known_codes_df, "share_code", "left_anti")


def _prefilter_unknown_codes(df: DataFrame, known_codes_df: DataFrame) -> DataFrame:
    """Drop rows with known codes before the shuffle, if the list is small enough to broadcast."""
    if known_codes_df.count() > MAX_BROADCAST_CODES:
        return df
    return df.join(F.broadcast(known_codes_df), "share_code", "left_anti")


def _count_by_code(df: DataFrame) -> DataFrame:
    return df.groupBy("share_code").agg(F.count("*").alias("occurrences"))
