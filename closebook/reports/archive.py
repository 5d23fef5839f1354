"""Audits of the text archive and its source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import parse_date
from closebook.operators.cleaning import LOAD_RULES
from closebook.operators.tuning import join_group_aggregates
from closebook.reports.market import sum_measure
from closebook.schema import EXPORT_HEADERS, KEY_COLUMNS, VALUE
from closebook.session import staged
from closebook.sources.export_files import ACCEPTED


def profile_archive(archive_df: DataFrame) -> DataFrame:
    """Summarize the archive's size, date range, trading days and stocks in one row. Codes are not normalized."""
    parsed_df = archive_df.select(
        "share_code", parse_date(F.col("daily_date")).alias("trade_date")
    )
    return parsed_df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("trade_date").isNull()).alias("undated_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("trading_days"),
        F.count_distinct("share_code").alias("stocks"),
    )


def find_duplicate_keys(archive_df: DataFrame) -> DataFrame:
    """Find keys with multiple valid rows after cleaning, with the line a load would keep and the highest value."""
    valid_df = LOAD_RULES.clean(archive_df.withColumn("spelling", F.col("share_code")))
    key_stats_df = valid_df.groupBy(KEY_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("spelling").alias("spellings"),
        F.max("line_no").alias("loaded_line_no"),
        F.max_by(VALUE, "line_no").alias("loaded_value"),
        F.max(VALUE).alias("highest_value"),
    )
    return key_stats_df.filter(F.col("line_count") > 1)


def find_missing_sources(
    archive_df: DataFrame, manifest_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Summarize manifest and archive references to files that are missing from the object store."""
    stored_files_df = listing_df.select(F.col("object_key").alias("source_file"))
    # A file has few distinct date strings, so pre-aggregate to parse each one only once per file.
    archive_refs_df = (
        archive_df.dropna(subset="source_file")
        .groupBy("source_file", "daily_date")
        .count()
    )
    archive_refs_df = archive_refs_df.select(
        "source_file", "count", parse_date(F.col("daily_date")).alias("trade_date")
    )
    manifest_refs_df = manifest_df.select(F.col("object_key").alias("source_file"))
    by_file = archive_refs_df.unionByName(
        manifest_refs_df, allowMissingColumns=True
    ).groupBy("source_file")
    return by_file.agg(
        F.bool_or(F.col("count").isNull()).alias("in_manifest"),
        F.zeroifnull(F.sum("count")).alias("archive_lines"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ).join(stored_files_df, "source_file", "left_anti")


def find_rebuild_differences(archive_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Find archive keys that a rebuild from `source_df` would drop ('retracted') or reduce in value ('lowered').

    These rows came only from files that were later removed or corrected; consolidation retains them indefinitely.
    """
    existing_df = archive_df.groupBy(KEY_COLUMNS).agg(
        F.max(VALUE).alias("archived_value")
    )
    rebuilt_df = source_df.groupBy(KEY_COLUMNS).agg(
        F.max(VALUE).alias("rebuilt_value"), F.count("*").alias("offers")
    )
    old_value = F.col("archived_value")
    new_value = F.col("rebuilt_value")
    is_lowered = old_value.isNotNull() & (new_value.isNull() | (new_value < old_value))
    effect = F.when(F.col("offers").isNull(), "retracted").when(is_lowered, "lowered")
    return (
        existing_df.join(rebuilt_df, KEY_COLUMNS, "left")
        .select(*KEY_COLUMNS, effect.alias("effect"), old_value, new_value)
        .dropna(subset="effect")
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find non-empty duplicate files by content hash, treating the lowest key in each group as the `original_key`.

    Only hashes are shuffled. Object store fingerprints are not used because they can differ for identical content.
    """
    non_empty_df = files_df.filter(F.col("size_bytes") > 0)
    hashed_df = staged(
        non_empty_df.select(
            "object_key", "size_bytes", F.sha2("file_bytes", 256).alias("sha256")
        ),
        "hashes",
    )
    hash_groups_df = hashed_df.groupBy("sha256").agg(
        F.min("object_key").alias("original_key"), F.count("*").alias("files")
    )
    matched_df = join_group_aggregates(
        hashed_df, hash_groups_df.filter(F.col("files") > 1), ["sha256"]
    )
    duplicates_df = matched_df.filter(F.col("object_key") != F.col("original_key"))
    return duplicates_df.select("object_key", "original_key", "size_bytes", "sha256")


def summarize_header_layouts(validated_df: DataFrame) -> DataFrame:
    """Summarize accepted files by header layout: file count, first and last seen, and missing and unknown headers."""
    expected_headers = F.lit(list(EXPORT_HEADERS.values()))
    missing_count = F.size(F.array_except(expected_headers, "header"))
    unknown_count = F.size(
        F.filter("header", lambda name: ~F.array_contains(expected_headers, name))
    )
    by_layout = validated_df.filter(F.col("status") == ACCEPTED).groupBy(
        F.array_join("header", "|").alias("layout")
    )
    return by_layout.agg(
        F.count("*").alias("file_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.max(missing_count).alias("missing_headers"),
        F.max(unknown_count).alias("unknown_headers"),
    )


def add_archive_totals_to_manifest(
    manifest_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Add each file's archive row count (`archived_rows`) and total traded value (`archived_value`) to the manifest."""
    by_file = archive_df.groupBy(F.col("source_file").alias("object_key"))
    totals_df = by_file.agg(
        F.count("*").alias("archived_rows"), sum_measure(VALUE).alias("archived_value")
    )
    return manifest_df.join(totals_df, "object_key", "left").fillna(0, "archived_rows")
