"""Compare file listings to identify export files, detect changes and plan transfers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.paths import (
    EXPORT_PREFIX,
    base_name,
    is_export_name,
    suffix,
    unquoted,
)
from closebook.schema import MANIFEST_SCHEMA

UNCHANGED = "unchanged"


def export_files(objects: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Filter listed or fetched objects to export files and strip the quotes from their `etag`."""
    key = F.col("object_key")
    return objects.filter(key.startswith(prefix) & is_export_name(key)).withColumn(
        "etag", unquoted(F.col("etag"))
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's key, base name, suffix, ETag and size."""
    key = F.col("object_key")
    return files.select(
        key,
        base_name(key).alias("base_name"),
        suffix(key).alias("suffix"),
        "etag",
        "size_bytes",
    )


def detect_changes(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add each file's `recorded_etag` from the manifest, and its `status`: 'new', 'changed' or 'unchanged'."""
    recorded_etags = manifest.select("object_key", F.col("etag").alias("recorded_etag"))
    status = (
        F.when(F.col("recorded_etag").isNull(), "new")
        .when(F.col("recorded_etag") == F.col("etag"), UNCHANGED)
        .otherwise("changed")
    )
    return files.join(recorded_etags, "object_key", "left").withColumn("status", status)


def upsert_manifest_entries(
    manifest: DataFrame, accepted_files: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert a manifest entry for each row of `accepted_files`, which has `object_key`, `etag` and `row_count`."""
    processed_at = run_time.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S")
    new_entries = accepted_files.withColumn("processed_at", F.lit(processed_at)).select(
        MANIFEST_SCHEMA.names
    )
    return manifest.join(new_entries, "object_key", "left_anti").unionByName(
        new_entries
    )


def plan_transfers(
    source_files: DataFrame, stored_files: DataFrame, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Assign each export file in a source folder an `action`: 'new', 'changed' or 'skip'.

    `source_files` has `rel_path` and `size_bytes`, and `stored_files` is the store's listing. Only sizes are compared.
    """
    source_sizes = source_files.filter(is_export_name(F.col("rel_path"))).select(
        F.concat(F.lit(prefix), "rel_path").alias("object_key"),
        F.col("size_bytes").alias("source_size"),
    )
    stored_sizes = stored_files.select(
        "object_key", F.col("size_bytes").alias("stored_size")
    )
    action = (
        F.when(F.col("stored_size").isNull(), "new")
        .when(F.col("stored_size") == F.col("source_size"), "skip")
        .otherwise("changed")
    )
    return source_sizes.join(stored_sizes, "object_key", "left").withColumn(
        "action", action
    )


def count_files_by(files: DataFrame, column: str) -> dict[str, int]:
    """Count files by a low-cardinality column, such as status or action."""
    return dict(files.groupBy(column).count().collect())
