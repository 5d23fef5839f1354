"""Queries over the stored export files and the manifest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.paths import EXPORT_PREFIX, suffix
from closebook.operators import inventory
from closebook.operators.cleaning import (
    ARCHIVED_RULES,
    EXPORT_RULES,
    LOAD_RULES,
    get_valid_rows,
)
from closebook.plans.consolidate import note_files, build_run_summary, take_in
from closebook.queries import RUN_TIME
from closebook.reports import archive
from closebook.schema import KEY_COLUMNS
from closebook.session import staged, staging
from closebook.sources import export_files
from closebook.sources.landing import Landing
from closebook.sources.manifest import read_manifest, write_manifest
from closebook.storage.warehouse import Warehouse


def _list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.export_files(Landing(spark, folder).read("export_files"))


def _read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.export_files(
        Landing(spark, folder).read_for_parsing("export_files")
    )


def _publish_file_counts(
    files_df: DataFrame, column: str, reports: Warehouse | None
) -> DataFrame:
    """Materialize and return `files_df`, publishing its counts by `column` as the `files_by_<column>` report."""
    staged_df = staged(files_df, "files")
    counts_df = staged_df.groupBy(column).agg(F.count("*").alias("files"))
    (reports or Warehouse.fresh(files_df.sparkSession, "files")).publish_report(
        f"files_by_{column}", counts_df
    )
    return staged_df


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored export files with their fingerprint and size, without reading their contents."""
    return inventory.describe_files(_list_export_files(spark, folder))


def detect_changed_files(
    spark: SparkSession, folder: str, reports: Warehouse | None = None
) -> DataFrame:
    """Determine which export files the next consolidation run would read or skip."""
    files_df = _list_export_files(spark, folder).select("object_key", "etag")
    changes_df = inventory.detect_changes(
        files_df, Landing(spark, folder).read("manifest_entries")
    )
    return _publish_file_counts(changes_df, "status", reports)


def reconcile_inventories(
    spark: SparkSession, folder: str, reports: Warehouse | None = None
) -> DataFrame:
    """Determine which files in the source folder must be transferred to the object store."""
    landing = Landing(spark, folder)
    transfers_df = inventory.plan_transfers(
        landing.read("staging_files"), landing.read("export_files")
    )
    return _publish_file_counts(transfers_df, "action", reports)


def file_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export file's validation status: accepted for consolidation, or the rejection reason."""
    return export_files.validate_files(_read_export_files(spark, folder)).select(
        "object_key", "status"
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize header layouts to detect schema drift before a renamed column loads as nulls."""
    return archive.summarize_header_layouts(
        export_files.validate_files(_read_export_files(spark, folder))
    )


def scan_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV exports into one DataFrame of strings, quarantining rows with more fields than their header."""
    files_df = _read_export_files(spark, folder).filter(
        suffix(F.col("object_key")) == "csv"
    )
    scanned_df = staged(
        export_files.scan_files_balanced(
            files_df, export_files.ScanOptions(workbooks=False)
        ),
        "records",
    )
    Warehouse.fresh(spark, "scan").quarantine(
        "overlong_rows", export_files.overlong_rows(scanned_df)
    )
    return export_files.select_records(scanned_df)


def scan_workbook_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first sheet of each workbook export into one DataFrame of strings, and report skipped workbooks."""
    files_df = _read_export_files(spark, folder).filter(
        suffix(F.col("object_key")) != "csv"
    )
    scanned_df = staged(export_files.scan_files_balanced(files_df), "sheets")
    Warehouse.fresh(spark, "scan").publish_report(
        "skipped_workbooks", export_files.select_rejected_files(scanned_df)
    )
    return export_files.select_records(scanned_df)


def update_manifest(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Record the files ingested by a consolidation run and return the updated manifest."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.fresh(spark, "manifest")
    manifest_df = landing.read("manifest_entries")
    with take_in(landing.store(), EXPORT_PREFIX, manifest_df, measures=False) as batch:
        note_files(warehouse, manifest_df, batch, run_time)
    return read_manifest(warehouse.manifest)


def manifest_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest as JSON and read it back."""
    target = Warehouse.fresh(spark, "manifest").manifest
    write_manifest(Landing(spark, folder).read("manifest_entries"), target)
    return read_manifest(target)


def consolidation_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a consolidation run in one row: file, row and duplicate counts, and the new archive's coverage."""
    landing = Landing(spark, folder)
    archive_keys_df = ARCHIVED_RULES.clean(
        landing.read_for_parsing("archive_rows")
    ).select(KEY_COLUMNS)
    with (
        staging(archive_keys_df, "keys") as existing_keys_df,
        take_in(
            landing.store(),
            EXPORT_PREFIX,
            landing.read("manifest_entries"),
            measures=False,
        ) as batch,
    ):
        summary_df = build_run_summary(
            batch.counts,
            existing_keys_df,
            existing_keys_df.unionByName(
                get_valid_rows(batch.lines).select(KEY_COLUMNS)
            ).distinct(),
        )
        return Warehouse.fresh(spark, "summary").publish_report(
            "consolidation", summary_df
        )


def orphaned_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find files referenced by the manifest or archive that are missing from the object store."""
    input_dfs = map(
        Landing(spark, folder).read,
        ("archive_rows", "manifest_entries", "export_files"),
    )
    return archive.find_missing_sources(*input_dfs)


def duplicate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find byte-for-byte duplicate export files, which add processing time but no new rows."""
    return archive.find_duplicate_files(_list_export_files(spark, folder))


def rebuild_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a rebuild from the stored files, returning archive keys that would be dropped or get a lower value."""
    archive_df = LOAD_RULES.clean(
        Landing(spark, folder).read_for_parsing("archive_rows")
    )
    return archive.find_rebuild_differences(
        archive_df,
        EXPORT_RULES.clean(
            export_files.scan_files_balanced(_read_export_files(spark, folder))
        ),
    )
