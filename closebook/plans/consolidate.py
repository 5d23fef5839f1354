"""Consolidation: merge new and changed export files into the archive, and record them in the manifest.

The manifest is published last, after the archive and the quarantine. If a run fails before that, the next run simply
reprocesses the same files, which is safe because the merge is idempotent.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.paths import (
    EXPORT_PREFIX,
    TEXT_ARCHIVE_NAME,
    TEXT_MANIFEST_NAME,
)
from closebook.operators import cleaning, inventory
from closebook.operators.dedupe import fold_into_archive, deduplicate_by_traded_value
from closebook.reports.codes import count_unknown_codes
from closebook.schema import ARCHIVE_SCHEMA, LISTING_SCHEMA, MANIFEST_SCHEMA, MEASURES
from closebook.session import (
    create_empty_df,
    run_concurrently,
    smaller_scan_splits,
    staged,
    staging,
)
from closebook.sources import export_files
from closebook.sources.archive_csv import CsvArchive
from closebook.sources.manifest import parse_manifest, read_manifest, write_manifest
from closebook.sources.object_store import FolderStore, ObjectStore, open_store
from closebook.storage import filesystem
from closebook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EarlierRuns:
    """The text archive and manifest entries from earlier runs, used to bootstrap the warehouse."""

    archive_lines: DataFrame
    manifest: DataFrame

    @classmethod
    def found_in(
        cls, store: FolderStore, prefix: str = EXPORT_PREFIX
    ) -> "EarlierRuns | None":
        """Load the text archive and JSON manifest stored alongside the exports. Return None if there is no archive."""
        spark = store.spark
        archive_path = f"{store.root}/{prefix}{TEXT_ARCHIVE_NAME}"
        if not filesystem.exists(spark, archive_path):
            return None
        manifest_key = prefix + TEXT_MANIFEST_NAME
        documents = store.contents(manifest_key).objects.filter(
            F.col("object_key") == manifest_key
        )
        entries = parse_manifest(
            documents.select(F.col("file_bytes").cast("string").alias("value"))
        )
        return cls(CsvArchive(spark, archive_path).lines(), entries)


@dataclass(frozen=True)
class FileCounts:
    """Export file counts by outcome for one run. `incoming_rows` sums the distinct keys of each accepted file."""

    found: int
    unchanged: int
    taken: int
    rejected: int
    incoming_rows: int


@dataclass(frozen=True)
class IngestBatch:
    """The files read in one run: their inspected `lines`, manifest data for accepted files (`taken`), and `counts`."""

    lines: DataFrame
    taken: DataFrame
    counts: FileCounts


@dataclass(frozen=True)
class ConsolidationReport:
    """A run's file counts, a reader for the archive `after` the run, and the rows `before` it if they differ."""

    files: FileCounts
    after: Callable[[], DataFrame] = field(repr=False)
    before: DataFrame | None = field(default=None, repr=False)

    @property
    def summary(self) -> DataFrame:
        """A single-row run summary, computed on demand because it scans the whole archive."""
        after = self.after()
        return build_run_summary(self.files, self.before or after, after)


def bootstrap_warehouse(warehouse: Warehouse, earlier_runs: EarlierRuns) -> bool:
    """Initialize the archive and manifest from earlier runs if missing, and return whether either was created."""

    def initialize_archive() -> None:
        lines = cleaning.ARCHIVED_RULES.inspect(earlier_runs.archive_lines)
        with warehouse.archive.rewriting() as rewrite:
            run_concurrently(
                warehouse.spark,
                partial(
                    rewrite.write,
                    deduplicate_by_traded_value(
                        cleaning.get_valid_rows(lines).select(ARCHIVE_SCHEMA.names)
                    ),
                ),
                partial(warehouse.quarantine, "text_archive", cleaning.rejected(lines)),
            )

    steps = [] if warehouse.archive.exists() else [initialize_archive]
    if not warehouse.manifest.exists():
        steps.append(partial(write_manifest, earlier_runs.manifest, warehouse.manifest))
    if steps:
        run_concurrently(warehouse.spark, *steps)
    return bool(steps)


def consolidate(
    warehouse: Warehouse,
    store: ObjectStore | str,
    prefix: str = EXPORT_PREFIX,
    known_codes: DataFrame | None = None,
    run_time: datetime | None = None,
    csv_archive: str | None = None,
) -> ConsolidationReport:
    """Merge the new and changed export files under `prefix` in `store`, which may be a location, into the archive.

    The target is the warehouse archive, where only periods with new lines are rewritten, or the CSV at `csv_archive`.
    Rejected files are left out of the manifest, so the next run retries them. Nothing is written if no file is accepted.
    """
    spark = warehouse.spark
    manifest = read_manifest(warehouse.manifest)
    csv = csv_archive and CsvArchive(spark, csv_archive)
    read_archive = partial(_read_csv_archive, csv) if csv else warehouse.archive.read
    merge_into_archive = (
        partial(_merge_into_csv_archive, warehouse, csv)
        if csv
        else partial(_merge_into_warehouse_archive, warehouse)
    )
    with take_in(store, prefix, manifest) as batch:
        if not batch.counts.taken:
            return ConsolidationReport(batch.counts, read_archive)
        quarantine_rejects = partial(report_intake, warehouse, batch.lines, known_codes)
        before, _ = run_concurrently(
            spark,
            partial(merge_into_archive, cleaning.get_valid_rows(batch.lines)),
            quarantine_rejects,
        )
        note_files(warehouse, manifest, batch, run_time)
    return ConsolidationReport(batch.counts, read_archive, before)


def rebuild(
    warehouse: Warehouse,
    store: ObjectStore | str,
    prefix: str = EXPORT_PREFIX,
    known_codes: DataFrame | None = None,
    run_time: datetime | None = None,
    allow_empty: bool = False,
) -> ConsolidationReport:
    """Rebuild the archive and the manifest from the stored files, dropping rows from files that were removed.

    Finding no usable file usually means a mistyped store or prefix, so emptying the archive requires `allow_empty`.
    """
    spark = warehouse.spark
    archive = warehouse.archive

    def overwrite_archive(incoming: DataFrame) -> None:
        with archive.rewriting() as rewrite:
            rewrite.write(
                deduplicate_by_traded_value(incoming).select(ARCHIVE_SCHEMA.names)
            )

    empty_manifest = create_empty_df(spark, MANIFEST_SCHEMA)
    with take_in(store, prefix, empty_manifest) as batch:
        if not (batch.counts.taken or allow_empty or archive.read().isEmpty()):
            raise FileNotFoundError(
                f"There is no usable export file under {prefix}, so the archive stays as it is"
            )
        quarantine_rejects = partial(report_intake, warehouse, batch.lines, known_codes)
        run_concurrently(
            spark,
            partial(overwrite_archive, cleaning.get_valid_rows(batch.lines)),
            quarantine_rejects,
        )
        note_files(warehouse, empty_manifest, batch, run_time)
    return ConsolidationReport(
        batch.counts, archive.read, create_empty_df(spark, ARCHIVE_SCHEMA)
    )


@contextmanager
def take_in(
    store: ObjectStore | str, prefix: str, manifest: DataFrame, measures: bool = True
) -> Iterator[IngestBatch]:
    """List the store, then read and validate, in one pass, the export files whose ETag does not match the manifest.

    Callers that only count keys can set `measures` to False to skip parsing and staging the measure columns.
    """
    spark = manifest.sparkSession
    store = open_store(spark, store) if isinstance(store, str) else store
    contents = store.contents(prefix)
    changes = inventory.detect_changes(
        inventory.export_files(contents.objects.select(LISTING_SCHEMA.names), prefix),
        manifest,
    )
    with ExitStack() as stack:

        def materialize(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(staging(df, label))

        listing = materialize(changes, "files")
        status_counts = inventory.count_files_by(listing, "status")
        files_to_read = listing.filter(F.col("status") != inventory.UNCHANGED).select(
            LISTING_SCHEMA.names
        )
        inspected = cleaning.EXPORT_RULES.inspect(
            contents.scan(files_to_read, inventory.UNCHANGED not in status_counts)
        )
        drop_cols = (
            []
            if measures
            else [*MEASURES, *(cleaning.CLEAN_PREFIX + name for name in MEASURES)]
        )
        lines = materialize(
            cleaning.nullify_valid_raw_cells(inspected.drop(*drop_cols)), "lines"
        )
        accepted_files = materialize(_summarize_accepted_files(lines), "files")

        accepted_count, row_count = accepted_files.agg(
            F.count("*"), F.zeroifnull(F.sum("row_count"))
        ).first()
        found_count = sum(status_counts.values())
        unchanged_count = status_counts.get(inventory.UNCHANGED, 0)
        counts = FileCounts(
            found_count,
            unchanged_count,
            accepted_count,
            found_count - unchanged_count - accepted_count,
            row_count,
        )
        log.info("Read the export files under %s: %s", prefix, counts)
        yield IngestBatch(lines, accepted_files, counts)


def note_files(
    warehouse: Warehouse,
    manifest: DataFrame,
    batch: IngestBatch,
    run_time: datetime | None,
) -> None:
    """Upsert an entry for each accepted file into `manifest` and publish it."""
    write_manifest(
        inventory.upsert_manifest_entries(
            manifest, batch.taken, run_time or datetime.now(UTC)
        ),
        warehouse.manifest,
    )


def report_intake(
    warehouse: Warehouse, lines: DataFrame, known_codes: DataFrame | None = None
) -> None:
    """Quarantine rejected files and overlong or oversized rows, and report codes missing from `known_codes`."""
    steps = [
        partial(
            warehouse.quarantine,
            "export_files",
            export_files.select_rejected_files(lines),
        ),
        partial(
            warehouse.quarantine, "overlong_rows", export_files.overlong_rows(lines)
        ),
        partial(
            warehouse.quarantine,
            "export_records",
            cleaning.get_oversized_rows(lines).drop("status", "overlong_row"),
        ),
    ]
    if known_codes is not None:
        steps.append(
            partial(
                warehouse.publish_report,
                "unknown_export_codes",
                count_unknown_codes(lines, known_codes),
            )
        )
    run_concurrently(warehouse.spark, *steps)


def build_run_summary(
    counts: FileCounts, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Build a single-row summary of a run from the archive's rows `before` it and its distinct keys `after` it."""
    metrics = {
        "files_found": counts.found,
        "files_unchanged": counts.unchanged,
        "files_taken": counts.taken,
        "files_rejected": counts.rejected,
        "incoming_rows": counts.incoming_rows,
    }
    stored_rows = before.agg(F.count("*")).scalar()
    total_rows = F.count("*")
    return after.agg(
        *(F.lit(value).cast("long").alias(name) for name, value in metrics.items()),
        stored_rows.alias("stored_rows"),
        (stored_rows + counts.incoming_rows - total_rows).alias("duplicates_removed"),
        total_rows.alias("total_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("share_code").alias("stocks"),
        F.count_distinct("trade_date").alias("trading_days"),
    )


def _merge_into_warehouse_archive(
    warehouse: Warehouse, incoming: DataFrame
) -> DataFrame:
    """Merge incoming lines into the warehouse archive and return its pre-merge rows."""
    archive = warehouse.archive
    before = archive.read()
    with archive.rewriting(archive.periods_of(incoming)) as rewrite:
        rewrite.write(fold_into_archive(rewrite.stored, incoming))
    return before


def _merge_into_csv_archive(
    warehouse: Warehouse, archive: CsvArchive, incoming: DataFrame
) -> DataFrame:
    """Merge incoming lines into a CSV archive and return its pre-merge rows. Invalid archive lines are quarantined."""
    before = create_empty_df(warehouse.spark, ARCHIVE_SCHEMA)
    if archive.current():
        with smaller_scan_splits(warehouse.spark):
            lines = staged(
                cleaning.nullify_valid_raw_cells(
                    cleaning.ARCHIVED_RULES.inspect(archive.lines())
                ),
                "lines",
                dictionary=False,
            )
        warehouse.quarantine("text_archive", cleaning.rejected(lines))
        before = cleaning.get_valid_rows(lines)
    archive.replace(fold_into_archive(before, incoming))
    return before


def _read_csv_archive(archive: CsvArchive) -> DataFrame:
    return (
        cleaning.ARCHIVED_RULES.clean(archive.lines())
        if archive.current()
        else create_empty_df(archive.spark, ARCHIVE_SCHEMA)
    )


def _summarize_accepted_files(lines: DataFrame) -> DataFrame:
    """Return the `object_key`, `etag` and number of distinct valid keys for each accepted file."""
    valid_date = F.when(cleaning.is_valid(), F.col("trade_date"))
    return (
        lines.filter(F.col("status") == export_files.ACCEPTED)
        .groupBy(F.col("source_file").alias("object_key"), "etag")
        .agg(F.count_distinct(valid_date, cleaning.CLEAN_CODE_COL).alias("row_count"))
    )
