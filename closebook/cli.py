"""Run the jobs, streams and queries from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.paths import EXPORT_PREFIX
from closebook.operators import inventory
from closebook.plans.consolidate import (
    EarlierRuns,
    consolidate,
    rebuild,
    bootstrap_warehouse,
)
from closebook.plans.ingest import ingest_all, ingest_day, trade_date_from
from closebook.plans.load import load_archive
from closebook.plans.publish import publish_archive, publish_quotes, repair_database
from closebook.plans.refresh import refresh
from closebook.plans.repair import repair_table
from closebook.plans.serve import REPORTS, run_report
from closebook.plans.table import set_up_table
from closebook.queries.catalog import all_queries
from closebook.schema import KNOWN_CODES_SCHEMA, PAYLOADS_SCHEMA
from closebook.session import create_session, file_stream_reader
from closebook.sources.archive_csv import CsvArchive
from closebook.sources.database import DatabaseTable
from closebook.sources.export_files import ScanOptions
from closebook.sources.folders import Folder
from closebook.sources.landing import Landing
from closebook.sources.object_store import (
    FolderStore,
    ObjectStore,
    stream_new_objects,
    open_store,
)
from closebook.sources.snapshots import read_payload_files
from closebook.storage.warehouse import Warehouse
from closebook.streaming import exports, snapshots

_MAX_DISPLAY_ROWS = 50
_MIRROR_INTERVAL_SECONDS = 60

_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder of the archive, the manifest and the fact table",
    },
    "grain": {
        "choices": ["year", "month", "day"],
        "default": "day",
        "help": "period by which new tables are split",
    },
    "store": {
        "required": True,
        "help": "root folder of the export files, or a .parquet table of packed files",
    },
    "prefix": {"default": EXPORT_PREFIX, "help": "start of the export files' keys"},
    "rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("HEADER", "KNOWN"),
        "help": "read a renamed header as the known one; may be repeated",
    },
    "by-content": {
        "action": "store_true",
        "help": "tell changed files by their MD5 digest, not by size and time",
    },
    "allow-empty": {
        "action": "store_true",
        "help": "empty the archive if there is no usable export file",
    },
    "csv-archive": {
        "help": "path of a CSV archive to keep instead of the warehouse's own"
    },
    "view": {"help": "name under which Spark SQL sees the fact table from now on"},
    "code": {"help": "the stock of a stock history"},
    "first": {"type": trade_date_from, "help": "first day of a date range"},
    "last": {"type": trade_date_from, "help": "last day of a date range"},
    "known-codes": {
        "help": "the advisory list of stocks: text with a code per line, or a .parquet table"
    },
    "archive": {"help": "archive to read instead of the warehouse's own"},
    "payloads": {
        "required": True,
        "help": "saved JSON answers of the feed, or a .parquet table of payloads",
    },
    "provider": {
        "default": "feed",
        "help": "name of the feed that the JSON files came from",
    },
    "date": {
        "type": trade_date_from,
        "help": "trade date as yyyy-M-d; by default today in UTC",
    },
    "rows": {"help": "Parquet rows to fill a new table with"},
    "url": {
        "help": "JDBC address of a database whose table is meant instead of the warehouse's"
    },
    "properties": {
        "type": Path,
        "help": "file of name=value lines for the JDBC connection, such as the password",
    },
    "source": {"required": True, "help": "folder that is mirrored into the store"},
    "landing": {
        "default": ".",
        "help": "folder of the landed Parquet tables; by default the current one",
    },
    "raw-files": {
        "help": "store, or folder of JSON answers, to watch instead of the landed files or payloads"
    },
    "target": {"required": True, "help": "path of the CSV archive"},
    "output": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "every": {
        "help": "keep running with this time between batches, such as '5 minutes'"
    },
}

# Each stream, with the landed tables that it takes.
_STREAMS = {
    "archive-files": (exports.archive_files, ["export_files"]),
    "daily-totals": (exports.total_by_day, ["export_rows"]),
    "merge-snapshots": (snapshots.merge_snapshots, ["snapshot_payloads"]),
    "merge-both-feeds": (
        snapshots.merge_both_feeds,
        ["export_rows", "snapshot_payloads"],
    ),
    "monitor-feed": (snapshots.monitor_feed, ["snapshot_payloads"]),
    "watch-codes": (snapshots.watch_codes, ["snapshot_payloads", "known_codes"]),
}


class Commands:
    """The commands, each of which turns the parsed options into one call of the library and returns what to show."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def setup(self) -> str:
        """Create the fact table unless it exists."""
        rows = self.spark.read.parquet(self.options.rows) if self.options.rows else None
        is_new = set_up_table(self._warehouse, rows)
        if self.options.view:
            self._warehouse.trading.expose(self.options.view)
        return "Created the fact table." if is_new else "The fact table already exists."

    def consolidate(self) -> DataFrame:
        """Fold new and changed export files into the archive."""
        if not self.options.csv_archive and (earlier := self._earlier_runs):
            bootstrap_warehouse(self._warehouse, earlier)
        inputs = self._store, self.options.prefix, self._known_codes
        return consolidate(
            self._warehouse, *inputs, csv_archive=self.options.csv_archive
        ).summary

    def rebuild(self) -> DataFrame:
        """Build the archive and the manifest anew from all export files."""
        inputs = self._store, self.options.prefix, self._known_codes
        return rebuild(
            self._warehouse, *inputs, allow_empty=self.options.allow_empty
        ).summary

    def load(self) -> object:
        """Load the archive into the fact table."""
        return load_archive(self._warehouse, self.options.archive, self._known_codes)

    def ingest(self) -> object:
        """Merge one trade date's live quotes into the fact table."""
        day = self.options.date
        return ingest_day(
            self._warehouse,
            self._payloads(day and day.isoformat()),
            day,
            self._known_codes,
        )

    def backfill(self) -> object:
        """Merge the live quotes of all trade dates into the fact table."""
        if self.options.url:
            return publish_quotes(self._warehouse, self._database, self._payloads())
        return ingest_all(self._warehouse, self._payloads(), self._known_codes)

    def repair(self) -> DataFrame:
        """Clean the share codes in the fact table."""
        if self.options.url:
            return repair_database(self._warehouse, self._database).dirty_spellings
        return repair_table(self._warehouse).dirty_spellings

    def refresh(self) -> DataFrame:
        """Repair, consolidate, load and backfill in turn."""
        inputs = (
            self._store,
            self._payloads(),
            self.options.prefix,
            self._known_codes,
            self._earlier_runs,
        )
        return refresh(self._warehouse, *inputs)

    def publish(self) -> DataFrame:
        """Upsert the archive into a relational database."""
        return publish_archive(self._warehouse, self._database, self.options.archive)

    def export(self) -> str:
        """Write the archive as CSV."""
        if not self._warehouse.archive.exists():
            raise FileNotFoundError(f"There is no archive in {self.options.warehouse}")
        CsvArchive(self.spark, self.options.target).replace(
            self._warehouse.archive.read()
        )
        return self.options.target

    def superseded(self) -> str:
        """List the warehouse's folders that are no longer used and can be expired."""
        return "\n".join(self._warehouse.superseded())

    def reconcile(self) -> DataFrame:
        """Tell which files of a source folder must be transferred to the store."""
        offered = (
            FolderStore(self.spark, self.options.source)
            .listing()
            .withColumnRenamed("object_key", "rel_path")
        )
        return inventory.plan_transfers(
            offered, self._store.listing(self.options.prefix), self.options.prefix
        )

    def stream(self) -> str:
        """Run a stream over a landing folder, or over raw files as they are saved."""
        start, tables = _STREAMS[self.options.name]
        settings = (
            {"prefix": self.options.prefix, "options": self._scan_options}
            if "export_files" in tables
            else {}
        )
        running = start(
            self._warehouse,
            *map(self._stream_input, tables),
            every=self.options.every,
            **settings,
        )
        while not running.awaitTermination(_MIRROR_INTERVAL_SECONDS):
            if self.options.raw_files:
                self._watched_folder.refreshed()
        return "The stream has caught up."

    def query(self) -> DataFrame:
        """Run a query over a landing folder, or a report over the fact table that the jobs wrote."""
        given = {
            name: value
            for name in ("code", "first", "last")
            if (value := getattr(self.options, name))
        }
        if self.options.warehouse:
            return run_report(
                self.spark, self.options.warehouse, self.options.name, **given
            )
        if self.options.name not in all_queries():
            raise ValueError(f"{self.options.name} needs --warehouse")
        return all_queries()[self.options.name](
            self.spark, self.options.landing, **given
        )

    @property
    def _database(self) -> DatabaseTable:
        lines = (
            self.options.properties.read_text().splitlines()
            if self.options.properties
            else []
        )
        properties = dict(line.split("=", 1) for line in lines if line.strip())
        return DatabaseTable(self.spark, self.options.url, properties=properties)

    @property
    def _scan_options(self) -> ScanOptions:
        return ScanOptions(dict(self.options.rename))

    @cached_property
    def _watched_folder(self) -> Folder:
        mirror = f"{self.options.warehouse}/mirrors/{self.options.name}"
        prefix = self.options.prefix if self.options.name == "archive-files" else ""
        return FolderStore(self.spark, self.options.raw_files).watched(mirror, prefix)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.grain)

    @cached_property
    def _store(self) -> ObjectStore:
        return open_store(
            self.spark, self.options.store, self._scan_options, self.options.by_content
        )

    @property
    def _earlier_runs(self) -> EarlierRuns | None:
        is_set_up = (
            self._warehouse.archive.exists() and self._warehouse.manifest.exists()
        )
        is_first_run = isinstance(self._store, FolderStore) and not is_set_up
        return (
            EarlierRuns.found_in(self._store, self.options.prefix)
            if is_first_run
            else None
        )

    @property
    def _known_codes(self) -> DataFrame | None:
        path = self.options.known_codes
        return path and self.spark.read.load(
            path, "parquet" if _is_parquet(path) else "text", KNOWN_CODES_SCHEMA
        )

    def _payloads(self, trade_date: str | None = None) -> DataFrame:
        if _is_parquet(self.options.payloads):
            return self.spark.read.schema(PAYLOADS_SCHEMA).parquet(
                self.options.payloads
            )
        folder = Folder.as_it_is_now(self.spark, self.options.payloads)
        return read_payload_files(
            self.spark.read, folder, self.options.provider, trade_date
        )

    def _stream_input(self, table: str) -> DataFrame:
        landing = Landing(self.spark, self.options.landing)
        raw_files = self.options.raw_files
        if raw_files and table == "export_files":
            return stream_new_objects(self._watched_folder)
        if raw_files and table == "snapshot_payloads":
            return read_payload_files(
                file_stream_reader(self.spark),
                self._watched_folder,
                self.options.provider,
            )
        return landing.read(table) if table == "known_codes" else landing.stream(table)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Commands], object], *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run, output=None)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    warehouse = ("warehouse", "grain")
    store = ("store", "prefix", "rename", "by-content")
    feed = ("payloads", "provider")
    database = ("url", "properties")
    add(Commands.setup, *warehouse, "rows", "view")
    add(Commands.consolidate, *warehouse, *store, "known-codes", "csv-archive")
    add(Commands.rebuild, *warehouse, *store, "known-codes", "allow-empty")
    add(Commands.load, *warehouse, "archive", "known-codes")
    add(Commands.ingest, *warehouse, *feed, "date", "known-codes")
    add(Commands.backfill, *warehouse, *feed, "known-codes", *database)
    add(Commands.repair, *warehouse, *database)
    add(Commands.refresh, *warehouse, *store, *feed, "known-codes")
    publish = add(Commands.publish, *warehouse, "archive", "properties")
    publish.add_argument("--url", required=True, help="JDBC address of the database")
    add(Commands.export, *warehouse, "target")
    add(Commands.superseded, *warehouse)
    add(Commands.reconcile, "source", *store, "output")
    stream = add(
        Commands.stream,
        *warehouse,
        "landing",
        "raw-files",
        "prefix",
        "rename",
        "provider",
        "every",
    )
    stream.add_argument("name", choices=sorted(_STREAMS))
    query = add(Commands.query, "landing", "output", "code", "first", "last")
    query.add_argument(
        "--warehouse",
        help="warehouse folder, or name of its view, to report from instead",
    )
    query.add_argument(
        "name", choices=sorted({*all_queries(), *REPORTS}), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    result = options.run(
        Commands(SparkSession.getActiveSession() or create_session(), options)
    )
    if not isinstance(result, DataFrame):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
