"""Streaming queries that run until all available data in the landing zone has been processed."""

from pyspark.sql import DataFrame, SparkSession

from closebook.queries.trial import create_seeded_warehouse, create_empty_warehouse
from closebook.schema import ARCHIVE_SCHEMA
from closebook.sources.landing import Landing
from closebook.storage.warehouse import Warehouse
from closebook.streaming import exports, snapshots


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge export files into the archive as they arrive and return the resulting archive."""
    landing = Landing(spark, folder)
    warehouse = create_empty_warehouse(landing, "export_files")
    exports.archive_files(warehouse, landing.backlog("export_files")).awaitTermination()
    return warehouse.archive.read()


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily market totals as export rows arrive and return the final totals."""
    landing = Landing(spark, folder)
    warehouse = create_empty_warehouse(landing, "export_rows")
    exports.total_by_day(warehouse, landing.backlog("export_rows")).awaitTermination()
    return exports.daily_totals_table(warehouse).read()


def stream_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge snapshots into the fact table as they arrive and return the resulting table."""
    landing = Landing(spark, folder)
    warehouse = create_seeded_warehouse(landing)
    snapshots.merge_snapshots(
        warehouse, landing.backlog("snapshot_payloads")
    ).awaitTermination()
    return warehouse.trading.read().select(ARCHIVE_SCHEMA.names)


def stream_both_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export and snapshot streams into one table, with official rows superseding provisional quotes."""
    landing = Landing(spark, folder)
    warehouse = create_empty_warehouse(landing, "export_rows")
    export_stream = landing.backlog("export_rows")
    payload_stream = landing.backlog("snapshot_payloads")
    snapshots.merge_both_feeds(
        warehouse, export_stream, payload_stream
    ).awaitTermination()
    return (
        snapshots.best_known_table(warehouse)
        .read()
        .select(*ARCHIVE_SCHEMA.names, "from_feed")
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count payloads, failures and records per provider and capture date."""
    warehouse = Warehouse.fresh(spark, "stream")
    snapshots.monitor_feed(
        warehouse, Landing(spark, folder).backlog("snapshot_payloads")
    ).awaitTermination()
    return warehouse.report(snapshots.FEED_HEALTH)


def stream_unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes in the live feed that are missing from the known code list."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.fresh(spark, "stream")
    payload_stream = landing.backlog("snapshot_payloads")
    known_codes_df = landing.read("known_codes")
    snapshots.watch_codes(warehouse, payload_stream, known_codes_df).awaitTermination()
    return warehouse.report(snapshots.WATCH_LIST)
