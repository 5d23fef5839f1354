"""Queries over the live feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import cleaning, merge, quotes
from closebook.operators.revisions import build_quote_revisions
from closebook.reports import feed
from closebook.schema import FEED_MEASURES, KEY_COLUMNS
from closebook.session import staged
from closebook.sources.landing import Landing
from closebook.storage.warehouse import Warehouse


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).read_for_parsing("snapshot_payloads")


def _read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).read_for_parsing("export_rows")


def map_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Map valid feed records to typed provisional rows and publish a report of invalid payloads."""
    records_df = staged(
        cleaning.nullify_valid_raw_cells(
            quotes.inspect_snapshots(_payloads(spark, folder))
        ),
        "records",
    )
    Warehouse.fresh(spark, "snapshots").publish_report(
        "unusable_payloads", quotes.get_invalid_payloads(records_df)
    )
    return cleaning.get_valid_rows(records_df).select(
        "payload_id", "record_no", *KEY_COLUMNS, *FEED_MEASURES, "source_file"
    )


def snapshot_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three mapped records of each snapshot."""
    return feed.preview_records(_payloads(spark, folder))


def snapshot_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's status and its received, skipped, oversized and mapped record counts."""
    return feed.summarize_payloads(_payloads(spark, folder))


def snapshot_merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the snapshot merge, reporting the keys that would be inserted, updated or blocked per day."""
    existing_df = Landing(spark, folder).read("daily_trading")
    return merge.provisional_actions_by_date(
        existing_df, quotes.get_valid_records(_payloads(spark, folder))
    )


def snapshot_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every feed quote revision per stock and day, with its validity interval."""
    return build_quote_revisions(quotes.get_valid_records(_payloads(spark, folder)))


def snapshot_vs_official(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the feed's latest quote and estimated value with the official export."""
    return feed.compare_feed_to_official(
        _payloads(spark, folder), _read_export_rows(spark, folder)
    )


def settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly count of provisional quotes settled by an official file, and the settlement lag."""
    return feed.summarize_settlement_by_month(
        _payloads(spark, folder), _read_export_rows(spark, folder)
    )


def quotes_as_of(
    spark: SparkSession,
    folder: str,
    moment: datetime = datetime(2026, 9, 15, tzinfo=UTC),
) -> DataFrame:
    """Return the point-in-time quote for each stock and day as of `moment`."""
    return feed.get_quotes_as_of(
        _payloads(spark, folder), _read_export_rows(spark, folder), moment
    )
