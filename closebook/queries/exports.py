"""Queries over the raw rows of the official exports."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import cleaning, similar_codes
from closebook.operators.cleaning import EXPORT_RULES
from closebook.operators.dedupe import deduplicate_by_traded_value
from closebook.reports import anomalies, codes, deliveries, estimates, market
from closebook.schema import (
    ARCHIVE_SCHEMA,
    EXPORT_COLUMNS,
    DELIVERY_KEY,
    KEY_COLUMNS,
    LINE_KEY,
    MEASURES,
)
from closebook.sources.landing import Landing
from closebook.storage.warehouse import Warehouse


def _read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).read_for_parsing("export_rows")


def clean_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse export rows and deduplicate each delivery to one row per stock and day."""
    valid_df = EXPORT_RULES.clean(_read_export_rows(spark, folder))
    return deduplicate_by_traded_value(valid_df, within=DELIVERY_KEY).select(
        *DELIVERY_KEY, *KEY_COLUMNS, *MEASURES
    )


def consolidate_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate across all deliveries, keeping the row with the highest traded value per stock and day."""
    return deduplicate_by_traded_value(
        EXPORT_RULES.clean(_read_export_rows(spark, folder))
    ).select(ARCHIVE_SCHEMA.names)


def yearly_summary_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate and aggregate raw export rows into the yearly market report."""
    return market.yearly_totals(consolidate_export_rows(spark, folder))


def quarantine_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected rows to a report with their rejection reason and raw values, then read it back."""
    rejected_df = cleaning.rejected(
        EXPORT_RULES.inspect(_read_export_rows(spark, folder))
    ).select(*LINE_KEY, "reason", *EXPORT_COLUMNS)
    return Warehouse.fresh(spark, "quarantine").publish_report(
        "rejected_export_lines", rejected_df.distinct()
    )


def delivery_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each delivery's rows by processing outcome."""
    return deliveries.reconcile_line_counts(_read_export_rows(spark, folder))


def normalize_share_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the three code normalizers to each distinct raw share code."""
    return deliveries.profile_code_formats(_read_export_rows(spark, folder))


def parse_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each raw date string is parsed and which ones fail."""
    return deliveries.profile_date_formats(_read_export_rows(spark, folder))


def measure_parse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, unparsable, oversized and valid values per measure."""
    return deliveries.profile_measures(_read_export_rows(spark, folder))


def conflicting_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Find stock-date keys whose close or traded value differs between files."""
    return deliveries.find_source_conflicts(_read_export_rows(spark, folder))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find later deliveries that lowered a traded value, which deduplication by highest value ignores."""
    return deliveries.find_ignored_corrections(_read_export_rows(spark, folder))


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stock-date keys added, removed or changed by each redelivery of a file."""
    return deliveries.diff_redeliveries(_read_export_rows(spark, folder))


def file_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consolidated rows each file contributes and how many would be lost without it."""
    return deliveries.summarize_file_contributions(_read_export_rows(spark, folder))


def replay_consolidation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the monthly consolidation runs and report how each changed the archive."""
    return deliveries.simulate_monthly_runs(_read_export_rows(spark, folder))


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes in the exports, archive and snapshots that are missing from the known code list."""
    landing = Landing(spark, folder)
    input_dfs = map(
        landing.read_for_parsing, ("export_rows", "archive_rows", "snapshot_payloads")
    )
    return codes.count_unknown_codes_by_origin(*input_dfs, landing.read("known_codes"))


def unknown_code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest known codes at edit distance 1 from each unknown code, to distinguish typos from new listings."""
    known_df = Landing(spark, folder).read("known_codes")
    unknown_df = codes.unknown_export_codes(
        _read_export_rows(spark, folder), known_df
    ).withColumnRenamed("occurrences", "line_count")
    return similar_codes.suggest_known_codes(unknown_df, known_df)


def code_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-identical codes transitively, for review before extending the repair to typos."""
    valid_df = EXPORT_RULES.clean(_read_export_rows(spark, folder))
    return similar_codes.build_alias_groups(
        valid_df, Landing(spark, folder).read("known_codes")
    )


def approx_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of stocks, trading days and consolidated rows per year without deduplicating."""
    return estimates.estimate_export_cardinality(_read_export_rows(spark, folder))


def approx_heavy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent codes in the raw rows, which indicate duplicates and data skew."""
    return estimates.estimate_frequent_codes(Landing(spark, folder).read("export_rows"))


def learned_quote_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely data entry errors using per-stock price and volume baselines from the fact table."""
    baselines_df = anomalies.compute_baselines(
        Landing(spark, folder).read("daily_trading")
    )
    return anomalies.find_anomalous_lines(
        _read_export_rows(spark, folder), baselines_df
    )
