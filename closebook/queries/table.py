"""Reports, lookups, audits and dry runs over the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import merge, repair
from closebook.operators.cleaning import LOAD_RULES
from closebook.operators.dedupe import deduplicate_by_last_write
from closebook.reports import estimates, learned, market, table_audits
from closebook.schema import KEY_COLUMNS, VALUE
from closebook.sources.landing import Landing
from closebook.storage.warehouse import Warehouse


def _read_daily_trading(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).read("daily_trading")


def _known_codes(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).read("known_codes")


def yearly_summary(
    spark: SparkSession, folder: str, reports: Warehouse | None = None
) -> DataFrame:
    """Summarize rows, trading days, stocks, volume and value by year. Publish the total row count as `table_size`."""
    trading_df = _read_daily_trading(spark, folder)
    (reports or Warehouse.fresh(spark, "summary")).publish_report(
        "table_size", trading_df.groupBy().count()
    )
    return market.yearly_totals(trading_df)


def daily_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth, volume and value."""
    return market.daily_totals(_read_daily_trading(spark, folder))


def provisional_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per day that are still awaiting an official file."""
    return market.provisional_counts(_read_daily_trading(spark, folder))


def trading_days_per_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trading days stored for each stock."""
    return market.rows_per_stock(_read_daily_trading(spark, folder))


def monthly_stock_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's monthly closes, highs, lows and totals."""
    return market.monthly_bars(_read_daily_trading(spark, folder))


def top_traded_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's ten most traded stocks and their market share."""
    return market.most_traded_stocks(_read_daily_trading(spark, folder))


def rolling_stock_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's daily return and 20-day moving average close."""
    return market.rolling_trend(_read_daily_trading(spark, folder))


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known stock's latest close, its age, and whether it is still provisional."""
    return market.get_latest_closes(
        _read_daily_trading(spark, folder), _known_codes(spark, folder)
    )


def date_range_slice(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 10, 1),
    last: date = date(2026, 3, 31),
) -> DataFrame:
    """Return the rows in a date range, newest first."""
    return market.rows_between(_read_daily_trading(spark, folder), first, last)


def stock_history(spark: SparkSession, folder: str, code: str = "VELQOR") -> DataFrame:
    """Return the full history of one stock."""
    return market.rows_of_stock(_read_daily_trading(spark, folder), code)


def date_stock_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows for known stocks on each month's last official trading day."""
    trading_df = _read_daily_trading(spark, folder)
    return market.filter_by_dates_and_codes(
        trading_df, market.get_month_end_dates(trading_df), _known_codes(spark, folder)
    )


def load_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the archive load, returning the merge action for each archive key."""
    archive_df = LOAD_RULES.clean(
        Landing(spark, folder).read_for_parsing("archive_rows")
    )
    return merge.official_change_set(
        _read_daily_trading(spark, folder),
        deduplicate_by_last_write(archive_df, ["line_no"]),
    ).drop("offer")


def repair_preview(spark: SparkSession, folder: str) -> DataFrame:
    """List the malformed share codes that a repair would normalize."""
    return repair.dirty_spellings(_read_daily_trading(spark, folder))


def repair_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each malformed-code row with the existing row for its normalized code, showing which would be deleted."""
    return repair.conflicts(_read_daily_trading(spark, folder))


def repair_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that a repair would delete, each with the ID of the surviving row."""
    return repair.deleted_rows(_read_daily_trading(spark, folder)).select(
        "id", *KEY_COLUMNS, VALUE, "source_file", "survivor_id"
    )


def residual_dirt(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored codes that still contain an asterisk, a space or a lowercase letter."""
    return repair.residual_dirt(_read_daily_trading(spark, folder))


def repair_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored codes that no load or snapshot will match, even after a repair."""
    return repair.beyond_repair(_read_daily_trading(spark, folder))


def unsettled_provisional_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report the provisional rows per stock that later official files did not replace."""
    return table_audits.passed_over_quotes(_read_daily_trading(spark, folder))


def measure_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose measures are inconsistent with each other."""
    return table_audits.inconsistent_measures(_read_daily_trading(spark, folder))


def close_continuity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose previous close differs from the close on the previous market day."""
    return table_audits.broken_close_chain(_read_daily_trading(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive market days missing from each stock's history."""
    return table_audits.missing_runs(_read_daily_trading(spark, folder))


def stale_provisional_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find provisional rows that only repeat an earlier day's trades."""
    return table_audits.stale_quotes(_read_daily_trading(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily traded value per year."""
    return estimates.value_quantiles(_read_daily_trading(spark, folder))


def fit_value_estimate(
    spark: SparkSession, folder: str, test_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Fit official value against price times volume per stock, with a train/test split at `test_from`."""
    return learned.fit_value_factors(_read_daily_trading(spark, folder), test_from)


def liquidity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group the known stocks into three liquidity segments."""
    return learned.segment_by_liquidity(
        _read_daily_trading(spark, folder), _known_codes(spark, folder)
    )
