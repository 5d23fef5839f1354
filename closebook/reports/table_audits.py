"""Data quality checks for the fact table. Measures are loaded as the exchange reports them, so they are checked here."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.codes import clean_code
from closebook.functions.provenance import is_provisional
from closebook.operators.calendar import get_market_days, get_prior_market_days
from closebook.operators.series import MAX_SERIES_ROWS, with_lookback_columns
from closebook.operators.tuning import prevent_filter_pushdown, join_group_aggregates
from closebook.reports.market import sum_measure
from closebook.schema import CHANGE, CLOSE, KEY_COLUMNS, QUOTE_MEASURES, VALUE, VOLUME

_SATURDAY = 5


def inconsistent_measures(table: DataFrame) -> DataFrame:
    """Return one row per failed row-level consistency check, named in `finding`. Nulls never fail a check."""
    close = F.col(CLOSE)
    checks = {
        "change_mismatch": F.col(CHANGE) != close - F.col("prev_closing_vwap"),
        "above_year_high": close > F.col("year_high"),
        "below_year_low": close < F.col("year_low"),
        "crossed_quotes": F.col("closing_bid") > F.col("closing_offer"),
        "negative_shares": F.col(VOLUME) < 0,
        "negative_value": F.col(VALUE) < 0,
    }
    findings = [F.when(condition, name) for name, condition in checks.items()]
    inconsistent_rows = table.filter(F.coalesce(*findings).isNotNull())
    return inconsistent_rows.select(
        "id", F.explode(F.array(*findings)).alias("finding"), *KEY_COLUMNS
    ).dropna(subset="finding")


def broken_close_chain(table: DataFrame) -> DataFrame:
    """Return the rows whose reported previous close differs from the close stored for the previous market day."""
    reported_closes = table.select("id", *KEY_COLUMNS, "prev_closing_vwap").join(
        F.broadcast(get_prior_market_days(table)), "trade_date"
    )
    # Aggregate to one close per key so that duplicate keys cannot fan out the join.
    prior_closes = table.groupBy(
        F.col("trade_date").alias("prior_date"), "share_code"
    ).agg(F.max(CLOSE).alias("prior_close"))
    close_gap = F.col("prev_closing_vwap") - F.col("prior_close")
    return (
        join_group_aggregates(
            reported_closes, prior_closes, ["prior_date", "share_code"]
        )
        .filter(close_gap != 0)
        .select(
            "id",
            *KEY_COLUMNS,
            "prev_closing_vwap",
            "prior_date",
            "prior_close",
            close_gap.alias("close_gap")
        )
    )


def missing_runs(table: DataFrame) -> DataFrame:
    """Return the gaps of missing market days between each stock's consecutive rows, matching on the cleaned code."""
    cleaned_keys = prevent_filter_pushdown(
        table.select("trade_date", clean_code(F.col("share_code")).alias("share_code")),
        "share_code",
    )
    # After `distinct` a stock has at most one row per day, which bounds the size of its window partition.
    stock_days = (
        cleaned_keys.filter(F.col("share_code") != "")
        .distinct()
        .join(F.broadcast(get_market_days(table)), "trade_date")
    )
    window = Window.partitionBy("share_code").orderBy("market_day_no")
    return stock_days.select(
        "share_code",
        F.lag("next_market_day").over(window).alias("gap_start"),
        F.col("previous_market_day").alias("gap_end"),
        (F.col("market_day_no") - F.lag("market_day_no").over(window) - 1).alias(
            "missing_days"
        ),
    ).filter(F.col("missing_days") > 0)


def stale_quotes(table: DataFrame, max_series_rows: int = MAX_SERIES_ROWS) -> DataFrame:
    """Return provisional rows with trades that repeat the stock's previous quote, e.g. when the market was closed."""
    quotes = table.select(
        "id",
        *KEY_COLUMNS,
        F.struct(*QUOTE_MEASURES).alias("quote"),
        VALUE,
        is_provisional().alias("is_provisional")
    )
    with_previous = with_lookback_columns(
        quotes,
        "share_code",
        "trade_date",
        1,
        lambda window: {
            "repeats_date": F.lag("trade_date").over(window),
            "earlier": F.lag("quote").over(window),
        },
        max_series_rows,
    )
    quote = F.col("quote")
    stale_rows = with_previous.filter(
        F.col("is_provisional") & (quote[VOLUME] > 0) & (quote == F.col("earlier"))
    )
    return stale_rows.select(
        "id",
        *KEY_COLUMNS,
        "repeats_date",
        (F.weekday("trade_date") >= _SATURDAY).alias("on_weekend"),
        VALUE
    )


def passed_over_quotes(table: DataFrame) -> DataFrame:
    """Summarize each stored code's provisional rows that are older than its latest official row.

    The official files already cover later dates, so future deliveries are not expected to settle these rows.
    """
    latest_official = (
        table.filter(~is_provisional())
        .groupBy("share_code")
        .agg(F.max("trade_date").alias("official_until"))
    )
    provisional_totals = (
        table.filter(is_provisional())
        .groupBy(KEY_COLUMNS)
        .agg(F.count("*").alias("rows"), F.sum(VALUE).alias(VALUE))
    )
    orphaned = provisional_totals.join(latest_official, "share_code").filter(
        F.col("trade_date") < F.col("official_until")
    )
    return orphaned.groupBy("share_code", "official_until").agg(
        F.sum("rows").alias("row_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        sum_measure(VALUE).alias("estimated_value"),
    )
