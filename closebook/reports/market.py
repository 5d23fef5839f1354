"""Market aggregates and lookups over the fact table. Share codes are used as stored, without normalisation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.dates import month_start
from closebook.functions.provenance import is_provisional
from closebook.operators.series import MAX_SERIES_ROWS, with_lookback_columns
from closebook.schema import CHANGE, CLOSE, KEY_COLUMNS, PRICE, SUM, VALUE, VOLUME

_TICKS_PER_UNIT = 10**PRICE.scale


def sum_measure(measure: Column | str) -> Column:
    """Sum a measure and cast it to the decimal type used in reports. The result is null if all values are null."""
    return F.sum(measure).cast(SUM)


def _volume_and_value_sums() -> list[Column]:
    return [sum_measure(VOLUME).alias("volume"), sum_measure(VALUE).alias("value")]


def yearly_totals(rows: DataFrame, *more_figures: Column) -> DataFrame:
    """Return row, trading day and stock counts with total volume and value per calendar year `yr`, sorted by year."""
    totals = rows.groupBy(F.year("trade_date").alias("yr")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trade_date").alias("trading_days"),
        F.count_distinct("share_code").alias("stocks"),
        *_volume_and_value_sums(),
        *more_figures,
    )
    return totals.orderBy("yr")


def yearly_stock_figures(table: DataFrame) -> DataFrame:
    """Return trading day and provisional row counts, date range, last close and totals per stock and year `yr`."""
    return table.groupBy(F.year("trade_date").alias("yr"), "share_code").agg(
        F.count("*").alias("trading_days"),
        F.count_if(is_provisional()).alias("provisional_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by(CLOSE, "trade_date").alias("last_close"),
        *_volume_and_value_sums(),
    )


def daily_totals(table: DataFrame) -> DataFrame:
    """Return daily market breadth, volume and value. A null price change is neither an advance nor a decline."""
    change = F.col(CHANGE)
    return table.groupBy("trade_date").agg(
        F.count("*").alias("stocks"),
        F.count_if(F.col(VOLUME) > 0).alias("traded_stocks"),
        F.count_if(change > 0).alias("advancers"),
        F.count_if(change < 0).alias("decliners"),
        F.count_if(change == 0).alias("unchanged"),
        *_volume_and_value_sums(),
    )


def provisional_counts(table: DataFrame) -> DataFrame:
    """Count each day's total rows and provisional rows, which are still awaiting an official file."""
    return table.groupBy("trade_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_provisional()).alias("provisional_rows"),
    )


def rows_per_stock(table: DataFrame) -> DataFrame:
    """Count each code's stored `trading_days`, including days without trades, sorted by code."""
    return (
        table.groupBy("share_code")
        .agg(F.count("*").alias("trading_days"))
        .orderBy("share_code")
    )


def monthly_bars(table: DataFrame) -> DataFrame:
    """Return each stock's first, highest, lowest and last close per month, with total volume and value."""
    day_with_close = F.when(F.col(CLOSE).isNotNull(), F.col("trade_date"))
    return table.groupBy(
        "share_code", month_start("trade_date").alias("month_start")
    ).agg(
        F.count("*").alias("trading_days"),
        F.min_by(CLOSE, day_with_close).alias("first_close"),
        F.max(CLOSE).alias("high_close"),
        F.min(CLOSE).alias("low_close"),
        F.max_by(CLOSE, day_with_close).alias("last_close"),
        *_volume_and_value_sums(),
    )


def most_traded_stocks(table: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's top `places` stocks by traded value, with their share of the market's total traded value."""
    stock_totals = table.groupBy(F.year("trade_date").alias("yr"), "share_code").agg(
        sum_measure(VALUE).alias("value")
    )
    stock_totals = stock_totals.filter(F.col("value").isNotNull())
    market_totals = stock_totals.groupBy("yr").agg(F.sum("value").alias("market"))
    rank = F.row_number().over(
        Window.partitionBy("yr").orderBy(F.desc("value"), "share_code")
    )
    top_stocks = stock_totals.withColumn("place", rank).filter(F.col("place") <= places)
    market_share = F.try_divide(
        F.col("value").cast("double"), F.col("market").cast("double")
    )
    return top_stocks.join(market_totals, "yr").select(
        "yr", "place", "share_code", "value", market_share.alias("market_share")
    )


def rolling_trend(
    table: DataFrame, days: int = 20, max_series_rows: int = MAX_SERIES_ROWS
) -> DataFrame:
    """Return each positive close with its `daily_return` and the stock's moving average over `days` positive closes."""
    # Integer ticks keep the rolling sum exact without decimal arithmetic.
    ticks = F.col("ticks")
    closes = table.filter(F.col(CLOSE) > 0).select(*KEY_COLUMNS, CLOSE)
    closes = closes.withColumn("ticks", (F.col(CLOSE) * _TICKS_PER_UNIT).cast("long"))

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        previous_ticks = F.lag(ticks).over(window)
        moving_avg = F.sum(ticks).over(window.rowsBetween(1 - days, 0)) / (
            days * _TICKS_PER_UNIT
        )
        return {
            "daily_return": (ticks - previous_ticks) / previous_ticks,
            f"avg_close_{days}": F.when(
                F.row_number().over(window) >= days, moving_avg
            ),
        }

    return with_lookback_columns(
        closes,
        "share_code",
        "trade_date",
        max(days - 1, 1),
        build_trend_columns,
        max_series_rows,
    ).drop("ticks")


def get_latest_closes(table: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Return each known stock's latest close, its provisional flag, and its age relative to the table's latest date."""
    quote = F.struct("trade_date", CLOSE, CHANGE, is_provisional().alias("provisional"))
    latest_quotes = (
        table.filter(F.col(CLOSE).isNotNull())
        .groupBy("share_code")
        .agg(F.max(quote).alias("quote"))
    )
    quotes = known_codes.join(latest_quotes, "share_code", "left").select(
        "share_code", "quote.*"
    )
    return quotes.withColumn(
        "age_days", F.datediff(table.agg(F.max("trade_date")).scalar(), "trade_date")
    )


def rows_between(table: DataFrame, first: date, last: date) -> DataFrame:
    """Return the rows dated from `first` to `last` inclusive, newest first."""
    return table.filter(F.col("trade_date").between(first, last)).orderBy(
        F.desc("trade_date"), "share_code"
    )


def rows_of_stock(table: DataFrame, code: str) -> DataFrame:
    """Return the rows whose share code exactly matches `code`."""
    return table.filter(F.col("share_code") == code)


def filter_by_dates_and_codes(
    table: DataFrame, dates: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the rows for any of `codes` on any of `dates`, sorted by date descending and then by code."""
    # Distinct dates are bounded by the calendar, so broadcast them. Codes are unbounded, so Spark picks the join strategy.
    date_matches = table.join(
        F.broadcast(dates.select("trade_date").distinct()), "trade_date", "left_semi"
    )
    matches = date_matches.join(codes, "share_code", "left_semi")
    return matches.select(table.columns).orderBy(F.desc("trade_date"), "share_code")


def get_month_end_dates(table: DataFrame) -> DataFrame:
    """Return each month's last `trade_date` with an official row."""
    official = table.filter(~is_provisional())
    return official.groupBy(month_start("trade_date").alias("month_start")).agg(
        F.max("trade_date").alias("trade_date")
    )
