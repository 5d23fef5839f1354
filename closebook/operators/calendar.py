"""Calendar tables with one row per day or month. Their size is bounded by the date range, so they are safe to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.provenance import is_provisional


def get_market_days(df: DataFrame) -> DataFrame:
    """Return each `trade_date` that has an official row, with its `market_day_no` and previous and next market day."""
    days = df.filter(~is_provisional()).agg(
        F.sort_array(F.collect_set("trade_date")).alias("days")
    )
    day_index = F.col("market_day_no")
    return days.select(
        "days", F.posexplode("days").alias("market_day_no", "trade_date")
    ).select(
        "trade_date",
        day_index.cast("long"),
        F.get("days", day_index - 1).alias("previous_market_day"),
        F.get("days", day_index + 1).alias("next_market_day"),
    )


def get_prior_market_days(df: DataFrame) -> DataFrame:
    """Map each `trade_date` to the latest earlier market day, as `prior_date`. Dates without one are omitted."""
    days = (
        df.dropna(subset="trade_date")
        .groupBy("trade_date")
        .agg(F.bool_or(~is_provisional()).alias("is_open"))
    )
    sorted_days = days.agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "is_open"))).alias("all")
    )
    market_day_indices = F.array_compact(
        F.transform("all.is_open", lambda is_open, index: F.when(is_open, index))
    )
    calendar = sorted_days.select(
        F.col("all.trade_date").alias("days"), market_day_indices.alias("places")
    )
    day_index = F.col("place")
    end_index = F.coalesce(F.get("places", F.col("number") + 1), F.size("days") - 1)
    return calendar.select("*", F.posexplode("places").alias("number", "place")).select(
        F.explode(F.slice("days", day_index + 2, end_index - day_index)).alias(
            "trade_date"
        ),
        F.get("days", day_index).alias("prior_date"),
    )


def with_running_totals(periods: DataFrame, **totals: str) -> DataFrame:
    """Add running totals to `periods`, whose first column must be a unique day or month.

    `totals` maps output names to input columns. Each total skips nulls and is null until the first non-null value.
    """
    sorted_periods = periods.agg(
        F.sort_array(F.collect_list(F.struct(*periods.columns))).alias("all")
    )
    periods_to_date = F.slice("all", 1, F.col("index") + 1)

    def running_total(name: str) -> Column:
        data_type = periods.schema[name].dataType
        return F.aggregate(
            periods_to_date[name],
            F.lit(None).cast(data_type),
            lambda acc, x: F.coalesce(acc + x, acc, x).cast(data_type),
        )

    exploded = sorted_periods.select("all", F.posexplode("all").alias("index", "row"))
    return exploded.select(
        "row.*",
        *(running_total(input_col).alias(name) for name, input_col in totals.items())
    )
