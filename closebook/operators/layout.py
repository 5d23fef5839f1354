"""Partitioning of a dated table's rows across tasks and output files."""

from pyspark.sql import Column, DataFrame

PERIOD_COL = "period"
LAYOUT_COLS = [PERIOD_COL, "share_code", "trade_date"]


def repartition_by_key_range(df: DataFrame, period: Column) -> DataFrame:
    """Add `PERIOD_COL` and range-partition by period, share code (if present) and trade date.

    Range partitioning spreads a skewed period or stock across many tasks. It also clusters each stock into a few row
    groups, so reads that filter by stock can skip the rest.
    """
    with_period = df.withColumn(PERIOD_COL, period)
    return with_period.repartitionByRange(*get_layout_columns(with_period))


def get_layout_columns(df: DataFrame) -> list[str]:
    return [name for name in LAYOUT_COLS if name in df.columns]
