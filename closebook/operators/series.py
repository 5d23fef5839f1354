"""Skew-tolerant lookback windows over ordered series of any length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.session import staged

# Maximum number of rows in a series that a single task sorts.
MAX_SERIES_ROWS = 50_000


def has_long_series(df: DataFrame, partition_cols: list[str], max_rows: int) -> bool:
    """Return whether any `partition_cols` group has more than `max_rows` rows."""
    max_count = df.groupBy(partition_cols).count().agg(F.max("count")).first()[0]
    return (max_count or 0) > max_rows


def assign_range_segments(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition evenly by `order_cols` and add an ascending segment id, `stretch`, per shuffle partition.

    Range boundaries are sampled, so the result is materialized to keep them consistent for downstream steps.
    """
    num_segments = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged(
        df.repartitionByRange(num_segments, *order_cols).withColumn(
            "stretch", F.spark_partition_id()
        ),
        "stretches",
    )


def with_lookback_columns(
    df: DataFrame,
    partition_col: str,
    order_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Add the window columns from `build_columns`, which may read at most `lookback` preceding rows of their series.

    If a series exceeds `max_rows`, the rows are split into range segments. Only a segment's first `lookback` rows
    depend on earlier segments, so only those are recomputed, using just the rows at the segment boundaries.
    """
    series_window = Window.partitionBy(partition_col).orderBy(order_col)
    if not has_long_series(df, [partition_col], max_rows):
        return df.withColumns(build_columns(series_window))

    segment_window = Window.partitionBy(partition_col, "stretch").orderBy(order_col)
    flagged_rows = assign_range_segments(df, [partition_col, order_col]).withColumns(
        {
            "opens": F.row_number().over(segment_window) <= lookback,
            "closes": F.lead(order_col, lookback).over(segment_window).isNull(),
        }
    )
    interior_rows = flagged_rows.withColumns(build_columns(segment_window)).filter(
        ~F.col("opens")
    )
    boundary_rows = (
        flagged_rows.filter(F.col("opens") | F.col("closes"))
        .withColumns(build_columns(series_window))
        .filter("opens")
    )
    return interior_rows.unionByName(boundary_rows).drop("stretch", "opens", "closes")
