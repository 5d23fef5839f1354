"""Query rewrites that avoid slow Spark plans without changing results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_COL = "_packed"


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Ensure `columns` are evaluated once per row, even if they are filtered on later.

    Spark pushes a filter below a projection by inlining the expressions into it, so a parser would run once for the
    filter and again for the result. Columns produced by a single-row generator are never inlined this way.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per group, allowing Spark to split a hot key across many tasks.

    Spark only splits a skewed join if both sides come straight from a shuffle, and it would otherwise reuse the
    aggregate's partitioning. Regenerating the key columns of the aggregate, the small side, forces that shuffle.
    """
    return df.join(prevent_filter_pushdown(aggregates, *on), on, how)


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack `columns` into a single struct column, `PACKED_COL`.

    Every sort, window and shuffle decodes and re-encodes each decimal column, but copies a struct as is.
    """
    return df.withColumn(PACKED_COL, F.struct(*columns)).drop(*columns)


def unpack_columns(df: DataFrame) -> DataFrame:
    """Flatten the struct created by `pack_columns`, appending its fields as the last columns."""
    return df.select("*", f"{PACKED_COL}.*").drop(PACKED_COL)
