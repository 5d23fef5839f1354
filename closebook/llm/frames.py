"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BROADCAST_ROWS = 500_000


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def get_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_hash_sample(
    sample_size: int, total_rows: Column | int, *columns: Column | str
) -> Column:
    """Return a predicate that samples about `sample_size` of `total_rows` rows by hashing `columns`.

    All rows match if `total_rows` does not exceed `sample_size`.
    """
    return (
        F.pmod(F.xxhash64(*columns), F.greatest(F.lit(total_rows), F.lit(1)))
        < sample_size
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit, leaving larger tables to a shuffle join.

    Triggers a count. Intended for materialised tables with a few fixed-width columns.
    """
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def count_by_group(df: DataFrame, column: str, max_groups: int) -> dict:
    """Return the row count per value of a categorical column. Raises ValueError for more than `max_groups` values."""
    counts = df.groupBy(F.col(column).alias("value")).count().take(max_groups + 1)
    if len(counts) > max_groups:
        raise ValueError(f"{column} has more than {max_groups} distinct values")
    return dict(counts)
