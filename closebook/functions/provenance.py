"""Row provenance: rows from the live feed are provisional, and all others are official."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_PREFIX = "api:"


def format_feed_source(provider: Column, trade_date: Column) -> Column:
    """Build the `source_file` value for a feed row: `api:<provider>:<yyyy-MM-dd>`."""
    return F.concat(F.lit(FEED_PREFIX), provider, F.lit(":"), trade_date.cast("string"))


def is_provisional(source_col: str = "source_file") -> Column:
    """Check whether `source_col` starts with the feed prefix (case-sensitive). A null source counts as official."""
    return F.col(source_col).isNotNull() & F.col(source_col).startswith(FEED_PREFIX)
