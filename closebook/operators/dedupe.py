"""Deduplicate trading data, keeping one whole row per stock and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.tuning import PACKED_COL, pack_columns, unpack_columns
from closebook.schema import ARCHIVE_SCHEMA, KEY_COLUMNS, MEASURES, VALUE

# Measures in priority order for ranking duplicate official rows.
RANKED_MEASURES = [VALUE, *(name for name in MEASURES if name != VALUE)]
_OTHER_MEASURES = RANKED_MEASURES[1:]

# Sort key that orders feed records from earliest to latest.
CAPTURE_ORDER = ["captured_at", "payload_id", "record_no"]


def first_per_group(
    df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group according to `order_by`.

    Spark applies the window group limit both before and after the shuffle. Each map task emits at most one row per
    group, so even a hot key with a third of all rows does not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def official_order(
    *tie_breakers: Column, other_measures: Sequence[str] = _OTHER_MEASURES
) -> list[Column]:
    """Return the sort order for official rows: traded value desc, source file asc, `tie_breakers`, other measures desc.

    Nulls sort last throughout. Rows that tie on every sort key are identical, so results do not depend on partitioning.
    `other_measures` sort the same way whether they are separate columns or the fields of one struct.
    """
    value_desc, *others_desc = (
        F.desc_nulls_last(name) for name in (VALUE, *other_measures)
    )
    return [value_desc, F.asc_nulls_last("source_file"), *tie_breakers, *others_desc]


def deduplicate_by_traded_value(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the top-ranked official row per key. `within` adds grouping columns, such as a delivery."""
    return first_per_group(df, [*KEY_COLUMNS, *within], official_order())


def deduplicate_by_last_write(df: DataFrame, sequence_cols: Sequence[str]) -> DataFrame:
    """Keep the latest row per key according to `sequence_cols` (last write wins)."""
    return first_per_group(df, KEY_COLUMNS, [F.desc(name) for name in sequence_cols])


def fold_into_archive(archived: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge `incoming` rows into the archive, keeping the top-ranked row per key.

    Recency only breaks ties between rows from the same file, so a correction with a lower traded value does not
    replace the archived row. The merge is idempotent, so jobs that use it are safe to rerun.
    """
    candidates = archived.select(
        *ARCHIVE_SCHEMA.names, F.lit(False).alias("is_incoming")
    ).unionByName(
        incoming.select(*ARCHIVE_SCHEMA.names, F.lit(True).alias("is_incoming"))
    )
    order_by = official_order(F.desc("is_incoming"), other_measures=[PACKED_COL])
    return unpack_columns(
        first_per_group(
            pack_columns(candidates, _OTHER_MEASURES), KEY_COLUMNS, order_by
        )
    ).select(ARCHIVE_SCHEMA.names)


def union_exports_and_feed(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """Union valid export rows and valid feed records, flagging their source with `from_feed`."""
    official = exports.select(ARCHIVE_SCHEMA.names).withColumn(
        "from_feed", F.lit(False)
    )
    combined = official.unionByName(
        feed.withColumn("from_feed", F.lit(True)), allowMissingColumns=True
    )
    return combined.select(*official.columns, *CAPTURE_ORDER)


def best_known(df: DataFrame) -> DataFrame:
    """Deduplicate `union_exports_and_feed` output by key, keeping the top official row or else the latest capture."""
    return first_per_group(
        df,
        KEY_COLUMNS,
        [F.asc("from_feed"), *map(F.desc, CAPTURE_ORDER), *official_order()],
    )
