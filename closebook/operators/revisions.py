"""Rebuild the revision history that last-write-wins discards: each feed quote and its validity interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.dedupe import CAPTURE_ORDER
from closebook.operators.series import (
    MAX_SERIES_ROWS,
    has_long_series,
    assign_range_segments,
)
from closebook.schema import KEY_COLUMNS, QUOTE_MEASURES
from closebook.session import staged

_SEGMENT_KEY = [*KEY_COLUMNS, "stretch"]


def build_quote_revisions(
    records: DataFrame, max_series_rows: int = MAX_SERIES_ROWS
) -> DataFrame:
    """Collapse the feed's valid records into one row per run of identical consecutive quotes for a key.

    A payload's last record for a key counts as one capture. Each run has a `revision_no`, a count of `captures`, and
    `valid_from` and `valid_to` timestamps. If any key has too many captures for one task, runs are computed per range
    segment and then merged.
    """
    staged_records = staged(
        records.select(*KEY_COLUMNS, *CAPTURE_ORDER, *QUOTE_MEASURES), "captures"
    )
    if has_long_series(staged_records, KEY_COLUMNS, max_series_rows):
        revisions = _merge_runs_across_segments(
            staged(
                _find_quote_runs(
                    assign_range_segments(
                        staged_records, [*KEY_COLUMNS, "captured_at", "payload_id"]
                    )
                ),
                "runs",
            )
        )
    else:
        revisions = _find_quote_runs(staged_records.withColumn("stretch", F.lit(0)))
    revision_no = F.col("revision_no").cast("int")
    return revisions.select(
        *KEY_COLUMNS,
        revision_no,
        "quote.*",
        F.col("captures").cast("long"),
        "valid_from",
        "valid_to",
    )


def _find_quote_runs(records: DataFrame) -> DataFrame:
    """Find each key's runs per segment (`stretch`), numbered from 1. A segment's last run has a null `valid_to`."""
    window = Window.partitionBy(_SEGMENT_KEY).orderBy(CAPTURE_ORDER)
    captures = (
        records.withColumn("quote", F.struct(*QUOTE_MEASURES))
        .withColumn(
            "is_overwritten",
            F.lead("payload_id").over(window).eqNullSafe(F.col("payload_id")),
        )
        .filter(~F.col("is_overwritten"))
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = captures.withColumns(
        {
            "capture_no": F.row_number().over(window),
            "past_the_end": F.count("*").over(unbounded_window) + 1,
            "repeats": F.lag("quote").over(window).eqNullSafe(F.col("quote")),
        }
    ).filter(~F.col("repeats"))
    return run_starts.select(
        *_SEGMENT_KEY,
        "quote",
        F.row_number().over(window).alias("revision_no"),
        (
            F.coalesce(F.lead("capture_no").over(window), "past_the_end")
            - F.col("capture_no")
        ).alias("captures"),
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(window).alias("valid_to"),
    )


def _merge_runs_across_segments(runs: DataFrame) -> DataFrame:
    """Renumber runs across segments, merging those split by a boundary. Only boundary runs enter the per-key window."""
    runs = runs.withColumnRenamed("revision_no", "run_no")
    is_first = F.col("run_no") == 1
    is_last = F.col("valid_to").isNull()
    window = Window.partitionBy(KEY_COLUMNS).orderBy("stretch", "run_no")
    is_new_quote = ~F.lag("quote").over(window).eqNullSafe(F.col("quote"))
    boundary_runs = (
        runs.filter(is_first | is_last)
        .withColumn(
            "advance",
            F.when(is_first, is_new_quote.cast("int")).otherwise(F.col("run_no") - 1),
        )
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(window))
        )
        .withColumn("revision_no", F.sum("advance").over(window))
    )
    merged_runs = boundary_runs.groupBy(*KEY_COLUMNS, "revision_no", "quote").agg(
        F.sum("captures").alias("captures"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "stretch").alias("valid_to"),
    )
    offsets = boundary_runs.filter(is_first).select(
        *_SEGMENT_KEY, (F.col("revision_no") - 1).alias("offset")
    )
    interior_runs = runs.filter(~(is_first | is_last)).join(offsets, _SEGMENT_KEY)
    interior_runs = interior_runs.withColumn(
        "revision_no", F.col("run_no") + F.col("offset")
    )
    return merged_runs.unionByName(interior_runs.select(merged_runs.columns))
