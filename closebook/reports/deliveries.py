"""Audits of raw export lines: value profiling, per-delivery reconciliation and conflicts between files.

Some lines are ingested twice. These duplicates share a `LINE_KEY` and are counted once in every report here.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.codes import clean_code, export_code, repaired_code
from closebook.functions.dates import (
    format_archive_date,
    month_start,
    parse_date,
    to_utc_date,
)
from closebook.functions.numbers import is_number, remove_thousands_separators
from closebook.functions.text import is_blank
from closebook.operators import cleaning
from closebook.operators.calendar import with_running_totals
from closebook.operators.cleaning import CLEAN_PREFIX, CLEAN_CODE_COL, EXPORT_RULES
from closebook.operators.dedupe import RANKED_MEASURES
from closebook.operators.series import with_lookback_columns
from closebook.reports.market import sum_measure
from closebook.schema import (
    CLOSE,
    DELIVERY_KEY,
    KEY_COLUMNS,
    LINE_KEY,
    MEASURES,
    TOTAL,
    VALUE,
)
from closebook.session import staged


def profile_code_formats(lines: DataFrame) -> DataFrame:
    """Return each `raw_code` with the output of the three code cleaners and its `line_count`."""
    raw_code = F.col("share_code")
    return _count_raw_values(lines, "share_code").select(
        raw_code.alias("raw_code"),
        export_code(raw_code).alias("export_code"),
        clean_code(raw_code).alias("feed_code"),
        repaired_code(raw_code).alias("repaired_code"),
        "line_count",
    )


def profile_date_formats(lines: DataFrame) -> DataFrame:
    """Return each `raw_date` with its parsed date, that date in the archive format, and its `line_count`."""
    parsed = _count_raw_values(lines, "daily_date").withColumn(
        "trade_date", parse_date(F.col("daily_date"))
    )
    archive_text = format_archive_date(F.col("trade_date")).alias("archive_text")
    return parsed.select(
        F.col("daily_date").alias("raw_date"), "trade_date", archive_text, "line_count"
    )


def profile_measures(lines: DataFrame) -> DataFrame:
    """Count blank, unparsable, oversized and parsed values per measure, with the range and sum of the parsed values."""
    # Deduplicating would shuffle every column. Instead, aggregate lines by their number of copies and divide each total
    # by that number.
    duplicate_counts = (
        lines.groupBy(LINE_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    with_copy_counts = lines.join(
        staged(duplicate_counts, "copies"), LINE_KEY, "left"
    ).fillna(1, "copies")

    def build_measure_struct(measure: str) -> Column:
        value = F.col(CLEAN_PREFIX + measure)
        unparsed = F.when(value.isNull(), F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            value.cast(TOTAL).alias("value"),
            unparsed.alias("unread"),
        )

    value, unparsed = F.col("value"), F.col("unread")
    status_conditions = {
        "blank": value.isNull() & is_blank(unparsed),
        "unparsable": ~is_blank(unparsed)
        & ~is_number(remove_thousands_separators(unparsed)),
        "too_large": is_number(remove_thousands_separators(unparsed)),
        "parsed": value.isNotNull(),
    }
    unpivoted = EXPORT_RULES.with_measures(with_copy_counts).select(
        "copies", F.inline(F.array(*map(build_measure_struct, MEASURES)))
    )
    stats_by_copy_count = unpivoted.groupBy("measure", "copies").agg(
        *(
            F.count_if(condition).alias(status)
            for status, condition in status_conditions.items()
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("sum_value"),
    )
    all_measures = lines.sparkSession.range(1).select(
        F.explode(F.lit(MEASURES)).alias("measure")
    )
    return (
        stats_by_copy_count.unionByName(all_measures, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            *(
                F.zeroifnull(F.sum(F.col(status) / F.col("copies")))
                .cast("long")
                .alias(status)
                for status in status_conditions
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            sum_measure(F.col("sum_value") / F.col("copies")).alias("sum_value"),
        )
    )


def reconcile_line_counts(lines: DataFrame) -> DataFrame:
    """Count each delivery's lines by outcome: rejected (by reason), removed as a duplicate, or kept."""
    inspected = (
        EXPORT_RULES.inspect(lines)
        .select(*LINE_KEY, "reason", *_key_if_valid())
        .distinct()
    )
    line_counts = inspected.groupBy(*DELIVERY_KEY, "reason", *KEY_COLUMNS).agg(
        F.count("*").alias("lines")
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    valid_key_count = F.count_if(cleaning.is_valid())
    return line_counts.groupBy(DELIVERY_KEY).agg(
        F.sum("lines").alias("line_count"),
        count_lines_where(F.col("reason") == cleaning.NO_CODE).alias("no_code"),
        count_lines_where(F.col("reason") == cleaning.NO_DATE).alias("no_date"),
        count_lines_where(cleaning.is_oversized()).alias("oversized"),
        (count_lines_where(cleaning.is_valid()) - valid_key_count).alias("duplicates"),
        valid_key_count.alias("kept"),
    )


def find_source_conflicts(lines: DataFrame) -> DataFrame:
    """Return the keys whose top-ranked lines in different files disagree on the close or traded value."""
    best_per_file = (
        EXPORT_RULES.clean(lines)
        .groupBy(*KEY_COLUMNS, "source_file")
        .agg(F.max(F.struct(VALUE, CLOSE)).alias("best"))
    )
    close = F.col("best")[CLOSE]
    value = F.col("best")[VALUE]
    ranges = best_per_file.groupBy(KEY_COLUMNS).agg(
        F.count("*").alias("file_count"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return ranges.filter(
        (F.col("min_close") < F.col("max_close"))
        | (F.col("min_value") < F.col("max_value"))
    )


def find_ignored_corrections(lines: DataFrame) -> DataFrame:
    """Return the keys whose traded value in the latest delivery is null or lower than the one the archive keeps."""
    newest_first = F.struct(
        -F.unix_micros("landed_at"), *DELIVERY_KEY, *_value_desc_sort_fields(), VALUE
    )
    valid_lines = EXPORT_RULES.clean(lines)
    values_per_key = valid_lines.groupBy(KEY_COLUMNS).agg(
        F.max(VALUE).alias("kept_value"), F.min(newest_first).alias("latest")
    )
    kept_value = F.col("kept_value")
    latest_value = F.col("latest")[VALUE]
    ignored = values_per_key.filter(
        kept_value.isNotNull() & ~kept_value.eqNullSafe(latest_value)
    )
    return ignored.select(
        *KEY_COLUMNS,
        kept_value,
        latest_value.alias("latest_value"),
        "latest.source_file",
        "latest.landed_at",
    )


def diff_redeliveries(lines: DataFrame) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'changed' between consecutive deliveries of each file."""
    # Join before cleaning to avoid parsing files that were delivered only once, which is most of them.
    paired_lines = EXPORT_RULES.clean(
        lines.join(
            staged(_pair_consecutive_deliveries(lines), "comparisons"), DELIVERY_KEY
        )
    )

    def get_best_line(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct(*RANKED_MEASURES))).alias(
            side
        )

    grouped = paired_lines.groupBy(
        "source_file", F.col("compared_at").alias("landed_at"), *KEY_COLUMNS
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        grouped.agg(get_best_line("old"), get_best_line("new"))
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change_kind": change_kind,
                "old_value": old[VALUE],
                "new_value": new[VALUE],
            }
        )
        .drop("old", "new")
    )


def summarize_file_contributions(lines: DataFrame) -> DataFrame:
    """Count each file's valid keys, the keys it ranks first for in deduplication, and the keys unique to it."""
    candidates = staged(_max_value_per_key(lines, F.col("source_file")), "offers")
    candidate_counts = candidates.groupBy("source_file").agg(
        F.count("trade_date").alias("offered_keys")
    )
    selected_file = F.min(F.struct(*_value_desc_sort_fields(), "source_file"))[
        "source_file"
    ]
    selected_counts = (
        candidates.dropna(subset=KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(selected_file.alias("source_file"), F.count("*").alias("files"))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("won_keys"),
            F.count_if(F.col("files") == 1).alias("sole_keys"),
        )
    )
    return candidate_counts.join(selected_counts, "source_file", "left").fillna(0)


def simulate_monthly_runs(lines: DataFrame) -> DataFrame:
    """Simulate a consolidation at the end of each landing month, starting from an empty archive.

    No consolidation is actually run. Monthly deltas are computed per key, and the archive's size and value are the
    running totals of those deltas.
    """
    monthly_values = _max_value_per_key(
        lines, month_start(to_utc_date(F.col("landed_at"))).alias("run_month")
    )
    prior_months = (
        Window.partitionBy(KEY_COLUMNS)
        .orderBy("run_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history = monthly_values.withColumns(
        {
            "is_archived": F.count("*").over(prior_months) > 0,
            "before": F.max(VALUE).over(prior_months),
        }
    )

    has_key = F.col("trade_date").isNotNull()
    value = F.col(VALUE)
    prior_max = F.col("before")
    is_increase = value.isNotNull() & (prior_max.isNull() | (value > prior_max))
    runs = with_history.groupBy("run_month").agg(
        F.count_if(has_key).alias("incoming_keys"),
        F.count_if(has_key & ~F.col("is_archived")).alias("inserted"),
        F.count_if(F.col("is_archived") & is_increase).alias("raised"),
        sum_measure(F.when(is_increase, value - F.zeroifnull(prior_max))).alias(
            "added_value"
        ),
    )
    return with_running_totals(
        runs, archive_keys="inserted", archive_value="added_value"
    ).drop("added_value")


def _count_raw_values(lines: DataFrame, column: str) -> DataFrame:
    deduplicated = (
        lines.filter(F.col(column).isNotNull()).select(*LINE_KEY, column).distinct()
    )
    return deduplicated.groupBy(column).agg(F.count("*").alias("line_count"))


def _key_if_valid() -> list[Column]:
    """Return an inspected line's key columns, or nulls if invalid, so files with no valid lines are still reported."""
    is_valid = cleaning.is_valid()
    return [
        F.when(is_valid, F.col(column)).alias(name)
        for column, name in zip(("trade_date", CLEAN_CODE_COL), KEY_COLUMNS)
    ]


def _max_value_per_key(lines: DataFrame, group_col: Column) -> DataFrame:
    """Return the maximum traded value per `group_col` and key, plus one row of nulls for a group's invalid lines."""
    value = F.when(cleaning.is_valid(), F.col(CLEAN_PREFIX + VALUE))
    return (
        EXPORT_RULES.inspect(lines)
        .groupBy(group_col, *_key_if_valid())
        .agg(F.max(value).alias(VALUE))
    )


def _value_desc_sort_fields() -> list[Column]:
    """Return struct fields that sort by traded value descending, with nulls last."""
    return [F.col(VALUE).isNull(), -F.col(VALUE)]


def _pair_consecutive_deliveries(lines: DataFrame) -> DataFrame:
    """Pair each file's consecutive deliveries: one row per `side` ('old' or 'new'), keyed by the newer landing time."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"old": F.lag("landed_at").over(window)}

    deliveries = with_lookback_columns(
        lines.select(DELIVERY_KEY).distinct(),
        "source_file",
        "landed_at",
        1,
        build_lag_columns,
    )
    pairs = deliveries.dropna(subset="old").withColumnRenamed("landed_at", "new")
    pairs = pairs.withColumn("compared_at", F.col("new"))
    return pairs.unpivot(
        ["source_file", "compared_at"], ["old", "new"], "side", "landed_at"
    )
