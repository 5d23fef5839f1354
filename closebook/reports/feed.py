"""Live feed reports: health metrics, quote history and reconciliation against the official exports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.codes import clean_code
from closebook.functions.dates import month_start, to_utc_date
from closebook.functions.numbers import parse_number
from closebook.operators import cleaning
from closebook.operators.cleaning import EXPORT_RULES
from closebook.operators.dedupe import (
    CAPTURE_ORDER,
    best_known,
    union_exports_and_feed,
    deduplicate_by_last_write,
    deduplicate_by_traded_value,
)
from closebook.operators.quotes import (
    RECORD_FIELDS,
    inspect_snapshots,
    get_valid_records,
)
from closebook.schema import CLOSE, FEED_MEASURES, KEY_COLUMNS, MEASURE_TYPES, VALUE
from closebook.sources.snapshots import parse_payloads


def record_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the payloads and records of inspected snapshots by outcome."""
    is_record = F.col("record_no").isNotNull()
    return [
        F.count_if(~is_record | (F.col("record_no") == 1)).alias("payloads"),
        F.count("problem").alias("unusable"),
        F.count_if(is_record).alias("received"),
        F.count_if(is_record & (F.col("reason") == cleaning.NO_CODE)).alias("skipped"),
        F.count_if(cleaning.is_oversized()).alias("oversized"),
        F.count_if(cleaning.is_valid()).alias("mapped"),
    ]


def summarize_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's `status`, record counts by outcome, and number of distinct `stocks` in mapped records."""
    stock_count = F.count_distinct(
        F.when(cleaning.is_valid(), F.col(cleaning.CLEAN_CODE_COL))
    ).alias("stocks")
    payload_counts = (
        inspect_snapshots(payloads)
        .groupBy("payload_id", "trade_date", "problem")
        .agg(*record_count_aggregates(), stock_count)
    )
    status = F.coalesce(
        "problem", F.when(F.col("mapped") == 0, "nothing_to_write").otherwise("ok")
    ).alias("status")
    return payload_counts.select(
        "payload_id",
        "trade_date",
        status,
        "received",
        "skipped",
        "oversized",
        "mapped",
        "stocks",
    )


def summarize_feed_health(payloads: DataFrame) -> DataFrame:
    """Count payloads, failures and records per provider and UTC `capture_day`. Also supports streaming input."""
    grouped = inspect_snapshots(payloads).groupBy(
        "provider", to_utc_date(F.col("captured_at")).alias("capture_day")
    )
    return grouped.agg(*record_count_aggregates()).drop("skipped", "oversized")


def preview_records(payloads: DataFrame, limit: int = 3) -> DataFrame:
    """Return each usable payload's first `limit` records with a code, numbered by `preview_no`, without a shuffle."""
    records_with_code = F.filter(
        "records", lambda record: clean_code(record["name"]) != ""
    )
    first_records = F.posexplode(F.slice(records_with_code, 1, limit)).alias(
        "index", "record"
    )
    preview = parse_payloads(payloads).select("payload_id", first_records)
    record = F.col("record")
    measures = [
        parse_number(record[field], MEASURE_TYPES[name]).alias(name)
        for field, name in RECORD_FIELDS.items()
        if name in MEASURE_TYPES
    ]
    preview_no = (F.col("index") + 1).alias("preview_no")
    return preview.select(
        "payload_id",
        preview_no,
        clean_code(record["name"]).alias("share_code"),
        *measures,
    )


def compare_feed_to_official(payloads: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Compare the feed's last close and estimated value with the official figures for each key in both sources."""
    feed = deduplicate_by_last_write(get_valid_records(payloads), CAPTURE_ORDER)
    feed = feed.select(
        *KEY_COLUMNS, F.col(CLOSE).alias("feed_close"), F.col(VALUE).alias("feed_value")
    )
    official = deduplicate_by_traded_value(EXPORT_RULES.clean(export_lines))
    official = official.select(
        *KEY_COLUMNS,
        F.col(CLOSE).alias("official_close"),
        F.col(VALUE).alias("official_value"),
    )

    def compare_measure(measure: str) -> list[Column]:
        feed_col = F.col(f"feed_{measure}")
        official_col = F.col(f"official_{measure}")
        return [
            feed_col,
            official_col,
            (feed_col - official_col).alias(f"{measure}_gap"),
        ]

    return feed.join(official, KEY_COLUMNS).select(
        *KEY_COLUMNS, *compare_measure("close"), *compare_measure("value")
    )


def summarize_settlement_by_month(
    payloads: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Count the feed keys settled by an official line per trading month, with the mean and maximum lag in days."""
    feed_keys = get_valid_records(payloads).select(KEY_COLUMNS).distinct()
    settlement_times = (
        EXPORT_RULES.clean(export_lines)
        .groupBy(KEY_COLUMNS)
        .agg(F.min("landed_at").alias("settled_at"))
    )
    lag_days = F.datediff(to_utc_date(F.col("settled_at")), "trade_date")
    return (
        feed_keys.join(settlement_times, KEY_COLUMNS, "left")
        .groupBy(month_start("trade_date").alias("month_start"))
        .agg(
            F.count("*").alias("feed_keys"),
            F.count("settled_at").alias("settled_keys"),
            F.avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def get_quotes_as_of(
    payloads: DataFrame, export_lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per stock and day at time `as_of`: the official line if one had landed, else the latest quote."""
    lines = EXPORT_RULES.clean(export_lines.filter(F.col("landed_at") <= as_of))
    records = get_valid_records(payloads.filter(F.col("captured_at") <= as_of))
    return best_known(union_exports_and_feed(lines, records)).select(
        *KEY_COLUMNS, *FEED_MEASURES, "source_file", "from_feed"
    )
