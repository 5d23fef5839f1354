"""Parse live feed payloads into typed provisional rows."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.codes import clean_code
from closebook.functions.evaluation import built_once, isolate_codegen
from closebook.functions.numbers import estimate_traded_value, extract_number_text
from closebook.functions.provenance import format_feed_source
from closebook.operators.cleaning import (
    CLEAN_PREFIX,
    CLEAN_CODE_COL,
    LARGE_MEASURE,
    get_valid_rows,
    with_rejection_reason,
)
from closebook.operators.tuning import prevent_filter_pushdown
from closebook.schema import (
    CHANGE,
    CLOSE,
    MEASURE_TYPES,
    QUOTE_MEASURES,
    TOTAL,
    VALUE,
    VOLUME,
)
from closebook.sources.snapshots import (
    is_payload_for_date,
    parse_payloads,
    payload_trade_date,
)

# Maps feed record fields to column names.
RECORD_FIELDS = {
    "name": "share_code",
    "price": CLOSE,
    "change": CHANGE,
    "volume": VOLUME,
}

_ENVELOPE_COLS = ["payload_id", "captured_at", "provider"]

# Matches a price and a change under a million and a volume under ten billion, each with at most four decimals.
_PLAIN_QUOTE_PATTERN = r"\A-?+\d{1,6}+(?:\.\d{1,4}+)?+ -?+\d{1,6}+(?:\.\d{1,4}+)?+ \d{1,10}+(?:\.\d{1,4}+)?+\z"


def inspect_snapshots(payloads: DataFrame) -> DataFrame:
    """Return one row per record, with its raw fields, cleaned values and rejection `reason`, if any.

    `record_no` is 1-based within the payload. A payload without records still yields one row, with a null `record_no`
    and, if it is invalid, its `problem`. This lets one pass over the JSON produce both the data and the audit counts.
    """
    parsed = parse_payloads(payloads).withColumn(
        "source_file", format_feed_source(F.col("provider"), F.col("trade_date"))
    )
    payload_cols = [*_ENVELOPE_COLS, "problem", "trade_date", "source_file"]
    records = parsed.select(
        *payload_cols, F.posexplode_outer("records").alias("position", "record")
    ).select(
        *payload_cols,
        (F.col("position") + 1).alias("record_no"),
        *(F.col("record")[field].alias(name) for field, name in RECORD_FIELDS.items()),
    )
    for projection in _build_cleaning_projections():
        records = records.withColumns(projection)
    return with_rejection_reason(
        records.drop("is_plain", *map(_text_column_name, QUOTE_MEASURES))
    )


def get_valid_records(payloads: DataFrame) -> DataFrame:
    """Return the valid, typed records from valid payloads, without deduplicating."""
    return get_valid_rows(inspect_snapshots(payloads))


def extract_payload_codes(
    payloads: DataFrame, once_per_payload: bool = False
) -> DataFrame:
    """Return the cleaned `share_code` and `captured_at` of every record with a code, including oversized records."""
    codes = F.transform("records", lambda record: clean_code(record["name"]))
    share_code = F.explode_outer(
        F.array_distinct(codes) if once_per_payload else codes
    ).alias("share_code")
    return (
        parse_payloads(payloads)
        .select(share_code, "captured_at")
        .filter(F.col("share_code") != "")
    )


def get_invalid_payloads(parsed: DataFrame) -> DataFrame:
    """Return the payloads that have a `problem`, given parsed payloads or inspected snapshots."""
    return prevent_filter_pushdown(
        parsed.select(*_ENVELOPE_COLS, "problem"), "problem"
    ).filter(F.col("problem").isNotNull())


def get_latest_trade_date(payloads: DataFrame) -> date | None:
    """Return the latest trade date of any valid payload. Usually only the last day's payloads are parsed."""

    def get_max_valid_date(candidates: DataFrame) -> date | None:
        return (
            parse_payloads(candidates)
            .agg(F.max(F.when(F.col("problem").isNull(), F.col("trade_date"))))
            .first()[0]
        )

    max_date = payloads.agg(F.max(payload_trade_date())).first()[0]
    return max_date and (
        get_max_valid_date(payloads.filter(is_payload_for_date(max_date)))
        or get_max_valid_date(payloads)
    )


def _text_column_name(measure: str) -> str:
    return f"{measure}_text"


@built_once
def _build_cleaning_projections() -> list[dict[str, Column]]:
    """Build the projections that clean a record. Each depends on the columns added by the previous one."""
    # Fast path: nearly all records hold plain, in-range numbers that need no rounding and multiply exactly once cast.
    is_plain = F.col("is_plain")
    texts = {name: F.col(_text_column_name(name)) for name in QUOTE_MEASURES}
    values = {name: text.try_cast(MEASURE_TYPES[name]) for name, text in texts.items()}
    product = (values[CLOSE] * values[VOLUME]).try_cast(TOTAL)
    estimate = estimate_traded_value(texts[CLOSE], texts[VOLUME])

    overflow_checks = [
        texts[name].isNotNull() & values[name].isNull() for name in QUOTE_MEASURES
    ]
    overflow_checks.append(
        texts[CLOSE].isNotNull() & texts[VOLUME].isNotNull() & estimate.isNull()
    )
    projections = [
        {
            "is_plain": F.concat(CLOSE, F.lit(" "), CHANGE, F.lit(" "), VOLUME)
            .rlike(_PLAIN_QUOTE_PATTERN)
            .eqNullSafe(True)
        },
        {
            _text_column_name(name): F.when(is_plain, F.col(name)).otherwise(
                extract_number_text(F.col(name))
            )
            for name in QUOTE_MEASURES
        },
        {
            CLEAN_CODE_COL: clean_code(F.col("share_code")),
            **{CLEAN_PREFIX + name: value for name, value in values.items()},
            CLEAN_PREFIX + VALUE: F.when(is_plain, product).otherwise(estimate),
            LARGE_MEASURE: ~is_plain & reduce(or_, overflow_checks),
        },
    ]
    return [
        {name: isolate_codegen(column) for name, column in projection.items()}
        for projection in projections
    ]
