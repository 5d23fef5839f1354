"""Parse raw string rows into typed trading rows, recording a rejection reason for each invalid row."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebook.functions.codes import clean_code, export_code
from closebook.functions.dates import parse_date
from closebook.functions.evaluation import built_once, isolate_codegen
from closebook.functions.numbers import (
    extract_number_text,
    overflows,
    remove_thousands_separators,
)
from closebook.operators.tuning import prevent_filter_pushdown
from closebook.schema import (
    MAX_CODE_LENGTH,
    MAX_SOURCE_LENGTH,
    MEASURE_TYPES,
    MEASURES,
    PRICE,
    TOTAL,
)

NO_CODE = "no_code"
NO_DATE = "no_date"
LONG_CODE = "long_code"
LONG_SOURCE = "long_source"
LARGE_MEASURE = "large_measure"
OVERSIZED_REASONS = (LONG_CODE, LONG_SOURCE, LARGE_MEASURE)

# Inspected rows store each cleaned value alongside the raw column, under the same name with this prefix.
CLEAN_PREFIX = "clean_"
CLEAN_CODE_COL = f"{CLEAN_PREFIX}share_code"


def check_text_limits(code: Column, source: Column) -> Column:
    """Return the rejection reason if `code` or `source` is too long for the fact table, or null if both fit."""
    return F.when(F.length(code) > MAX_CODE_LENGTH, LONG_CODE).when(
        F.length(source) > MAX_SOURCE_LENGTH, LONG_SOURCE
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Replace the `large_measure` flag with `reason`: the first failed validation rule, or null for a valid row."""
    code = F.col(CLEAN_CODE_COL)
    reason = F.coalesce(
        F.when(code.isNull() | (code == ""), NO_CODE).when(
            F.col("trade_date").isNull(), NO_DATE
        ),
        check_text_limits(code, F.col("source_file")),
        F.when(F.col(LARGE_MEASURE), LARGE_MEASURE),
    )
    with_pushdown_barrier = prevent_filter_pushdown(
        df, CLEAN_CODE_COL, "trade_date", LARGE_MEASURE
    )
    return with_pushdown_barrier.withColumn("reason", reason).drop(LARGE_MEASURE)


def is_valid() -> Column:
    """Return true for an inspected row that passed validation."""
    return F.col("reason").isNull()


def is_oversized() -> Column:
    """Return true for an inspected row that has a key but exceeds the table's column limits."""
    return F.col("reason").isin(*OVERSIZED_REASONS)


def get_valid_rows(inspected: DataFrame) -> DataFrame:
    """Return the valid rows, with raw values replaced by cleaned values."""
    cleaned_cols = _get_cleaned_column_names(inspected)
    valid = inspected.filter(is_valid()).drop("daily_date", "reason", *cleaned_cols)
    return valid.withColumnsRenamed(
        {CLEAN_PREFIX + name: name for name in cleaned_cols}
    )


def rejected(inspected: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and rejection `reason`."""
    return inspected.filter(~is_valid()).drop(
        *(CLEAN_PREFIX + name for name in _get_cleaned_column_names(inspected))
    )


def nullify_valid_raw_cells(inspected: DataFrame) -> DataFrame:
    """Set raw values to null in valid rows, halving the staged data. Only rejected rows need their raw values."""
    raw_cols = [
        name
        for name in ("daily_date", *_get_cleaned_column_names(inspected))
        if name in inspected.columns
    ]
    return inspected.withColumns(
        {name: F.when(~is_valid(), F.col(name)) for name in raw_cols}
    )


def get_oversized_rows(inspected: DataFrame) -> DataFrame:
    """Return the oversized rows for jobs to quarantine, with their raw values and rejection `reason`."""
    return rejected(inspected).filter(is_oversized())


def extract_share_codes(inspected: DataFrame, *columns: str) -> DataFrame:
    """Select the cleaned `share_code` and `columns` from every row with a non-empty code, valid or not."""
    return inspected.filter(F.col(CLEAN_CODE_COL) != "").select(
        F.col(CLEAN_CODE_COL).alias("share_code"), *columns
    )


def _get_cleaned_column_names(inspected: DataFrame) -> list[str]:
    return [
        name.removeprefix(CLEAN_PREFIX)
        for name in inspected.columns
        if name.startswith(CLEAN_PREFIX)
    ]


@dataclass(frozen=True)
class CleaningRules:
    """Parsing and validation rules for one input format.

    Input rows have `daily_date`, `share_code`, the eleven measures and `source_file`, all as strings. Extra columns
    are passed through. Only the measures used downstream are fully parsed.
    """

    read_code: Callable[[Column], Column]
    read_date: Callable[[Column], Column] = parse_date
    thousands_separators: bool = False

    def inspect(self, raw_df: DataFrame) -> DataFrame:
        """Add `trade_date`, the cleaned code and measures, and `reason`. Raw columns are unchanged."""
        return with_rejection_reason(raw_df.withColumns(self._findings()))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows with typed columns, without deduplicating."""
        return get_valid_rows(self.inspect(raw_df))

    def with_measures(self, raw_df: DataFrame) -> DataFrame:
        """Add only the cleaned measures."""
        return raw_df.withColumns(
            {
                CLEAN_PREFIX + name: self._findings()[CLEAN_PREFIX + name]
                for name in MEASURES
            }
        )

    def codes(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Select the cleaned `share_code` and `columns` from rows with a non-empty code. No other column is read."""
        parsed_codes = raw_df.select(
            self.read_code(F.col("share_code")).alias(CLEAN_CODE_COL), *columns
        )
        return extract_share_codes(
            prevent_filter_pushdown(parsed_codes, CLEAN_CODE_COL), *columns
        )

    @built_once
    def _findings(self) -> dict[str, Column]:
        # Fast path: most rows' measures contain only digits, points, commas and minus signs. One regex match per row
        # then replaces one per column, since a cast parses such values correctly and only long ones can overflow.
        is_plain = F.concat_ws("", *MEASURES).rlike(r"\A[-.,0-9]*+\z")
        derived_cols = {
            "trade_date": self.read_date(F.col("daily_date")),
            CLEAN_CODE_COL: self.read_code(F.col("share_code")),
            **{
                CLEAN_PREFIX + name: self._measure(F.col(name), data_type, is_plain)
                for name, data_type in MEASURE_TYPES.items()
            },
            LARGE_MEASURE: self._any_overflows(PRICE, is_plain)
            | self._any_overflows(TOTAL, is_plain),
        }
        return {name: isolate_codegen(column) for name, column in derived_cols.items()}

    def _number_cell(self, raw_value: Column) -> Column:
        return (
            remove_thousands_separators(raw_value)
            if self.thousands_separators
            else raw_value
        )

    def _measure(
        self, raw_value: Column, data_type: DecimalType, is_plain: Column
    ) -> Column:
        # Failed casts are slow, so exclude the two common placeholders, "" and "-", from the fast path.
        number = self._number_cell(raw_value)
        return (
            F.when(is_plain & (raw_value > "-"), number)
            .otherwise(extract_number_text(number))
            .try_cast(data_type)
        )

    def _any_overflows(self, data_type: DecimalType, is_plain: Column) -> Column:
        measure_cols = [
            name
            for name, measure_type in MEASURE_TYPES.items()
            if measure_type == data_type
        ]
        has_long_value = (
            F.greatest(*map(F.octet_length, measure_cols))
            > data_type.precision - data_type.scale
        )
        has_overflow = reduce(
            or_,
            (
                overflows(self._number_cell(F.col(name)), data_type)
                for name in measure_cols
            ),
        )
        return (~is_plain | has_long_value) & has_overflow


# Official exports have placeholders in the code column and thousands separators in their numbers.
EXPORT_RULES = CleaningRules(export_code, thousands_separators=True)

# The load cleans archived codes again because older runs wrote uncleaned values.
LOAD_RULES = CleaningRules(clean_code)

# Consolidation leaves already archived codes unchanged.
ARCHIVED_RULES = CleaningRules(lambda code: code)
