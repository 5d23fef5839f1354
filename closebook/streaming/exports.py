"""Streaming queries over official exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from closebook.functions.paths import EXPORT_PREFIX
from closebook.operators import cleaning, inventory
from closebook.operators.cleaning import EXPORT_RULES
from closebook.operators.dedupe import fold_into_archive
from closebook.plans.consolidate import report_intake
from closebook.reports.market import sum_measure
from closebook.schema import KEY_COLUMNS, SUM, TOTAL, VALUE, build_schema
from closebook.session import run_concurrently
from closebook.sources.export_files import (
    DEFAULT_SCAN_OPTIONS,
    ScanOptions,
    scan_files_balanced,
)
from closebook.storage.dated_table import DatePartitionedTable
from closebook.storage.warehouse import Warehouse
from closebook.streaming.batches import fold, staging_batch, start

_BEST_VALUES_SCHEMA = build_schema(
    trade_date=DateType(), share_code=StringType(), value=TOTAL
)
_DAILY_TOTALS_SCHEMA = build_schema(
    trade_date=DateType(), stocks=LongType(), traded_stocks=LongType(), value=SUM
)


def archive_files(
    warehouse: Warehouse,
    objects: DataFrame,
    prefix: str = EXPORT_PREFIX,
    options: ScanOptions = DEFAULT_SCAN_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of incoming export files into the archive. Rejected files are reported and skipped."""

    def process_batch(batch_df: DataFrame) -> None:
        with staging_batch(batch_df) as staged_df:
            valid_df = cleaning.get_valid_rows(staged_df)
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    fold,
                    warehouse.archive,
                    valid_df,
                    warehouse.archive.periods_of(valid_df),
                    fold_into_archive,
                ),
                partial(report_intake, warehouse, staged_df),
            )

    inspected_df = EXPORT_RULES.inspect(
        scan_files_balanced(inventory.export_files(objects, prefix), options)
    )
    return start(
        warehouse,
        "archive_files",
        cleaning.nullify_valid_raw_cells(inspected_df),
        process_batch,
        every,
    )


def daily_totals_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of daily stock counts, traded stock counts and traded value maintained by `total_by_day`."""
    return warehouse.table("daily_totals", _DAILY_TOTALS_SCHEMA)


def total_by_day(
    warehouse: Warehouse, export_lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the daily totals from a stream of export lines, deduplicated to the maximum value per key."""
    best_values_table = warehouse.table("best_values", _BEST_VALUES_SCHEMA)

    def merge_max_values(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            stored_df.unionByName(updates_df)
            .groupBy(KEY_COLUMNS)
            .agg(F.max("value").alias("value"))
        )

    def recompute_totals(_stored_df: DataFrame, max_values_df: DataFrame) -> DataFrame:
        return max_values_df.groupBy("trade_date").agg(
            F.count("*").alias("stocks"),
            F.count_if(F.col("value") > 0).alias("traded_stocks"),
            sum_measure("value").alias("value"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        with staging_batch(batch_df) as staged_df:
            if periods := best_values_table.periods_of(staged_df):
                fold(
                    daily_totals_table(warehouse),
                    fold(best_values_table, staged_df, periods, merge_max_values),
                    periods,
                    recompute_totals,
                )

    values_df = EXPORT_RULES.clean(export_lines).select(
        *KEY_COLUMNS, F.col(VALUE).alias("value")
    )
    return start(warehouse, "daily_totals", values_df, process_batch, every)
