"""Streaming queries over the live feed, on its own or combined with the exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from closebook.operators import cleaning
from closebook.operators.dedupe import best_known, union_exports_and_feed
from closebook.operators.quotes import inspect_snapshots, get_valid_records
from closebook.plans.ingest import CAPTURE, merge_captures, report_snapshots
from closebook.reports.codes import summarize_unknown_feed_codes
from closebook.reports.feed import summarize_feed_health
from closebook.schema import ARCHIVE_SCHEMA, build_schema
from closebook.session import run_concurrently, with_setting
from closebook.storage.dated_table import DatePartitionedTable
from closebook.storage.warehouse import Warehouse
from closebook.streaming.batches import fold, staging_batch, start

FEED_HEALTH = "feed_health"
WATCH_LIST = "watch_list"

_BEST_KNOWN_SCHEMA = build_schema(ARCHIVE_SCHEMA, CAPTURE, from_feed=BooleanType())


def merge_snapshots(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of payloads into the fact table as provisional rows. Late data never overwrites a newer quote."""

    def process_batch(batch_df: DataFrame) -> None:
        with staging_batch(batch_df) as staged_df:
            run_concurrently(
                batch_df.sparkSession,
                partial(merge_captures, warehouse, cleaning.get_valid_rows(staged_df)),
                partial(report_snapshots, warehouse, staged_df),
            )

    return start(
        warehouse,
        "merge_snapshots",
        cleaning.nullify_valid_raw_cells(inspect_snapshots(payloads)),
        process_batch,
        every,
    )


def best_known_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table maintained by `merge_both_feeds`: each key's top-ranked official row, or else its latest quote."""
    return warehouse.table("best_known", _BEST_KNOWN_SCHEMA)


def merge_both_feeds(
    warehouse: Warehouse,
    export_lines: DataFrame,
    payloads: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge streams of export lines and payloads into one table. The result is independent of arrival order."""
    table = best_known_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        with staging_batch(batch_df) as staged_df:
            fold(
                table,
                staged_df,
                table.periods_of(staged_df),
                lambda stored_df, updates_df: best_known(
                    stored_df.unionByName(updates_df)
                ),
            )

    combined_df = union_exports_and_feed(
        cleaning.EXPORT_RULES.clean(export_lines), get_valid_records(payloads)
    )
    return start(warehouse, "merge_both_feeds", combined_df, process_batch, every)


def monitor_feed(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish the `FEED_HEALTH` report after each micro-batch. Keeps one state row per provider and day."""
    return _publish_streaming_aggregate(
        warehouse, FEED_HEALTH, summarize_feed_health(payloads), every
    )


def watch_codes(
    warehouse: Warehouse,
    payloads: DataFrame,
    known_codes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the `WATCH_LIST` report after each micro-batch. Keeps one state row per unknown code."""
    return _publish_streaming_aggregate(
        warehouse,
        WATCH_LIST,
        summarize_unknown_feed_codes(payloads, known_codes),
        every,
    )


def _publish_streaming_aggregate(
    warehouse: Warehouse, name: str, aggregate_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Publish a streaming aggregate in complete output mode. It must be small enough for Spark's state store."""
    # Each state store partition commits a file per micro-batch and is never coalesced, so use at most one per core.
    spark = warehouse.spark
    conf_key = "spark.sql.shuffle.partitions"
    with with_setting(
        spark,
        conf_key,
        min(int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism),
    ):
        return start(
            warehouse,
            name,
            aggregate_df,
            partial(warehouse.publish_report, name),
            every,
            "complete",
        )
