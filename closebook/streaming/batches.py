"""Shared helpers for starting streaming queries, staging micro-batches and merging them into tables."""

import math
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.session import staging, with_setting
from closebook.storage.dated_table import DatePartitionedTable
from closebook.storage.warehouse import Warehouse

ROWS_PER_TASK = 500_000
# Approximate shuffle size of `ROWS_PER_TASK` rows.
_SHUFFLE_BYTES_PER_TASK = 32 * 1024**2


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint in the warehouse.

    `every` is a trigger interval, such as "5 minutes". Without it, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(lambda batch, _: process_batch(batch))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def staging_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily stage a micro-batch, configuring Spark so that task count grows with batch size but task size does not.

    A task sorts all the rows it reads, which take about 20 times their Parquet size. Files are therefore capped by
    row count and read one per task. The settings apply only to the streaming query's cloned session.
    """
    spark = batch.sparkSession
    with (
        with_setting(spark, "spark.sql.files.maxRecordsPerFile", ROWS_PER_TASK),
        staging(batch, "batch") as rows,
        with_setting(
            spark,
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        ),
        _ensure_shuffle_partitions(rows),
        with_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _SHUFFLE_BYTES_PER_TASK,
        ),
    ):
        yield rows


def fold(
    table: DatePartitionedTable,
    rows: DataFrame,
    periods: Collection[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame | None:
    """Overwrite the `periods` covering `rows` with `combine(stored, rows)`. Return the result, or None if no periods."""
    if not periods:
        return None
    # Use the session of `rows` so that the table scan and shuffles get the micro-batch's partitioning settings.
    with (
        replace(table, spark=rows.sparkSession).rewriting(periods) as rewrite,
        _ensure_shuffle_partitions(rows.select().union(rewrite.stored.select())),
    ):
        return rewrite.write(combine(rewrite.stored, rows))


def _ensure_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that ensures at least one shuffle partition per `ROWS_PER_TASK` input rows."""
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    return with_setting(
        spark,
        conf_key,
        max(int(spark.conf.get(conf_key)), math.ceil(rows.count() / ROWS_PER_TASK)),
    )
