"""Spark session setup, the shared checkpoint directory, and helpers for running jobs."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from closebook.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One refresh generates several hundred classes, and Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time that it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_REPARTITION_FACTOR = 8
_SCAN_TASKS_PER_CORE = 6


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, the one set by `spark-submit` is used."""
    builder = SparkSession.builder.appName("closebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/closebook/{purpose}-{uuid.uuid4().hex}"


def staged(
    rows: DataFrame,
    purpose: str,
    compression: str | None = None,
    dictionary: bool = True,
) -> DataFrame:
    """Materialize `rows` as Parquet under the checkpoint directory and read them back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size statistics, so a
    join broadcasts the rows if they are under the broadcast threshold and shuffles them otherwise. Without Parquet
    `dictionary` encoding, high-cardinality numeric data takes more space but is written about twice as fast.
    """
    return _materialize_to_parquet(
        rows, new_scratch_path(rows.sparkSession, purpose), compression, dictionary
    )


@contextmanager
def staging(
    rows: DataFrame, purpose: str, dictionary: bool = True
) -> Iterator[DataFrame]:
    """Materialize `rows` like `staged`, and delete the scratch directory when the context exits."""
    scratch_path = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield _materialize_to_parquet(rows, scratch_path, dictionary=dictionary)
    finally:
        filesystem.remove_folder(rows.sparkSession, scratch_path)


def _materialize_to_parquet(
    rows: DataFrame, path: str, compression: str | None = None, dictionary: bool = True
) -> DataFrame:
    writer = (
        rows.write
        if dictionary
        else rows.write.option("parquet.enable.dictionary", False)
    )
    writer.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_few_splits(
    rows: DataFrame, *columns: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Hash-partition a scan by `columns` into more partitions if its splits would use at most half the cores.

    A streaming DataFrame has no splits to count, so the count is taken from the batch scan `sized_like`.
    """
    num_splits = (sized_like or rows).rdd.getNumPartitions()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(num_cores, num_splits * _MAX_REPARTITION_FACTOR), *columns)
        if 0 < num_splits * 2 <= num_cores
        else rows
    )


@contextmanager
def with_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)


def smaller_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily request several scan splits per core, unless `spark.sql.files.minPartitionNum` is already set.

    Spark targets one split per core and usually produces a few more. When rows are expensive to parse, those extra
    tasks become stragglers that leave most cores idle for half the stage.
    """
    config_key = "spark.sql.files.minPartitionNum"
    min_partitions = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return with_setting(spark, config_key, spark.conf.get(config_key) or min_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Exceptions propagate to the caller."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts late files. By default Spark skips files a week older than the newest seen."""
    return spark.readStream.option("maxFileAge", "36500d")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can treat as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and lists, embedded in the query plan as a literal.

    This avoids `createDataFrame`, which would start a Python worker on every core.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
