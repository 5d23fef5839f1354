"""Distributed listing and reading of files in a folder that is mounted on every executor.

Spark's file sources keep the entire listing on the driver and assign only a few dozen files to each task, however
small they are. Here the listing is a DataFrame, and its partition count is based on data size.
"""

import hashlib
import math
import os
import re
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.session import staged
from closebook.storage import filesystem

_TASK_BYTES = 64 * 1024**2
# Estimated cost of opening a file or folder, expressed in bytes read.
_OPEN_COST_BYTES = 4 * 1024
_ROWS_PER_BATCH = 10_000

# Skip Hadoop checksum files, in-progress copies, and non-UTF-8 names, which cannot be used as object keys.
_IGNORED_NAME_PATTERN = re.compile(
    r"\A\..*\.crc\Z|\._COPYING_\Z|[\ud800-\udfff]", re.DOTALL
)


def resolve_mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path of `location`, or None if it is not a folder on the local file system."""
    path = filesystem.get_absolute_path(spark, location)
    return (
        path
        if filesystem.qualify_path(spark, location).startswith("file:")
        and os.path.isdir(path)
        else None
    )


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List `object_key`, `size_bytes` and `modified_at` for files whose path relative to `root` starts with `prefix`.

    Folders at the same depth are listed in parallel. The entries of any one folder are listed by a single task.
    """
    key = F.col("object_key")
    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(prefix[: prefix.rfind("/") + 1]).alias("object_key")
    )
    level_dfs, num_folders = [], 1
    while num_folders:
        children_df = _flat_map_keys(
            _repartition_keys(folders_df, num_folders),
            partial(_list_children, root),
            "object_key string",
        )
        matched_df = staged(children_df.filter(key.startswith(prefix)), "listing")
        level_dfs.append(matched_df.filter(~key.endswith("/")))
        folders_df = matched_df.filter(key.endswith("/"))
        num_folders = folders_df.count()
    keys_df = reduce(DataFrame.unionByName, level_dfs)
    schema = "object_key string, size_bytes long, millis long"
    files_df = _flat_map_keys(
        _repartition_keys(keys_df, keys_df.count()), partial(_stat_file, root), schema
    )
    return staged(
        files_df.select(
            key, "size_bytes", F.timestamp_millis("millis").alias("modified_at")
        ),
        "listing",
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on its file count and total size."""
    return _repartition_keys(
        files_df, *files_df.agg(F.count("*"), F.zeroifnull(F.sum("size_bytes"))).first()
    )


def file_bytes(root: str) -> Column:
    """Read the contents of the file at each `object_key`."""

    @F.arrow_udf("binary")
    def read_files(keys: pa.Array) -> pa.Array:
        return pa.array(
            [Path(f"{root}/{key}").read_bytes() for key in keys.to_pylist()],
            pa.binary(),
        )

    return read_files("object_key")


def compute_file_md5(root: str) -> Column:
    """Compute the MD5 hex digest of the file at each `object_key` without loading the whole file into memory."""

    def compute_md5(key: str) -> str:
        with open(f"{root}/{key}", "rb", buffering=0) as file:
            return hashlib.file_digest(
                file, partial(hashlib.md5, usedforsecurity=False)
            ).hexdigest()

    @F.arrow_udf("string")
    def digest_files(keys: pa.Array) -> pa.Array:
        return pa.array(map(compute_md5, keys.to_pylist()), pa.string())

    return digest_files("object_key")


def _repartition_keys(
    keys_df: DataFrame, num_keys: int, total_bytes: int = 0
) -> DataFrame:
    """Repartition by key with the same number of tasks per core, so no core is idle during the last wave of tasks."""
    num_cores = keys_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        (total_bytes + num_keys * _OPEN_COST_BYTES) / (_TASK_BYTES * num_cores)
    )
    return keys_df.repartition(
        max(min(tasks_per_core * num_cores, num_keys), 1), "object_key"
    )


def _flat_map_keys(
    keys_df: DataFrame, key_to_rows: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for key in batch["object_key"].to_pylist()
            for row in key_to_rows(key)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return keys_df.mapInArrow(map_batches, schema)


def _list_children(root: str, folder: str) -> Iterator[dict]:
    """Yield the keys of a folder's direct children. Subfolder keys end with a slash."""
    with os.scandir(f"{root}/{folder}") as entries:
        for entry in entries:
            if (entry.is_dir() or entry.is_file()) and not _IGNORED_NAME_PATTERN.search(
                entry.name
            ):
                yield {
                    "object_key": folder + entry.name + ("/" if entry.is_dir() else "")
                }


def _stat_file(root: str, key: str) -> Iterator[dict]:
    """Yield a file's size and modification time, or nothing if it was deleted after being listed."""
    with suppress(FileNotFoundError):
        file_stat = os.stat(f"{root}/{key}")
        yield {
            "object_key": key,
            "size_bytes": file_stat.st_size,
            "millis": file_stat.st_mtime_ns // 1_000_000,
        }


# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
