"""Object stores for export files, backed by either a table of packed files or a folder of individual files."""

import posixpath
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closebook.functions.paths import suffix
from closebook.operators.inventory import export_files
from closebook.schema import LISTING_SCHEMA, OBJECTS_SCHEMA
from closebook.session import (
    file_stream_reader,
    create_empty_df,
    new_scratch_path,
    repartition_if_few_splits,
)
from closebook.sources import mounted
from closebook.sources.csv_text import text_lines
from closebook.sources.export_files import (
    DEFAULT_SCAN_OPTIONS,
    ScanOptions,
    scan_files_balanced,
    scan_large_files,
)
from closebook.sources.folders import Folder
from closebook.storage import filesystem

MAX_BROADCAST_FILES = 1_000_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_CELL_BYTES = 2**31 - 1


@dataclass(frozen=True)
class StoreContents:
    """The `objects` under a prefix in a store at the start of a run. File contents are read lazily."""

    objects: DataFrame
    options: ScanOptions = DEFAULT_SCAN_OPTIONS

    def scan(self, selected_df: DataFrame, all_selected: bool = False) -> DataFrame:
        """Parse the export files listed in `selected_df` like `scan_files`. `all_selected` skips the selection filter."""
        files_df = export_files(self.objects, "")
        filtered_df = (
            files_df if all_selected else _filter_wanted_files(files_df, selected_df)
        )
        return scan_files_balanced(
            repartition_if_few_splits(
                filtered_df, "object_key", sized_like=self.objects
            ),
            self.options,
            listing=selected_df,
        )


@dataclass(frozen=True, kw_only=True)
class _FolderContents(StoreContents):
    folder: Folder
    whole_bytes: int

    def scan(self, selected_df: DataFrame, all_selected: bool = False) -> DataFrame:
        is_large_csv = suffix(F.col("object_key")).eqNullSafe("csv") & (
            F.col("size_bytes") > self.whole_bytes
        )
        rows_df = self._scan_whole(selected_df, ~is_large_csv, all_selected)
        if large_keys := [
            key
            for (key,) in selected_df.filter(is_large_csv)
            .select("object_key")
            .collect()
        ]:
            return rows_df.unionByName(
                scan_large_files(self._lines_of(large_keys), selected_df, self.options)
            )
        return rows_df

    def _scan_whole(
        self, selected_df: DataFrame, file_filter: Column, all_selected: bool
    ) -> DataFrame:
        return StoreContents(self.objects.filter(file_filter), self.options).scan(
            selected_df.filter(file_filter), all_selected
        )

    def _lines_of(self, keys: list[str]) -> DataFrame:
        return self.folder.read(partial(text_lines, self.folder.spark)).filter(
            F.col("object_key").isin(keys)
        )


@dataclass(frozen=True, kw_only=True)
class _MountedContents(_FolderContents):
    root: str

    def _scan_whole(
        self, selected_df: DataFrame, file_filter: Column, all_selected: bool
    ) -> DataFrame:
        listing_df = export_files(selected_df.filter(file_filter), "")
        files_df = mounted.repartition_files(listing_df).withColumn(
            "file_bytes", mounted.file_bytes(self.root)
        )
        return scan_files_balanced(files_df, self.options, listing=listing_df)

    def _lines_of(self, keys: list[str]) -> DataFrame:
        self.folder.refreshed(keys)
        return super()._lines_of(keys)


class ObjectStore(ABC):
    @abstractmethod
    def contents(self, prefix: str = "") -> StoreContents:
        """Return the objects whose key starts with `prefix`."""

    def listing(self, prefix: str = "") -> DataFrame:
        """List the `object_key`, `etag`, `size_bytes` and `modified_at` of the objects under `prefix`."""
        return self.contents(prefix).objects.select(LISTING_SCHEMA.names)


@dataclass(frozen=True)
class PackedStore(ObjectStore):
    """A store backed by a table with one row per object, which is efficient for large numbers of small files."""

    objects: DataFrame
    options: ScanOptions = DEFAULT_SCAN_OPTIONS

    def contents(self, prefix: str = "") -> StoreContents:
        return StoreContents(
            self.objects.filter(F.col("object_key").startswith(prefix)), self.options
        )


@dataclass(frozen=True)
class FolderStore(ObjectStore):
    """A store backed by the files under `root` in any file system that Spark can read.

    By default a file's fingerprint is its size and modification time, which needs no extra I/O. With `by_content` it
    is the MD5 digest of its bytes, like an object store ETag. This detects any edit and ignores identical rewrites,
    but every run reads every file. Files of 2 GB or more cannot be hashed and keep the default fingerprint.

    CSV files larger than `whole_bytes` are read in parallel splits, with the same parsing rules and results.

    A mounted folder is listed and read by Python tasks, so it may hold any number of files. On other file systems,
    or if `options` disables Python UDFs, the driver lists the files.
    """

    spark: SparkSession
    root: str
    by_content: bool = False
    whole_bytes: int = 64 * 1024**2
    options: ScanOptions = DEFAULT_SCAN_OPTIONS

    def contents(self, prefix: str = "") -> StoreContents:
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"There is no store at {self.root}")
        location, key_prefix = self._folder_of(prefix)
        if not filesystem.exists(self.spark, location):
            return StoreContents(create_empty_df(self.spark, OBJECTS_SCHEMA))
        if self.options.workbooks and (
            root := mounted.resolve_mounted_path(self.spark, self.root)
        ):
            files_df = mounted.repartition_files(
                mounted.list_files(self.spark, root, prefix)
            )
            objects_df = _as_objects(
                files_df.withColumn("content", mounted.file_bytes(root))
            )
            objects_df = self._fingerprinted(objects_df, mounted.compute_file_md5(root))
            folder = Folder(
                self.spark, location, new_scratch_path(self.spark, "mirror"), key_prefix
            )
            return _MountedContents(
                objects_df,
                self.options,
                folder=folder,
                whole_bytes=self.whole_bytes,
                root=root,
            )
        folder = Folder.as_it_is_now(self.spark, location, key_prefix)
        objects_df = _read_objects(folder, self.spark.read)
        if folder.empty_files:
            empty_files_df = self.spark.createDataFrame(
                folder.empty_files, "object_key string, millis long"
            )
            metadata_columns = {
                "size_bytes": F.lit(0).cast("long"),
                "modified_at": F.timestamp_millis("millis"),
            }
            objects_df = objects_df.unionByName(
                _as_objects(
                    empty_files_df.withColumns(
                        {**metadata_columns, "content": F.lit(b"")}
                    )
                )
            )
        objects_df = self._fingerprinted(objects_df, F.md5("file_bytes")).filter(
            F.col("object_key").startswith(prefix)
        )
        return _FolderContents(
            objects_df, self.options, folder=folder, whole_bytes=self.whole_bytes
        )

    def watched(self, mirror_path: str, prefix: str = "") -> Folder:
        """Return the folder of `prefix` for `stream_new_objects`. Retain `mirror_path` as long as the stream's checkpoint."""
        location, key_prefix = self._folder_of(prefix)
        return Folder(self.spark, location, mirror_path, key_prefix).refreshed()

    def _fingerprinted(self, objects_df: DataFrame, digest: Column) -> DataFrame:
        if not self.by_content:
            return objects_df
        within_size_limit = F.col("size_bytes") < _MAX_CELL_BYTES
        return (
            objects_df.filter(within_size_limit)
            .withColumn("etag", digest)
            .unionByName(objects_df.filter(~within_size_limit))
        )

    def _folder_of(self, prefix: str) -> tuple[str, str]:
        key_prefix = posixpath.join(posixpath.dirname(prefix), "")
        return posixpath.join(self.root, key_prefix), key_prefix


def open_store(
    spark: SparkSession,
    location: str,
    options: ScanOptions = DEFAULT_SCAN_OPTIONS,
    by_content: bool = False,
) -> ObjectStore:
    """Open a `PackedStore` if `location` ends in `.parquet`, otherwise a `FolderStore`."""
    if location.rstrip("/").endswith(".parquet"):
        return PackedStore(spark.read.schema(OBJECTS_SCHEMA).parquet(location), options)
    return FolderStore(spark, location, by_content, options=options)


def stream_new_objects(folder: Folder) -> DataFrame:
    """Stream new files in a folder as objects, one row per file. Overwritten files are not detected."""
    return _read_objects(folder, file_stream_reader(folder.spark))


def _read_objects(
    folder: Folder, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return _as_objects(folder.read(reader.load))


def _as_objects(files_df: DataFrame) -> DataFrame:
    etag = F.concat_ws("-", "size_bytes", F.unix_micros("modified_at"))
    return files_df.withColumns({"etag": etag, "file_bytes": F.col("content")}).select(
        OBJECTS_SCHEMA.names
    )


def _filter_wanted_files(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Semi-join `files_df` to the selected keys, broadcasting them to avoid a shuffle unless there are too many.

    New files tend to cluster by key or modification time, so both ranges are pushed down to the scan for data skipping.
    """
    key = F.col("object_key")
    modified_micros = F.unix_micros("modified_at")
    num_selected, *bounds = selected_df.agg(
        F.count("*"),
        F.min(key),
        F.max(key),
        F.min(modified_micros),
        F.max(modified_micros),
    ).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds[2:]
    )
    pruned_df = files_df.filter(
        key.between(*map(F.lit, bounds[:2]))
        & F.col("modified_at").between(earliest, latest)
    )
    keys_df = selected_df.select(key)
    return pruned_df.join(
        F.broadcast(keys_df) if num_selected <= MAX_BROADCAST_FILES else keys_df,
        "object_key",
        "left_semi",
    )
