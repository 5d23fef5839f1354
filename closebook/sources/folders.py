"""Read all files under a folder, including hidden ones, with Spark's built-in file sources.

Spark skips any path with a component that starts with an underscore or a dot. These few hidden files are first copied
to a mirror folder under names that Spark accepts, then read from there with their original keys.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.session import new_scratch_path
from closebook.storage import filesystem

_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"


@dataclass(frozen=True)
class Folder:
    """The files at or under `location`, keyed by `key_prefix` plus their relative path.

    Spark returns no rows for empty files, so `empty_files` holds their keys and modification times in milliseconds.
    """

    spark: SparkSession
    location: str
    mirror: str
    key_prefix: str = ""
    empty_files: list[tuple[str, int]] = field(default_factory=list)

    @classmethod
    def as_it_is_now(
        cls, spark: SparkSession, location: str, key_prefix: str = ""
    ) -> "Folder":
        """Create a refreshed `Folder` with its own temporary mirror, for a single batch run."""
        return cls(
            spark, location, new_scratch_path(spark, "mirror"), key_prefix
        ).refreshed()

    def refreshed(self, keys: Collection[str] | None = None) -> "Folder":
        """Copy new hidden files to the mirror and return a `Folder` with updated `empty_files`.

        A stream picks up the copies in its next micro-batch. If `keys` is given, only those files are checked and the
        recursive listing is skipped.
        """
        filesystem.make_folder(self.spark, self.mirror)
        if keys is None:
            files = filesystem.files_below(self.spark, self.location)
        else:
            paths = (key.removeprefix(self.key_prefix) for key in keys)
            files = (
                (
                    path,
                    filesystem.get_file_status(self.spark, f"{self.location}/{path}"),
                )
                for path in paths
            )
        empty_files = []
        for path, status in files:
            if not status.getLen():
                empty_files.append(
                    (self.key_prefix + path, status.getModificationTime())
                )
            elif re.search(_HIDDEN_PATH_PATTERN, path):
                filesystem.copy_if_absent(
                    self.spark, status, self.mirror + re.sub("^|/", "/v", path)
                )
        return replace(self, empty_files=empty_files)

    def read(self, loader: Callable[[str], DataFrame]) -> DataFrame:
        """Read the files with a batch or streaming `loader`, adding `object_key`, `size_bytes` and `modified_at`.

        These columns come from Spark's file metadata, so filtering on them prunes files without opening them.
        """

        def load_with_metadata(location: str, is_mirror: bool) -> DataFrame:
            encoded_path = F.regexp_replace(
                "_metadata.file_path", "^[^/]*(//[^/]*)?", ""
            )
            absolute_path = F.url_decode(
                F.replace(encoded_path, F.lit("+"), F.lit("%2B"))
            )
            relative_path = F.substr(
                absolute_path,
                F.lit(
                    len(filesystem.get_absolute_path(self.spark, location).rstrip("/"))
                    + 2
                ),
            )
            df = loader(filesystem.escape_glob(location)).filter(
                ~relative_path.rlike(_HIDDEN_PATH_PATTERN)
            )
            key = F.concat(
                F.lit(self.key_prefix),
                (
                    F.regexp_replace(relative_path, "(^|/)v", "$1")
                    if is_mirror
                    else relative_path
                ),
            )
            file_size = F.col("_metadata.file_size")
            modified_at = F.col("_metadata.file_modification_time")
            return df.select(
                "*",
                key.alias("object_key"),
                file_size.alias("size_bytes"),
                modified_at.alias("modified_at"),
            )

        return load_with_metadata(self.location, False).unionByName(
            load_with_metadata(self.mirror, True)
        )
