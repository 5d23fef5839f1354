"""Versioned storage with atomic commits.

Overwriting a folder in place loses data if the job fails midway. Instead, every write goes to a new folder under
`<root>/data`, and a numbered one-line commit file under `<root>/published` then records which folders are current.
Nothing is deleted: superseded folders remain as history, and retention is left to the storage owner.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closebook.storage import filesystem


@dataclass(frozen=True)
class Published:
    """A versioned location that is updated atomically. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        return self._has(1)

    def version(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous, so exponential search avoids a listing."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def superseded(self) -> list[str]:
        """List the data folders not referenced by the current version, including any still being written."""
        data_dir = f"{self.root}/data"
        names = (
            filesystem.list_child_names(self.spark, data_dir)
            if filesystem.exists(self.spark, data_dir)
            else []
        )
        metadata_json = json.dumps(self._content(self.version()))
        return [
            f"{data_dir}/{name}"
            for name in sorted(names)
            if f"data/{name}" not in metadata_json
        ]

    def _has(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._pointer(version))

    def _pointer(self, version: int) -> str:
        return f"{self.root}/published/{version:010d}.json"

    def _content(self, version: int) -> dict[str, Any]:
        return (
            json.loads(filesystem.read_text(self.spark, self._pointer(version)))
            if version
            else {}
        )

    def _publish(self, version: int, metadata: dict[str, Any]) -> None:
        filesystem.create_text(
            self.spark, self._pointer(version), json.dumps(metadata, sort_keys=True)
        )

    @staticmethod
    def _fresh_folder() -> str:
        return f"data/{uuid.uuid4().hex}"


class PublishedFolder(Published):
    """An output that is fully replaced on each write, such as a report or an export."""

    def current(self) -> str | None:
        """Return the current version's folder, or None before the first write."""
        folder = self._content(self.version()).get("folder")
        return folder and f"{self.root}/{folder}"

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a new folder, publish it as the current version and return its path."""
        version = self.version()
        folder = self._fresh_folder()
        write_fn(f"{self.root}/{folder}")
        self._publish(version + 1, {"folder": folder})
        return f"{self.root}/{folder}"

    def save(self, df: DataFrame) -> DataFrame:
        """Publish `df` as a new version in Parquet, and return a DataFrame over the written files."""
        return self.spark.read.schema(df.schema).parquet(self.replace(df.write.parquet))

    def load(self) -> DataFrame:
        """Read the latest published version."""
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        return self.spark.read.parquet(folder)
