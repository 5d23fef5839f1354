"""The storage layout for all data that persists between job runs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.schema import ARCHIVE_SCHEMA, TRADING_SCHEMA
from closebook.session import new_scratch_path
from closebook.storage import filesystem
from closebook.storage.dated_table import DatePartitionedTable, Grain
from closebook.storage.published import Published, PublishedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The archive, manifest, fact table, quarantine and reports stored under one `root`.

    `grain` is the partition granularity for new tables. A merge rewrites every affected partition, so use a coarser
    grain only when daily partitions would produce very small files.
    """

    spark: SparkSession
    root: str
    grain: Grain = "day"

    @classmethod
    def fresh(
        cls, spark: SparkSession, purpose: str, grain: Grain = "day"
    ) -> "Warehouse":
        """Return an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose), grain)

    @property
    def archive(self) -> DatePartitionedTable:
        """The deduplicated table of official records, with the highest-ranked row per stock and day."""
        return self.table("archive", ARCHIVE_SCHEMA)

    @property
    def trading(self) -> DatePartitionedTable:
        """The fact table: official rows, plus provisional rows for keys that have no official row yet."""
        return self.table("daily_trading", TRADING_SCHEMA)

    @property
    def manifest(self) -> PublishedFolder:
        """The JSON manifest of export files loaded into the archive."""
        return PublishedFolder(self.spark, f"{self.root}/manifest")

    def table(self, name: str, schema: StructType) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, self.grain
        )

    def superseded(self) -> list[str]:
        """List table and report folders that no current version references. Delete them only when no job is running."""
        parents = [
            folder
            for folder in (self.root, f"{self.root}/reports")
            if filesystem.exists(self.spark, folder)
        ]
        roots = [
            f"{parent}/{name}"
            for parent in parents
            for name in sorted(filesystem.list_child_names(self.spark, parent))
        ]
        return [
            folder
            for root in roots
            for folder in Published(self.spark, root).superseded()
        ]

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to a quarantine. Each row must include its position in the input."""
        rejected_df.hint("rebalance").write.mode("append").parquet(
            f"{self.root}/quarantine/{name}"
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read all rows in a quarantine, dropping duplicates appended by reruns."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{name}").distinct()

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version of a report and return a DataFrame over the written files."""
        folder = self._report_folder(name)
        saved_df = folder.save(df)
        log.info("Published the report %s at %s", name, folder.root)
        return saved_df

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        return self._report_folder(name).load()

    def _report_folder(self, name: str) -> PublishedFolder:
        return PublishedFolder(self.spark, f"{self.root}/reports/{name}")
