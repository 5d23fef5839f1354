"""The landing zone: one Parquet table per input, each read with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebook import schema
from closebook.session import file_stream_reader, repartition_if_few_splits
from closebook.sources.object_store import ObjectStore, open_store

TABLE_SCHEMAS = {
    "export_rows": schema.EXPORT_LINES_SCHEMA,
    "export_files": schema.OBJECTS_SCHEMA,
    "later_export_files": schema.OBJECTS_SCHEMA,
    "manifest_entries": schema.MANIFEST_SCHEMA,
    "staging_files": schema.STAGING_LISTING_SCHEMA,
    "archive_rows": schema.ARCHIVE_LINES_SCHEMA,
    "daily_trading": schema.TRADING_SCHEMA,
    "snapshot_payloads": schema.PAYLOADS_SCHEMA,
    "known_codes": schema.KNOWN_CODES_SCHEMA,
}

# Evenly distributed repartition keys for the tables that are far more expensive to parse than to read.
_REPARTITION_KEYS = {
    "export_rows": schema.LINE_KEY,
    "export_files": ["object_key"],
    "archive_rows": ["line_no"],
    "snapshot_payloads": ["payload_id"],
}


@dataclass(frozen=True)
class Landing:
    """A folder containing a `<table>.parquet` file or directory for each table in `TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def read_for_parsing(self, table: str) -> DataFrame:
        """Read a table, repartitioning it only if it has too few input splits to use half the cores."""
        return repartition_if_few_splits(self.read(table), *_REPARTITION_KEYS[table])

    def store(self, table: str = "export_files") -> ObjectStore:
        """Open the landed export files as an object store."""
        return open_store(self.spark, self.path(table))

    def stream(self, table: str, max_bytes_per_batch: int = 64 * 1024**3) -> DataFrame:
        """Stream the table's files, processing any backlog in micro-batches of about `max_bytes_per_batch`."""
        reader = (
            file_stream_reader(self.spark)
            .schema(TABLE_SCHEMAS[table])
            .option("maxBytesPerTrigger", max_bytes_per_batch)
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder.rstrip('/')}/{{{table}}}.parquet")

    def backlog(self, table: str) -> DataFrame:
        """Stream a table for a run that only processes existing files. A small backlog is repartitioned across cores."""
        return repartition_if_few_splits(
            self.stream(table), *_REPARTITION_KEYS[table], sized_like=self.read(table)
        )
