"""Read and write the JSON manifest, which maps each file's key to its `etag`, `rows` and `processed_at`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.schema import MANIFEST_SCHEMA
from closebook.session import create_empty_df
from closebook.storage.published import PublishedFolder

_MANIFEST_JSON_SCHEMA = (
    "map<string, struct<etag: string, rows: bigint, processed_at: string>>"
)


def write_manifest(entries: DataFrame, target: PublishedFolder) -> None:
    """Overwrite the manifest as JSON Lines, one entry per line, so it can be written and read in parallel."""
    metadata = F.struct("etag", F.col("row_count").alias("rows"), "processed_at")
    target.replace(
        entries.select(F.to_json(F.create_map("object_key", metadata))).write.text
    )


def read_manifest(source: PublishedFolder) -> DataFrame:
    """Read the manifest entries. A missing manifest yields an empty DataFrame; a corrupt one fails the job."""
    folder = source.current()
    return (
        create_empty_df(source.spark, MANIFEST_SCHEMA)
        if folder is None
        else parse_manifest(source.spark.read.text(folder))
    )


def parse_manifest(json_df: DataFrame) -> DataFrame:
    """Parse the JSON objects in the `value` column into manifest entries. An object may hold any number of entries."""
    entries = F.from_json("value", _MANIFEST_JSON_SCHEMA, {"mode": "FAILFAST"})
    return json_df.select(F.explode(entries).alias("object_key", "entry")).select(
        "object_key",
        "entry.etag",
        F.col("entry.rows").alias("row_count"),
        "entry.processed_at",
    )
