"""Queries over the archive's text formats."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.cleaning import LOAD_RULES
from closebook.reports import archive
from closebook.schema import ARCHIVE_SCHEMA
from closebook.session import new_scratch_path
from closebook.sources.archive_csv import CsvArchive
from closebook.sources.landing import Landing


def _read_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).read_for_parsing("archive_rows")


def prepare_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Re-clean and cast the text archive for loading, keeping duplicates."""
    return LOAD_RULES.clean(_read_archive_rows(spark, folder)).select(
        "line_no", *ARCHIVE_SCHEMA.names
    )


def archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the archive's size, date range, stocks and trading days."""
    return archive.profile_archive(Landing(spark, folder).read("archive_rows"))


def duplicate_archive_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, showing where the line that gets loaded does not have the highest traded value."""
    return archive.find_duplicate_keys(_read_archive_rows(spark, folder))


def export_archive_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table in the archive's CSV format and read it back."""
    csv_archive = CsvArchive(spark, new_scratch_path(spark, "export"))
    csv_archive.replace(Landing(spark, folder).read("daily_trading"))
    return csv_archive.read()
