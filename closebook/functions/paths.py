"""Column expressions for object keys and ETags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key prefix and file extensions of the exports, and the names of the text archive and manifest stored alongside them.
EXPORT_PREFIX = "historical/"
EXPORT_SUFFIXES = ("csv", "xlsx", "xls")
TEXT_ARCHIVE_NAME = "complete_data.csv"
TEXT_MANIFEST_NAME = ".processed_manifest.json"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def suffix(path: Column) -> Column:
    """Return the lowercase file extension (the text after the last dot), or null if the path has no dot."""
    return F.when(path.contains("."), F.lower(F.substring_index(path, ".", -1)))


def is_export_name(path: Column) -> Column:
    """Check whether the path is a CSV or Excel file, excluding hidden files and the text archive."""
    name = base_name(path)
    return (
        suffix(path).isin(*EXPORT_SUFFIXES)
        & ~name.startswith(".")
        & (name != TEXT_ARCHIVE_NAME)
    )


def unquoted(etag: Column) -> Column:
    """Strip the double quotes that object stores put around an ETag."""
    return F.btrim(etag, F.lit('"'))
