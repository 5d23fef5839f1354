"""Whitespace trimming and substring removal for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for zero or more Unicode whitespace characters. Spark's built-in `trim` only removes ASCII spaces.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{PADDING_PATTERN}\z")


def delete(text: Column, substring: str) -> Column:
    """Remove every occurrence of `substring`."""
    return F.replace(text, F.lit(substring))
