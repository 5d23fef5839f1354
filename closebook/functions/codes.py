"""Share code normalization for feed and archive cells, export cells and stored codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.text import PADDING_PATTERN, delete, strip

# Values that exports put in the code column when a row does not refer to a stock.
NULL_PLACEHOLDERS = ("nan", "none", "n/a", "-")

_NULL_PLACEHOLDER_PATTERN = (
    rf"(?i)\A{PADDING_PATTERN}(?:{'|'.join(NULL_PLACEHOLDERS)}){PADDING_PATTERN}\z"
)
_PLAIN_CODE_PATTERN = r"\A[A-Z0-9]*+\z"


def clean_code(cell: Column) -> Column:
    """Normalize the code in a feed or archive cell: `** ab c**` becomes `ABC`. The result may be empty."""
    return F.when(cell.rlike(_PLAIN_CODE_PATTERN), cell).otherwise(
        _normalize_code(cell)
    )


def export_code(cell: Column) -> Column:
    """Like `clean_code`, but first map nulls and placeholders to "". `*nan*` is not a placeholder and becomes `NAN`."""
    is_normalized = cell.rlike(_PLAIN_CODE_PATTERN) & ~cell.isin(
        *map(str.upper, NULL_PLACEHOLDERS)
    )
    return (
        F.when(is_normalized, cell)
        .when(~cell.rlike(_NULL_PLACEHOLDER_PATTERN), _normalize_code(cell))
        .otherwise("")
    )


def _normalize_code(cell: Column) -> Column:
    return delete(F.upper(strip(delete(cell, "*"))), " ")


def repaired_code(code: Column) -> Column:
    """Uppercase a stored code and remove asterisks and ASCII spaces. Other whitespace is preserved."""
    return F.upper(delete(delete(code, "*"), " "))


def is_dirty(code: Column) -> Column:
    """Check whether a stored code needs repair, i.e. contains an asterisk, an ASCII space or a lowercase letter."""
    return ~code.eqNullSafe(repaired_code(code))
