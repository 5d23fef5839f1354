"""Exact decimal parsing of numeric cells. Values are never converted to binary floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebook.functions.evaluation import let
from closebook.functions.text import PADDING_PATTERN, delete
from closebook.schema import TOTAL

_MANTISSA_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Group 1 captures the text to cast. It excludes two things that a decimal cast cannot handle: an exponent on zero,
# which would be treated as an overflow, and exponent digits past the fourth, which would take minutes to round.
_NUMBER_CELL_PATTERN = (
    rf"\A{PADDING_PATTERN}([+-]?+(?:"
    rf"{_MANTISSA_PATTERN}(?![eE])"
    r"|(?:0++\.?+0*+|\.0++)(?=[eE])"
    rf"|{_MANTISSA_PATTERN}[eE][+-]?+(?=[0-9])0*+[0-9]{{0,4}}+(?![eE])"
    rf"))(?:[eE][+-]?+[0-9])?+[0-9]*+{PADDING_PATTERN}\z"
)

_INTEGER_DECIMAL_TYPE = DecimalType(38, 0)
_GROUP_DIGITS = 6


def remove_thousands_separators(cell: Column) -> Column:
    """Remove thousands separators from an export cell. All commas are removed, so `1,5` becomes 15."""
    return delete(cell, ",")


def is_number(cell: Column) -> Column:
    """Check whether the trimmed cell consists of ASCII digits with an optional sign, decimal point and exponent."""
    return cell.rlike(_NUMBER_CELL_PATTERN)


def extract_number_text(cell: Column) -> Column:
    """Extract the number in a cell as a castable string, or null if the cell is not numeric."""
    return F.when(is_number(cell), F.regexp_extract(cell, _NUMBER_CELL_PATTERN, 1))


def parse_number(cell: Column, data_type: DecimalType) -> Column:
    """Parse a cell as `data_type`, rounding half away from zero. Return null if it is not numeric or overflows."""
    return extract_number_text(cell).try_cast(data_type)


def overflows(cell: Column, data_type: DecimalType) -> Column:
    """Check whether the cell is a number that overflows `data_type` after rounding."""
    return (
        is_number(cell)
        & F.regexp_extract(cell, _NUMBER_CELL_PATTERN, 1).try_cast(data_type).isNull()
    )


def estimate_traded_value(price: Column, volume: Column) -> Column:
    """Multiply price by volume, rounding only once. Return null if either is null or the product overflows.

    Both inputs are strings from `extract_number_text`. Spark reduces the scale of a high-precision decimal product,
    which would cause double rounding, so the significands are multiplied as integers and the exponent is applied
    afterwards. This is exact for operands of any length.
    """
    price_digits, price_exp = _split_significand_exponent(price)
    volume_digits, volume_exp = _split_significand_exponent(volume)
    native_product = F.try_multiply(
        price_digits.try_cast(_INTEGER_DECIMAL_TYPE),
        volume_digits.try_cast(_INTEGER_DECIMAL_TYPE),
    ).cast("string")
    digits = F.coalesce(
        native_product, _multiply_integer_strings(price_digits, volume_digits)
    )
    return F.concat(
        digits, F.lit("e"), F.when(digits == "0", 0).otherwise(price_exp + volume_exp)
    ).try_cast(TOTAL)


def _multiply_integer_strings(left: Column, right: Column) -> Column:
    """Multiply two integer strings using long multiplication over limbs (fixed-width groups of digits)."""

    def split_limbs(number: Column) -> Column:
        reversed_limbs = F.regexp_extract_all(
            F.reverse(number), F.lit(f"[0-9]{{1,{_GROUP_DIGITS}}}"), 0
        )
        return F.transform(reversed_limbs, lambda limb: F.reverse(limb).cast("long"))

    def multiply_limbs(factors: Column) -> Column:
        def accumulate_limb(acc: Column, position: Column) -> Column:
            terms = F.transform(
                factors[0],
                lambda limb, i: limb * F.zeroifnull(F.get(factors[1], position - i)),
            )
            total = F.aggregate(
                terms, acc["carry"], lambda subtotal, term: subtotal + term
            )
            limb = F.lpad(
                (total % 10**_GROUP_DIGITS).cast("string"), _GROUP_DIGITS, "0"
            )
            carry = F.call_function("div", total, F.lit(10**_GROUP_DIGITS))
            return F.struct(
                carry.alias("carry"), F.concat(limb, acc["digits"]).alias("digits")
            )

        initial = F.struct(
            F.lit(0).cast("long").alias("carry"), F.lit("").alias("digits")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.array_size(F.flatten(factors))),
            initial,
            accumulate_limb,
        )["digits"]

    digits = let(F.array(split_limbs(left), split_limbs(right)), multiply_limbs)
    sign = F.when(left.startswith("-") != right.startswith("-"), "-").otherwise("")
    return F.regexp_replace(F.concat(sign, digits), r"\A-?0+\z", "0")


def _split_significand_exponent(number: Column) -> tuple[Column, Column]:
    """Split a number into an integer significand string and a base-10 exponent: `1.25e3` gives 125 and 1."""
    text = F.lower(number)
    mantissa = F.substring_index(text, "e", 1)
    exponent = F.when(
        text.contains("e"), F.substring_index(text, "e", -1).cast("int")
    ).otherwise(0)
    scale = F.when(
        text.contains("."), F.octet_length(F.substring_index(mantissa, ".", -1))
    ).otherwise(0)
    return delete(mantissa, "."), exponent - scale
