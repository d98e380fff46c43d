"""Exact decimal parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tickwire.schemas import AMOUNT, LONG

# Never cast exponents of magnitude 10,000 or more: "1e-999999999" would build a billion-digit
# number. Such values either overflow every column type, are zero, or underflow to zero.
_NUMBER_PATTERN = r"^\s*+[+-]?+[\d.]++(?:[eE][+-]?+0*\d{1,4})?+\s*+\z"
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^\s*+[+-]?+(?=\.?\d)(?:\d*+\.?+\d*+[eE]-0*+\d{5,}+|0*+\.?+0*+[eE]\+?+\d++)\s*+\z"
)


def parse_decimal(text: Column, data_type: DecimalType = AMOUNT) -> Column:
    """Parse a decimal, rounding half away from zero; return null on invalid input or overflow."""
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(data_type)),
    )


def parse_integer(text: Column, data_type: DataType = LONG) -> Column:
    """Parse an integer in any notation, such as ``12``, ``12.0`` or ``1.2e1``; null if invalid."""
    rounded = parse_decimal(text, DecimalType(38, 0))
    is_lossless = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return F.coalesce(
        text.try_cast(data_type), F.when(is_lossless, rounded.try_cast(data_type))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an unrounded double, or null if ``total`` is 0."""
    return safe_divide(part.cast("double") * 100, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for decimal inputs, rounded half away from zero to 2 places.

    Decimal division itself rounds, which can turn a quotient just below a tie into an exact tie.
    Subtracting the remainder first truncates the quotient to 3 places and avoids double rounding.
    Returns null if ``total`` is 0.
    """
    scaled = part * 100_000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, total), total)
    return F.round(thousandths / 1000, 2)


def _significant_digits(number: Column) -> Column:
    return F.btrim(
        F.replace(F.regexp_extract(number, r"[\d.]++", 0), F.lit(".")), F.lit("0")
    )
