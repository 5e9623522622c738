"""Text cleaning and strict number parsing.

Spark's own casts are lenient in places a data contract is not (``'1.5d'`` parses as a
double, ``' 12 '`` as an int), so text coming from files is first matched against an
explicit grammar and only then cast. Everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with a code point up to U+0020 (controls and space).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Optional sign and ASCII digits only.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal number with '.' as the mark, optional sign and exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# NaN or Infinity in any letter case, optionally signed.
_SPECIAL_TEXT = r"^[+-]?(?i)(nan|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (controls and spaces)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def parse_int_text(c: Column | str, data_type: str = "int") -> Column:
    """Text to an integer, or NULL when it is not a signed run of ASCII digits in range."""
    text = strip_control(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(data_type))


def parse_decimal_text(c: Column | str) -> Column:
    """Text to a double, or NULL unless it is a plain decimal number, NaN or Infinity."""
    text = strip_control(c)
    readable = text.rlike(_DECIMAL_TEXT) | text.rlike(_SPECIAL_TEXT)
    return F.when(readable, text.try_cast("double"))


def is_blank_after_strip(c: Column | str) -> Column:
    """True when the text is empty once edge controls and spaces are removed."""
    return strip_control(c) == F.lit("")
