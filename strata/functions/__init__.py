"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from strata.functions.bands import band
from strata.functions.numeric import percent_share
from strata.functions.ordering import nulls_last_fields
from strata.functions.text import parse_decimal_text, parse_int_text, strip_control, strip_spaces

__all__ = [
    "band",
    "percent_share",
    "nulls_last_fields",
    "parse_decimal_text",
    "parse_int_text",
    "strip_control",
    "strip_spaces",
]
