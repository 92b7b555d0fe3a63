"""Conversions between typed field values and cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstone.functions.numbers import finite_or_null
from loadstone.functions.times import iso_text, parse_iso_timestamp

FLOAT_TYPES = ("float", "double")

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_FLOAT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def parse_cell(text: Column, data_type: str) -> Column:
    """Strictly parse a cell as ``data_type``, without trimming; return null if it is empty or malformed."""
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type in FLOAT_TYPES:
        return F.when(
            text.rlike(_FLOAT_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    if data_type == "boolean":
        return F.when(text.rlike(r"(?i)^(true|false)\z"), text.try_cast(data_type))
    if data_type == "timestamp_ntz":
        return parse_iso_timestamp(text)
    if data_type == "array<string>":
        return F.when(text != "", F.array(text))
    return F.when(text != "", text)


def format_cell(value: Column, data_type: str) -> Column:
    """Format a value of ``data_type`` as a string. Nulls are preserved and complex types are serialized as JSON."""
    if data_type == "timestamp_ntz":
        return iso_text(value)
    if data_type.startswith(("array", "map", "struct")):
        return F.to_json(value)
    return value.cast("string")
