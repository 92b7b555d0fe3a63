"""Parsing of JSON with dynamic keys and an untrusted schema.

Values are Spark variants. Malformed input and type mismatches return null and never raise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: Column | str) -> Column:
    """Parse exactly one JSON value."""
    # Spark ignores trailing content after the first value; wrapping the text in brackets makes it a parse error.
    values = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>"
    )
    return F.when(F.size(values) == 1, values[0])


def members(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map from field name to value."""
    return F.try_variant_get(value, path, "map<string, variant>")


def _get_typed_field(value: Column, path: str, data_type: str) -> Column:
    field = F.try_variant_get(value, path, "variant")
    return F.when(
        F.schema_of_variant(field) == data_type.upper(), field.try_cast(data_type)
    )


def get_string_field(value: Column, path: str) -> Column:
    """Return the field at ``path`` if it is a JSON string, else null."""
    return _get_typed_field(value, path, "string")


def get_integer_field(value: Column, path: str) -> Column:
    """Return the field at ``path`` if it is a JSON integer, else null."""
    return _get_typed_field(value, path, "bigint")
