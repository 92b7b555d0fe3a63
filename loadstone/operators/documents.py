"""Parse, validate and serialize tab-separated document files.

The format has no quoting or escaping, whitespace is not trimmed, and an empty cell means null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import compute_once
from loadstone.functions.cells import FLOAT_TYPES, format_cell, parse_cell
from loadstone.functions.draws import RandomDraws
from loadstone.functions.numbers import finite_or_null
from loadstone.schema import DEFAULT_SEED, LINE_FIELDS, LINE_KEY, get_field_type


def extract_line_id() -> Column:
    """Return a line's id (its first cell, or null if empty) without splitting the whole line."""
    return F.nullif(F.substring_index("line", "\t", 1), F.lit(""))


def _with_typed_cells(
    lines: DataFrame, fields: Sequence[str], line_fields: Sequence[str]
) -> DataFrame:
    typed_cols = {
        name: parse_cell(_cell(name, line_fields), get_field_type(name) or "string")
        for name in fields
    }
    return lines.withColumn("_cells", F.split("line", "\t")).withColumns(typed_cols)


def _cell(name: str, line_fields: Sequence[str]) -> Column:
    return F.get("_cells", line_fields.index(name))


def parse_documents(
    lines: DataFrame,
    fields: Sequence[str] | None = None,
    line_fields: Sequence[str] = LINE_FIELDS,
) -> DataFrame:
    """Add ``fields`` (default: all ``line_fields``) to ``lines``, typed by name; missing and invalid cells are null."""
    return _with_typed_cells(lines, fields or line_fields, line_fields).drop("_cells")


def parse_documents_with_diagnostics(
    lines: DataFrame, line_fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Like ``parse_documents``, but also add ``n_cells`` and ``bad_fields`` (invalid field names, left to right)."""
    validated_fields = (
        name for name in line_fields if get_field_type(name) not in (None, "string")
    )
    invalid_fields = (
        F.when((_cell(name, line_fields) != "") & F.col(name).isNull(), name)
        for name in validated_fields
    )
    diagnostics = {
        "n_cells": F.size("_cells"),
        "bad_fields": F.array_compact(F.array(*invalid_fields).cast("array<string>")),
    }
    return (
        _with_typed_cells(lines, line_fields, line_fields)
        .withColumns(diagnostics)
        .drop("_cells")
    )


def validate_lines(
    lines: DataFrame, line_fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Parse the lines and add the first failed validation rule as ``reason``, or null for valid lines.

    The reasons are ``cell_count``, ``no_id`` and ``bad_value``; for the last, ``bad_field`` names
    the leftmost invalid cell.
    """
    first_invalid = F.get("bad_fields", 0)
    reason = (
        F.when(F.col("n_cells") != len(line_fields), "cell_count")
        .when(F.col("id").isNull(), "no_id")
        .when(first_invalid.isNotNull(), "bad_value")
    )
    validated = compute_once(
        parse_documents_with_diagnostics(lines, line_fields), reason=reason
    )
    return validated.withColumn(
        "bad_field", F.when(F.col("reason") == "bad_value", first_invalid)
    )


def name_value_documents(
    lines: DataFrame, fields: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build one document per line, with typed ``fields`` and a ``fields`` map of the raw values of its valid cells.

    The id is the line's ``source_id`` plus a hash of the seed and the line's ``LINE_KEY`` columns.
    """
    raw_values = F.array(
        *(
            F.when(F.col(field).isNotNull(), _cell(field, LINE_FIELDS))
            for field in fields
        )
    )
    field_map = F.map_from_arrays(F.lit(list(fields)), "texts")
    suffix = F.md5(F.concat_ws("\t", F.lit(seed), *LINE_KEY))
    return compute_once(
        _with_typed_cells(lines, fields, LINE_FIELDS), texts=raw_values
    ).select(
        *LINE_KEY,
        extract_line_id().alias("source_id"),
        F.concat(extract_line_id(), F.lit("-"), suffix).alias("id"),
        *fields,
        F.map_filter(field_map, lambda _, value: value.isNotNull()).alias("fields"),
    )


def random_bucket(draws: RandomDraws) -> Column:
    """Sample a uniform value in 0..100 and round it, so buckets 0 and 100 are half as likely as the others."""
    return F.round(draws.uniform("random_bucket") * 100).cast("int")


def serialize_documents(
    documents: DataFrame,
    line_fields: Sequence[str] = LINE_FIELDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Serialize each document to a ``line`` that ``parse_documents`` can read.

    Tabs and line breaks in strings are replaced with spaces. Null, missing and non-finite values
    become empty cells. A ``random_bucket`` is generated if the column is missing.
    """
    if "random_bucket" not in documents.columns:
        documents = documents.withColumn(
            "random_bucket", random_bucket(RandomDraws(seed, "id"))
        )
    dtypes = dict(documents.dtypes)

    def serialize_cell(name: str) -> Column:
        if name not in dtypes:
            return F.lit("")
        text = format_cell(
            finite_or_null(F.col(name)) if dtypes[name] in FLOAT_TYPES else F.col(name),
            dtypes[name],
        )
        if dtypes[name] == "string":
            for separator in "\t\r\n":
                text = F.replace(text, F.lit(separator), F.lit(" "))
        return F.coalesce(text, F.lit(""))

    return documents.select(
        F.concat_ws("\t", *map(serialize_cell, line_fields)).alias("line")
    )
