"""Serialize documents to JSON or CSV records, pack them into one payload per batch, and unpack payloads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.cells import FLOAT_TYPES, format_cell
from loadstone.functions.numbers import finite_or_null
from loadstone.operators.batch_tasks import RECORD_COLUMN, pack_batches

# Standard CSV: quotes are escaped by doubling; empty values and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Possessive quantifiers keep the JVM's regex engine from recursing once per character of a long string.
_CSV_RECORD_PATTERN = r'((?:[^"\r]++|"[^"]*+")*+)\r\n'
_CSV_CELL_PATTERN = r'((?:"[^"]*+")++|[^,"]*+),'


def _to_json_value(value: Column, data_type: str) -> Column:
    if data_type in FLOAT_TYPES:
        return finite_or_null(value)
    return format_cell(value, data_type) if data_type == "timestamp_ntz" else value


def serialize_record(
    documents: DataFrame, payload_format: str, fields: Sequence[str] | None = None
) -> Column:
    """Serialize each document's ``fields`` (default: all) to a record.

    ``json`` produces an object that omits null and non-finite fields, ``csv`` a record with one cell
    per field and empty cells for nulls, and ``lines`` the ``line`` column unchanged.
    """
    types = dict(documents.dtypes)
    fields = fields or documents.columns
    if payload_format == "json":
        record = F.struct(
            *(_to_json_value(F.col(name), types[name]).alias(name) for name in fields)
        )
        return F.to_json(record, {"ignoreNullFields": "true"})
    if payload_format == "csv":
        return F.to_csv(
            F.struct(
                *(format_cell(F.col(name), types[name]).alias(name) for name in fields)
            ),
            _CSV_OPTIONS,
        )
    if payload_format == "lines":
        return F.col("line")
    raise ValueError(f"unknown payload format: {payload_format!r}")


def pack_payloads(
    documents: DataFrame, payload_format: str = "json", batch_size: int = 100
) -> DataFrame:
    """Return ``batch_id``, ``n_docs`` and ``payload`` for batches of ``batch_size`` documents.

    Batches are built within each partition, so there is no shuffle and only a partition's last batch can be smaller.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be positive")
    records = documents.select(
        serialize_record(documents, payload_format).alias(RECORD_COLUMN)
    )
    pack_partition = partial(
        pack_batches, payload_format=payload_format, size=batch_size
    )
    return records.mapInArrow(
        pack_partition, "batch_id string, n_docs int, payload string"
    )


def unpack_json(payloads: DataFrame) -> DataFrame:
    """Explode JSON payloads to one row per object, with ``batch_id`` and the JSON string as ``record``."""
    return payloads.select(
        "batch_id", F.explode(F.from_json("payload", "array<string>")).alias("record")
    )


def unpack_csv(payloads: DataFrame) -> DataFrame:
    """Explode CSV payloads to one row per record, with ``batch_id`` and the unquoted values as ``cells``."""

    def unquote(cell: Column) -> Column:
        inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
        return F.when(
            cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    records = F.explode(
        F.regexp_extract_all("payload", F.lit(_CSV_RECORD_PATTERN), 1)
    ).alias("record")
    cells = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(_CSV_CELL_PATTERN), 1
    )
    return payloads.select("batch_id", records).select(
        "batch_id", F.transform(cells, unquote).alias("cells")
    )
