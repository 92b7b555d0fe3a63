"""Arrow equivalent of ``payloads.serialize_record``, for tasks that can't use column expressions.

This module is pickled by value and shipped to executors with each task, so it must not import from the package.
"""

import base64
import json
import math
import re
import sys
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEEDS_QUOTES = re.compile(r'[,"\r\n]')


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_float32(column.type):
        # Cast via the shortest string representation so that 0.1 doesn't become 0.10000000149.
        column = column.cast(pa.string()).cast(pa.float64())
    elif pa.types.is_timestamp(column.type):
        return [
            timestamp and _to_text(timestamp)
            for timestamp in column.cast(pa.timestamp("us")).to_pylist()
        ]
    return column.to_pylist(maps_as_pydicts="lossy")


def _to_text(value) -> str:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(timespec="milliseconds") + "Z"
    return base64.b64encode(value).decode() if isinstance(value, bytes) else str(value)


def _to_json(value) -> str:
    return json.dumps(
        value, ensure_ascii=False, separators=(",", ":"), default=_to_text
    )


def _rows(documents: pa.Table) -> Iterator[tuple]:
    return zip(*map(_values, documents.columns))


def json_records(documents: pa.Table) -> list[str]:
    """Serialize each document as a JSON object, omitting null and non-finite fields."""

    def is_present(value) -> bool:
        return math.isfinite(value) if isinstance(value, float) else value is not None

    names = documents.column_names
    return [
        _to_json({name: value for name, value in zip(names, row) if is_present(value)})
        for row in _rows(documents)
    ]


def csv_records(documents: pa.Table) -> list[str]:
    """Serialize each document as a CSV record, writing nulls as empty fields."""

    def format_field(value) -> str:
        text = (
            ""
            if value is None
            else value if isinstance(value, str) else _to_json(value)
        )
        return (
            '"' + text.replace('"', '""') + '"' if _NEEDS_QUOTES.search(text) else text
        )

    return [",".join(map(format_field, row)) for row in _rows(documents)]


RECORD_FORMATS = {"json": json_records, "csv": csv_records}
