"""Sender functions for ``Delivery``.

This module is pickled by value and shipped to executors with each task, so it imports nothing from the package.
"""

import json
import os
import re
import socket
import sys
import time
import urllib.error
import urllib.request
import uuid
from datetime import datetime

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Retryable HTTP status codes from a server or its proxy.
_RETRY_STATUSES = (429, 502, 503, 504)

# Positions of the fields that the dry-run endpoint checks, and its maximum line length.
_ID_CELL = 0
_TIME_CELLS = slice(9, 11)
_BUCKET_CELL = 19
_MAX_LINE_LENGTH = 5000
_REQUIRED_FIELD = "timestamp1_tdt"
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,3})?Z", re.ASCII
)


def post_over_http(request) -> None:
    """POST the request payload to its endpoint URL."""
    headers = {"Content-Type": f"{request.payload_format.content_type}; charset=utf-8"}
    http_request = urllib.request.Request(
        request.endpoint, request.payload.encode(), headers
    )
    try:
        with urllib.request.urlopen(http_request, timeout=request.timeout) as response:
            response.read()
    except urllib.error.HTTPError as error:
        if error.code in _RETRY_STATUSES:
            raise ConnectionError(
                f"{request.endpoint} answered {error.code}"
            ) from error
        raise
    except urllib.error.URLError as error:
        raise ConnectionError(
            f"can't reach {request.endpoint}: {error.reason}"
        ) from error


def _is_valid_timestamp(value: str) -> bool:
    try:
        return bool(
            _TIMESTAMP_PATTERN.fullmatch(value) and datetime.fromisoformat(value)
        )
    except ValueError:
        return False


def rehearsal_endpoint(request) -> None:
    """Simulate an unreliable indexer for document lines, without network calls or delays.

    Use it as a dry run to find the lines that a real load would lose. It raises a connection error
    on a batch's first attempt if any line is in random bucket 0, rejects empty ids and invalid
    timestamps, and times out on very long lines.
    """
    rows = [record.split("\t") for record in request.records]
    if request.attempt_no == 1 and any(row[_BUCKET_CELL] == "0" for row in rows):
        raise ConnectionError("connection reset")
    for row in rows:
        if not row[_ID_CELL] or any(
            value and not _is_valid_timestamp(value) for value in row[_TIME_CELLS]
        ):
            raise ValueError("a document has no id or an invalid time")
    if any(len(record) > _MAX_LINE_LENGTH for record in request.records):
        raise TimeoutError(f"no answer within {request.timeout:g} s")


def folder_endpoint(request) -> None:
    """Simulate an indexer that requires a timestamp on each JSON document, and persist the accepted documents.

    The endpoint is a directory URI. Each process appends to its own file, one line per ``document`` with its
    ``arrived`` timestamp. File systems that don't support appends fall back to one file per request.
    """
    if not all(_REQUIRED_FIELD in document for document in json.loads(request.payload)):
        raise ValueError(f"a document has no {_REQUIRED_FIELD}")
    file_system, output_dir = fs.FileSystem.from_uri(request.endpoint)
    arrival_ns = time.time_ns()
    # A line truncated by a crashed process has no arrival timestamp, and the next request starts on a new line.
    lines = "".join(
        f'\n{{"document":{record},"arrived":"{arrival_ns}"}}'
        for record in request.records
    ).encode()
    process_uuid = uuid.uuid5(
        uuid.NAMESPACE_DNS, f"{os.getpid()}.{socket.gethostname()}"
    )
    try:
        file = file_system.open_append_stream(f"{output_dir}/{process_uuid.hex}.json")
    except NotImplementedError:
        file = file_system.open_output_stream(f"{output_dir}/{uuid.uuid4().hex}.json")
    with file:
        file.write(lines)
