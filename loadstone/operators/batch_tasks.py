"""Executor-side batching: split a partition's documents into batches, then build payloads or send them.

This module is pickled by value and shipped to executors with each task, so it must not import from the package.
"""

import dataclasses
import re
import sys
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_COLUMN = "_record"
BATCH_START_COLUMN = "_opens_batch"

# Maximum number of failed attempts per batch, by reply status.
ATTEMPT_LIMITS = {"comm_error": 3, "timeout": 2, "refused": 1}
# Maps the final reply status to the document's outcome.
OUTCOMES = {
    "ok": "indexed",
    "timeout": "timed_out",
    "comm_error": "failed",
    "refused": "failed",
}

# Schema of a request log entry. ``alone`` is true when a document from a batch was resent individually.
_REQUEST_TYPE = pa.struct(
    [
        ("attempt_no", pa.int32()),
        ("alone", pa.bool_()),
        ("endpoint_url", pa.string()),
        ("started_at", pa.timestamp("us")),
        ("elapsed_ms", pa.int64()),
        ("n_docs", pa.int32()),
        ("reply", pa.string()),
        ("error_message", pa.string()),
        ("root_cause", pa.string()),
    ]
)
# Batch-level ``requests`` are recorded only on the batch's first document.
RESULT_SCHEMA = pa.schema(
    [
        ("writer_no", pa.int32()),
        ("batch_no", pa.int32()),
        ("outcome", pa.string()),
        ("attempts", pa.int32()),
        ("error", pa.string()),
        ("batch_timed_out", pa.bool_()),
        ("batch_delivered", pa.bool_()),
        ("batch_ms", pa.int64()),
        ("indexed_at_tdt", pa.timestamp("us")),
        ("requests", pa.list_(_REQUEST_TYPE)),
    ]
)


@dataclasses.dataclass(frozen=True)
class PayloadFormat:
    """Content type and delimiters used to combine a batch's records into a payload."""

    content_type: str
    opening: str
    separator: str
    closing: str

    def pack(self, records: Iterable[str]) -> str:
        """Join ``records`` into a single payload."""
        return f"{self.opening}{self.separator.join(records)}{self.closing}"


PAYLOAD_FORMATS = {
    "json": PayloadFormat("application/json", "[", ",", "]"),
    "csv": PayloadFormat("text/csv", "", "\r\n", "\r\n"),
    "lines": PayloadFormat("text/tab-separated-values", "", "\n", "\n"),
}


@dataclasses.dataclass(frozen=True)
class Request:
    """A request to an endpoint. ``attempt_no`` starts at 1 for each batch."""

    endpoint: str
    records: Sequence[str]
    payload_format: PayloadFormat
    attempt_no: int
    timeout: float

    @property
    def payload(self) -> str:
        """The request body."""
        return self.payload_format.pack(self.records)


@dataclasses.dataclass(frozen=True)
class Delivery:
    """Batching, endpoint and retry settings for document delivery.

    ``sender`` sends a request to its endpoint. It raises ``ConnectionError`` if the endpoint is unreachable,
    ``TimeoutError`` if it doesn't respond, and any other exception if it rejects the documents.
    Spark reruns lost tasks, so endpoints must tolerate duplicate documents. Without a sender, batches
    are written only to the target collection. Documents from a failed batch are resent individually,
    using the batch retry policy if ``retry_alone`` is true and a single attempt each otherwise.
    """

    batch_size: int = 500
    sender: Callable[[Request], None] | None = None
    endpoints: Sequence[str] = ("default",)
    payload_format: str = "json"
    timeout: float = 600.0
    retry_wait: float = 10.0
    retry_alone: bool = True

    def __post_init__(self):
        if self.batch_size < 1 or not self.endpoints:
            raise ValueError(
                "a delivery needs a positive batch size and at least one endpoint"
            )
        if self.payload_format not in PAYLOAD_FORMATS:
            raise ValueError(
                f"the payload format must be one of {list(PAYLOAD_FORMATS)}"
            )


def require_field_names(names: Sequence[str]) -> None:
    """Reject missing or auto-generated column names (``_c0``, ``_1``), which endpoints can't map to fields."""
    if not names or any(re.fullmatch(r"(_c?\d+)?", name) for name in names):
        raise ValueError(
            f"documents need field names to be delivered, but have {list(names)}"
        )


def require_no_speculation(spark: SparkSession) -> None:
    """Raise ``ValueError`` if speculative execution is enabled."""
    if (
        spark.sparkContext.getConf().get("spark.speculation", "false").strip().lower()
        == "true"
    ):
        raise ValueError(
            "turn spark.speculation off: every speculative task would send its documents a second time"
        )


def split_into_batches(
    chunks: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup Arrow chunks into tables of complete batches, yielding each table with its batch offsets.

    A batch ends after ``size`` rows or, if ``BATCH_START_COLUMN`` is present, before the next flagged row.
    """
    buffered = None
    for chunk in chunks:
        table = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), chunk]
        )
        if BATCH_START_COLUMN in table.column_names:
            offsets = np.flatnonzero(table[BATCH_START_COLUMN].to_numpy()).tolist()
        else:
            offsets = list(range(0, len(table) + 1, size))
        if len(offsets) > 1:
            yield table.slice(0, offsets[-1]), offsets
        buffered = table.slice(offsets[-1]) if offsets else table
    if buffered:
        yield buffered, [0, len(buffered)]


def pack_batches(
    chunks: Iterable[pa.RecordBatch], payload_format: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``batch_id``, ``n_docs`` and ``payload`` for each batch of records."""
    writer_no, batch_count = TaskContext.get().partitionId(), 0
    for table, offsets in split_into_batches(chunks, size):
        records = table[RECORD_COLUMN].to_pylist()
        payloads = [
            PAYLOAD_FORMATS[payload_format].pack(records[start:end])
            for start, end in pairwise(offsets)
        ]
        batch_ids = [f"{writer_no}-{batch_count + i}" for i in range(len(payloads))]
        batch_count += len(payloads)
        yield pa.record_batch(
            {
                "batch_id": batch_ids,
                "n_docs": np.diff(offsets).astype("int32"),
                "payload": payloads,
            }
        )


def _call_with_timeout(
    sender: Callable[[Request], None], request: Request
) -> BaseException | None:
    """Call ``sender`` and return its exception, a ``TimeoutError`` on timeout, or ``None`` on success.

    Each request runs in its own thread, so hung calls never block later ones. Failure to start a thread
    propagates and fails the task.
    """
    future = Future()

    def run_sender() -> None:
        try:
            future.set_result(sender(request))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run_sender, daemon=True).start()
    try:
        return future.exception(request.timeout)
    except TimeoutError:
        return TimeoutError(f"no answer within {request.timeout:g} s")


def _classify_error(error: BaseException | None) -> str:
    if error is None:
        return "ok"
    if isinstance(error, TimeoutError):
        return "timeout"
    return "comm_error" if isinstance(error, ConnectionError) else "refused"


def _root_cause(error: BaseException) -> BaseException:
    return _root_cause(error.__cause__) if error.__cause__ else error


class BatchWriter:
    """Sends a task's batches, failing over to the next endpoint on connection errors and timeouts."""

    def __init__(self, delivery: Delivery, writer_no: int):
        self._delivery = delivery
        self._writer_no = writer_no
        self._endpoint_no = writer_no
        self._batch_no = -1
        self._attempt_no = 0

    def send(self, records: Sequence[str]) -> list[tuple]:
        """Deliver a batch and return one ``RESULT_SCHEMA`` row, or one per record if resent individually."""
        self._batch_no += 1
        self._attempt_no = 0
        start_time = time.monotonic()
        batch_requests = self._try(records, alone=False)
        replies = [request["reply"] for request in batch_requests]
        batch_fields = (
            "timeout" in replies,
            replies[-1] == "ok",
            int((time.monotonic() - start_time) * 1000),
        )

        def build_result(doc_requests: list[dict], is_first: bool) -> tuple:
            last_request = (batch_requests + doc_requests)[-1]
            doc_fields = (
                OUTCOMES[last_request["reply"]],
                len(batch_requests) + len(doc_requests),
                last_request["error_message"],
            )
            request_log = batch_requests + doc_requests if is_first else doc_requests
            return (
                self._writer_no,
                self._batch_no,
                *doc_fields,
                *batch_fields,
                time.time_ns() // 1000,
                request_log,
            )

        # A single-document batch has already used all the retries an individual resend would get.
        if replies[-1] == "ok" or (len(records) == 1 and self._delivery.retry_alone):
            return [build_result([], True)]
        return [
            build_result(self._try([record], alone=True), i == 0)
            for i, record in enumerate(records)
        ]

    def _try(self, records: Sequence[str], alone: bool) -> list[dict]:
        """Send ``records`` until they are accepted or retries are exhausted, and return the request log."""
        requests, replies = [], []
        while True:
            requests.append(self._request(records, alone))
            replies.append(reply := requests[-1]["reply"])
            if reply in ("comm_error", "timeout"):
                self._endpoint_no += 1
            retries_disabled = alone and not self._delivery.retry_alone
            if (
                reply == "ok"
                or retries_disabled
                or replies.count(reply) == ATTEMPT_LIMITS[reply]
            ):
                return requests
            if reply == "comm_error":
                time.sleep(self._delivery.retry_wait)

    def _request(self, records: Sequence[str], alone: bool) -> dict:
        delivery = self._delivery
        self._attempt_no += 1
        endpoint = delivery.endpoints[self._endpoint_no % len(delivery.endpoints)]
        payload_format = PAYLOAD_FORMATS[delivery.payload_format]
        request = Request(
            endpoint, records, payload_format, self._attempt_no, delivery.timeout
        )
        started_at = time.time_ns() // 1000
        start_time = time.monotonic()
        error = (
            _call_with_timeout(delivery.sender, request) if delivery.sender else None
        )
        return {
            "attempt_no": self._attempt_no,
            "alone": alone,
            "endpoint_url": endpoint,
            "started_at": started_at,
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            "n_docs": len(records),
            "reply": _classify_error(error),
            "error_message": error and repr(error),
            "root_cause": error and repr(_root_cause(error)),
        }


def send_batches(
    chunks: Iterable[pa.RecordBatch], delivery: Delivery, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Send records in batches and yield the ``keep`` columns with each row's delivery result."""
    writer = BatchWriter(delivery, TaskContext.get().partitionId())
    for table, offsets in split_into_batches(chunks, delivery.batch_size):
        records = (
            table[RECORD_COLUMN].to_pylist() if delivery.sender else [""] * len(table)
        )
        results, repeat_counts = [], []
        for start, end in pairwise(offsets):
            batch_results = writer.send(records[start:end])
            results += batch_results
            repeat_counts += [(end - start) // len(batch_results)] * len(batch_results)
        result_indices = np.repeat(np.arange(len(results)), repeat_counts)
        first_only_indices = pa.array(
            result_indices, mask=np.diff(result_indices, prepend=-1) == 0
        )
        output = table.select(keep)
        for field, values in zip(RESULT_SCHEMA, zip(*results)):
            column = pa.array(values, field.type).take(
                first_only_indices if field.name == "requests" else result_indices
            )
            output = output.append_column(field, column)
        yield from output.to_batches()
