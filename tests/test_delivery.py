import csv
import io
import json
import os
import threading
import urllib.error
import uuid
from collections import Counter
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pytest

from loadstone.operators.batch_tasks import (
    BATCH_START_COLUMN,
    PAYLOAD_FORMATS,
    RESULT_SCHEMA,
    BatchWriter,
    Delivery,
    Request,
    split_into_batches,
)
from loadstone.operators.delivery import (
    deliver_documents,
    deliver_lines,
    summarize_ledger,
)
from loadstone.operators.delivery_reports import compute_load_counters
from loadstone.operators.payloads import pack_payloads
from loadstone.plans.document_files import send_lines, send_recorded
from loadstone.sources.datasets import read_table
from loadstone.sources.endpoints import post_over_http, rehearsal_endpoint
from loadstone.sources.table import Table
from tests.comparison import assert_same_rows
from tests.odd_tables import make_document_line


def send(records, get_error, **settings):
    """Send one batch via a stub that raises any error ``get_error`` returns; return the results and requests."""
    requests = []

    def sender(request):
        requests.append(request)
        if error := get_error(request):
            raise error

    writer = BatchWriter(
        Delivery(sender=sender, **{"retry_wait": 0, **settings}), writer_no=0
    )
    return [
        dict(zip(RESULT_SCHEMA.names, result)) for result in writer.send(records)
    ], requests


def test_connection_error_fails_over_to_next_endpoint_after_retry_wait():
    with mock.patch("time.sleep") as sleep:
        (result,), requests = send(
            ["a", "b"],
            lambda request: request.endpoint != "z" and ConnectionError(),
            endpoints="xyz",
            retry_wait=7,
        )
    assert [request.endpoint for request in requests] == ["x", "y", "z"]
    assert sleep.call_args_list == [mock.call(7)] * 2
    assert (result["outcome"], result["attempts"], result["batch_delivered"]) == (
        "indexed",
        3,
        True,
    )


def test_batch_recovers_from_single_timeout():
    (result,), _ = send(
        ["a", "b"], lambda request: request.attempt_no == 1 and TimeoutError()
    )
    assert (
        result["attempts"],
        result["batch_timed_out"],
        result["batch_delivered"],
    ) == (2, True, True)


@pytest.mark.parametrize(
    ("error", "outcome", "tries"),
    [
        (ValueError, "failed", 1),
        (TimeoutError, "timed_out", 2),
        (ConnectionError, "failed", 3),
    ],
)
def test_bad_document_does_not_fail_other_documents(error, outcome, tries):
    results, _ = send(
        ["good", "bad"], lambda request: "bad" in request.records and error("no")
    )
    assert [(result["outcome"], result["attempts"]) for result in results] == [
        ("indexed", tries + 1),
        (outcome, 2 * tries),
    ]
    assert [result["error"] for result in results] == [None, f"{error.__name__}('no')"]


def test_timeout_is_enforced_when_sender_hangs():
    release_event = threading.Event()
    (result,), _ = send(["a"], lambda _: not release_event.wait(30), timeout=0.05)
    release_event.set()
    assert (result["outcome"], result["attempts"]) == ("timed_out", 2)


def test_valid_documents_are_delivered_after_100_hung_requests():
    release_event = threading.Event()
    records = ["hangs"] * 50 + ["healthy", "sound"]
    results, requests = send(
        records,
        lambda request: "hangs" in request.records and not release_event.wait(60),
        timeout=0.05,
    )
    release_event.set()
    assert [result["outcome"] for result in results] == ["timed_out"] * 50 + [
        "indexed"
    ] * 2
    assert len(requests) > 100 and requests[-1].records == ["sound"]


def test_delivery_rejects_speculative_execution(spark, lines_of):
    speculation_patch = mock.patch.object(
        spark.sparkContext, "getConf", return_value={"spark.speculation": "true"}
    )
    with speculation_patch, pytest.raises(ValueError, match="speculation"):
        deliver_lines(
            lines_of({"f": [make_document_line()]}), Delivery(sender=rehearsal_endpoint)
        )


def test_recorded_run_fails_over_and_counters_match_ledger(
    spark, data_dir, lines_of, tmp_path
):
    def sender(request):
        if request.attempt_no == 1:
            raise ConnectionError("unreachable") from OSError("made-up cause")
        if any(
            document["integer1_i"] == "x" for document in json.loads(request.payload)
        ):
            raise ValueError("not a number")

    lines_df = lines_of(
        {
            "e": ["unsent"],
            "f": [
                make_document_line(),
                "",
                make_document_line(integer1_i="x"),
                make_document_line(),
            ],
        }
    )
    config = Delivery(2, sender, ("one", "two"), retry_wait=0, retry_alone=False)
    send_recorded(lines_df, str(tmp_path), config)
    attempts_df = send_recorded(lines_df, str(tmp_path), config)
    assert attempts_df.dtypes == read_table(spark, data_dir, "delivery_attempts").dtypes

    first, second, *single_doc_attempts = sorted(
        attempts_df.where("batch_no = 0").collect()
    )
    assert (first.run_id, first.task_no, first.root_cause) == (
        2,
        1,
        "OSError('made-up cause')",
    )
    assert (first.reply, second.reply) == (
        "comm_error",
        "refused",
    ) and first.endpoint_url != second.endpoint_url
    assert [(row.doc_id, row.reply) for row in single_doc_attempts] == [
        ("a#1", "ok"),
        ("a#3", "refused"),
    ]
    summary = summarize_ledger(Table(spark, f"{tmp_path}/ledger").read()).first()
    counters = compute_load_counters(attempts_df).first()
    assert (
        (counters.docs_indexed, counters.docs_failed)
        == (summary.docs_indexed, summary.docs_failed)
        == (2, 1)
    )
    assert summary.schema_mismatches == 2


@pytest.mark.parametrize("chunk_size", [1, 3, 4, 100])
@pytest.mark.parametrize(
    ("marks", "expected"),
    [
        (None, [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]),
        ({0, 1, 7}, [[0], [1, 2, 3, 4, 5, 6], [7, 8, 9]]),
    ],
)
def test_batch_boundaries_are_independent_of_chunk_size(chunk_size, marks, expected):
    table = pa.table(
        {"n": range(10)}
        | ({BATCH_START_COLUMN: [i in marks for i in range(10)]} if marks else {})
    )
    splits = split_into_batches(table.to_batches(chunk_size), 4)
    assert [
        chunk["n"].to_pylist()[lo:hi]
        for chunk, bounds in splits
        for lo, hi in pairwise(bounds)
    ] == expected


def test_rejects_input_without_field_names_before_sending(frame, lines_of):
    with pytest.raises(ValueError, match="field names"):
        deliver_documents(frame([("a", 1)], "_c0 string, _c1 int"), Delivery())
    with pytest.raises(ValueError, match="field names"):
        deliver_lines(lines_of({"a": ["x"]}), Delivery(), cells=())


def test_ledger_is_written_once_with_correct_counts(spark, lines_of, tmp_path):
    received_dir = tmp_path / "received"
    received_dir.mkdir()

    def sender(request):
        (received_dir / uuid.uuid4().hex).write_text(request.payload)
        rehearsal_endpoint(request)

    lines = [make_document_line(id=doc_id) for doc_id in ("a", "b", "", "c")] + [
        make_document_line(id="x" * 6000),
        "cut\toff",
    ]
    ledger = Table(spark, str(tmp_path / "ledger"))
    report = send_lines(
        lines_of({"f": lines}).coalesce(1), ledger, Delivery(2, sender, retry_wait=0)
    )
    entries = ledger.read().orderBy("line_no").collect()

    outcomes = [
        "indexed",
        "indexed",
        "failed",
        "indexed",
        "timed_out",
        "schema_mismatch",
    ]
    send_counts = Counter(
        line
        for path in received_dir.iterdir()
        for line in path.read_text().splitlines()
    )
    assert [(entry.outcome, entry.attempts) for entry in entries] == list(
        zip(outcomes, map(send_counts.__getitem__, lines))
    )
    assert report == {
        "docs_processed": 6,
        "docs_indexed": 3,
        "docs_failed": 2,
        "schema_mismatches": 1,
        "batches": 3,
        "slow_batches": 0,
        "batches_timed_out": 1,
        "batches_recovered": 0,
        "batches_failed": 2,
    }


def test_ledger_records_each_line_exactly_once_after_writer_crash(
    spark, lines_of, tmp_path
):
    crash_marker = tmp_path / "died"

    def sender(request):
        if "fatal" in request.payload and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)

    lines_df = lines_of(
        {
            "f": [
                make_document_line(id=doc_id)
                for doc_id in ("a", "b", "fatal", "c", "d")
            ]
        }
    ).coalesce(1)
    ledger = Table(spark, str(tmp_path / "ledger"))
    send_lines(lines_df, ledger, Delivery(2, sender))
    assert crash_marker.exists()
    assert_same_rows(
        ledger.read().select("line_no", "outcome"),
        [(line_no, "indexed") for line_no in range(1, 6)],
    )


@pytest.mark.parametrize("payload_format", ["json", "csv"])
def test_payloads_round_trip_through_standard_parsers(
    frame, as_if_huge, payload_format
):
    texts = [None, "", ' "a", \\ ', "line\nend\r\n", "звемук 🔎", '"' * 20_000]
    rows = [(f"d{i}", texts[i % len(texts)]) for i in range(50)]
    partitioned_df = frame(rows, "id string, text string").repartitionByRange(2, "id")
    payloads = pack_payloads(partitioned_df, payload_format, 10).collect()
    if payload_format == "json":
        batches = [
            [(item["id"], item.get("text")) for item in json.loads(row.payload)]
            for row in payloads
        ]
        assert all("null" not in row.payload for row in payloads)
    else:
        batches = [
            list(csv.reader(io.StringIO(row.payload, newline=""))) for row in payloads
        ]
        rows = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows([record for batch in batches for record in batch], rows)
    assert (
        sorted(map(len, batches))
        == sorted(row.n_docs for row in payloads)
        == [5, 5, 10, 10, 10, 10]
    )
    assert len({row.batch_id for row in payloads}) == 6


@pytest.mark.parametrize(
    ("failure", "raised"),
    [
        (urllib.error.URLError("unreachable"), ConnectionError),
        (urllib.error.HTTPError("", 503, "busy", {}, None), ConnectionError),
        (urllib.error.HTTPError("", 400, "bad", {}, None), urllib.error.HTTPError),
    ],
)
def test_distinguishes_retryable_from_non_retryable_http_errors(failure, raised):
    request = Request(
        "http://indexer.example/docs", ['{"id":"é"}'], PAYLOAD_FORMATS["json"], 1, 5.0
    )
    with mock.patch(
        "urllib.request.urlopen", side_effect=failure
    ) as urlopen, pytest.raises(raised):
        post_over_http(request)
    assert urlopen.call_args.args[0].data == '[{"id":"é"}]'.encode()
    assert urlopen.call_args.kwargs == {"timeout": 5.0}
