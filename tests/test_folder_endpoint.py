"""Tests for the fake endpoint that stores documents in a local folder."""

import json

from loadstone.operators.batch_tasks import PAYLOAD_FORMATS, Request
from loadstone.plans.document_files import read_received_documents
from loadstone.sources.endpoints import folder_endpoint
from tests.comparison import assert_same_rows


def send(folder, doc_id, version):
    record = json.dumps(
        {"id": doc_id, "timestamp1_tdt": "2013-05-08T20:36:38.000Z", "long1_l": version}
    )
    folder_endpoint(
        Request(folder.as_uri(), [record], PAYLOAD_FORMATS["json"], 1, 10.0)
    )


def test_requests_append_to_one_file_and_read_returns_latest_version(spark, tmp_path):
    for version in range(300):
        send(tmp_path, f"d{version % 3}", version)
    assert len(list(tmp_path.iterdir())) == 1
    assert_same_rows(
        read_received_documents(spark, str(tmp_path), ["long1_l"]),
        [("d0", 297), ("d1", 298), ("d2", 299)],
    )


def test_truncated_lines_do_not_corrupt_other_documents(spark, tmp_path):
    send(tmp_path, "a", 1)
    (file,) = tmp_path.iterdir()
    valid_line = file.read_text()
    # Simulate partial writes by truncating another document's line at every offset before its end.
    other_line = valid_line.replace('"a"', '"lost"')
    file.write_text(
        valid_line + "".join(other_line[:end] for end in range(len(other_line) - 1))
    )
    send(tmp_path, "b", 2)
    assert_same_rows(
        read_received_documents(spark, str(tmp_path), ["long1_l"]), [("a", 1), ("b", 2)]
    )
