"""Test DataFrame writes to an indexing endpoint, using fake endpoints that append requests to a file."""

import csv
import json
import math
import shutil
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadstone.operators.arrow_records import csv_records, json_records
from loadstone.operators.delivery import summarize_ledger
from loadstone.operators.payloads import serialize_record
from loadstone.schema import FLOAT_SUFFIXES
from loadstone.sources import indexer_format
from loadstone.sources.datasets import read_table
from loadstone.sources.indexer_format import Ledger
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    def fake_sender(request):
        if request.endpoint == "down":
            raise ConnectionError("made-up outage")
        with open(request.endpoint, "a") as log:
            log.write(json.dumps(request.payload) + "\n")
        if "poison" in request.payload:
            raise ValueError("made-up refusal")

    indexer_format.register(spark, "logging", fake_sender)


@pytest.fixture
def ledger(tmp_path):
    return Ledger(str(tmp_path / "a ledger"))


@pytest.fixture
def requests(tmp_path):
    (tmp_path / "requests").touch()
    return lambda: list(
        map(json.loads, (tmp_path / "requests").read_text().splitlines())
    )


@pytest.fixture
def store(ledger, tmp_path):
    def write(df, mode="append", **options):
        defaults = {
            "endpoints": str(tmp_path / "requests"),
            "ledger": ledger.folder,
            "batchSize": 10,
        }
        df.write.format("logging").options(**defaults | options).mode(mode).save()

    return write


@pytest.fixture
def documents(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    text = F.when(F.col("id") == 12, "poison").otherwise("fine").alias("text_s")
    return spark.range(0, 50, 1, 2).select(F.col("id").cast("string"), text)


def test_batching_timestamps_and_per_document_retry_without_resend_on_read(
    spark, store, documents, ledger, requests
):
    store(documents.withColumn("indexed_at_tdt", F.lit("long ago")))
    expected = [(str(i), 1, "failed" if i == 12 else "indexed") for i in range(50)]
    assert_same_rows(ledger.read(spark).select("id", "write_no", "outcome"), expected)
    assert summarize_ledger(ledger.read(spark)).first()[:5] == (50, 49, 1, 0, 6)
    assert (
        ledger.writes()[0].items()
        >= {"docs_processed": 50, "docs_indexed": 49, "docs_failed": 1}.items()
    )

    batches = list(map(json.loads, requests()))
    assert sorted(map(len, batches)) == [1] * 10 + [5] * 2 + [10] * 4
    timestamps = {
        datetime.fromisoformat(document["indexed_at_tdt"])
        for batch in batches
        for document in batch
    }
    assert all(
        timedelta(0) < datetime.now(UTC) - ts < timedelta(minutes=5)
        for ts in timestamps
    )


def test_options_set_payload_format_id_field_and_failover_endpoints(
    spark, store, ledger, requests, tmp_path
):
    df = spark.range(0, 2, 1, 1).select(
        F.col("id").alias("key"), F.lit('a "b",').alias("text_s")
    )
    store(
        df,
        payloadFormat="CSV",
        idField="key",
        endpoints=f"down, {tmp_path}/requests",
        retryWait=0,
    )
    assert [cells[:2] for cells in csv.reader(requests()[0].splitlines())] == [
        ["0", 'a "b",'],
        ["1", 'a "b",'],
    ]
    assert_same_rows(
        ledger.read(spark).select("id", "outcome", "attempts"),
        [("0", "indexed", 2), ("1", "indexed", 2)],
    )


@pytest.mark.parametrize(
    ("names", "options", "message"),
    [
        (["id", "_c1"], {}, "field names"),
        (["key", "text_s"], {}, "idField"),
        (["id", "text_s"], {"mode": "overwrite"}, "append"),
        (["id", "text_s"], {"payloadFormat": "lines"}, "payload format"),
        (["id", "text_s"], {"ledger": ""}, "ledger"),
    ],
)
def test_invalid_write_is_rejected_before_sending(
    store, documents, ledger, requests, names, options, message
):
    with pytest.raises(Exception, match=message):
        store(documents.toDF(*names), **options)
    assert requests() == ledger.writes() == []


def inject_task_failures(documents, attempts):
    """Fail one task on its first ``attempts`` attempts, after a delay that lets it send its first rows."""

    def fail_mid_partition(batches):
        for batch_no, batch in enumerate(batches):
            context = TaskContext.get()
            if (
                batch_no == 3
                and context.partitionId() == 1
                and context.attemptNumber() < attempts
            ):
                time.sleep(2)
                raise OSError("made-up failure")
            yield batch

    padded = documents.withColumn("padding_s", F.repeat(F.lit("x"), 20_000))
    return padded.mapInArrow(fail_mid_partition, padded.schema)


def test_task_retry_writes_one_ledger_row_per_document(
    spark, store, documents, ledger, requests
):
    store(inject_task_failures(documents, attempts=1))
    assert_same_rows(ledger.read(spark).select("id"), documents.select("id"))
    assert sum('"id":"25"' in payload for payload in requests()) == 2


def test_aborted_write_commits_no_ledger_rows(
    spark, store, documents, ledger, requests
):
    with pytest.raises(Exception, match="made-up failure"):
        store(inject_task_failures(documents, attempts=99))
    assert requests() and ledger.read(spark).isEmpty()
    store(documents)
    store(documents.limit(0))
    assert [
        (write["write_no"], write["docs_processed"]) for write in ledger.writes()
    ] == [(2, 50), (3, 0)]
    assert_same_rows(
        ledger.read(spark).select("id", "write_no"), documents.select("id", F.lit(2))
    )


@pytest.fixture
def stream(spark, frame, ledger, tmp_path):
    """Return a helper that appends document IDs to the source and runs the stream from ``checkpoint``."""

    def run_stream(*ids, checkpoint="checkpoint", transform=lambda df: df):
        frame([(doc_id,) for doc_id in ids], "id string").coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        writer = transform(
            spark.readStream.schema("id string").parquet(f"{tmp_path}/inbox")
        ).writeStream.format("logging")
        path_options = {
            "endpoints": f"{tmp_path}/requests",
            "checkpointLocation": f"{tmp_path}/{checkpoint}",
        }
        writer.options(ledger=ledger.folder, **path_options).trigger(
            availableNow=True
        ).start().awaitTermination()
        return ledger.read(spark).select("id", "write_no", "outcome")

    return run_stream


def test_committed_micro_batch_is_not_resent_on_replay(
    stream, requests, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    stream("a", "b", transform=lambda df: df.distinct())
    # Simulate a crash between the ledger commit and the checkpoint commit.
    shutil.copytree(
        tmp_path / "checkpoint",
        tmp_path / "crashed",
        ignore=shutil.ignore_patterns("commits"),
    )
    entries = stream("b", "c", checkpoint="crashed", transform=lambda df: df.distinct())
    assert_same_rows(
        entries, [("a", 1, "indexed"), ("b", 1, "indexed"), ("c", 2, "indexed")]
    )
    assert sorted(
        document["id"] for payload in requests() for document in json.loads(payload)
    ) == ["a", "b", "c"]


def test_failed_micro_batch_is_sent_after_restart(spark, stream, ledger):
    failing_expr = F.when(
        F.col("id") == "b", F.raise_error("made-up failure")
    ).otherwise(F.col("id"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        stream("a", "b", transform=lambda df: df.withColumn("id", failing_expr))
    assert ledger.writes() == []
    assert_same_rows(
        stream("poison"),
        [("a", 1, "indexed"), ("b", 1, "indexed"), ("poison", 2, "failed")],
    )


def test_stream_ledger_rejects_other_writers_before_sending(
    stream, store, documents, requests
):
    stream("a")
    for other_writer in (
        lambda: stream("b", checkpoint="new"),
        lambda: store(documents),
    ):
        with pytest.raises(Exception, match="ledger of another stream"):
            other_writer()
    assert len(requests()) == 1


def test_arrow_serialization_matches_column_expressions(spark, odd_dir):
    documents = read_table(spark, odd_dir, "indexed_docs").orderBy("id")
    expected = documents.select(
        serialize_record(documents, "json"), serialize_record(documents, "csv")
    ).collect()
    assert list(map(json.loads, json_records(documents.toArrow()))) == [
        json.loads(row[0]) for row in expected
    ]

    def parse_csv(record):
        for name, cell in zip(
            documents.columns, next(csv.reader([record])), strict=True
        ):
            is_number = (
                cell and name.endswith(FLOAT_SUFFIXES) and math.isfinite(float(cell))
            )
            yield float(cell) if is_number else cell

    assert [list(parse_csv(r)) for r in csv_records(documents.toArrow())] == [
        list(parse_csv(r[1])) for r in expected
    ]
