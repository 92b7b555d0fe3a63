import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.delivery import summarize_ledger
from loadstone.operators.delivery_reports import compute_load_counters
from loadstone.operators.stages import tag_with_source
from loadstone.plans import document_files, incremental, loads
from loadstone.queries import loading
from loadstone.sources.collection import Collection, Periods
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.odd_tables import make_document_line


@pytest.fixture
def collection(spark, tmp_path):
    return Collection.create(spark, str(tmp_path / "collection"))


def test_load_sorted_range_partitions_by_time_and_fills_batches(lines_of, collection):
    days = [(i * 11) % 28 + 1 for i in range(84)]
    lines = [
        make_document_line(id=f"d{i}", timestamp1_tdt=f"2013-01-{day:02}T00:00:00Z")
        for i, day in enumerate(days)
    ]
    loads.load_sorted(
        lines_of({"f": lines}),
        collection,
        Delivery(10, sender=lambda request: None),
        writers=3,
    )

    ledger = collection.side_table("deliveries").read().collect()
    sorted_entries = sorted(
        ledger, key=lambda entry: (days[entry.line_no - 1], entry.line_no)
    )
    batches = [(entry.writer_no, entry.batch_no) for entry in sorted_entries]
    assert batches == sorted(batches) and {writer for writer, _ in batches} == {0, 1, 2}
    for _, writer_batches in groupby(batches, key=lambda batch: batch[0]):
        *full_sizes, last_size = Counter(writer_batches).values()
        assert set(full_sizes) == {10} and last_size <= 10


def test_load_sorted_accounts_for_every_line_and_overwrites_previous_load(
    lines_of, collection
):
    def reject_sevens(request):
        if any(document["integer1_i"] == 7 for document in json.loads(request.payload)):
            raise ValueError("no sevens")

    def add_size(documents):
        return documents.withColumn("size_l", F.length("id").cast("string"))

    loads.load_sorted(lines_of({"f": [make_document_line(id="old"), ""]}), collection)
    lines = [
        make_document_line(id="a"),
        make_document_line(id="a", integer1_i="7"),
        make_document_line(id="b"),
        "\tno id",
    ]
    report = loads.load_sorted(
        lines_of({"f": lines}),
        collection,
        Delivery(sender=reject_sevens),
        1,
        [tag_with_source, add_size],
    )

    assert report == loads.LoadReport(
        lines_read=4, rejected=1, processed=3, indexed=2, failed=1
    )
    stored_df = collection.read().where(F.col("indexed_at_tdt").isNotNull())
    assert_same_rows(
        stored_df.select("id", "integer1_i", "size_l"),
        [("a_perf", 1, 6), ("b_perf", 1, 6)],
    )
    assert_same_rows(
        collection.side_table("rejects").read(), [("f", 4, "no_id", "\tno id")]
    )

    counter_columns = [
        "batches",
        "docs_processed",
        "docs_indexed",
        "docs_failed",
        "batches_failed",
    ]
    requests, ledger = (
        collection.side_table(name).read() for name in ("requests", "deliveries")
    )
    assert_same_rows(
        compute_load_counters(requests).select(counter_columns), [(1, 3, 2, 1, 1)]
    )
    assert_same_rows(
        summarize_ledger(ledger).select(counter_columns), [(1, 3, 2, 1, 1)]
    )


def test_load_sorted_without_sender_uses_no_python_udfs_and_shuffles_once(
    lines_of, collection
):
    lines = lines_of(
        {
            "f": [
                make_document_line(id=f"d{i % 8}", integer1_i=str(i)) for i in range(10)
            ]
        }
    )
    plans = []

    def capture_plan_and_store(documents):
        plans.append(get_physical_plan(documents))
        Collection.store(collection, documents)

    collection.store = capture_plan_and_store
    assert loads.load_sorted(lines, collection).indexed == 10
    assert (
        plans[0].count(") Exchange") == 1
        and "Arrow" not in plans[0]
        and "Python" not in plans[0]
    )
    stored_rows = collection.read().collect()
    assert sorted(row.integer1_i for row in stored_rows) == list(range(2, 10))
    now = datetime.now(UTC).replace(tzinfo=None)
    timestamps = {row.indexed_at_tdt for row in stored_rows}
    assert len(timestamps) > 1 and all(
        timedelta(0) < now - ts < timedelta(minutes=5) for ts in timestamps
    )


def test_load_sorted_keeps_latest_record_when_duplicate_ids_exceed_broadcast_limit(
    lines_of, collection, as_if_huge
):
    lines = lines_of(
        {
            "f": [
                make_document_line(id=f"d{i % 2}", integer1_i=str(i))
                for i in range(200)
            ]
        }
    )
    assert loads.load_sorted(lines, collection).indexed == 200
    assert_same_rows(
        collection.read().select("id", "integer1_i"), [("d0", 198), ("d1", 199)]
    )


def test_documents_dropped_by_stage_are_not_reported_as_indexed(lines_of, collection):
    lines = lines_of(
        {"f": [make_document_line(id="a"), make_document_line(id="b"), ""]}
    )
    report = loads.load_sorted(
        lines, collection, stages=[lambda documents: documents.where("id = 'a'")]
    )
    assert report == loads.LoadReport(
        lines_read=3, rejected=1, processed=1, indexed=1, failed=0
    )


def test_load_direct_assigns_unique_id_to_each_line(lines_of, collection):
    lines = lines_of(
        {"f": [make_document_line()] * 11 + ["bare"], "f1": [make_document_line()]}
    )

    def load_and_get_ids(seed):
        loads.load_direct(lines, collection, seed=seed)
        return {row.id: row.source_id for row in collection.read().collect()}

    id_map = load_and_get_ids(1)
    assert len(id_map) == 13 and all(
        doc_id.startswith(source_id) and doc_id != source_id
        for doc_id, source_id in id_map.items()
    )
    assert (
        load_and_get_ids(1) == id_map and not load_and_get_ids(2).keys() & id_map.keys()
    )
    assert_same_rows(
        collection.read().select("source_id", "long1_l").distinct(),
        [("a", -3), ("bare", None)],
    )


def test_load_by_period_respects_time_partitioning_config(spark, lines_of, tmp_path):
    timestamps = [
        "1970-01-07T23:59:59.999Z",
        "1970-01-08T00:00:00Z",
        "1970-02-01T00:00:00Z",
        "soon",
    ]
    lines = lines_of(
        {"f": [make_document_line(timestamp2_tdt=ts) for ts in timestamps]}
    )
    partitioning = Periods("timestamp2_tdt", days=7, max_active=2, delete_expired=True)
    collection = Collection.create(spark, str(tmp_path), periods=partitioning)
    loads.load_by_period(lines, collection)
    assert_same_rows(
        collection.read().select("period_start"),
        [(datetime(1970, 1, 8),), (datetime(1970, 1, 29),)],
    )
    assert_same_rows(
        collection.side_table("rejects").read().select("line_no", "reason"),
        [(4, "no_time")],
    )


def test_signals_are_evenly_distributed_across_nine_shards(spark, data_dir):
    shard_sizes = Counter(
        row.shard for row in loading.signals_load(spark, data_dir).collect()
    )
    assert set(shard_sizes) == set(range(9))
    assert all(
        abs(size - shard_sizes.total() / 9) <= 2 * math.sqrt(shard_sizes.total())
        for size in shard_sizes.values()
    )


def test_reloading_signals_truncates_aggregate_table(lines_of, tmp_path):
    path = str(tmp_path / "signals")
    aggregate = loads.aggregate_signals(
        loads.load_signals(lines_of({"f": [make_document_line(id="old")]}), path)
    )
    assert_same_rows(
        aggregate.read().select("id", "signals", "weight"),
        [('["vemu","tolik"]', 1, 1.0)],
    )
    assert_same_rows(
        loads.load_signals(lines_of({"f": [make_document_line(id="new")]}), path)
        .read()
        .select("id"),
        [("new",)],
    )
    assert aggregate.read().isEmpty()


def test_benchmark_reports_only_successful_loads(lines_of, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("made-up outage")

    monkeypatch.setattr(loads, "load_direct", fail)
    lines = lines_of({"f": [make_document_line(id=str(i)) for i in range(20)]})
    (row,) = loads.run_index_benchmark(
        lines, str(tmp_path), ["direct", "plain"], Delivery(2)
    ).collect()
    assert row[:4] == ("plain", 20, 0, 20) and row.docs_per_sec > 0
    with pytest.raises(ExceptionGroup):
        loads.run_index_benchmark(lines, str(tmp_path), ["direct"])


def test_interrupted_load_resumes_without_resending_committed_files(
    lines_of, collection, tmp_path
):
    sent_log_path = tmp_path / "sent"

    def record_request(request):
        with sent_log_path.open("a") as log:
            log.writelines(
                f"{document['string1_s']}\n" for document in json.loads(request.payload)
            )

    def interrupt_second_step(step_no, _):
        if step_no == 2:
            raise InterruptedError

    lines = lines_of(
        {name: [make_document_line(string1_s=name), ""] for name in ("f1", "f2", "f3")}
    )
    with pytest.raises(InterruptedError):
        incremental.load_resumably(
            lines,
            collection,
            Delivery(sender=record_request),
            on_delivered=interrupt_second_step,
        )
    incremental.load_resumably(lines, collection, Delivery(sender=record_request))
    heads_after_resume = collection.head(), collection.ledger.head()
    incremental.load_resumably(lines, collection, Delivery(sender=record_request))

    assert (collection.head(), collection.ledger.head()) == heads_after_resume
    assert sent_log_path.read_text().split() == ["f1", "f2", "f2", "f3"]
    assert_same_rows(collection.read().select("id", "string1_s"), [("a", "f3")])
    audit_df = incremental.audit_ledger(collection).select(
        "file_name", "outcome", "run_no", "is_current"
    )
    run_by_file = {"f1": 1, "f2": 2, "f3": 2}
    delivered_rows = [
        (name, "delivered", run_no, name == "f3")
        for name, run_no in run_by_file.items()
    ]
    assert_same_rows(
        audit_df,
        delivered_rows
        + [(name, "rejected", run_no, False) for name, run_no in run_by_file.items()],
    )


def test_lines_in_ledger_are_reloaded_only_after_collection_is_cleared(
    lines_of, collection
):
    lines = lines_of({"f": [make_document_line()]})
    collection.ledger.append(incremental.index_lines(lines, collection, Delivery()))
    head_after_load = collection.head()
    incremental.load_resumably(lines, collection)
    assert collection.head() == head_after_load

    collection.clear()
    incremental.load_resumably(lines, collection)
    assert collection.read().count() == collection.ledger.read().count() == 1


def test_merge_upserts_whole_documents_and_preserves_shards(frame, lines_of, tmp_path):
    old_ts = datetime(2000, 1, 1)
    existing_rows = [(f"d{i}", "right" if i else "left", 9.5, old_ts) for i in range(6)]
    schema = "id string, shard string, price_d double, indexed_at_tdt timestamp_ntz"
    collection = Collection.from_documents(frame(existing_rows, schema), str(tmp_path))
    lines = lines_of(
        {
            "f": [
                make_document_line(id=doc_id)
                for doc_id in ("d1", "d2", "d3", "d4", "d5", "new", "")
            ]
        }
    )

    changes = dict(incremental.merge_lines(lines, collection).collect())
    merged = {row.id: row for row in collection.read().collect()}
    assert changes == {"new": "inserted", **{f"d{i}": "replaced" for i in range(1, 6)}}
    assert (merged["d0"].shard, merged["d0"].price_d, merged["d0"].indexed_at_tdt) == (
        "left",
        9.5,
        old_ts,
    )
    assert {merged[f"d{i}"].shard for i in range(1, 6)} == {"right"} and merged[
        "new"
    ].shard in ("left", "right")
    assert all(
        merged[doc_id].price_d is None and merged[doc_id].indexed_at_tdt > old_ts
        for doc_id in changes
    )
    assert collection.side_table("rejects").read().count() == 1

    first_merge_df = collection.read().drop("indexed_at_tdt")
    incremental.merge_lines(lines, collection)
    assert_same_rows(collection.read().drop("indexed_at_tdt"), first_merge_df)


def test_every_line_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "doc_lines")
    accepted = Table(spark, str(tmp_path / "good"))
    quarantine = Table(spark, str(tmp_path / "bad"))
    report = document_files.quarantine_lines(lines, accepted, quarantine)
    assert report == {
        "read": 36,
        "accepted": 24,
        "cell_count": 3,
        "no_id": 1,
        "bad_value": 8,
    }
    key_columns = ["file_name", "line_no"]
    assert_same_rows(
        accepted.read()
        .select(key_columns)
        .union(quarantine.read().select(key_columns)),
        lines.select(key_columns),
    )


def test_copy_lines_distributes_duplicates_evenly_across_files(lines_of, tmp_path):
    copied_rows = document_files.copy_lines(
        lines_of({"f": ["same"] * 1199 + ["a\rb"]}), str(tmp_path / "copy")
    ).collect()
    lines_per_file = Counter(row.file_name for row in copied_rows)
    assert len(lines_per_file) == 12 and max(lines_per_file.values()) <= 110
    assert Counter(row.line for row in copied_rows) == {"same": 1199, "a\rb": 1}
