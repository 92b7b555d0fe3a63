"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadstone.operators.latency import QUANTILES
from loadstone.operators.monitoring import Span
from loadstone.operators.partial_results import minutely_report, sliding_load
from loadstone.queries import streams
from loadstone.schema import EVENT_SCHEMA, LINE_SCHEMA, LOG_LINE_SCHEMA, SAMPLE_SCHEMA
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table
from loadstone.streaming.documents import DocumentDelivery
from loadstone.streaming.logs import CentralLog, ReplayCorpus
from loadstone.streaming.monitoring import (
    Alerts,
    HostSeries,
    LiveDashboard,
    SlidingLoad,
)
from loadstone.streaming.query_runs import (
    ClientSessions,
    ClosedSessions,
    QueryRates,
    TimerReport,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_duckdb_query

STREAMING_JOBS = {
    HostSeries: ("monitor_events", EVENT_SCHEMA, streams.STREAM_HOST_SERIES_SQL),
    SlidingLoad: ("monitor_events", EVENT_SCHEMA, streams.STREAM_SLIDING_LOAD_SQL),
    Alerts: ("monitor_events", EVENT_SCHEMA, streams.STREAM_ALERTS_SQL),
    LiveDashboard: ("monitor_events", EVENT_SCHEMA, streams.STREAM_LIVE_DASHBOARD_SQL),
    TimerReport: ("query_samples", SAMPLE_SCHEMA, streams.STREAM_TIMER_REPORT_SQL),
    ClosedSessions: (
        "query_samples",
        SAMPLE_SCHEMA,
        streams.STREAM_CLOSED_SESSIONS_SQL,
    ),
    QueryRates: ("query_samples", SAMPLE_SCHEMA, streams.STREAM_QUERY_RATES_SQL),
    ClientSessions: (
        "query_samples",
        SAMPLE_SCHEMA,
        streams.STREAM_CLIENT_SESSIONS_SQL,
    ),
    ReplayCorpus: ("server_logs", LOG_LINE_SCHEMA, streams.STREAM_REPLAY_CORPUS_SQL),
    CentralLog: ("server_logs", LOG_LINE_SCHEMA, streams.STREAM_LOG_INDEXING_SQL),
    DocumentDelivery: ("doc_lines", LINE_SCHEMA, streams.STREAM_DOCUMENT_DELIVERY_SQL),
}


@pytest.fixture
def crash_after_second_append(monkeypatch):
    """Fail a stream once, after its second micro-batch is written to a table but before the checkpoint commit."""
    original_swap, crashed_batches = Table.swap, []

    def append_and_crash(table, parts, rows, batch=None, compacted=False):
        original_swap(table, parts, rows, batch, compacted)
        if batch and batch.batch_id == 1 and not crashed_batches:
            crashed_batches.append(batch)
            raise OSError("made-up crash")

    monkeypatch.setattr(Table, "swap", append_and_crash)


@pytest.mark.parametrize("job_class", STREAMING_JOBS)
def test_late_rows_and_restarts(
    spark, odd_dir, tmp_path, crash_after_second_append, job_class
):
    table_name, schema, reference_sql = STREAMING_JOBS[job_class]
    rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
    arrival_order = random.Random(5).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_file(part):
        pq.write_table(rows.take(arrival_order[part::3]), input_dir / f"{part}.parquet")

    def run_stream():
        stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(input_dir))
        )
        return job_class(spark, str(tmp_path / "job")).catch_up(stream)

    write_input_file(0)
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream()
    write_input_file(2)
    columns, expected = run_duckdb_query(reference_sql, odd_dir)
    assert_same_rows(run_stream().select(*columns), expected)

    job = job_class(spark, str(tmp_path / "job"))
    job.compact()
    assert_same_rows(job.read().select(*columns), expected)


@pytest.mark.parametrize(
    ("operator", "job_class"),
    [(sliding_load, SlidingLoad), (minutely_report, QueryRates)],
)
def test_batch_operator_matches_streaming_job(spark, odd_dir, operator, job_class):
    table_name, _, reference_sql = STREAMING_JOBS[job_class]
    assert_matches_sql(
        operator(read_table(spark, odd_dir, table_name)), reference_sql, odd_dir
    )


@pytest.fixture
def errors_arrive(spark, frame, tmp_path):
    """Append error events, given as {event_id: day of January}, to the input directory and return it as a stream."""

    def append_errors(days_by_event_id):
        events = [
            {
                "event_id": event_id,
                "event_timestamp": day and datetime(2024, 1, day),
                "log_level": "ERROR",
            }
            for event_id, day in days_by_event_id.items()
        ]
        frame(events, EVENT_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return spark.readStream.schema(EVENT_SCHEMA).parquet(str(tmp_path / "inbox"))

    return append_errors


def test_deduplicates_late_events_without_state_store_or_scanning_other_hours(
    spark, errors_arrive, tmp_path
):
    job = Alerts(spark, str(tmp_path / "job"))
    job.batches_per_compaction = 2
    job.catch_up(errors_arrive({1: 1, 2: 5, 3: None}))
    job.catch_up(errors_arrive({2: 5, 4: 5, 5: 20}))
    assert not job.table.partitions(least_writes=2) and not job.seen.partitions(
        least_writes=2
    )

    with mock.patch.object(job.seen, "read", wraps=job.seen.read) as read_spy:
        query = job.start(errors_arrive({1: 1, 3: None, 6: 1}))
        query.awaitTermination()
    assert_same_rows(
        job.read().select("event_id"), [(event_id,) for event_id in range(1, 7)]
    )
    assert sorted(read_spy.call_args.args[0]) == ["2024-01-01 00:00:00", "unknown"]
    assert not query.lastProgress.stateOperators


def test_new_checkpoint_does_not_silently_drop_batches(spark, errors_arrive, tmp_path):
    first_job, second_job = (
        Alerts(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    second_job.table, second_job.seen = first_job.table, first_job.seen
    first_job.catch_up(errors_arrive({1: 1}))
    stream = errors_arrive({2: 1})
    with pytest.raises(StreamingQueryException, match="another stream"):
        second_job.catch_up(stream)
    second_job.table.clear()
    second_job.seen.clear()
    assert_same_rows(second_job.catch_up(stream).select("event_id"), [(1,), (2,)])


def at(seconds):
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


@pytest.fixture
def arrive(spark, frame, tmp_path):
    """Append rows to the input directory and return it as a stream."""

    def append_rows(rows, schema):
        frame(rows, schema).write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))

    return append_rows


def make_load_events(*seconds):
    base_event = {"host": "h", "collectd_type": "load"}
    return [
        {**base_event, "event_id": s, "event_timestamp": at(s), "midterm": s / 10}
        for s in seconds
    ], EVENT_SCHEMA


def get_scanned_partition_hours(df):
    return {
        int(path.partition("period=")[2][13:15])
        for path in df.inputFiles()
        if "period=2" in path
    }


def test_panes_are_stored_once_and_reads_and_compaction_prune_partitions(
    spark, arrive, tmp_path
):
    job = SlidingLoad(spark, str(tmp_path / "job"))
    first_hour = Span(at(0), at(1000))
    job.catch_up(arrive(*make_load_events(0, 1, 7, 7190, 7205)))
    untouched_files = job.read(first_hour).inputFiles()
    job.catch_up(arrive(*make_load_events(1, 7206, 7300, 20_000)))
    job.compact()
    assert (
        job.table.read().count() == 6
        and job.read(first_hour).inputFiles() == untouched_files
    )

    time_range = Span(at(7100), at(7195))
    assert get_scanned_partition_hours(job.read(first_hour)) == {
        0
    } and get_scanned_partition_hours(job.read(time_range)) == {1, 2}
    expected = [
        (at(start), 4 if start <= 7190 else 3, 730.0) for start in range(7100, 7200, 5)
    ]
    assert_same_rows(
        job.read(time_range).select("window_start", "readings", "max_load"), expected
    )


def test_dashboard_window_advances_and_history_includes_late_rows(
    spark, arrive, tmp_path
):
    def select_event_rows(panels):
        return panels.where("panel = 'events'").select("row_no", "event_id")

    job = LiveDashboard(spark, str(tmp_path / "job"))
    assert job.catch_up(arrive(*make_load_events())).isEmpty()
    assert_same_rows(
        select_event_rows(job.catch_up(arrive(*make_load_events(10, 20)))),
        [(1, 20), (2, 10)],
    )
    history_files = set(job.table.read().inputFiles())
    with mock.patch.object(job.table, "read", wraps=job.table.read) as read_spy:
        latest = job.catch_up(arrive(*make_load_events(15, 20, 10_599, 10_600, 10_900)))
    assert_same_rows(select_event_rows(latest), [(1, 10_900), (2, 10_600)])
    assert {
        period[11:13] for call in read_spy.call_args_list for period in call.args[0]
    } == {"02", "03"}
    assert history_files < set(job.table.read().inputFiles())
    assert_same_rows(
        select_event_rows(job.show(Span(at(0), at(300)))), [(1, 20), (2, 15), (3, 10)]
    )


def test_timer_quantiles_stay_within_rank_error_with_late_rows_and_restarts(
    spark, arrive, tmp_path
):
    rng = np.random.default_rng(0)
    latencies_by_minute = {0: [], 1: [], 70: []}
    schema = "run_id bigint, sent_at timestamp_ntz, round_trip_ms double, failed boolean, qtime_ms int"
    for sizes in ({0: 30_000, 70: 5}, {70: 40_000, 0: 60_000}, {1: 900, 0: 30_000}):
        batch = {
            minute: rng.lognormal(len(sizes) + minute % 3, 1, size)
            for minute, size in sizes.items()
        }
        rows = [
            (1, at(60 * minute + 59), ms, False, None)
            for minute, latencies in batch.items()
            for ms in latencies
        ]
        job = TimerReport(spark, str(tmp_path / "job"))
        job.catch_up(arrive(rows, schema))
        for minute, latencies in batch.items():
            latencies_by_minute[minute].extend(latencies)

    report = job.read().collect()
    assert len(report) == 6
    for row in report:
        latency_history = [
            latencies
            for minute, latencies in latencies_by_minute.items()
            if at(60 * minute) <= row.minute_start
        ]
        values = np.concatenate(
            latency_history if row.scope == "run" else latency_history[-1:]
        )
        assert (row.samples, row.min_ms, row.max_ms) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in QUANTILES.items():
            assert (
                (values < row[f"{name}_ms"]).mean() - 0.001
                <= quantile
                <= (values <= row[f"{name}_ms"]).mean() + 0.001
            )
    job.compact()
    sketch_stats = (
        job.table.read()
        .groupBy("is_total")
        .agg(F.count("*"), F.max(F.length("sketch")) < 200_000)
    )
    assert_same_rows(sketch_stats, [(False, 3, True), (True, 2, True)])


def test_recent_timers_cover_full_run_without_scanning_earlier_partitions(
    spark, arrive, tmp_path
):
    def make_samples(run_id, *minutes):
        base_sample = {"run_id": run_id, "failed": False, "qtime_ms": 1}
        return [
            base_sample
            | {"sent_at": at(60 * minute), "round_trip_ms": minute * 7 % 100 / 1}
            for minute in minutes
        ]

    job = TimerReport(spark, str(tmp_path / "job"))
    job.catch_up(arrive([], SAMPLE_SCHEMA))
    assert job.latest().isEmpty()
    job.catch_up(
        arrive(
            make_samples(1, *range(0, 200, 2)) + make_samples(2, 5, 6), SAMPLE_SCHEMA
        )
    )
    full_report = job.catch_up(
        arrive(make_samples(1, 1, 61, 181, 198) + make_samples(3, 198), SAMPLE_SCHEMA)
    )

    latest = job.latest()
    time_range = Span(at(60 * 110), at(60 * 125))
    assert get_scanned_partition_hours(latest) == {3} and get_scanned_partition_hours(
        job.read(time_range)
    ) == {1, 2}
    assert_same_rows(
        job.read(time_range), full_report.where(time_range.holds("minute_start"))
    )
    assert_same_rows(
        latest,
        full_report.where(Span(at(60 * 198), at(60 * 198)).holds("minute_start")),
    )
    run_totals = latest.where("scope = 'run' AND timer = 'round_trip'").select(
        "run_id", "samples", "max_ms"
    )
    assert_same_rows(run_totals, [(1, 104, 98.0), (3, 1, 86.0)])


def test_session_is_emitted_on_timeout_and_updated_by_late_rows(
    spark, arrive, tmp_path
):
    def process_requests(*requests):
        rows = [
            {"run_id": 1, "thread_no": thread, "sent_at": at(seconds)}
            for thread, seconds in requests
        ]
        job = ClosedSessions(spark, str(tmp_path / "job"))
        query = job.start(arrive(rows, SAMPLE_SCHEMA))
        query.awaitTermination()
        closed_sessions = job.read().select(
            "thread_no", "session_start", "session_end", "requests"
        )
        return (
            sorted(map(tuple, closed_sessions.collect())),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    assert process_requests((1, 0), (1, 100), (2, 699)) == ([], 2)
    assert process_requests((2, 699.001)) == ([(1, at(0), at(100), 2)], 1)
    thread2_session = (2, at(699), at(699.001), 2)
    assert process_requests((1, 1200), (3, 9000)) == (
        [(1, at(0), at(100), 2), (1, at(1200), at(1200), 1), thread2_session],
        1,
    )
    assert process_requests((1, 650)) == ([(1, at(0), at(1200), 4), thread2_session], 1)
