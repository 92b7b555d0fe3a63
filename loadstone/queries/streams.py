"""Queries that each run a streaming job over a full input table and return its final output table.

These runs process weeks of events at once, so the jobs partition by day rather than by hour as for a live stream.
"""

from pyspark.sql import DataFrame, SparkSession

from loadstone.common import files
from loadstone.common.scratch import create_scratch_folder
from loadstone.functions.times import DAY
from loadstone.operators.batch_tasks import Delivery
from loadstone.plans.document_files import read_received_documents, send_stream
from loadstone.plans.indexing import InvertedIndex
from loadstone.queries import sql_fragments as sql
from loadstone.schema import (
    EVENT_SCHEMA,
    LINE_KEY,
    LINE_SCHEMA,
    LOG_LINE_SCHEMA,
    SAMPLE_SCHEMA,
    build_ddl_schema,
)
from loadstone.sources.datasets import stream_table
from loadstone.sources.endpoints import folder_endpoint
from loadstone.sources.indexer_format import Ledger
from loadstone.streaming.documents import DocumentDelivery, SearchableDelivery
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


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "monitor_events", EVENT_SCHEMA)


def _stream_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "query_samples", SAMPLE_SCHEMA)


def _stream_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "server_logs", LOG_LINE_SCHEMA)


def stream_host_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain load, memory and disk time series for each host."""
    return HostSeries(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_events(spark, data_dir)
    )


STREAM_HOST_SERIES_SQL = f"""
WITH {sql.PANEL_READINGS_CTE}
SELECT panel, host, bucket_start, count(*) AS readings, avg(reading) AS mean_value, max(reading) AS max_value
FROM panel_readings GROUP BY ALL
"""


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each host's load over five-minute windows that slide every five seconds."""
    return SlidingLoad(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_events(spark, data_dir)
    )


STREAM_SLIDING_LOAD_SQL = f"""
WITH {sql.LOAD_READINGS_CTE}
SELECT host, {sql.bucket("event_timestamp", 5)} - to_seconds(back) AS window_start,
       count(*) AS readings, avg(midterm) AS mean_load, max(midterm) AS max_load
FROM (SELECT *, unnest(range(0, 300, 5)) AS back FROM readings) GROUP BY ALL
"""


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each error, warning and high load reading."""
    return Alerts(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_events(spark, data_dir)
    )


STREAM_ALERTS_SQL = """
SELECT DISTINCT event_id,
       CASE WHEN log_level IN ('ERROR', 'WARN') THEN 'log'
            WHEN collectd_type = 'load' AND isfinite(midterm) AND midterm >= 0.8 THEN 'high_load' END AS alert_kind,
       event_timestamp, host, log_level, message, midterm
FROM monitor_events WHERE alert_kind IS NOT NULL
"""


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three time series and two event tables for the five minutes up to the latest event."""
    return LiveDashboard(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_events(spark, data_dir)
    )


STREAM_LIVE_DASHBOARD_SQL = f"""
WITH {sql.PANEL_READINGS_CTE},
recent AS (
    SELECT DISTINCT event_id, event_timestamp, host, log_level, message FROM monitor_events
    WHERE event_timestamp >= (SELECT max(event_timestamp) FROM monitor_events) - INTERVAL 5 MINUTE
),
listed AS (
    SELECT 'events' AS panel, 5000 AS shown, * FROM recent
    UNION ALL SELECT 'warnings', 75, * FROM recent WHERE log_level IN ('ERROR', 'WARN')
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY bucket_start, host) AS row_no, host,
       bucket_start AS shown_at, count(*) AS readings, avg(reading) AS mean_value
FROM panel_readings SEMI JOIN recent USING (event_id) GROUP BY panel, host, bucket_start
UNION ALL BY NAME
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY event_timestamp DESC, event_id DESC) AS row_no, host,
       event_timestamp AS shown_at, event_id, log_level, message
FROM listed QUALIFY row_no <= shown
"""


def stream_query_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute request counts, mean latency and trailing rates for each query test run."""
    return QueryRates(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_samples(spark, data_dir)
    )


_TRAILING_RATE_COLUMNS = ", ".join(
    f"""sum(count(*)) OVER (PARTITION BY run_id ORDER BY minute_start RANGE INTERVAL {minutes - 1} MINUTE PRECEDING)
        / {60 * minutes} AS rate_{minutes}m"""
    for minutes in (1, 5, 15)
)
STREAM_QUERY_RATES_SQL = f"""
SELECT run_id, minute_start, count(*) AS requests, count(*) FILTER (failed) AS errors,
       count(*) FILTER ({sql.IS_SLOW}) AS slow,
       avg(round_trip_ms) AS mean_round_trip_ms, {_TRAILING_RATE_COLUMNS}
FROM (SELECT *, date_trunc('minute', sent_at) AS minute_start FROM query_samples) GROUP BY run_id, minute_start
"""


def stream_timer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute and cumulative quantiles of round-trip and server latency for each run."""
    return TimerReport(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_samples(spark, data_dir)
    )


# The quantiles are omitted because they are approximate and cannot be reproduced in SQL.
STREAM_TIMER_REPORT_SQL = """
WITH timed AS (
    SELECT run_id, 'round_trip' AS timer, sent_at, round_trip_ms AS ms FROM query_samples WHERE isfinite(round_trip_ms)
    UNION ALL SELECT run_id, 'qtime', sent_at, qtime_ms FROM query_samples WHERE NOT failed AND qtime_ms IS NOT NULL
),
minutes AS (
    SELECT run_id, timer, date_trunc('minute', sent_at) AS minute_start, 'minute' AS scope,
           count(*) AS samples, min(ms) AS min_ms, max(ms) AS max_ms
    FROM timed GROUP BY ALL
)
SELECT * FROM minutes UNION ALL
SELECT run_id, timer, minute_start, 'run', (sum(samples) OVER run)::BIGINT, min(min_ms) OVER run, max(max_ms) OVER run
FROM minutes WINDOW run AS (PARTITION BY run_id, timer ORDER BY minute_start)
"""


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client thread's requests using a 599-second inactivity gap."""
    return ClientSessions(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_samples(spark, data_dir)
    )


STREAM_CLIENT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *,
           sent_at > lag(sent_at) OVER (PARTITION BY run_id, thread_no ORDER BY sent_at) + INTERVAL 599 SECOND AS opens
    FROM query_samples
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id, thread_no ORDER BY sent_at) AS session_no FROM marked
)
SELECT run_id, thread_no, min(sent_at) AS session_start, max(sent_at) AS session_end,
       count(*) AS requests, count(*) FILTER (failed) AS errors
FROM numbered GROUP BY run_id, thread_no, session_no
"""


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit client thread sessions idle for over 599 seconds as of the latest request time (millisecond precision)."""
    return ClosedSessions(spark, create_scratch_folder(spark), period=DAY).catch_up(
        _stream_samples(spark, data_dir)
    )


STREAM_CLOSED_SESSIONS_SQL = f"""
SELECT * FROM ({STREAM_CLIENT_SESSIONS_SQL})
WHERE session_end + INTERVAL 599 SECOND < (SELECT date_trunc('millisecond', max(sent_at)) FROM query_samples)
"""


def stream_document_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index incoming document lines, and return each document's latest version and version count."""
    lines = stream_table(spark, data_dir, "doc_lines", LINE_SCHEMA)
    documents = DocumentDelivery(spark, create_scratch_folder(spark)).catch_up(lines)
    return documents.select(
        "id", *LINE_KEY, "integer1_i", "timestamp1_tdt", "string1_s", "versions"
    )


STREAM_DOCUMENT_DELIVERY_SQL = f"""
WITH {sql.TYPED_LINES_CTE}
SELECT id, file_name, line_no, integer1_i, timestamp1_tdt, string1_s, count(*) OVER (PARTITION BY id) AS versions
FROM typed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
"""


def stream_searchable_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream document lines into an inverted index, and return the postings for each document's latest version."""
    index = InvertedIndex(spark, create_scratch_folder(spark))
    lines = stream_table(spark, data_dir, "doc_lines", LINE_SCHEMA)
    documents = SearchableDelivery(spark, create_scratch_folder(spark), index).catch_up(
        lines
    )
    if not index.parts:
        index.build(documents)
    return index.read()


STREAM_SEARCHABLE_INDEX_SQL = f"""
WITH {sql.TYPED_LINES_CTE},
indexed_docs AS (
    SELECT * FROM typed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
),
{sql.POSTINGS_CTE}
SELECT * FROM postings
"""


def stream_to_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents to an endpoint that requires a timestamp; return the ledger joined to the received documents."""
    fields = ("long1_l", "timestamp1_tdt", "string1_s", "text1_txt_en", "tags_ss")
    documents = stream_table(
        spark, data_dir, "indexed_docs", build_ddl_schema(["id", *fields])
    )
    endpoint_dir = create_scratch_folder(spark)
    ledger = Ledger(files.qualified_uri(spark, create_scratch_folder(spark)))
    send_stream(
        documents,
        ledger,
        Delivery(100, folder_endpoint, [files.qualified_uri(spark, endpoint_dir)]),
    ).awaitTermination()
    return (
        ledger.read(spark)
        .select("id", "outcome")
        .join(read_received_documents(spark, endpoint_dir, fields), "id", "left")
    )


STREAM_TO_ENDPOINT_SQL = """
SELECT id, if(taken.id IS NULL, 'failed', 'indexed') AS outcome, taken.long1_l,
       date_trunc('millisecond', taken.timestamp1_tdt) AS timestamp1_tdt, taken.string1_s, taken.text1_txt_en,
       taken.tags_ss
FROM indexed_docs LEFT JOIN (SELECT * FROM indexed_docs WHERE timestamp1_tdt IS NOT NULL) taken USING (id)
"""


def stream_replay_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replay corpus from incoming log lines, counting occurrences and distinct hosts per query."""
    return ReplayCorpus(spark, create_scratch_folder(spark)).catch_up(
        _stream_log_lines(spark, data_dir)
    )


STREAM_REPLAY_CORPUS_SQL = f"""
WITH {sql.MINED_QUERIES_CTE}
SELECT query_text, count(*) AS times_seen, count(DISTINCT host) AS hosts FROM mined GROUP BY ALL
"""


def stream_log_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest warnings and errors from all logs into a single table partitioned by day."""
    return CentralLog(spark, create_scratch_folder(spark)).catch_up(
        _stream_log_lines(spark, data_dir)
    )


STREAM_LOG_INDEXING_SQL = f"""
WITH {sql.LOG_LINES_CTE}
SELECT host, port, file_name, line_no, logged_at::DATE AS log_day, logged_at, log_level, message
FROM log_lines WHERE logged_at IS NOT NULL AND log_level IN ('WARN', 'ERROR', 'FATAL')
"""
