"""Performance metrics for indexing, query tests (``query_samples``) and load tests (``load_samples``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.scratch import create_scratch_folder
from loadstone.operators import (
    host_conditions,
    latency,
    measurements,
    request_rates,
    sessions,
)
from loadstone.plans.query_runs import (
    SideLogs,
    finalize_query_test,
    compare_runs,
    train_latency_model,
)
from loadstone.queries import sql_fragments as sql
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_samples")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_events")


def indexing_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate documents per second from the stored ingestion timestamps, per shard and overall."""
    return measurements.compute_throughput_by_shard(
        read_table(spark, data_dir, "indexed_docs")
    )


INDEXING_THROUGHPUT_SQL = f"""
SELECT if(grouping(shard) = 1, 'collection', 'shard') AS scope, coalesce(shard, '') AS shard, count(*) AS documents,
       min(indexed_at_tdt) AS first_at, max(indexed_at_tdt) AS last_at,
       {sql.rate_per_second("documents", "first_at", "last_at")} AS docs_per_sec
FROM indexed_docs WHERE indexed_at_tdt IS NOT NULL GROUP BY ROLLUP (indexed_docs.shard)
"""


def query_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize the query tests: write the side logs and report each run's outcomes, mean latencies and throughput."""
    return finalize_query_test(
        _read_samples(spark, data_dir), create_scratch_folder(spark)
    )


QUERY_RUN_REPORT_SQL = f"""
SELECT run_id, run_mode, count(*) AS requests, count(*) FILTER (failed) AS errors,
       count(*) FILTER (NOT failed AND num_found = 0) AS zero_results, count(*) FILTER ({sql.IS_SLOW}) AS slow,
       count(*) FILTER (NOT failed AND NOT {sql.IS_SLOW}) AS good,
       avg(round_trip_ms) AS mean_round_trip_ms, avg(qtime_ms) FILTER (NOT failed) AS mean_qtime_ms,
       {sql.rate_per_second("requests", "min(sent_at)", "max(sent_at)")} AS requests_per_sec
FROM query_samples GROUP BY run_id, run_mode
"""


def query_side_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the random runs and then the replay runs to the side logs, and return all entries."""
    samples_df = _read_samples(spark, data_dir)
    side_logs = SideLogs(spark, create_scratch_folder(spark))
    side_logs.append(samples_df.where(F.col("run_mode") != "replay"))
    side_logs.append(samples_df.where(F.col("run_mode") == "replay"))
    return side_logs.read()


QUERY_SIDE_LOGS_SQL = f"""
WITH entries AS (SELECT *, query_text || ' : ' || floor(round_trip_ms)::BIGINT AS entry FROM query_samples)
SELECT 'slow' AS log_name, run_id, sent_at, entry FROM entries WHERE {sql.IS_SLOW}
UNION ALL SELECT 'no_results', run_id, sent_at, entry FROM entries WHERE NOT failed AND num_found = 0
"""


def latency_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quantiles of each run's round-trip and server-side latency."""
    return latency.compute_query_timer_stats(_read_samples(spark, data_dir))


LATENCY_TIMERS_SQL = f"""
SELECT run_id, timer, {sql.TIMER_STATISTICS}
FROM (
    SELECT run_id, 'round_trip' AS timer, round_trip_ms AS ms FROM query_samples WHERE isfinite(round_trip_ms)
    UNION ALL SELECT run_id, 'qtime', qtime_ms FROM query_samples WHERE NOT failed AND qtime_ms IS NOT NULL
)
GROUP BY run_id, timer
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each server's round-trip latency quantiles with a relative rank error of at most 0.001."""
    return latency.estimate_server_quantiles(_read_samples(spark, data_dir))


def query_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on clause, filter, facet and sort features, and predict each request's round-trip latency."""
    query_specs_df = read_table(spark, data_dir, "query_specs")
    return train_latency_model(
        _read_samples(spark, data_dir),
        query_specs_df,
        Table(spark, create_scratch_folder(spark)),
    )


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-flight requests per run and second."""
    return request_rates.count_in_flight_per_second(_read_samples(spark, data_dir))


REQUESTS_IN_FLIGHT_SQL = """
WITH waits AS (
    SELECT run_id, sent_at, sent_at + to_milliseconds(floor(round_trip_ms)) AS answered_at
    FROM query_samples WHERE isfinite(round_trip_ms)
),
seconds AS (
    SELECT run_id, date_trunc('second', sent_at) AS second_start, count(*) AS sent FROM query_samples GROUP BY ALL
),
instants AS (SELECT run_id, sent_at AS instant FROM query_samples UNION SELECT run_id, second_start FROM seconds),
levels AS (
    SELECT i.run_id, instant, date_trunc('second', instant) AS second_start, count(sent_at) AS waiting
    FROM instants i LEFT JOIN waits w ON w.run_id = i.run_id AND sent_at <= instant AND instant < answered_at
    GROUP BY ALL
)
SELECT run_id, second_start, sent, arg_min(waiting, instant) AS waiting_at_start, max(waiting) AS peak_waiting
FROM seconds JOIN levels USING (run_id, second_start) GROUP BY ALL
"""


def decayed_query_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's 1, 5 and 15-minute request rates as exponentially weighted moving averages."""
    return request_rates.compute_ewma_rates(_read_samples(spark, data_dir))


_DECAYED_RATE_COLUMNS = ", ".join(
    f"""sum(earlier.requests / 5 * if(earlier.tick_no = 0, 1, 1 - exp(-5 / {60 * minutes}))
        * exp(-5 / {60 * minutes} * (t.tick_no - earlier.tick_no))) AS rate_{minutes}m"""
    for minutes in (1, 5, 15)
)
DECAYED_QUERY_RATES_SQL = f"""
WITH ticks AS (
    SELECT run_id, tick_no, count(*) AS requests
    FROM (
        SELECT run_id, (epoch_us(sent_at) - epoch_us(min(sent_at) OVER (PARTITION BY run_id))) // 5000000 AS tick_no
        FROM query_samples
    )
    GROUP BY ALL
)
SELECT t.run_id, t.tick_no, t.requests, {_DECAYED_RATE_COLUMNS}
FROM ticks t JOIN ticks earlier ON earlier.run_id = t.run_id AND earlier.tick_no <= t.tick_no GROUP BY ALL
"""


def session_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by run and server, renewing each session once it is older than 599 seconds."""
    return sessions.sessionize_by_lifetime(_read_samples(spark, data_dir))


SESSION_RENEWALS_SQL = """
WITH RECURSIVE openings AS (
    SELECT run_id, server_node, 1::BIGINT AS session_no, min(sent_at) AS opened_at FROM query_samples GROUP BY ALL
    UNION ALL
    SELECT run_id, server_node, session_no + 1, min(sent_at)
    FROM openings JOIN query_samples USING (run_id, server_node)
    WHERE sent_at > opened_at + INTERVAL 599 SECOND GROUP BY ALL
)
SELECT run_id, server_node, session_no, opened_at, max(sent_at) AS last_at, count(*) AS requests
FROM openings JOIN query_samples USING (run_id, server_node)
WHERE sent_at BETWEEN opened_at AND opened_at + INTERVAL 599 SECOND GROUP BY ALL
"""


def load_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load tests per run and label: sample count, latency, errors, bytes and throughput."""
    return measurements.summarize_load_test(read_table(spark, data_dir, "load_samples"))


LOAD_TEST_SUMMARY_SQL = f"""
SELECT run_id, coalesce(sample_label, '') AS sample_label, count(*) AS samples,
       min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms, avg(elapsed_ms) AS mean_ms,
       count(*) FILTER (NOT success) AS errors, 100 * errors / samples AS error_pct,
       coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes,
       {sql.rate_per_second("samples", "min(sampled_at)", "max(ended_at)")} AS samples_per_sec
FROM (SELECT *, sampled_at + to_milliseconds(coalesce(elapsed_ms, 0)) AS ended_at FROM load_samples) GROUP BY 1, 2
"""


def server_latency_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each server's per-minute request count and latency with its host's load."""
    return measurements.join_latency_with_load(
        _read_samples(spark, data_dir), read_table(spark, data_dir, "monitor_events")
    )


SERVER_LATENCY_AND_LOAD_SQL = f"""
WITH {sql.LOAD_READINGS_CTE},
minutes AS (
    SELECT server_node, date_trunc('minute', sent_at) AS minute_start, split_part(server_node, ':', 1) AS host,
           count(*) AS requests, count(*) FILTER (failed) AS errors, avg(round_trip_ms) AS mean_round_trip_ms
    FROM query_samples WHERE server_node IS NOT NULL GROUP BY ALL
)
SELECT m.*, count(midterm) AS load_readings, avg(midterm) AS mean_load
FROM minutes m LEFT JOIN readings r ON r.host = m.host AND date_trunc('minute', event_timestamp) = minute_start
GROUP BY ALL
"""


def query_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous run of the same mode, using the median latency of each shared query."""
    return compare_runs(
        _read_samples(spark, data_dir), Table(spark, create_scratch_folder(spark))
    )


QUERY_RUN_COMPARISON_SQL = """
WITH answered AS (SELECT * FROM query_samples WHERE NOT failed AND isfinite(round_trip_ms) AND round_trip_ms > 0),
runs AS (
    SELECT run_mode, run_id, lag(run_id) OVER (PARTITION BY run_mode ORDER BY min(sent_at), run_id) AS baseline_run_id
    FROM answered GROUP BY run_mode, run_id QUALIFY baseline_run_id IS NOT NULL
),
medians AS (SELECT run_mode, run_id, query_text, median(round_trip_ms) AS ms FROM answered GROUP BY ALL),
ratios AS (
    SELECT r.run_mode, r.run_id, own.query_text, own.ms / base.ms AS ratio, round(ratio, 6) AS rounded
    FROM runs r JOIN medians own USING (run_mode, run_id)
    JOIN medians base ON (base.run_mode, base.run_id, base.query_text) = (r.run_mode, baseline_run_id, own.query_text)
)
SELECT run_mode, run_id, baseline_run_id, count(ratio) AS shared_queries, count(*) FILTER (rounded > 1) AS slower,
       count(*) FILTER (rounded < 1) AS faster, exp(avg(ln(ratio))) AS time_ratio,
       first(query_text ORDER BY rounded DESC, query_text) AS worst_query,
       first(ratio ORDER BY rounded DESC, query_text) AS worst_ratio
FROM runs LEFT JOIN ratios USING (run_mode, run_id) GROUP BY ALL
"""


def _host_conditions_sql(spans_sql: str, output_columns: str) -> str:
    """Build SQL to aggregate host load and warnings per ``spans_sql`` row, from epoch second ``lo`` through ``hi``."""
    return f"""
WITH spans AS (SELECT *, row_number() OVER () AS span_no FROM ({spans_sql})),
noted AS (
    SELECT DISTINCT event_id, host AS event_host, event_timestamp, message, log_level IN ('ERROR', 'WARN') AS warns,
           if(collectd_type = 'load' AND isfinite(midterm), midterm, NULL) AS reading
    FROM monitor_events
)
SELECT {output_columns}, count(reading) AS load_readings, avg(reading) AS mean_load, max(reading) AS peak_load,
       count(*) FILTER (warns) AS warnings,
       last(message ORDER BY event_timestamp, event_id) FILTER (warns) AS last_warning
FROM spans LEFT JOIN noted ON event_host = host AND floor(epoch(event_timestamp)) BETWEEN lo AND hi
GROUP BY span_no, {output_columns}
"""


def slow_request_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize host load and warnings for each slow request, from a minute before it was sent until its response."""
    return host_conditions.summarize_hosts_for_slow_requests(
        _read_samples(spark, data_dir), _read_events(spark, data_dir)
    )


SLOW_REQUEST_CONDITIONS_SQL = _host_conditions_sql(
    f"""SELECT *, split_part(server_node, ':', 1) AS host, floor(epoch(sent_at)) - 60 AS lo,
               floor((epoch_us(sent_at) / 1000 + round_trip_ms) / 1000) AS hi
        FROM query_samples WHERE server_node IS NOT NULL AND isfinite(round_trip_ms) AND {sql.IS_SLOW}""",
    "run_id, thread_no, sent_at, query_text, round_trip_ms, host",
)


def run_host_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load and warnings per run and host, between the run's first and last request to that host."""
    return host_conditions.summarize_hosts_for_runs(
        _read_samples(spark, data_dir), _read_events(spark, data_dir)
    )


RUN_HOST_CONDITIONS_SQL = _host_conditions_sql(
    """SELECT run_id, split_part(server_node, ':', 1) AS host, count(*) AS requests, min(sent_at) AS first_at,
              max(sent_at) AS last_at, floor(epoch(first_at)) AS lo, floor(epoch(last_at)) AS hi
       FROM query_samples WHERE server_node IS NOT NULL GROUP BY run_id, host""",
    "run_id, host, requests, first_at, last_at",
)
