"""Reports on the requests sent by previous loads, from ``delivery_attempts``."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators import delivery_reports
from loadstone.queries import sql_fragments as sql
from loadstone.sources.datasets import read_table

_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM delivery_attempts)"


def delivery_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's documents (processed, indexed, failed) and batches (slow, timed out, recovered, failed)."""
    return delivery_reports.compute_load_counters(
        read_table(spark, data_dir, "delivery_attempts")
    )


DELIVERY_COUNTERS_SQL = f"""
WITH {_REQUESTS_CTE},
whole AS (
    SELECT run_id, task_no, batch_no, max(n_docs) AS size, bool_or(reply = 'ok') AS succeeded,
           bool_or(reply = 'timeout') AS timed_out, sum(elapsed_ms) AS total_ms
    FROM requests WHERE doc_id IS NULL GROUP BY ALL
),
saved AS (SELECT run_id, task_no, batch_no, count(DISTINCT doc_id) AS n FROM requests WHERE reply = 'ok' GROUP BY ALL)
SELECT run_id, count(*) AS batches, sum(size)::BIGINT AS docs_processed,
       sum(if(succeeded, size, coalesce(n, 0)))::BIGINT AS docs_indexed, docs_processed - docs_indexed AS docs_failed,
       count(*) FILTER (total_ms > 10000) AS slow_batches, count(*) FILTER (timed_out) AS batches_timed_out,
       count(*) FILTER (timed_out AND succeeded) AS batches_recovered, count(*) FILTER (NOT succeeded) AS batches_failed
FROM whole LEFT JOIN saved USING (run_id, task_no, batch_no) GROUP BY run_id
"""


def batch_send_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quantiles of batch send latency for each load."""
    return delivery_reports.compute_batch_latency_stats(
        read_table(spark, data_dir, "delivery_attempts")
    )


BATCH_SEND_TIMERS_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT run_id, {sql.TIMER_STATISTICS}
FROM (SELECT run_id, sum(elapsed_ms)::DOUBLE AS ms FROM requests GROUP BY run_id, task_no, batch_no) GROUP BY run_id
"""


def salvage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovered and lost counts and the first lost ids for each batch retried one document at a time."""
    return delivery_reports.summarize_resent_batches(
        read_table(spark, data_dir, "delivery_attempts")
    )


SALVAGE_REPORT_SQL = """
SELECT run_id, task_no, batch_no, count(*) AS resent, count(*) FILTER (saved) AS recovered,
       count(*) FILTER (NOT saved) AS lost,
       coalesce(array_to_string((list(doc_id ORDER BY first_attempt) FILTER (NOT saved))[:9], ','), '')
           AS first_lost_ids
FROM (
    SELECT run_id, task_no, batch_no, doc_id, bool_or(reply = 'ok') AS saved, min(attempt_no) AS first_attempt
    FROM delivery_attempts WHERE doc_id IS NOT NULL GROUP BY ALL
)
GROUP BY run_id, task_no, batch_no
"""


def endpoint_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and delivered documents per endpoint and URL path."""
    return delivery_reports.summarize_traffic_by_endpoint(
        read_table(spark, data_dir, "delivery_attempts")
    )


ENDPOINT_TRAFFIC_SQL = f"""
WITH {_REQUESTS_CTE},
parsed AS (
    SELECT *, unnest(regexp_extract(
        {sql.trim_whitespace("endpoint_url")}, '(?s)^(https?://[A-Za-z0-9.-]+)(:[0-9]{{1,5}})?([/?].*)?$',
        ['server', 'port', 'rest']
    ))
    FROM requests
)
SELECT if(server <> '', server || coalesce(nullif(port, ''), ':-1'), 'invalid') AS endpoint,
       split_part(coalesce(rest, ''), '#', 1) AS url_path, count(*) AS requests,
       count(*) FILTER (reply <> 'ok') AS failures,
       sum(if(reply = 'ok', n_docs, 0))::BIGINT AS docs_sent
FROM parsed GROUP BY ALL
"""


def delivery_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the failed requests by their normalised error text."""
    return delivery_reports.group_errors_by_message(
        read_table(spark, data_dir, "delivery_attempts")
    )


DELIVERY_ERROR_SUMMARY_SQL = f"""
WITH {_REQUESTS_CTE},
normalized AS (
    SELECT *, regexp_replace(lower(coalesce(error_message, 'null')), '{sql.WHITESPACE_PATTERN}+', ' ', 'g') AS said,
           regexp_replace(lower(coalesce(root_cause, 'null')), '{sql.WHITESPACE_PATTERN}+', ' ', 'g') AS cause
    FROM requests WHERE reply <> 'ok'
)
SELECT reply, if(said = cause, said, said || ' ' || cause) AS error_text, count(*) AS requests,
       count(DISTINCT run_id) AS runs, min(started_at) AS first_at, max(started_at) AS last_at
FROM normalized GROUP BY ALL
"""
