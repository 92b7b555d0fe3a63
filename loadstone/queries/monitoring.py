"""Time series and tables for the monitoring dashboard, built from ``monitor_events``."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.common.scratch import create_scratch_folder
from loadstone.operators import monitoring
from loadstone.plans.dashboard import refresh_dashboard
from loadstone.queries import sql_fragments as sql
from loadstone.sources.datasets import read_table

_LATEST_EVENT_TIME = "(SELECT max(event_timestamp) FROM monitor_events)"
_IS_RECENT = f"event_timestamp >= {_LATEST_EVENT_TIME} - INTERVAL 5 MINUTE"
_ROW_NO = "(row_number() OVER (ORDER BY event_timestamp DESC, event_id DESC))::INT"


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_events")


def _read_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = _read_events(spark, data_dir)
    return events_df.where(monitoring.Span.latest(events_df).holds_event())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for the last five minutes and return its load, memory and disk time series."""
    return refresh_dashboard(
        _read_events(spark, data_dir), create_scratch_folder(spark)
    )


DASHBOARD_REFRESH_SQL = f"""
WITH {sql.PANEL_READINGS_CTE}
SELECT panel, host, bucket_start, count(*) AS readings, avg(reading) AS mean_value
FROM panel_readings WHERE {_IS_RECENT} GROUP BY ALL
"""


def zoom_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each host's load over nine time ranges, from five minutes to thirty days."""
    return monitoring.downsample_load_by_span(_read_events(spark, data_dir))


ZOOM_LEVEL_SERIES_SQL = f"""
WITH {sql.LOAD_READINGS_CTE},
spans (span_name, length_s) AS (
    VALUES ('5m', 300), ('15m', 900), ('1h', 3600), ('6h', 21600), ('12h', 43200), ('24h', 86400),
           ('2d', 172800), ('7d', 604800), ('30d', 2592000)
)
SELECT span_name, host, {sql.bucket("event_timestamp", "length_s // 50")} AS bucket_start, length_s // 50 AS width_s,
       count(*) AS readings, avg(midterm) AS mean_load
FROM readings JOIN spans ON event_timestamp >= {_LATEST_EVENT_TIME} - to_seconds(length_s) GROUP BY ALL
"""


def calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each host's load by hour, day, week, month and year."""
    return monitoring.roll_up_load_by_calendar(_read_events(spark, data_dir))


CALENDAR_SERIES_SQL = f"""
WITH {sql.LOAD_READINGS_CTE}
SELECT unit_name, host, date_trunc(unit_name, event_timestamp)::TIMESTAMP AS period_start, count(*) AS readings,
       avg(midterm) AS mean_load, min(midterm) AS min_load, max(midterm) AS max_load,
       first(midterm ORDER BY event_timestamp, event_id) AS first_load,
       last(midterm ORDER BY event_timestamp, event_id) AS last_load
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month', 'year']) AS unit_name FROM readings) GROUP BY ALL
"""


def latest_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 75 errors and warnings from the last five minutes, in pages of 15."""
    return monitoring.get_latest_warnings(_read_recent_events(spark, data_dir))


LATEST_WARNINGS_SQL = f"""
SELECT {_ROW_NO} AS row_no, (row_no + 14) // 15 AS page_no, event_id, event_timestamp, log_level, message
FROM (SELECT DISTINCT * FROM monitor_events) WHERE {_IS_RECENT} AND log_level IN ('ERROR', 'WARN') QUALIFY row_no <= 75
"""


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 5000 events from the last five minutes, in pages of 50."""
    return monitoring.get_latest_events(_read_recent_events(spark, data_dir))


LATEST_EVENTS_SQL = f"""
SELECT {_ROW_NO} AS row_no, (row_no + 49) // 50 AS page_no,
       event_id, event_timestamp, host, collectd_type, type_instance, shortterm, midterm, longterm, metric_value, rx, tx
FROM (SELECT DISTINCT * FROM monitor_events) WHERE {_IS_RECENT} QUALIFY row_no <= 5000
"""


def grouped_host_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's first 100,000 raw load readings by timestamp, with its total reading count."""
    return monitoring.list_load_readings_by_host(_read_events(spark, data_dir))


GROUPED_HOST_READINGS_SQL = """
SELECT event_id, host, row_number() OVER (PARTITION BY host ORDER BY event_timestamp, event_id) AS row_no,
       count(*) OVER (PARTITION BY host) AS group_size, event_timestamp, midterm
FROM (SELECT DISTINCT * FROM monitor_events) WHERE collectd_type = 'load' AND event_timestamp IS NOT NULL
QUALIFY row_no <= 100000
"""
