"""Summarize a server host's monitoring events during a slow request or an entire query test run.

Timestamps are truncated to the second, events are deduplicated, and requests to an unknown server are
excluded. Both reports end with the same columns: ``load_readings``, ``mean_load``, ``peak_load``, ``warnings``
(the number of errors and warnings the host logged) and ``last_warning`` (the latest such message).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.scratch import materialize
from loadstone.functions.numbers import is_finite
from loadstone.functions.times import MICROS_PER_MILLI, MINUTE, epoch_micros
from loadstone.operators.measurements import SlowThresholds
from loadstone.operators.monitoring import WARNING_LEVELS, is_load_reading
from loadstone.operators.range_totals import RangeAggregate, aggregate_over_ranges


def _to_epoch_second(time: str, offset_ms: Column | int = 0) -> Column:
    return F.floor((epoch_micros(F.col(time)) / MICROS_PER_MILLI + offset_ms) / 1000)


def _with_host(samples: DataFrame) -> DataFrame:
    return samples.dropna(subset="server_node").withColumn(
        "host", F.substring_index("server_node", ":", 1)
    )


def _with_host_metrics(
    intervals: DataFrame, first: Column, last: Column, events: DataFrame
) -> DataFrame:
    load = F.when(is_load_reading(), F.col("midterm"))
    is_warning = F.col("log_level").isin(*WARNING_LEVELS)
    warning = F.when(is_warning, F.struct("event_timestamp", "event_id", "message"))
    host_events = events.where(is_load_reading() | is_warning)
    host_events = host_events.select(
        "event_id",
        "host",
        "event_timestamp",
        load.alias("load"),
        warning.alias("warning"),
    ).distinct()
    aggregates = {
        "load_readings": RangeAggregate(F.isnotnull("load").cast("int")),
        "load_sum": RangeAggregate(F.col("load")),
        "peak_load": RangeAggregate(F.col("load"), F.max),
        "warnings": RangeAggregate(F.isnotnull("warning").cast("int")),
        "last_warning": RangeAggregate(F.col("warning"), F.max),
    }
    return aggregate_over_ranges(
        intervals,
        (first, last),
        host_events,
        _to_epoch_second("event_timestamp"),
        ["host"],
        aggregates,
    ).select(
        *intervals.columns,
        F.zeroifnull("load_readings").alias("load_readings"),
        F.try_divide("load_sum", "load_readings").alias("mean_load"),
        "peak_load",
        F.zeroifnull("warnings").alias("warnings"),
        F.col("last_warning.message").alias("last_warning"),
    )


def summarize_hosts_for_slow_requests(
    samples: DataFrame,
    events: DataFrame,
    lookback_seconds: int = MINUTE,
    thresholds: SlowThresholds = SlowThresholds(),
) -> DataFrame:
    """Summarize host metrics per slow request with finite latency, from ``lookback_seconds`` before it to its response."""
    if lookback_seconds < 0:
        raise ValueError("the seconds before a request can't be negative")
    slow_requests = _with_host(samples).where(
        is_finite(F.col("round_trip_ms")) & thresholds.is_slow()
    )
    slow_requests = slow_requests.select(
        "run_id", "thread_no", "sent_at", "query_text", "round_trip_ms", "host"
    )
    return _with_host_metrics(
        slow_requests,
        _to_epoch_second("sent_at") - lookback_seconds,
        _to_epoch_second("sent_at", F.col("round_trip_ms")),
        events,
    )


def summarize_hosts_for_runs(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize host metrics per run and host, between the run's first and last request to that host."""
    aggregates = (
        F.count("*").alias("requests"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )
    run_hosts = materialize(
        _with_host(samples).groupBy("run_id", "host").agg(*aggregates)
    )
    return _with_host_metrics(
        run_hosts, _to_epoch_second("first_at"), _to_epoch_second("last_at"), events
    )
