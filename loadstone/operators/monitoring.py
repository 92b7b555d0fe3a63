"""Time series, tables and alerts built from the metric readings and log events of monitored hosts.

Events may be delivered more than once; rows with the same ``event_id`` are duplicates and are counted once.
"""

import dataclasses
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.ordering import add_group_row_number, top_n_rows
from loadstone.common.rows import explode_variants
from loadstone.functions.numbers import is_finite
from loadstone.functions.times import (
    CALENDAR_UNITS,
    bucket_start,
    truncate_timestamp,
    duration_seconds,
    timestamp_literal,
)

DASHBOARD_SPAN = "5m"
ZOOM_SPANS = ("5m", "15m", "1h", "6h", "12h", "24h", "2d", "7d", "30d")
ZOOM_RESOLUTION = 50
WARNING_LEVELS = ("ERROR", "WARN")
HIGH_LOAD_THRESHOLD = 0.8
GROUP_LIMIT = 100_000
MAX_DISPLAYED_WARNINGS = 75
MAX_DISPLAYED_EVENTS = 5000


@dataclasses.dataclass(frozen=True)
class Panel:
    """A dashboard chart for one metric type (``kind``), with its value column and bucket width in seconds."""

    kind: str
    value: str
    seconds: int


PANELS = (
    Panel("load", "midterm", 5),
    Panel("memory", "metric_value", 10),
    Panel("disk_time", "disk_write", 1),
)


@dataclasses.dataclass(frozen=True)
class Span:
    """A time range with inclusive bounds. The range is empty if its bounds are ``None``."""

    start: datetime | None
    end: datetime | None

    @classmethod
    def ending(cls, end: datetime | None, duration: str) -> Self:
        """Return the range of the given ``duration``, such as ``5m``, that ends at ``end``."""
        return cls(end and end - timedelta(seconds=duration_seconds(duration)), end)

    @classmethod
    def latest(cls, events: DataFrame, duration: str = DASHBOARD_SPAN) -> Self:
        """Return the range of the given ``duration`` that ends at the latest event."""
        return cls.ending(events.agg(F.max("event_timestamp")).first()[0], duration)

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Return the range extended by ``before`` seconds at the start and ``after`` seconds at the end."""
        start_padding = timedelta(seconds=before)
        end_padding = timedelta(seconds=after)
        return dataclasses.replace(
            self,
            start=self.start and self.start - start_padding,
            end=self.end and self.end + end_padding,
        )

    def holds(self, time: str) -> Column:
        """Check whether the column ``time`` is within the range. The bounds are literals, which enables file skipping."""
        return F.col(time).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def holds_event(self) -> Column:
        """Check whether ``event_timestamp`` is within the range."""
        return self.holds("event_timestamp")


def _has_host_and_timestamp() -> Column:
    return F.col("host").isNotNull() & F.col("event_timestamp").isNotNull()


def is_load_reading() -> Column:
    """Check whether an event is a finite load reading with a host and a timestamp."""
    return (
        (F.col("collectd_type") == "load")
        & _has_host_and_timestamp()
        & is_finite("midterm")
    )


def load_readings(events: DataFrame) -> DataFrame:
    """Return deduplicated load readings: ``event_id``, ``host``, ``event_timestamp`` and ``midterm``."""
    return (
        events.where(is_load_reading())
        .select("event_id", "host", "event_timestamp", "midterm")
        .distinct()
    )


def panel_readings(events: DataFrame, panels: Sequence[Panel] = PANELS) -> DataFrame:
    """Return the finite readings for ``panels``, including duplicates, with their ``panel`` and ``bucket_start``."""
    metric_type = F.col("collectd_type")
    value = F.coalesce(
        *(F.when(metric_type == panel.kind, F.col(panel.value)) for panel in panels)
    )
    bucket_seconds = F.coalesce(
        *(F.when(metric_type == panel.kind, panel.seconds) for panel in panels)
    )
    return events.where(
        metric_type.isin([panel.kind for panel in panels])
        & _has_host_and_timestamp()
        & is_finite(value)
    ).select(
        "event_id",
        "event_timestamp",
        metric_type.alias("panel"),
        "host",
        bucket_start(F.col("event_timestamp"), bucket_seconds).alias("bucket_start"),
        value.alias("value"),
    )


def build_panel_series(
    events: DataFrame, panels: Sequence[Panel] = PANELS
) -> DataFrame:
    """Return the number of ``readings`` and their ``mean_value`` per panel, host and bucket."""
    buckets = (
        panel_readings(events, panels)
        .distinct()
        .groupBy("panel", "host", "bucket_start")
    )
    return buckets.agg(
        F.count("*").alias("readings"), F.avg("value").alias("mean_value")
    )


def downsample_load_by_span(
    events: DataFrame,
    spans: Sequence[str] = ZOOM_SPANS,
    resolution: int = ZOOM_RESOLUTION,
) -> DataFrame:
    """Downsample each host's load into ``resolution`` buckets per span. Every span ends at the latest event."""
    longest_range = Span.latest(events, max(spans, key=duration_seconds))
    zoom_levels = {
        span: {
            "width_s": F.lit(max(duration_seconds(span) // resolution, 1)),
            "inside": Span.ending(longest_range.end, span).holds_event(),
        }
        for span in spans
    }
    bucket = bucket_start(F.col("event_timestamp"), F.col("width_s")).alias(
        "bucket_start"
    )
    return (
        load_readings(events.where(longest_range.holds_event()))
        .select("*", explode_variants("span_name", zoom_levels))
        .where("inside")
        .groupBy("span_name", "host", bucket, "width_s")
        .agg(F.count("*").alias("readings"), F.avg("midterm").alias("mean_load"))
    )


def roll_up_load_by_calendar(
    events: DataFrame, units: Sequence[str] = CALENDAR_UNITS
) -> DataFrame:
    """Roll up each host's load by calendar ``units``. Coarser units are derived from hourly aggregates."""
    sort_key = F.struct("event_timestamp", "event_id")
    hourly_load = (
        load_readings(events)
        .groupBy(
            "host", truncate_timestamp(F.col("event_timestamp"), "hour").alias("hour")
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("midterm").alias("total"),
            F.min("midterm").alias("min_load"),
            F.max("midterm").alias("max_load"),
            F.min_by("midterm", sort_key).alias("first_load"),
            F.max_by("midterm", sort_key).alias("last_load"),
        )
    )
    periods = {
        unit: {"period_start": truncate_timestamp(F.col("hour"), unit)}
        for unit in units
    }
    return (
        hourly_load.select("*", explode_variants("unit_name", periods))
        .groupBy("unit_name", "host", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("mean_load"),
            F.min("min_load").alias("min_load"),
            F.max("max_load").alias("max_load"),
            F.min_by("first_load", "hour").alias("first_load"),
            F.max_by("last_load", "hour").alias("last_load"),
        )
    )


def _paginate_latest(
    events: DataFrame, columns: Sequence[str], limit: int, page_size: int
) -> DataFrame:
    distinct_events = events.select("event_id", "event_timestamp", *columns).distinct()
    ranked = top_n_rows(
        distinct_events,
        [F.desc("event_timestamp"), F.desc("event_id")],
        limit,
        "row_no",
    )
    return ranked.select(
        "row_no",
        F.ceil(F.col("row_no") / page_size).cast("int").alias("page_no"),
        *distinct_events.columns,
    )


def get_latest_warnings(
    events: DataFrame, limit: int = MAX_DISPLAYED_WARNINGS, page_size: int = 15
) -> DataFrame:
    """Return the latest errors and warnings, paginated."""
    return _paginate_latest(
        events.where(F.col("log_level").isin(*WARNING_LEVELS)),
        ["log_level", "message"],
        limit,
        page_size,
    )


def get_latest_events(
    events: DataFrame, limit: int = MAX_DISPLAYED_EVENTS, page_size: int = 50
) -> DataFrame:
    """Return the latest events of any type, paginated."""
    columns = [
        "host",
        "collectd_type",
        "type_instance",
        "shortterm",
        "midterm",
        "longterm",
        "metric_value",
        "rx",
        "tx",
    ]
    return _paginate_latest(events, columns, limit, page_size)


def build_dashboard_panels(
    events: DataFrame, panels: Sequence[Panel] = PANELS
) -> DataFrame:
    """Union the time series for ``panels`` with the ``warnings`` and ``events`` tables.

    All rows have ``panel``, ``row_no``, ``host`` and the timestamp ``shown_at``. Series rows have ``readings`` and
    ``mean_value``, numbered oldest first. Table rows have ``event_id``, ``log_level`` and ``message``, newest first.
    """
    series = build_panel_series(events, panels).withColumnRenamed(
        "bucket_start", "shown_at"
    )
    dashboard = add_group_row_number(
        series, ["panel"], ["shown_at", "host"], "row_no", "rows"
    )
    warnings = events.where(F.col("log_level").isin(*WARNING_LEVELS))
    for name, panel_events, limit in (
        ("warnings", warnings, MAX_DISPLAYED_WARNINGS),
        ("events", events, MAX_DISPLAYED_EVENTS),
    ):
        table = _paginate_latest(
            panel_events, ["host", "log_level", "message"], limit, limit
        ).withColumn("panel", F.lit(name))
        dashboard = dashboard.unionByName(
            table.withColumnRenamed("event_timestamp", "shown_at"),
            allowMissingColumns=True,
        )
    detail_columns = "readings", "mean_value", "event_id", "log_level", "message"
    return dashboard.select("panel", "row_no", "host", "shown_at", *detail_columns)


def list_load_readings_by_host(
    events: DataFrame, limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return the earliest ``limit`` raw load readings for each host, with ``row_no`` and ``group_size``."""
    load_events = events.where(
        (F.col("collectd_type") == "load") & F.col("event_timestamp").isNotNull()
    )
    readings = load_events.select(
        "event_id", "host", "event_timestamp", "midterm"
    ).distinct()
    ranked = add_group_row_number(
        readings, ["host"], ["event_timestamp", "event_id"], "row_no", "group_size"
    )
    return ranked.where(F.col("row_no") <= limit).select(
        "event_id", "host", "row_no", "group_size", "event_timestamp", "midterm"
    )


def alerts(events: DataFrame, load_threshold: float = HIGH_LOAD_THRESHOLD) -> DataFrame:
    """Return errors, warnings and high load readings, including duplicates, with their ``alert_kind``."""
    is_warning = F.col("log_level").isin(*WARNING_LEVELS)
    is_high_load = (
        (F.col("collectd_type") == "load")
        & is_finite("midterm")
        & (F.col("midterm") >= load_threshold)
    )
    alert_kind = F.when(is_warning, "log").otherwise("high_load").alias("alert_kind")
    return events.where(is_warning | is_high_load).select(
        "event_id",
        alert_kind,
        "event_timestamp",
        "host",
        "log_level",
        "message",
        "midterm",
    )
