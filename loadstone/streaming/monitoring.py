"""Streaming jobs over monitoring events (``schema.EVENT_SCHEMA``): time series, sliding load, alerts and dashboard.

Each job deduplicates events and accepts arbitrarily late data. Reading a time range scans only its partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadstone.functions.times import HOUR
from loadstone.operators import monitoring, partial_results
from loadstone.operators.monitoring import (
    DASHBOARD_SPAN,
    HIGH_LOAD_THRESHOLD,
    PANELS,
    Panel,
    Span,
)
from loadstone.sources.table import MicroBatch, Table
from loadstone.streaming.live_table import DeduplicatedEventTable, LiveTable

REFRESH_INTERVAL = "5 seconds"


class HostSeries(DeduplicatedEventTable):
    """Aggregates ``readings``, ``mean_value`` and ``max_value`` per panel, host and time bucket."""

    time = "bucket_start"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        panels: Sequence[Panel] = PANELS,
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.panels = panels

    def prepare(self, stream: DataFrame) -> DataFrame:
        return monitoring.panel_readings(stream, self.panels)

    def summarize(self, df: DataFrame) -> DataFrame:
        return partial_results.compute_reading_totals(
            df.groupBy("panel", "host", self.time), "value"
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partial_results.merge_reading_totals(
            partials.groupBy("panel", "host", self.time)
        )

    def read(self, time_range: Span | None = None) -> DataFrame:
        """Return all buckets, or those that start in ``time_range``."""
        return partial_results.finalize_mean_and_max(self.merged(time_range), "value")


class SlidingLoad(DeduplicatedEventTable):
    """Aggregates ``readings``, ``mean_load`` and ``max_load`` per host over sliding windows.

    Windows last ``length`` seconds and slide by ``step`` seconds. Only one row per host and step is stored; the
    overlapping windows are computed on read.
    """

    time = "pane_start"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = partial_results.SLIDING_WINDOW_SECONDS,
        step: int = partial_results.SLIDING_STEP_SECONDS,
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.length, self.step = length, step

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(monitoring.is_load_reading()).select(
            "event_id", "event_timestamp", "host", "midterm"
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        return partial_results.compute_pane_totals(df, self.step)

    def merge(self, partials: DataFrame) -> DataFrame:
        return partial_results.merge_reading_totals(partials.groupBy("host", self.time))

    def read(self, time_range: Span | None = None) -> DataFrame:
        """Return all windows, or those that start in ``time_range``."""
        panes = self.merged(
            time_range and time_range.widened(after=self.length - self.step)
        )
        windows = partial_results.finalize_mean_and_max(
            partial_results.compute_sliding_totals(panes, self.length, self.step),
            "load",
        )
        return (
            windows.where(time_range.holds("window_start")) if time_range else windows
        )


class Alerts(DeduplicatedEventTable):
    """Appends an alert for each incoming error, warning and load reading of at least ``high_load``."""

    time = "event_timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        high_load: float = HIGH_LOAD_THRESHOLD,
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.high_load = high_load

    def prepare(self, stream: DataFrame) -> DataFrame:
        return monitoring.alerts(stream, self.high_load)

    def summarize(self, df: DataFrame) -> DataFrame:
        return df

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials

    def read(self, time_range: Span | None = None) -> DataFrame:
        """Return all alerts, or those in ``time_range``."""
        return self.merged(time_range)


class LiveDashboard(LiveTable):
    """Stores all timestamped events and, after each micro-batch, refreshes the panels for the trailing ``last`` window.

    All panels are written to one table, so readers always see them from the same refresh.
    """

    time = "event_timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        last: str = DASHBOARD_SPAN,
        panels: Sequence[Panel] = PANELS,
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.last, self.panels = last, panels
        self.shown = Table(spark, f"{path}/panels")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=self.time)

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.distinct()

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        super().add(df, batch)
        self.shown.replace(self.show())

    def show(self, time_range: Span | None = None) -> DataFrame:
        """Run ``monitoring.build_dashboard_panels`` over ``time_range``, which by default ends at the latest event."""
        time_range = time_range or Span.latest(
            self.table.read(self.table.partitions()[-1:]), self.last
        )
        return monitoring.build_dashboard_panels(self.merged(time_range), self.panels)

    def read(self) -> DataFrame:
        """Return the panels from the latest refresh."""
        return self.shown.read() if self.shown.exists() else self.show()
