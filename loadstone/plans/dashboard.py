"""Refresh job for the monitoring dashboard's tables."""

from pyspark.sql import DataFrame

from loadstone.operators.monitoring import (
    DASHBOARD_SPAN,
    Span,
    get_latest_events,
    get_latest_warnings,
    build_panel_series,
)
from loadstone.sources.table import Table


def refresh_dashboard(
    events: DataFrame, output_dir: str, time_range: Span | str = DASHBOARD_SPAN
) -> DataFrame:
    """Overwrite the ``series``, ``warnings`` and ``events`` tables in ``output_dir``, and return the series.

    ``time_range`` is either an absolute range or a duration, such as ``15m``, that ends at the latest event.
    """
    if isinstance(time_range, str):
        time_range = Span.latest(events, time_range)
    spark = events.sparkSession
    events_in_range = events.where(time_range.holds_event())
    series_table = Table(spark, f"{output_dir}/series")
    series_table.replace(build_panel_series(events_in_range), "panel")
    Table(spark, f"{output_dir}/warnings").replace(get_latest_warnings(events_in_range))
    Table(spark, f"{output_dir}/events").replace(get_latest_events(events_in_range))
    return series_table.read()
