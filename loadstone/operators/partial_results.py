"""Time series as mergeable partial aggregates, so that batch and streaming jobs share one definition.

Each series has three steps: compute partial aggregates, merge them across batches, and finalize the
result. A batch job needs only the first and the last, as in ``sliding_load`` and ``minutely_report``.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loadstone.functions.numbers import floor_div
from loadstone.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    epoch_micros,
    from_epoch_micros,
    add_seconds,
)
from loadstone.operators.measurements import SlowThresholds
from loadstone.operators.monitoring import load_readings
from loadstone.operators.request_rates import RATE_MINUTES

SLIDING_WINDOW_SECONDS = 300
SLIDING_STEP_SECONDS = 5

# Length of a time chunk, in window lengths. A task processes one chunk of one host at a time.
_WINDOWS_PER_CHUNK = 16
_RUN_MINUTE_KEY = ("run_id", "minute_start")


def compute_reading_totals(grouped: GroupedData, value_column: str) -> DataFrame:
    """Aggregate each group to its count (``readings``), sum (``total``) and maximum (``greatest``)."""
    return grouped.agg(
        F.count("*").alias("readings"),
        F.sum(value_column).alias("total"),
        F.max(value_column).alias("greatest"),
    )


def merge_reading_totals(grouped: GroupedData) -> DataFrame:
    """Merge grouped partial aggregates from ``compute_reading_totals``."""
    sums = F.sum("readings").alias("readings"), F.sum("total").alias("total")
    return grouped.agg(*sums, F.max("greatest").alias("greatest"))


def finalize_mean_and_max(totals: DataFrame, name: str) -> DataFrame:
    """Convert the output of ``compute_reading_totals`` to ``mean_<name>`` and ``max_<name>``."""
    results = {
        f"mean_{name}": F.col("total") / F.col("readings"),
        f"max_{name}": F.col("greatest"),
    }
    return totals.withColumns(results).drop("total", "greatest")


def compute_pane_totals(
    readings: DataFrame, step: int = SLIDING_STEP_SECONDS
) -> DataFrame:
    """Aggregate load readings per ``host`` and ``pane_start``. Panes are tumbling windows of ``step`` seconds."""
    pane_start = bucket_start(F.col("event_timestamp"), step).alias("pane_start")
    return compute_reading_totals(readings.groupBy("host", pane_start), "midterm")


def compute_sliding_totals(
    panes: DataFrame,
    span: int = SLIDING_WINDOW_SECONDS,
    step: int = SLIDING_STEP_SECONDS,
) -> DataFrame:
    """Aggregate merged pane totals per ``host`` and ``window_start``, over ``span`` seconds sliding by ``step``.

    Time is partitioned into chunks, so no single task processes a host's full history. A pane is replicated to each
    chunk in which one of its windows starts. Gaps before it are filled with empty panes, then a range frame is applied.
    """
    if step < 1 or span < step or span % step:
        raise ValueError("the span must be a whole number of steps")
    max_offset = span // step - 1
    chunk_size = span // step * _WINDOWS_PER_CHUNK
    pane = F.col("pane")
    indexed = panes.withColumn(
        "pane", floor_div(epoch_micros(F.col("pane_start")), step * MICROS_PER_SECOND)
    )
    chunk_ids = F.sequence(
        floor_div(pane - max_offset, chunk_size), floor_div(pane, chunk_size)
    )
    chunk_window = Window.partitionBy("host", "stretch").orderBy("pane")
    chunked = indexed.withColumn("stretch", F.explode(chunk_ids))
    chunked = chunked.withColumn(
        "gap_start", F.greatest(F.lag(pane).over(chunk_window) + 1, pane - max_offset)
    )
    filled = chunked.select(
        "*", F.explode(F.sequence("gap_start", pane)).alias("filled")
    )
    pane_metrics = (
        F.when(F.col("filled") == pane, F.col(name)).alias(name)
        for name in ("readings", "total", "greatest")
    )
    frame = chunk_window.rangeBetween(0, max_offset)
    windows = filled.select(
        "host", "stretch", F.col("filled").alias("pane"), *pane_metrics
    ).select(
        "host",
        from_epoch_micros(pane * (step * MICROS_PER_SECOND)).alias("window_start"),
        F.sum("readings").over(frame).alias("readings"),
        F.sum("total").over(frame).alias("total"),
        F.max("greatest").over(frame).alias("greatest"),
        (floor_div(pane, chunk_size) == F.col("stretch")).alias("starts_here"),
    )
    return windows.where("starts_here").drop("starts_here")


def sliding_load(
    events: DataFrame,
    span: int = SLIDING_WINDOW_SECONDS,
    step: int = SLIDING_STEP_SECONDS,
) -> DataFrame:
    """Return each host's ``readings``, ``mean_load`` and ``max_load`` per sliding window."""
    return finalize_mean_and_max(
        compute_sliding_totals(
            compute_pane_totals(load_readings(events), step), span, step
        ),
        "load",
    )


def compute_minute_totals(
    samples: DataFrame, thresholds: SlowThresholds = SlowThresholds()
) -> DataFrame:
    """Aggregate samples per run and minute, adding request counts to later minutes whose rolling rates include them."""
    minutes = samples.groupBy(
        "run_id", bucket_start(F.col("sent_at"), MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if("failed").alias("errors"),
        F.count_if(thresholds.is_slow()).alias("slow"),
        F.sum("round_trip_ms").alias("total_ms"),
    )
    offset = F.col("later")
    contributions = minutes.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(max(RATE_MINUTES) - 1)))
    ).select(
        "run_id",
        add_seconds(F.col("minute_start"), offset * MINUTE).alias("minute_start"),
        *(
            F.when(offset == 0, F.col(name)).alias(name)
            for name in ("requests", "errors", "slow", "total_ms")
        ),
        *(
            F.when(offset < span, F.col("requests")).alias(f"requests_{span}m")
            for span in RATE_MINUTES
        ),
    )
    return merge_minute_totals(contributions)


def merge_minute_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``compute_minute_totals``."""
    return totals.groupBy(*_RUN_MINUTE_KEY).agg(
        *(F.sum(name).alias(name) for name in totals.drop(*_RUN_MINUTE_KEY).columns)
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Finalize minute totals with mean round-trip time and per-second rates, dropping minutes without requests."""
    return totals.where(F.col("requests") > 0).select(
        *_RUN_MINUTE_KEY,
        "requests",
        "errors",
        "slow",
        (F.col("total_ms") / F.col("requests")).alias("mean_round_trip_ms"),
        *(
            (F.col(f"requests_{span}m") / (span * MINUTE)).alias(f"rate_{span}m")
            for span in RATE_MINUTES
        ),
    )


def minutely_report(
    samples: DataFrame, thresholds: SlowThresholds = SlowThresholds()
) -> DataFrame:
    """Return per run and minute: requests, errors, slow requests, mean time, and rates over 1, 5 and 15 minutes."""
    return with_rates(compute_minute_totals(samples, thresholds))
