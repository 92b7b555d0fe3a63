"""Per-minute and cumulative timer quantiles, computed from mergeable summaries.

A summary holds a count, min, max and a Spark KLL sketch (Karnin, Lang and Liberty, 2016). A sketch retains at most
about three times ``accuracy`` values regardless of input size, and merging in any order preserves its error bound:
at the default accuracy, the normalized rank error exceeds 0.0004 with 1% probability and practically never reaches
0.001. Estimates are exact for up to ``accuracy`` values.

A run's cumulative summary is computed in two levels: the totals of all prior periods are merged into one summary,
which seeds the running aggregate over each period's own minutes. This distributes a long run across many tasks, and a
report on recent minutes needs no minute summaries from earlier periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common.rows import compute_once, explode_variants
from loadstone.functions.times import MINUTE, bucket_start
from loadstone.operators.latency import QUANTILES, extract_timer_values

SKETCH_ACCURACY = 8192

_TIMER_KEY = ("run_id", "timer")


def summarize_timers(samples: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Aggregate samples to one summary per ``run_id``, ``timer`` and ``minute_start``. Only summaries are shuffled."""
    timer_values = extract_timer_values(
        samples, "run_id", bucket_start(F.col("sent_at"), MINUTE).alias("minute_start")
    )
    return timer_values.groupBy(*_TIMER_KEY, "minute_start").agg(
        F.count("*").alias("samples"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.kll_sketch_agg_double("ms", accuracy).alias("sketch"),
    )


def _merged(accuracy: int) -> dict[str, Column]:
    sketch = F.kll_merge_agg_double("sketch", accuracy)
    return {
        "samples": F.sum("samples"),
        "min_ms": F.min("min_ms"),
        "max_ms": F.max("max_ms"),
        "sketch": sketch,
    }


def merge_summaries(summaries: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Merge summaries, such as those for the same minute, grouping by all non-summary columns."""
    aggregates = _merged(accuracy)
    return summaries.groupBy(summaries.drop(*aggregates).columns).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def compute_period_totals(
    minute_summaries: DataFrame, period_seconds: int, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Roll up minute summaries into one summary per period, with ``minute_start`` set to the period's start."""
    return merge_summaries(
        minute_summaries.withColumn(
            "minute_start", bucket_start(F.col("minute_start"), period_seconds)
        ),
        accuracy,
    )


def _merge_prior_periods(period_totals: DataFrame, accuracy: int) -> DataFrame:
    """Return the merged summary of all prior periods for each ``period_start`` except a run's first."""
    prior_window = (
        Window.partitionBy(*_TIMER_KEY)
        .orderBy("minute_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = (
        expr.over(prior_window).alias(name) for name, expr in _merged(accuracy).items()
    )
    return period_totals.select(
        *_TIMER_KEY, F.col("minute_start").alias("period_start"), *aggregates
    ).dropna(subset="samples")


def build_timer_report(
    minute_summaries: DataFrame,
    period_totals: DataFrame,
    period_seconds: int,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Report each minute under two ``scope`` values: ``minute`` for that minute alone, and ``run`` for the run to date.

    ``minute_summaries`` must start at a period boundary, and ``period_totals`` is the output of
    ``compute_period_totals`` for the same runs. Both inputs must already be merged.
    """
    minute_columns = {
        "period_start": bucket_start(F.col("minute_start"), period_seconds),
        "shown": F.lit(True),
    }
    with_prior_periods = minute_summaries.withColumns(minute_columns).unionByName(
        _merge_prior_periods(period_totals, accuracy), allowMissingColumns=True
    )
    running_window = Window.partitionBy(*_TIMER_KEY, "period_start").orderBy(
        F.asc_nulls_first("minute_start")
    )
    running_window, aggregates = running_window.rowsBetween(
        Window.unboundedPreceding, 0
    ), _merged(accuracy)
    cumulative = with_prior_periods.select(
        "*",
        *(
            expr.over(running_window).alias(f"run_{name}")
            for name, expr in aggregates.items()
        ),
    )
    prefixes = {"minute": "", "run": "run_"}
    scopes = {
        scope: {name: F.col(prefix + name) for name in aggregates}
        for scope, prefix in prefixes.items()
    }
    scoped = cumulative.where("shown").select(
        *_TIMER_KEY, "minute_start", explode_variants("scope", scopes)
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    quantiles = (
        F.col("estimates")[index].alias(f"{name}_ms")
        for index, name in enumerate(QUANTILES)
    )
    return compute_once(scoped, estimates=estimates).select(
        *scoped.drop("sketch").columns, *quantiles
    )
