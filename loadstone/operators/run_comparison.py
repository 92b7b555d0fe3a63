"""Detect latency regressions by comparing each run with the previous run in the same mode on their shared queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.scratch import materialize
from loadstone.functions.numbers import is_finite
from loadstone.operators.latency import compute_exact_quantiles

# Ratios are rounded before comparison so that floating-point error isn't reported as a change.
RATIO_DECIMALS = 6

_RUN_KEY = ["run_mode", "run_id"]


def _filter_successful_samples(samples: DataFrame) -> DataFrame:
    return samples.where(
        ~F.col("failed") & is_finite("round_trip_ms") & (F.col("round_trip_ms") > 0)
    )


def find_baseline_runs(samples: DataFrame) -> DataFrame:
    """Return runs that have a baseline, with its ``baseline_run_id``. Runs are ordered by first successful request."""
    runs = (
        _filter_successful_samples(samples)
        .groupBy(_RUN_KEY)
        .agg(F.min("sent_at").alias("began"))
    )
    previous_run_id = F.lag("run_id").over(
        Window.partitionBy("run_mode").orderBy("began", "run_id")
    )
    return runs.select(*_RUN_KEY, previous_run_id.alias("baseline_run_id")).dropna(
        subset="baseline_run_id"
    )


def compute_query_latency_ratios(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``median_ms``, ``baseline_ms`` and ``ratio`` for each query that a run shares with its baseline."""
    query_key = [*_RUN_KEY, "query_text"]
    medians = compute_exact_quantiles(
        _filter_successful_samples(samples),
        query_key,
        "round_trip_ms",
        {"median_ms": 0.5},
        many_groups=True,
    )
    medians = materialize(medians)
    baseline_medians = medians.toDF(
        "run_mode", "baseline_run_id", "query_text", "baseline_ms"
    )
    shared_queries = lookup(medians, runs, _RUN_KEY, "inner").join(
        baseline_medians, baseline_medians.columns[:-1]
    )
    ratio = (F.col("median_ms") / F.col("baseline_ms")).alias("ratio")
    return shared_queries.select(
        *runs.columns, "query_text", "median_ms", "baseline_ms", ratio
    )


def summarize_ratios(ratios: DataFrame, runs: DataFrame) -> DataFrame:
    """Count ``shared_queries``, ``slower`` and ``faster`` per run, and add the geometric mean and worst ratio."""
    rounded_ratio = F.round("ratio", RATIO_DECIMALS)
    worst = F.min(F.struct(-rounded_ratio, "query_text", "ratio"))
    summaries = ratios.groupBy(_RUN_KEY).agg(
        F.count("*").alias("shared_queries"),
        F.count_if(rounded_ratio > 1).alias("slower"),
        F.count_if(rounded_ratio < 1).alias("faster"),
        F.exp(F.avg(F.log("ratio"))).alias("time_ratio"),
        worst["query_text"].alias("worst_query"),
        worst["ratio"].alias("worst_ratio"),
    )
    return runs.join(summaries, _RUN_KEY, "left").fillna(
        0, ["shared_queries", "slower", "faster"]
    )
