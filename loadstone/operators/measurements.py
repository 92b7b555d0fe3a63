"""Count and rate metrics for indexing runs, query tests and load tests."""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.times import (
    MICROS_PER_MILLI,
    MINUTE,
    bucket_start,
    epoch_micros,
    micros_between,
    rate_per_second,
)
from loadstone.operators.monitoring import load_readings
from loadstone.schema import INGEST_TIME_FIELD


@dataclasses.dataclass(frozen=True)
class SlowThresholds:
    """Latency thresholds, in whole milliseconds, above which a request is slow. Failed replays count only as errors."""

    random_ms: int = 150
    replay_ms: int = 1500

    def is_slow(self) -> Column:
        """Check whether a query sample is slow for its run mode."""
        latency_ms = F.floor("round_trip_ms")
        is_slow_replay = (latency_ms > self.replay_ms) & ~F.col("failed")
        return F.when(F.col("run_mode") == "replay", is_slow_replay).otherwise(
            latency_ms > self.random_ms
        )


def has_zero_results() -> Column:
    """Check whether a request succeeded but returned no hits."""
    return ~F.col("failed") & (F.col("num_found") == 0)


def build_side_log_entries(samples: DataFrame) -> DataFrame:
    """Return ``run_id``, ``sent_at`` and ``entry``: the query text and its latency in whole milliseconds."""
    entry = F.concat_ws(" : ", "query_text", F.floor("round_trip_ms"))
    return samples.select("run_id", "sent_at", entry.alias("entry"))


def build_run_report(
    samples: DataFrame, thresholds: SlowThresholds = SlowThresholds()
) -> DataFrame:
    """Return request counts by outcome, mean latencies and the request rate for each run."""
    is_slow = thresholds.is_slow()
    is_failed = F.col("failed")
    return samples.groupBy("run_id", "run_mode").agg(
        F.count("*").alias("requests"),
        F.count_if(is_failed).alias("errors"),
        F.count_if(has_zero_results()).alias("zero_results"),
        F.count_if(is_slow).alias("slow"),
        F.count_if(~is_failed & ~is_slow).alias("good"),
        F.avg("round_trip_ms").alias("mean_round_trip_ms"),
        F.avg(F.when(~is_failed, F.col("qtime_ms"))).alias("mean_qtime_ms"),
        rate_per_second(
            F.count("*"), micros_between(F.min("sent_at"), F.max("sent_at"))
        ).alias("requests_per_sec"),
    )


def _throughput_columns() -> list[Column]:
    first_at = F.min(INGEST_TIME_FIELD)
    last_at = F.max(INGEST_TIME_FIELD)
    return [
        F.count(INGEST_TIME_FIELD).alias("documents"),
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        rate_per_second(
            F.count(INGEST_TIME_FIELD), micros_between(first_at, last_at)
        ).alias("docs_per_sec"),
    ]


def throughput(documents: DataFrame) -> DataFrame:
    """Return one row with the count, time range and per-second rate of documents that have an ingest timestamp."""
    return documents.agg(*_throughput_columns())


def compute_throughput_by_shard(documents: DataFrame) -> DataFrame:
    """Return the ``throughput`` of the whole collection and of each shard that has ingest timestamps."""
    timestamped_docs = documents.where(F.col(INGEST_TIME_FIELD).isNotNull())
    collection_totals = throughput(timestamped_docs).select(
        F.lit("collection").alias("scope"), F.lit("").alias("shard"), "*"
    )
    return collection_totals.union(
        timestamped_docs.groupBy("shard")
        .agg(*_throughput_columns())
        .select(F.lit("shard"), "*")
    )


def summarize_load_test(samples: DataFrame) -> DataFrame:
    """Summarize load test samples per run and label; the rate is measured from the earliest start to the latest end."""
    start_micros = epoch_micros(F.col("sampled_at"))
    end_micros = start_micros + F.zeroifnull("elapsed_ms") * MICROS_PER_MILLI
    error_count = F.count_if(~F.col("success"))
    return samples.groupBy(
        "run_id", F.coalesce("sample_label", F.lit("")).alias("sample_label")
    ).agg(
        F.count("*").alias("samples"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.avg("elapsed_ms").alias("mean_ms"),
        error_count.alias("errors"),
        (100 * error_count / F.count("*")).alias("error_pct"),
        F.zeroifnull(F.sum("n_bytes")).alias("total_bytes"),
        rate_per_second(F.count("*"), F.max(end_micros) - F.min(start_micros)).alias(
            "samples_per_sec"
        ),
    )


def join_latency_with_load(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Join each server's per-minute request metrics with its host's load. Both sides are aggregated before the join."""
    requests = (
        samples.where(F.col("server_node").isNotNull())
        .groupBy(
            "server_node", bucket_start(F.col("sent_at"), MINUTE).alias("minute_start")
        )
        .agg(
            F.substring_index("server_node", ":", 1).alias("host"),
            F.count("*").alias("requests"),
            F.count_if("failed").alias("errors"),
            F.avg("round_trip_ms").alias("mean_round_trip_ms"),
        )
    )
    host_load = (
        load_readings(events)
        .groupBy(
            "host", bucket_start(F.col("event_timestamp"), MINUTE).alias("minute_start")
        )
        .agg(F.count("*").alias("load_readings"), F.avg("midterm").alias("mean_load"))
    )
    joined = requests.join(host_load, ["host", "minute_start"], "left").fillna(
        {"load_readings": 0}
    )
    return joined.select(*requests.columns, "load_readings", "mean_load")
