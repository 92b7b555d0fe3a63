"""Sessionization of client requests, by inactivity gap or by fixed session lifetime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.joins import lookup
from loadstone.common.ordering import running_total
from loadstone.common.rows import explode_variants
from loadstone.common.scratch import materialize
from loadstone.functions.numbers import floor_div
from loadstone.functions.times import (
    MICROS_PER_SECOND,
    bucket_start,
    epoch_micros,
    from_epoch_micros,
    add_seconds,
)

SESSION_SECONDS = 599

_THREAD_KEY = ("run_id", "thread_no")
_CONNECTION_KEY = ("run_id", "server_node")


def merge_sessions(
    partial_sessions: DataFrame,
    client_key: Sequence[str] = _THREAD_KEY,
    gap: int = SESSION_SECONDS,
) -> DataFrame:
    """Merge each client's partial sessions that overlap or are at most ``gap`` seconds apart."""
    client_window = Window.partitionBy(*client_key).orderBy(
        "session_start", "session_end"
    )
    max_prior_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "opens", F.col("session_start") > add_seconds(max_prior_end, gap)
    )
    return (
        flagged.withColumn("session", F.count_if("opens").over(client_window))
        .groupBy(*client_key, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
        .drop("session")
    )


def sessionize_by_idle_gap(
    samples: DataFrame,
    client_key: Sequence[str] = _THREAD_KEY,
    gap: int = SESSION_SECONDS,
) -> DataFrame:
    """Group each client's requests into sessions that end after more than ``gap`` seconds of inactivity.

    Requests in the same ``gap``-second time bucket always share a session, so they are pre-aggregated,
    which reduces even the busiest client to one row per bucket.
    """
    partial_sessions = samples.groupBy(
        *client_key, bucket_start(F.col("sent_at"), gap)
    ).agg(
        F.min("sent_at").alias("session_start"),
        F.max("sent_at").alias("session_end"),
        F.count("*").alias("requests"),
        F.count_if("failed").alias("errors"),
    )
    return merge_sessions(partial_sessions, client_key, gap)


def _find_session_starts_sequentially(
    request_times: DataFrame, lifetime_micros: int
) -> DataFrame:
    """Find session starts by scanning each connection's sorted timestamps. Only for connections known to be small."""

    def append_if_new_session(starts: Column, timestamp: Column) -> Column:
        expiry = F.try_element_at(starts, F.lit(-1)) + lifetime_micros
        return F.when(timestamp <= expiry, starts).otherwise(
            F.array_append(starts, timestamp)
        )

    session_starts = F.aggregate(
        F.sort_array(F.collect_list("at")),
        F.array().cast("array<bigint>"),
        append_if_new_session,
    )
    numbered = request_times.groupBy(*_CONNECTION_KEY).agg(
        F.posexplode(session_starts).alias("earlier", "opened")
    )
    return numbered.select(
        *_CONNECTION_KEY,
        (F.col("earlier") + 1).cast("bigint").alias("session_no"),
        "opened"
    )


def _with_successor_ranks(request_times: DataFrame, lifetime_micros: int) -> DataFrame:
    """Add each timestamp's ``rank`` and ``next``, the first rank after a session starting there would expire."""
    timestamp = F.col("at")
    event_variants = {
        "instant": {"time": timestamp, "counts": F.lit(1)},
        "expiry": {"time": timestamp + lifetime_micros, "counts": F.lit(0)},
    }
    timeline = request_times.select(
        *_CONNECTION_KEY, "at", explode_variants("mark", event_variants)
    ).drop("mark")
    running_counts = running_total(
        timeline, _CONNECTION_KEY, ["time", F.desc("counts")], "counts", "seen"
    )
    return running_counts.groupBy(*_CONNECTION_KEY, "at").agg(
        F.min("seen").alias("rank"), (F.max("seen") + 1).alias("next")
    )


def _double_jump_pointers(nodes: DataFrame, stride: int) -> DataFrame:
    """Number the session starts ``stride`` sessions after the known ones, then double each pointer's distance.

    An unnumbered node with no incoming pointer can't start a session and is dropped, so the table keeps shrinking.
    """
    jump_targets = nodes.groupBy(*_CONNECTION_KEY, F.col("next").alias("rank")).agg(
        (F.max("session_no") + stride).alias("reached_no"), F.lit(True).alias("landed")
    )
    candidates = (
        nodes.join(jump_targets, [*_CONNECTION_KEY, "rank"], "left")
        .where(F.col("landed") | F.col("session_no").isNotNull())
        .withColumn("session_no", F.coalesce("session_no", "reached_no"))
    )
    successors = nodes.select(
        *_CONNECTION_KEY, F.col("rank").alias("next"), F.col("next").alias("after_next")
    )
    return (
        lookup(candidates, successors, [*_CONNECTION_KEY, "next"])
        .withColumn("next", F.col("after_next"))
        .select(*nodes.columns)
    )


def _find_session_starts_by_doubling(
    request_times: DataFrame, lifetime_micros: int
) -> DataFrame:
    """Find session starts by pointer doubling, which takes O(log n) iterations for n sessions."""
    is_first = F.col("rank") == 1
    nodes = materialize(
        _with_successor_ranks(request_times, lifetime_micros).withColumn(
            "session_no", F.when(is_first, 1).cast("bigint")
        )
    )
    stride = 1
    while not nodes.where(is_first & F.col("next").isNotNull()).isEmpty():
        nodes = materialize(_double_jump_pointers(nodes, stride))
        stride *= 2
    return nodes.dropna(subset="session_no").select(
        *_CONNECTION_KEY, "session_no", F.col("at").alias("opened")
    )


def _find_session_starts(request_times: DataFrame, lifetime_micros: int) -> DataFrame:
    skew_threshold = limits.rows_per_task(request_times.sparkSession) // 20
    skewed_keys = (
        request_times.groupBy(*_CONNECTION_KEY)
        .count()
        .where(F.col("count") > skew_threshold)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        return _find_session_starts_sequentially(request_times, lifetime_micros)
    skewed_keys = materialize(skewed_keys)
    unskewed_starts = _find_session_starts_sequentially(
        lookup(request_times, skewed_keys, _CONNECTION_KEY, "anti"), lifetime_micros
    )
    return unskewed_starts.union(
        _find_session_starts_by_doubling(
            lookup(request_times, skewed_keys, _CONNECTION_KEY, "semi"), lifetime_micros
        )
    )


def sessionize_by_lifetime(
    samples: DataFrame, lifetime_seconds: int = SESSION_SECONDS
) -> DataFrame:
    """Group requests into fixed-lifetime sessions per run and server.

    A session contains the requests up to ``lifetime_seconds`` after its start. The first request
    after that starts a new session, regardless of activity in between.
    """
    lifetime_micros = lifetime_seconds * MICROS_PER_SECOND
    samples_with_server = samples.where(F.col("server_node").isNotNull())
    request_times = materialize(
        samples_with_server.groupBy(
            *_CONNECTION_KEY, epoch_micros(F.col("sent_at")).alias("at")
        ).count()
    )
    session_starts = materialize(_find_session_starts(request_times, lifetime_micros))
    # A session spans at most two adjacent lifetime-sized buckets, which turns the range join into an equi-join.
    first_bucket = floor_div(F.col("opened"), lifetime_micros)
    bucketed_sessions = session_starts.withColumn(
        "slot", F.explode(F.array(first_bucket, first_bucket + 1))
    )
    bucketed_requests = request_times.withColumn(
        "slot", floor_div(F.col("at"), lifetime_micros)
    )
    return (
        lookup(
            bucketed_requests, bucketed_sessions, [*_CONNECTION_KEY, "slot"], "inner"
        )
        .where((F.col("at") - F.col("opened")).between(0, lifetime_micros))
        .groupBy(*_CONNECTION_KEY, "session_no")
        .agg(
            from_epoch_micros(F.min("at")).alias("opened_at"),
            from_epoch_micros(F.max("at")).alias("last_at"),
            F.sum("count").alias("requests"),
        )
    )
