"""Aggregation of user signals, such as clicks, into weights for boosting search results."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.ordering import top_n_per_group
from loadstone.functions.text import squeeze, strip
from loadstone.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
)
from loadstone.schema import DOCUMENT_TIME_FIELD

SIGNAL_KEY = ("string1_s", "string2_s")
HALF_LIFE_DAYS = 30
# Weight of each signal type, relative to a click.
TYPE_WEIGHTS = {"view": 0.25, "click": 1.0, "download": 2.0, "bookmark": 3.0}
BOOSTS_PER_QUERY = 10


def _compute_time_decay(
    time: str, now: datetime | None, half_life_days: float
) -> Column:
    """Return the exponential decay factor: 1 for a signal at ``now``, halving with each half-life of age."""
    return F.pow(
        0.5,
        micros_between(F.col(time), timestamp_literal(now))
        / (half_life_days * DAY * MICROS_PER_SECOND),
    )


def roll_up_signals(
    signals: DataFrame,
    key: Sequence[str] = SIGNAL_KEY,
    time: str = DOCUMENT_TIME_FIELD,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return one document per ``key`` with its ``signals`` count, time range and time-decayed ``weight``.

    The latest signal overall has weight 1, and weights halve with each half-life before it. Signals
    with a null timestamp add no weight. The ``id`` is the key as a JSON array.
    """
    latest_timestamp = signals.agg(F.max(time)).first()[0]
    rolled_up = signals.groupBy(*key).agg(
        F.count("*").alias("signals"),
        F.min(time).alias("first_at"),
        F.max(time).alias("last_at"),
        F.coalesce(
            F.sum(_compute_time_decay(time, latest_timestamp, half_life_days)),
            F.lit(0.0),
        ).alias("weight"),
    )
    return rolled_up.select(
        F.to_json(F.array(*(F.col(name).cast("string") for name in key))).alias("id"),
        "*",
    )


def compute_document_boosts(
    signals: DataFrame,
    documents: DataFrame,
    now: datetime,
    boosts_per_query: int = BOOSTS_PER_QUERY,
    half_life_days: float = HALF_LIFE_DAYS,
    type_weights: Mapping[str, float] = TYPE_WEIGHTS,
) -> DataFrame:
    """Return the top documents per query: ``query_text``, ``doc_id``, ``signals``, ``boost``, ``boost_rank``.

    A boost is the sum of the signals' type weights, time-decayed relative to ``now``; ties go to the smaller id.
    Queries are normalized for case and whitespace, signal types are case-insensitive, and signals are deduplicated.
    A signal is ignored if it has no query or timestamp, is later than ``now``, has an unknown type or refers to an id
    that is not in ``documents``.
    """
    if half_life_days <= 0:
        raise ValueError("the half-life must be positive")
    weight_by_type = F.map_from_arrays(
        F.lit(list(type_weights)), F.lit(list(type_weights.values()))
    )
    weighted = signals.where(F.col("signal_at") <= timestamp_literal(now)).select(
        "signal_id",
        F.nullif(squeeze(strip(F.lower("query_text"))), F.lit("")).alias("query_text"),
        "doc_id",
        (
            weight_by_type[F.lower("signal_type")]
            * _compute_time_decay("signal_at", now, half_life_days)
        ).alias("weight"),
    )
    grouped = weighted.dropna().distinct().groupBy("query_text", "doc_id")
    boosts = grouped.agg(F.count("*").alias("signals"), F.sum("weight").alias("boost"))
    valid_boosts = lookup(
        boosts, documents.select(F.col("id").alias("doc_id")), ["doc_id"], "semi"
    ).select(boosts.columns)
    # Round so that floating-point summation order doesn't break ties between equal boosts.
    return top_n_per_group(
        valid_boosts,
        ["query_text"],
        [F.round("boost", 9).desc(), "doc_id"],
        boosts_per_query,
        "boost_rank",
    )
