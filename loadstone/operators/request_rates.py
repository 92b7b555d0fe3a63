"""Time series metrics for a query test: in-flight requests and exponentially weighted request rates.

Both are recurrences over an entire run, computed without moving the run into a single partition.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.numbers import floor_div, is_finite
from loadstone.functions.times import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    micros_between,
)
from loadstone.common.joins import lookup
from loadstone.common.ordering import running_total
from loadstone.common.rows import explode_variants
from loadstone.common.scratch import materialize

TICK_SECONDS = 5
RATE_MINUTES = (1, 5, 15)

# A longer wait would end after the maximum storable timestamp and could overflow in microseconds.
_MAX_WAIT_MS = 1e15
# Small enough that the inverse of the fastest decay doesn't overflow a double within a block.
_TICKS_PER_BLOCK = 4096
# exp(-x) underflows to zero as a double for x at or above this value.
_UNDERFLOW_EXPONENT = 746


def count_in_flight_per_second(samples: DataFrame) -> DataFrame:
    """Return ``sent``, ``waiting_at_start`` and ``peak_waiting`` for each second in which a run sent requests.

    A request is in flight over the half-open interval ``[sent_at, sent_at + floor(round_trip_ms))``.
    """
    start = epoch_micros(F.col("sent_at"))
    has_duration = is_finite("round_trip_ms") & (F.col("round_trip_ms") >= 1)
    duration = F.when(
        has_duration,
        F.floor(F.least("round_trip_ms", F.lit(_MAX_WAIT_MS))) * MICROS_PER_MILLI,
    ).otherwise(0)
    events = {
        "start": {"at": start, "change": F.lit(1)},
        "end": {"at": start + duration, "change": F.lit(-1)},
    }
    per_timestamp = (
        samples.select("run_id", explode_variants("edge", events))
        .groupBy("run_id", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("sent"),
        )
        .withColumn("second", floor_div(F.col("at"), MICROS_PER_SECOND))
    )
    second_start = F.col("second") * MICROS_PER_SECOND
    per_second = (
        per_timestamp.withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy("run_id", "second").orderBy("at")),
        )
        .groupBy("run_id", "second")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("change").alias("change"),
            F.max("rise").alias("peak_rise"),
            F.sum(
                F.when(F.col("at") == second_start, F.col("change")).otherwise(0)
            ).alias("first_rise"),
        )
    )
    in_flight_before = F.col("waiting_after") - F.col("change")
    return (
        running_total(per_second, ["run_id"], ["second"], "change", "waiting_after")
        .where(F.col("sent") > 0)
        .select(
            "run_id",
            from_epoch_micros(second_start).alias("second_start"),
            "sent",
            (in_flight_before + F.col("first_rise")).alias("waiting_at_start"),
            (in_flight_before + F.greatest("first_rise", "peak_rise")).alias(
                "peak_waiting"
            ),
        )
    )


def _count_requests_per_tick(samples: DataFrame) -> DataFrame:
    run_starts = materialize(
        samples.groupBy("run_id").agg(F.min("sent_at").alias("run_start"))
    )
    tick = floor_div(
        micros_between(F.col("run_start"), F.col("sent_at")),
        TICK_SECONDS * MICROS_PER_SECOND,
    )
    with_run_start = lookup(
        samples.select("run_id", "sent_at"), run_starts, ["run_id"], "inner"
    )
    return with_run_start.groupBy("run_id", tick.alias("tick_no")).agg(
        F.count("*").alias("requests")
    )


def compute_ewma_rates(samples: DataFrame) -> DataFrame:
    """Return the exponentially weighted 1, 5 and 15-minute rates after each 5-second tick with requests.

    The recurrence unrolls into a sum in which each tick's contribution decays with age. Within a block
    of ticks this is a running sum, and each block's total is carried over to later blocks
    until its decay factor underflows to zero.
    """
    decays = {
        f"rate_{minutes}m": TICK_SECONDS / (minutes * MINUTE)
        for minutes in RATE_MINUTES
    }
    offset = F.col("tick_no") % _TICKS_PER_BLOCK

    def compute_contribution(decay: float) -> Column:
        """Return a tick's contribution to the rate, scaled to the start of its block. The run's first tick has weight 1."""
        weight = F.when(F.col("tick_no") == 0, 1.0).otherwise(-math.expm1(-decay))
        return weight * F.col("requests") / TICK_SECONDS * F.exp(decay * offset)

    ticks = materialize(_count_requests_per_tick(samples)).withColumn(
        "block", floor_div(F.col("tick_no"), _TICKS_PER_BLOCK)
    )
    max_block_age = math.ceil(
        _UNDERFLOW_EXPONENT / min(decays.values()) / _TICKS_PER_BLOCK
    )
    age_in_ticks = F.col("age") * _TICKS_PER_BLOCK
    carryover = (
        ticks.groupBy("run_id", "block")
        .agg(
            *(
                F.sum(compute_contribution(decay)).alias(name)
                for name, decay in decays.items()
            )
        )
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(max_block_age))))
        .groupBy("run_id", (F.col("block") + F.col("age")).alias("block"))
        .agg(
            *(
                F.sum(F.col(name) * F.exp(-decay * age_in_ticks)).alias(name)
                for name, decay in decays.items()
            )
        )
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("tick_no")
    rates = (
        (
            (F.zeroifnull(name) + F.sum(compute_contribution(decay)).over(block_window))
            * F.exp(-decay * offset)
        ).alias(name)
        for name, decay in decays.items()
    )
    return ticks.join(carryover, ["run_id", "block"], "left").select(
        "run_id", "tick_no", "requests", *rates
    )
