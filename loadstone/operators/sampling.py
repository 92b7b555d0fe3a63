"""Weighted sampling from empirical distributions of any cardinality, using Walker's alias method.

An alias table has one slot per value. A draw picks a slot uniformly, and a biased coin chooses between the slot's own
value and its alias, so each draw is one lookup. Here the tables are DataFrames and the lookups are joins. Values are
hashed into buckets small enough for one task to build a table for, and a top-level table selects the bucket. Because
slots are picked uniformly, even a value that accounts for a third of the draws is not a hot key, and nothing has to
fit in driver memory.
"""

import itertools
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.joins import lookup, materialize_with_size, total_bytes
from loadstone.common.scratch import materialize
from loadstone.functions.draws import RandomDraws

# ``build_alias_table`` runs on executors, so pickle this module by value to ship its code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES_PER_BUCKET = 2**16


def build_alias_table(weights: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return the threshold and alias of each slot, using exact integer arithmetic (Vose, 1991).

    A slot yields its own value if a uniform draw from ``[0, sum(weights))`` is below its threshold.
    """
    total = sum(weights)
    thresholds = [weight * len(weights) for weight in weights]
    aliases = list(range(len(weights)))
    underfull = [slot for slot, threshold in enumerate(thresholds) if threshold < total]
    overfull = [slot for slot, threshold in enumerate(thresholds) if threshold >= total]
    while underfull:
        slot, alias_slot = underfull.pop(), overfull[-1]
        aliases[slot] = alias_slot
        thresholds[alias_slot] -= total - thresholds[slot]
        if thresholds[alias_slot] < total:
            underfull.append(overfull.pop())
    return thresholds, aliases


def _build_alias_slots(
    weighted_values: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Materialize one alias table per group, from rows with a ``value``, a ``weight`` and a unique ``order``."""

    def build_group_slots(group: pa.Table) -> pa.Table:
        group = group.sort_by("order")
        thresholds, aliases = build_alias_table(group["weight"].to_pylist())
        columns = [*(group[name] for name in group_keys), range(len(group)), thresholds]
        return pa.table(
            [*columns, group["value"], group["value"].take(aliases)], column_names
        )

    column_names = [*group_keys, "slot", "threshold", "own", "alias"]
    schema = (
        weighted_values.select(*group_keys, "weight", "weight", "value", "value")
        .toDF(*column_names)
        .schema
    )
    return materialize_with_size(
        weighted_values.groupBy(*group_keys).applyInArrow(build_group_slots, schema)
    )


def _sample_from_alias_table(
    df: DataFrame, slots: DataFrame, group_keys: Sequence[str], draws: RandomDraws
) -> DataFrame:
    """Sample a ``value`` per row. Each row must have its alias table's ``group_keys``, ``size`` and ``total`` weight."""
    slot, uniform_draw = (
        draws.below(F.col(bound), f"{bound} of {group_keys[-1]}")
        for bound in ("size", "total")
    )
    with_slots = lookup(
        df.withColumn("slot", slot), slots, [*group_keys, "slot"], "inner"
    )
    value = F.when(uniform_draw < F.col("threshold"), F.col("own")).otherwise(
        F.col("alias")
    )
    return with_slots.select("row", "distribution", value.alias("value"))


class Sampler(NamedTuple):
    """Two-level alias tables for named distributions: ``buckets`` selects a bucket and ``values`` a value within it."""

    sizes: DataFrame
    buckets: DataFrame
    values: DataFrame

    @classmethod
    def of(
        cls, frequencies: DataFrame, values_per_bucket: int = VALUES_PER_BUCKET
    ) -> "Sampler":
        """Build a sampler from one row per ``distribution`` and nullable ``value``, with an integer ``weight``."""
        weight = F.col("weight").cast("bigint")
        frequencies = materialize(
            frequencies.select("distribution", "value", weight).where(weight > 0)
        )
        bucket_counts = frequencies.groupBy("distribution").agg(
            F.ceil(F.count("*") / values_per_bucket).alias("buckets")
        )
        bucketed = lookup(
            frequencies, materialize_with_size(bucket_counts), ["distribution"], "inner"
        )
        bucketed = bucketed.withColumns(
            {"bucket": F.pmod(F.xxhash64("value"), "buckets"), "order": F.col("value")}
        )

        size_and_total = F.count("*").alias("size"), F.sum("weight").alias("total")
        bucket_stats = bucketed.groupBy("distribution", "bucket").agg(*size_and_total)
        alias_inputs = {
            "value": F.struct("bucket", "size", "total"),
            "weight": F.col("total"),
            "order": F.col("bucket"),
        }
        bucket_stats = materialize(bucket_stats.withColumns(alias_inputs))
        sizes = materialize_with_size(
            bucket_stats.groupBy("distribution").agg(*size_and_total)
        )
        return cls(
            sizes,
            _build_alias_slots(bucket_stats, ["distribution"]),
            _build_alias_slots(bucketed, ["distribution", "bucket"]),
        )

    def by_size(self, names: Sequence[str]) -> Iterator[tuple[list[str], "Sampler"]]:
        """Yield ``(names, sampler)`` for the smallest distributions that together fit a broadcast, then for the rest.

        This keeps one high-cardinality distribution from forcing a shuffle join for all the others.
        """
        distribution = F.col("distribution")
        broadcast_threshold = limits.get_broadcast_threshold(self.values.sparkSession)
        byte_sizes = dict(
            self.values.where(distribution.isin(*names))
            .groupBy(distribution)
            .agg(total_bytes())
            .collect()
        )
        sorted_names = sorted(names, key=lambda name: byte_sizes.get(name, 0))
        num_broadcast = sum(
            size <= broadcast_threshold
            for size in itertools.accumulate(
                byte_sizes.get(name, 0) for name in sorted_names
            )
        )
        for batch in filter(
            None, (sorted_names[:num_broadcast], sorted_names[num_broadcast:])
        ):
            yield batch, self._replace(
                values=self.values.where(distribution.isin(batch))
            )

    def draw(self, df: DataFrame, seed: int) -> DataFrame:
        """Add a ``value`` sampled from each row's ``distribution``. Rows with an empty distribution are dropped.

        Each draw depends only on the seed and the row, and rows that differ in any column are sampled independently.
        """
        draws = RandomDraws(seed, "row")
        with_sizes = lookup(
            df.select(F.struct("*").alias("row"), "distribution"),
            self.sizes,
            ["distribution"],
            "inner",
        )
        bucketed = _sample_from_alias_table(
            with_sizes, self.buckets, ["distribution"], draws
        ).select("row", "distribution", "value.*")
        return _sample_from_alias_table(
            bucketed, self.values, ["distribution", "bucket"], draws
        ).select("row.*", "value")
