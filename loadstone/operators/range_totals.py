"""Aggregate points (sum, min, max) over many overlapping ranges without a range join.

Points are pre-aggregated into the aligned cells of ``functions.intervals`` at every level, forming a segment tree
stored as a table. Each range decomposes exactly into at most two cells per level and joins only those. Its cost is
therefore logarithmic in its width, regardless of how many points it contains or how many other ranges overlap it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.scratch import materialize_observing
from loadstone.functions.intervals import cell_at_level, covering_cells

_CELL = ["_level", "_cell"]
_ENDS = ["_lo", "_hi"]


class RangeAggregate(NamedTuple):
    """A per-point ``value`` and a ``combine`` aggregate that can also merge its partial results, such as sum or max."""

    value: Column
    combine: Callable[[Column], Column] = F.sum


def aggregate_over_ranges(
    ranges: DataFrame,
    bounds: tuple[Column, Column],
    points: DataFrame,
    position: Column,
    join_keys: Sequence[str],
    aggregates: Mapping[str, RangeAggregate],
) -> DataFrame:
    """Add to each range the ``aggregates`` of points with the same ``join_keys`` and a ``position`` within ``bounds``.

    Positions and bounds are integers, and both bounds are inclusive. Aggregates are null if no point matches, as with
    a null key, a null bound or reversed bounds. Duplicate points are all counted, and duplicate ranges are preserved.
    """
    agg_exprs = [
        aggregate.combine(F.col(name)).alias(name)
        for name, aggregate in aggregates.items()
    ]
    values = (aggregate.value.alias(name) for name, aggregate in aggregates.items())
    valid_points = points.select(
        *join_keys, position.cast("bigint").alias("_at"), *values
    ).dropna(subset=[*join_keys, "_at"])
    leaves, min_position, max_position = materialize_observing(
        valid_points.groupBy(*join_keys, "_at").agg(*agg_exprs),
        F.min("_at"),
        F.max("_at"),
    )

    with_bounds = ranges.withColumns(
        {name: bound.cast("bigint") for name, bound in zip(_ENDS, bounds)}
    )
    # Clamp ranges to the min and max positions, so that an open-ended range adds few tree levels.
    lo = F.greatest("_lo", F.lit(min_position or 0))
    hi = F.least("_hi", F.lit(max_position or 0))
    valid_ranges = with_bounds.select(*join_keys, *_ENDS).dropna().where(lo <= hi)
    distinct_ranges, max_width = materialize_observing(
        valid_ranges.distinct(), F.max(hi - lo)
    )
    depth = ((max_width or 0) + 1).bit_length() - 1

    levels = leaves.withColumn("_level", F.explode(F.lit(list(range(depth + 1)))))
    tree = (
        levels.withColumn("_cell", cell_at_level(F.col("_at"), F.col("_level")))
        .groupBy(*join_keys, *_CELL)
        .agg(*agg_exprs)
    )
    range_cells = distinct_ranges.select(
        "*", F.inline(covering_cells(lo, hi, F.lit(0), depth)).alias(*_CELL)
    )
    range_totals = (
        lookup(range_cells, materialize_with_size(tree), [*join_keys, *_CELL], "inner")
        .groupBy(*join_keys, *_ENDS)
        .agg(*agg_exprs)
    )
    return lookup(
        with_bounds, materialize_with_size(range_totals), [*join_keys, *_ENDS]
    ).select(*ranges.columns, *aggregates)
