"""Dyadic decomposition of integer ranges into aligned cells, which turns a range join into an equi-join.

Cell ``c`` at level ``k`` spans ``[c * 2**k, (c + 1) * 2**k)``. A range is covered by a few cells at different levels,
and a value looks up its own cell at each level in use. Cells work best over a value's ``quantile_position``, where
a slightly wider range matches only slightly more rows, however skewed the data is.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A range's finest cells are this many levels below its own width, so its cover exceeds it by at most an eighth.
DEPTH = 5
MAX_POSITION = 2**40


def quantile_position(value: Column, quantiles: Sequence[int]) -> Column:
    """Map a value to ``0..MAX_POSITION`` by its rank among evenly spaced ``quantiles``, preserving order.

    Positions are linearly interpolated between quantiles. A frequent value that spans many quantiles is centred in
    a gap proportional to its frequency, so the cells of neighbouring values don't include it.
    """
    bounds = F.from_json(F.lit(str(list(quantiles))), "array<bigint>")
    unit = MAX_POSITION // (2 * len(quantiles) + 1)

    def binary_search(compare: Callable[[Column, Column], Column]) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                compare(F.get(bounds, count + step - 1), value), count + step
            ).otherwise(count)

        return F.aggregate(
            F.lit([2**bit for bit in range(len(quantiles).bit_length(), -1, -1)]),
            F.lit(0),
            advance,
        )

    def interpolate(ranks: Column) -> Column:
        left, right = (
            F.get(bounds, index).cast("double") for index in (ranks[1] - 1, ranks[0])
        )
        offset = F.when(
            ranks[0] == ranks[1],
            F.floor(F.try_divide(value - left, right - left) * unit),
        )
        return (ranks[0] + ranks[1]).cast("bigint") * unit + F.zeroifnull(offset)

    wrapped_ranks = F.array(
        F.array(binary_search(operator.lt), binary_search(operator.le))
    )
    return F.when(value.isNotNull(), F.transform(wrapped_ranks, interpolate)[0])


def cell_at_level(value: Column, level: Column) -> Column:
    """Return the cell at ``level`` that contains ``value``."""
    return F.call_function("shiftright", value, level)


def finest_level(lo: Column, hi: Column) -> Column:
    """Return the level of the smallest cells used to cover the range ``lo..hi``."""
    # Halve the bounds before subtracting to avoid overflow on the widest ranges.
    width_bits = F.length(F.bin(F.shiftright(hi, 1) - F.shiftright(lo, 1))) + 1
    return F.greatest(width_bits - DEPTH, F.lit(0))


def covering_cells(
    lo: Column, hi: Column, min_level: Column, depth: int = DEPTH
) -> Column:
    """Return ``level`` and ``cell`` of the fewest disjoint cells, none below ``min_level``, that cover ``lo..hi``.

    At each level, the cells within the range are contiguous. The first is needed if it is the right child of its
    parent, and the last if it is the left child; the rest are covered by higher levels. At most one cell at level
    ``min_level + depth`` may fit in the range.
    """
    start = cell_at_level(lo, min_level)
    end = cell_at_level(hi, min_level)

    def get_boundary_cells(level_offset: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level_offset)
        first = cell_at_level(start, level_offset) + (F.pmod(start, size) != 0).cast(
            "int"
        )
        last = cell_at_level(end, level_offset) - (F.pmod(end, size) != size - 1).cast(
            "int"
        )
        edges = (
            (first, F.pmod(first, F.lit(2)) == 1),
            (last, F.pmod(last, F.lit(2)) == 0),
        )
        level = (min_level + level_offset).alias("level")
        return F.array(
            *(
                F.when((first <= last) & keep, F.struct(level, cell.alias("cell")))
                for cell, keep in edges
            )
        )

    return F.array_compact(
        F.flatten(F.transform(F.lit(list(range(depth + 1))), get_boundary_cells))
    )
