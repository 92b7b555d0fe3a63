"""Ranks and running totals for groups that are too large for one task.

A window function sends a whole group to one task. These helpers range-partition the rows by sort key
instead, process each partition independently, and combine only one summary row per partition and group.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.rows import get_shuffle_partitions
from loadstone.common.scratch import materialize

Order = Sequence[Column | str]

_RANGE_GROUP_KEYS = ["_range", "_group"]


def _materialize_range_partitions(
    rows: DataFrame, group: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition, sort and materialize the rows so that recomputation can't change their partition or row IDs."""
    sort_keys = [*group, *order]
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    return materialize(indexed_df)


def add_row_number(
    rows: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number as column ``name``, ordered by ``order`` and beginning at ``start``."""
    indexed_df = _materialize_range_partitions(rows, [], order)
    stats_by_partition = {
        row[0]: row[1:]
        for row in indexed_df.groupBy("_range")
        .agg(F.min("_row"), F.count("*"))
        .collect()
    }
    partition_stats = [
        stats_by_partition.get(i, (0, 0))
        for i in range(max(stats_by_partition, default=0) + 1)
    ]
    start_numbers = itertools.accumulate(
        (size for _, size in partition_stats), initial=start
    )
    offsets_sql = ", ".join(
        f"{number - min_row_id}L"
        for number, (min_row_id, _) in zip(start_numbers, partition_stats)
    )
    return indexed_df.select(
        *rows.columns, F.expr(f"_row + array({offsets_sql})[_range]").alias(name)
    )


def add_group_row_number(
    rows: DataFrame, group: Sequence[str], order: Order, name: str, size: str
) -> DataFrame:
    """Add each row's 1-based position in its group by ``order`` as ``name``, and the group's row count as ``size``."""
    indexed_df = _materialize_range_partitions(rows, group, order).withColumn(
        "_group", F.struct(*group)
    )
    stats_df = indexed_df.groupBy(*_RANGE_GROUP_KEYS).agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy("_group")
    preceding_count = F.sum("_rows").over(group_window.orderBy("_range")) - F.col(
        "_rows"
    )
    offsets_df = stats_df.select(
        *_RANGE_GROUP_KEYS,
        (preceding_count - F.col("_first_row") + 1).alias("_offset"),
        F.sum("_rows").over(group_window).alias(size),
    )
    row_number = F.col("_row") + F.col("_offset")
    return indexed_df.join(offsets_df, _RANGE_GROUP_KEYS).select(
        *rows.columns, row_number.alias(name), size
    )


def running_total(
    rows: DataFrame, group: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` per group as ``name``, and the group's sum as ``group_total``."""
    indexed_df = _materialize_range_partitions(rows, group, order).withColumn(
        "_group", F.struct(*group)
    )
    sums_df = indexed_df.groupBy(*_RANGE_GROUP_KEYS).agg(F.sum(value).alias("_sum"))
    group_window = Window.partitionBy("_group")
    preceding_sum = F.sum("_sum").over(group_window.orderBy("_range")) - F.col("_sum")
    offsets_df = sums_df.select(
        *_RANGE_GROUP_KEYS,
        preceding_sum.alias("_offset"),
        F.sum("_sum").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*_RANGE_GROUP_KEYS)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.col("_offset") + F.sum(value).over(running_window)
    return indexed_df.join(offsets_df, _RANGE_GROUP_KEYS).select(
        *rows.columns, running_sum.alias(name), "group_total"
    )


def top_n_rows(rows: DataFrame, order: Order, limit: int, name: str) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked from 1. Each task emits at most ``limit`` rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, limit: int, name: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, with a 1-based rank in column ``name``."""

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn(name, rank).where(F.col(name) <= limit)

    spark = rows.sparkSession
    if limit <= limits.get_window_group_limit_threshold(spark):
        return rank_and_limit(rows, *group)
    num_buckets = get_shuffle_partitions(rows)
    if limit * num_buckets <= limits.rows_per_task(spark):
        return rank_and_limit(
            rank_and_limit(
                rows, *group, F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets))
            ),
            *group,
        )
    ranked_df = add_group_row_number(rows, group, order, name, "_size").where(
        F.col(name) <= limit
    )
    return ranked_df.select(*rows.columns, F.col(name).cast("int"))
