"""Test the skew-handling operators against their native Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.joins import can_broadcast, lookup
from loadstone.common.ordering import (
    add_group_row_number,
    add_row_number,
    running_total,
    top_n_per_group,
)
from loadstone.common.rows import repeat_rows, spread
from tests.comparison import assert_same_rows, get_physical_plan

ORDER_COLUMNS = ["value", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where 50% of rows share one hot key and 10% have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 10 != 1, (row_id % 37).cast("string")
    )
    return spark.range(2000).select(
        "id", key.alias("key"), (row_id * 7 % 13).alias("value")
    )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_are_numbered_without_gaps(rows, as_if_huge):
    expected = rows.withColumn(
        "n", F.row_number().over(Window.orderBy(*ORDER_COLUMNS)) - 1
    )
    assert_same_rows(add_row_number(rows, ORDER_COLUMNS, "n", start=0), expected)


def test_group_row_numbers_continue_across_range_partitions(rows, as_if_huge):
    window = Window.partitionBy("key")
    expected = rows.select(
        "*",
        F.row_number().over(window.orderBy(*ORDER_COLUMNS)),
        F.count("*").over(window),
    )
    assert_same_rows(
        add_group_row_number(rows, ["key"], ORDER_COLUMNS, "n", "size"), expected
    )


def test_running_totals_continue_across_range_partitions(rows, as_if_huge):
    window = Window.partitionBy("key")
    expected = rows.select(
        "*",
        F.sum("value").over(window.orderBy(*ORDER_COLUMNS)),
        F.sum("value").over(window),
    )
    assert_same_rows(
        running_total(rows, ["key"], ORDER_COLUMNS, "value", "total"), expected
    )


@pytest.mark.parametrize("limit", [0, 3, 50], ids=["none", "by slices", "by ranges"])
def test_top_n_per_group(rows, as_if_huge, limit):
    ranked = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert_same_rows(
        top_n_per_group(rows, ["key"], ORDER_COLUMNS, limit, "n"),
        ranked.where(F.col("n") <= limit),
    )


def test_small_limits_are_applied_before_the_shuffle(rows):
    assert "Partial" in get_physical_plan(
        top_n_per_group(rows, ["key"], ORDER_COLUMNS, 10, "n")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_matches_native_join(
    rows, frame, as_if_huge, how
):
    lookup_table = frame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("absent", 5)],
        "key string, extra int",
    )
    assert_same_rows(
        lookup(rows, lookup_table, ["key"], how), rows.join(lookup_table, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    rows, frame, as_if_huge, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = lookup(
        rows, frame([("hot", 1)], "key string, extra int"), ["key"], "inner"
    )
    assert get_max_partition_size(joined) < 400


def test_salted_join_handles_duplicate_rows_and_skew_on_both_sides(
    spark, as_if_huge, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(0, 32, 1, 16).select(
        F.lit("hot").alias("key"), F.create_map(F.lit(1), F.lit(2)).alias("m")
    )
    joined = lookup(
        left_df, spark.range(100).withColumn("key", F.lit("hot")), ["key"], "inner"
    )
    assert joined.count() == 3200 and get_max_partition_size(joined) <= 1200


def test_can_broadcast_rejects_large_table_without_scanning(spark, tmp_path, configure):
    configure({limits.BROADCAST_BYTES: "100"})
    # Write invalid Parquet so that any attempt to scan the file fails.
    (tmp_path / "part.parquet").write_bytes(b"not Parquet" * 10)
    assert not can_broadcast(spark.read.schema("key string").parquet(str(tmp_path)))


def test_small_lookup_table_is_broadcast(rows, frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(rows, frame([("hot",)], "key string"), ["key"])
    )


def test_only_inputs_with_few_row_groups_are_repartitioned(spark, tmp_path, configure):
    configure({"spark.sql.files.openCostInBytes": "1"})
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 8000, 1, 1).write.parquet(str(tmp_path / "one"))
    assert (
        get_max_partition_size(spread(spark.read.parquet(str(tmp_path / "one"))))
        <= 8000 / parallelism + 1
    )
    partitioned_df = spark.range(0, 8000, 1, 3 * parallelism)
    assert spread(partitioned_df) is partitioned_df


def test_repeat_rows_distributes_copies_across_partitions(frame, configure):
    configure({limits.ROWS_PER_TASK: "20000"})
    copies = repeat_rows(
        frame([("a", 400_001), ("b", 1), ("c", 0)], "key string, times int"),
        F.col("times"),
        "copy",
    )
    summary = copies.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert_same_rows(summary, [("a", 400_001, 400_001, 0, 400_000), ("b", 1, 1, 0, 0)])
    assert (
        copies.rdd.getNumPartitions() >= 20 and get_max_partition_size(copies) < 150_000
    )
