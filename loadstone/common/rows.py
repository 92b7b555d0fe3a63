"""General DataFrame transformations, designed to stay parallel under key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common import limits

_ROWS_PER_BLOCK = 10_000


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that downstream filters don't re-evaluate them.

    Catalyst pushes a predicate below a projection by inlining the projected expression at every
    reference. It doesn't do that for generator output. For the same reason, these columns are
    never collapsed into a downstream expression that is too large or doesn't support codegen.
    """
    if not columns:
        return rows
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(values)),
    )


def count_elements(
    rows: DataFrame, array_col: str, element_field: str, count_field: str
) -> DataFrame:
    """Replace the null-free array in ``array_col`` with an array of its distinct elements and their counts."""
    positions = F.when(
        F.size(array_col) > 0, F.sequence(F.lit(1), F.size(array_col))
    ).otherwise(F.array())
    run_ends = F.filter(
        positions,
        lambda end: ~F.get(array_col, end - 1).eqNullSafe(F.get(array_col, end)),
    )

    def encode_run(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("_run_ends", index - 1), F.lit(0))
        return F.struct(
            F.get(array_col, end - 1).alias(element_field),
            (end - start).alias(count_field),
        )

    df = compute_once(rows, **{array_col: F.sort_array(array_col)})
    return (
        compute_once(df, _run_ends=run_ends)
        .withColumn(array_col, F.transform("_run_ends", encode_run))
        .drop("_run_ends")
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame to select literals from; ``createDataFrame`` would start Python workers."""
    return spark.range(0, 1, 1, 1)


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per variant: its name in ``label_col``, then its columns."""
    structs = (
        F.struct(
            F.lit(name).alias(label_col),
            *(column.alias(alias) for alias, column in columns.items()),
        )
        for name, columns in variants.items()
    )
    return F.inline(F.array(*structs))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect a small single column, such as a setting, to the driver; raise if it exceeds ``max_rows``."""
    column = df.limit(max_rows + 1).toArrow().column(0)
    if len(column) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return column.to_pylist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few row groups so heavy per-row work uses all cores. Large inputs aren't shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if 1 < num_partitions <= 2 * num_cores:
        # Spark splits files by size, so a split without a row group yields an empty partition.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_partitions < 0.75 * num_cores else df


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(
    rows: DataFrame, times: Column | int, index_col: str, weight: int = 1
) -> DataFrame:
    """Repeat each row ``times`` times, adding a zero-based copy index in ``index_col``.

    Copies are generated in blocks that are shuffled first, so one row's copies are spread across tasks.
    The partition count scales with the output size, where each copy later expands to ``weight`` rows.
    """
    spark = rows.sparkSession
    counted_df = rows.withColumn("_times", F.lit(times).cast("bigint")).where(
        F.col("_times") > 0
    )
    num_output_rows = weight * (counted_df.agg(F.sum("_times")).first()[0] or 0)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_output_rows // limits.rows_per_task(spark),
    )

    block_size = max(_ROWS_PER_BLOCK // weight, 1)
    last_index = F.greatest(F.col("_times") - 1, F.lit(0))
    blocks_df = counted_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(block_size)))
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + block_size - 1, last_index)
    )
    return blocks_df.repartition(num_tasks, *blocks_df.columns).select(
        *rows.columns, F.explode(indices).alias(index_col)
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``, nulls first. Duplicates are combined before the shuffle."""
    non_key_struct = F.struct(*(name for name in rows.columns if name not in key))
    latest_df = rows.groupBy(*key).agg(
        F.max_by(non_key_struct, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*rows.columns)
