"""Broadcast and salted joins for lookup tables that are usually, but not always, small."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.scratch import materialize, materialize_observing

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_SALTED_KEYS = 10_000

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def total_bytes() -> Column:
    """Return an aggregate of the rows' JSON size in bytes, for comparison with ``limits.get_broadcast_threshold``."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def materialize_with_size(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and cache its size in the same pass, so ``lookup`` needs no extra job to compute it."""
    materialized_df, _table_size_cache[materialized_df] = materialize_observing(
        table, total_bytes()
    )
    return materialized_df


def can_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is within the broadcast threshold. Its size is computed on first use and cached."""
    threshold = limits.get_broadcast_threshold(table.sparkSession)
    if table not in _table_size_cache:
        plan = table._jdf.queryExecution().optimizedPlan()
        # Plan statistics give the file size of a plain scan, which avoids reading a large table to measure it.
        if (
            plan.nodeName() == "LogicalRelation"
            and int(str(plan.stats().sizeInBytes())) > threshold
        ):
            return False
        _table_size_cache[table] = table.agg(total_bytes()).first()[0]
    return _table_size_cache[table] <= threshold


def _salts(rows: DataFrame, table: DataFrame, key: Column, fans_out: bool) -> DataFrame:
    """Return each skewed ``_key`` with the number of salt buckets (``_salts``) needed to bound join output per task."""
    keys_df = rows.select(key.alias("_key"), F.lit(True).alias("left"))
    if fans_out:
        keys_df = keys_df.union(table.select(key, F.lit(False)))
    left_count = F.count_if("left")
    right_count = F.greatest(F.count_if(~F.col("left")), F.lit(1))
    num_salts = F.least(
        left_count,
        F.ceil(left_count / limits.rows_per_task(rows.sparkSession) * right_count),
    ).alias("_salts")
    skewed_keys_df = keys_df.groupBy("_key").agg(num_salts).where(F.col("_salts") > 1)
    return materialize(skewed_keys_df.orderBy(F.desc("_salts")).limit(_SALTED_KEYS))


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join with salting, splitting each skewed key in ``rows`` across tasks according to its output size.

    Only the ``table`` rows with a skewed key are replicated. ``how`` must be inner, left, semi or anti.
    """
    # Hash the join keys to bound their size; a collision only causes extra salting.
    key = F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in on))
    skewed_keys_df = F.broadcast(
        _salts(rows, table, key, fans_out=how in ("inner", "left"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = (
            df.withColumn("_key", key)
            .join(skewed_keys_df, "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_salt_counts_df.select(*df.columns, salt.alias("_salt"))

    # Include the partition ID so that duplicate rows can get different salts. Map columns can't be hashed.
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(name for name, dtype in rows.dtypes if "map<" not in dtype),
    )
    left_df = add_salt(rows, F.pmod(row_hash, "_salts"))
    right_df = add_salt(table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return left_df.join(right_df, [*on, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` with ``table``, using a broadcast join if ``table`` is small enough and a salted join otherwise."""
    if can_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)
