"""Helpers for running vectorized code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadstone.llm.arrays import run_offsets, slices_by_size

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 * 2**20
# Per-row overhead: operators keep state for each text, so even an empty one counts towards the slice size.
_ROW_BYTES = 256
_SUMS_PER_ROW = 16


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(names: Iterable[str], *excluded: str) -> list[str]:
    """Return the ``names`` that aren't among the lowercase ``excluded`` names, ignoring case as Spark does."""
    return [name for name in names if name.lower() not in excluded]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``rows``."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already sets it. Called by entry points.

    About four copies of each batch are held off-heap, so Spark's 64 MB default causes memory pressure on small
    executors.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_text_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` column holds about ``target_bytes``, or a single larger text."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for row_slice in slices_by_size(row_sizes, target_bytes):
            yield batch[row_slice]
        # Python workers are reused across tasks, so Arrow's memory pool would otherwise stay at its peak size.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``work`` to batches of texts, returning the ``keep`` columns and its arrays as the ``result_ddl`` columns."""
    result_schema = StructType.fromDDL(result_ddl)
    keep = columns_except(keep, *result_schema.names)
    # Alias pass-through columns by position to avoid name collisions.
    source = docs.select(
        *(column(name).alias(f"_{i}") for i, name in enumerate(keep)),
        sanitized_text().alias("text"),
    )
    schema = StructType(source.schema.fields[:-1] + result_schema.fields)
    names = schema.names
    result_types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, slice_bytes):
            results = (
                pa.array(values, dtype)
                for values, dtype in zip(work(batch["text"]), result_types, strict=True)
            )
            yield pa.record_batch([*batch.columns[:-1], *results], names)

    return source.mapInArrow(process_partition, schema).toDF(
        *keep, *result_schema.names
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to batches of about 2 MB of complete groups, sorted by the integer column ``key``.

    With millions of small groups, this is much cheaper than one call per group. The caller must bound the group size.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(batch[key].to_numpy())
            row_sizes = np.full(len(batch), 8 * batch.num_columns)
            for values in batch.columns:
                if pa.types.is_list(values.type):
                    row_sizes += (
                        values.value_lengths().to_numpy()
                        * values.type.value_type.byte_width
                    )
                elif not pa.types.is_primitive(values.type):
                    row_sizes += pc.binary_length(values).to_numpy()
            for group_slice in slices_by_size(
                np.add.reduceat(row_sizes, offsets[:-1])[:-1], 2**21
            ):
                yield batch[offsets[group_slice.start] : offsets[group_slice.stop]]
            pending = [batch[offsets[-2] :]]
        yield from pending

    sorted_rows = rows.repartition(key).sortWithinPartitions(key)
    return sorted_rows.mapInArrow(
        lambda batches: map(work, rebatch_by_group(batches)), schema
    )


def sum_over_tasks(
    rows: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: Sequence[int],
):
    """Call ``accumulate`` to add each batch's counts to a per-task array of ``shape``, and return the sum over tasks.

    Spark aggregates the arrays in fixed-size chunks, so the driver receives one array regardless of the task count.
    """
    size = int(np.prod(shape))
    chunked_shape = (-(-size // _SUMS_PER_ROW), _SUMS_PER_ROW)
    sum_cols = [f"sum_{i}" for i in range(_SUMS_PER_ROW)]

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(chunked_shape)
        for batch in batches:
            accumulate(batch, sums.ravel()[:size].reshape(shape))
        nonzero_chunks = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_chunks, *sums[nonzero_chunks].T], ["strip", *sum_cols]
        )

    partial_sums = rows.mapInArrow(
        sum_partition,
        ", ".join(["strip long", *(f"{name} double" for name in sum_cols)]),
    )
    chunk_sums = (
        partial_sums.groupBy("strip")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    total = np.zeros(chunked_shape)
    total[chunk_sums["strip"].to_numpy()] = np.column_stack(
        [chunk_sums[name].to_numpy() for name in sum_cols]
    )
    return total.ravel()[:size].reshape(shape)
