"""Vectorized sampling of words and ranks over Arrow batches. Per-word column expressions take nearly twice as long.

This module is pickled by value and shipped to executors with each task, so it must not import from the package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _uniform(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return each seed's SplitMix64 output (Steele et al., 2014) at index ``steps``, scaled to [0, 1)."""
    state = seeds.view(np.uint64) + (steps + 1).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def zipf_indexes(uniform: np.ndarray, size: int) -> np.ndarray:
    """Map uniform samples to ``0..size-1`` so that index ``k`` has exactly the Zipf weight ``1/(k+1)``."""
    harmonic = np.cumsum(1.0 / np.arange(1, size + 1))
    targets = uniform * harmonic[-1]
    # The k-th harmonic number is slightly above ln(k + 1/2) + gamma, so the estimate is at most one too high.
    estimate = np.minimum(
        (np.exp(targets - np.euler_gamma) - 0.5).astype(np.int64), size - 1
    )
    return estimate - ((estimate > 0) & (targets < harmonic[estimate - 1]))


def sample_zipf_rank(size: int, uniform: Column) -> Column:
    """Convert a uniform sample to a rank ``k`` in ``0..size-1`` with the Zipf weight ``1/(k+1)``."""

    @F.arrow_udf("bigint")
    def ranks(samples: pa.Array) -> pa.Array:
        return pa.array(zipf_indexes(samples.to_numpy(), size))

    return ranks(uniform)


def sample_words(
    vocabulary: Broadcast, size: int, skewed: bool, seed: Column, count: Column
) -> Column:
    """Sample an array of ``count`` words from the first ``size`` entries of a broadcast Arrow vocabulary."""

    @F.arrow_udf("array<string>")
    def words(seeds: pa.Array, counts: pa.Array) -> pa.Array:
        lengths = counts.to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        uniform = _uniform(np.repeat(seeds.to_numpy(), lengths), steps)
        indexes = (
            zipf_indexes(uniform, size) if skewed else (uniform * size).astype(np.int64)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), vocabulary.value.take(indexes)
        )

    return words(seed, count)


def join_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each run of adjacent rows into one row, concatenating ``value`` with spaces.

    Rows in a run share ``number`` and ``distribution`` and have consecutive ``place`` values. Each run keeps its
    first ``place``. Unsorted input only produces shorter runs.
    """
    for batch in filter(len, batches):
        distributions = batch["distribution"]
        continues_run = (np.diff(batch["number"].to_numpy()) == 0) & (
            np.diff(batch["place"].to_numpy()) == 1
        )
        continues_run &= pc.equal(distributions[1:], distributions[:-1]).to_numpy(
            zero_copy_only=False
        )
        offsets = np.flatnonzero(
            np.concatenate([[True], ~continues_run, [True]])
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["value"]),
            pa.scalar(" ", batch["value"].type),
        )
        yield batch.take(offsets[:-1]).set_column(
            batch.schema.get_field_index("value"), "value", joined
        )
