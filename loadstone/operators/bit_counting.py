"""Count the documents matching each condition within one task's tile, using bitsets of 64 documents per word.

Each key and each range bound maps to a bitset of documents. A condition is evaluated with bitwise AND and OR over
these bitsets, and its count is the popcount of the result, so matches are never materialized as rows.

This module is pickled by value and sent to the executors with each task, so it imports nothing from the package.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from operator import iand, ior

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batch sizes are chosen so that the bitsets fit in the CPU cache.
_DOCUMENTS_PER_STEP = 2048
_CONDITIONS_PER_STEP = 1024


def _build_bitsets(
    num_bitsets: int, bitset_indices: np.ndarray, doc_indices: np.ndarray, size: int
) -> np.ndarray:
    """Return ``num_bitsets`` bitsets of ``size`` bits, with bit ``doc_indices[i]`` set in ``bitset_indices[i]``."""
    bitsets = np.zeros((num_bitsets, -(-size // 64)), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (bitset_indices, doc_indices // 64),
        np.uint64(1) << (doc_indices % 64).astype(np.uint64),
    )
    return bitsets


def _build_key_bitsets(doc_keys: pa.ListArray, keys: pa.Array) -> np.ndarray:
    """Return one bitset for each of ``keys``, marking the documents that contain it."""
    key_indices = pc.index_in(doc_keys.flatten(), keys).fill_null(len(keys)).to_numpy()
    doc_indices = np.repeat(
        np.arange(len(doc_keys)), doc_keys.value_lengths().to_numpy()
    )
    return _build_bitsets(len(keys) + 1, key_indices, doc_indices, len(doc_keys))[:-1]


def _group_conditions_by_shape(conditions: pa.Table, keys: pa.Array) -> Iterator[tuple]:
    """Group conditions by the lengths of their key lists and the values they constrain.

    Yield each group's row indices, constrained value indices, and matrices of key indices and lower and upper bounds.
    """
    key_lists = conditions["needs"].combine_chunks()
    sizes = pa.ListArray.from_arrays(
        key_lists.offsets, key_lists.values.value_lengths()
    )
    shape_cols = (
        pc.binary_join(col.cast(pa.list_(pa.string())), ",")
        for col in (sizes, conditions["value_nos"])
    )
    shapes = pa.table(
        [*shape_cols, np.arange(len(conditions))], ["sizes", "limited", "row"]
    )
    for rows in shapes.group_by(["sizes", "limited"], use_threads=False).aggregate(
        [("row", "list")]
    )["row_list"]:
        group, rows = conditions.take(rows.values), rows.values.to_numpy()
        flat_keys, *bounds = (
            pc.list_flatten(group[name], recursive=True)
            for name in ("needs", "los", "his")
        )
        key_indices, lows, highs = (
            x.to_numpy().reshape(len(group), -1)
            for x in (pc.index_in(flat_keys, keys), *bounds)
        )
        key_matrices = np.split(
            key_indices, np.cumsum(sizes[rows[0]].as_py())[:-1], axis=1
        )
        yield rows, group["value_nos"][0].as_py(), key_matrices, lows, highs


def count_in_tile(conditions: pa.Table, documents: pa.Table) -> pa.Table:
    """Return ``condition_id`` and ``count`` for each condition that matches at least one document.

    Each document has ``keys`` and ``values``. To match, it must contain a key from every list in the condition's
    ``needs``, and its values at ``value_nos`` must lie between ``los`` and ``his``, inclusive. ``needs`` must contain
    at least one list.
    """
    counts = np.zeros(len(conditions), np.int64)
    keys = pc.list_flatten(conditions["needs"], recursive=True).unique()
    groups = list(_group_conditions_by_shape(conditions, keys))
    for doc_offset in range(0, len(documents), _DOCUMENTS_PER_STEP):
        doc_batch = documents.slice(doc_offset, _DOCUMENTS_PER_STEP)
        size, key_bitsets = len(doc_batch), _build_key_bitsets(
            doc_batch["keys"].combine_chunks(), keys
        )
        is_key_present = key_bitsets.any(axis=1)
        values = pc.list_flatten(doc_batch["values"]).to_numpy()
        values = values.reshape(size, len(values) // size).T
        sorted_values = np.sort(values)
        # Prefix bitset k marks the k documents with the lowest values, so a range is the difference of two prefixes.
        singletons = (
            _build_bitsets(size + 1, np.arange(1, size + 1), order, size)
            for order in np.argsort(values)
        )
        prefix_bitsets = [np.bitwise_or.accumulate(bitsets) for bitsets in singletons]

        for rows, value_indices, key_matrices, lows, highs in groups:
            candidates = np.flatnonzero(is_key_present[key_matrices[0]].any(axis=1))
            for candidate_offset in range(0, len(candidates), _CONDITIONS_PER_STEP):
                batch = candidates[
                    candidate_offset : candidate_offset + _CONDITIONS_PER_STEP
                ]
                matches = reduce(
                    iand,
                    (
                        reduce(
                            ior,
                            (key_bitsets.take(idx, axis=0) for idx in matrix[batch].T),
                        )
                        for matrix in key_matrices
                    ),
                )
                for value_idx, low, high in zip(
                    value_indices, lows[batch].T, highs[batch].T
                ):
                    matches &= prefix_bitsets[value_idx].take(
                        sorted_values[value_idx].searchsorted(high, "right"), axis=0
                    )
                    matches &= ~prefix_bitsets[value_idx].take(
                        sorted_values[value_idx].searchsorted(low, "left"), axis=0
                    )
                counts[rows[batch]] += np.bitwise_count(matches).sum(
                    axis=1, dtype=np.int32
                )
    return pa.table(
        {"condition_id": conditions["condition_id"], "count": counts}
    ).filter(counts > 0)
