"""Bin-pack documents into training sequences of bounded length, splitting only documents that are too long.

Packing is hierarchical. Each task runs best-fit on a bounded partition of the chunks and emits its nearly full bins.
The remaining bins become the items of the next round, which uses fewer tasks, until a single task is left. The
rounds operate on lengths only, so they shuffle no tokens.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.scratch import materialize
from loadstone.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    ranges,
    strings_from_buffers,
)
from loadstone.llm.bpe import SLICE_BYTES, Tokenizer
from loadstone.llm.tasks import (
    Batches,
    column,
    unique_column_name,
    columns_except,
    slice_text_batches,
    sanitized_text,
)

DEFAULT_SEQUENCE_LENGTH = 1024

_PLACEMENT_SCHEMA = "item long, draw long, bin long, offset long, load long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    separator_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``separator_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the 0-based chunk index), ``start``, ``length`` and ``ids`` as little-endian uint32
    values. Only a document's first chunk can be shorter than ``capacity``. A null or empty text yields just the
    separator. Every row is treated as a document, including duplicates and rows with a null id. Other columns are
    ignored.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = flatten_lists(tokenizer.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = parent_indices(lengths_to_offsets(chunk_counts))
            chunk_index = ranges(np.zeros_like(chunk_counts), chunk_counts)
            end = doc_lengths[doc_index] - capacity * (
                chunk_counts[doc_index] - 1 - chunk_index
            )
            length = np.minimum(end, capacity)
            tokens = strings_from_buffers(
                ids.view(np.uint8), 4 * lengths_to_offsets(length)
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_index),
                chunk_index.astype(np.int32),
                end - length,
                length,
                tokens,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return source.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin that has space for it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    free_space_mask = 0  # Bit n is set while some bin has exactly n free slots.
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _place(
    items: DataFrame, capacity: int, items_per_task: int, fill_threshold: float
) -> DataFrame:
    """Return the ``bin`` and ``offset`` of each ``item``. A bin is identified by the id of its first item."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(
            [("length", "descending"), ("draw", "ascending"), ("item", "ascending")]
        )
        lengths = partition["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        loads = np.bincount(bins, lengths).astype(np.int64)[bins]
        columns = [
            partition["item"],
            partition["draw"],
            partition["item"].take(bins),
            offsets,
            loads,
        ]
        return pa.table(columns, ["item", "draw", "bin", "offset", "load"])

    rounds = []
    slack = int(capacity * (1 - fill_threshold))
    for round_index in count():
        num_tasks = max(-(-items.count() // items_per_task), 1)
        partitioned = items.withColumn(
            "share", F.pmod(F.xxhash64("item", F.lit(round_index)), F.lit(num_tasks))
        )
        rounds.append(
            materialize(
                partitioned.groupBy("share").applyInArrow(
                    pack_partition, _PLACEMENT_SCHEMA
                )
            )
        )
        if num_tasks == 1:
            break
        underfull = rounds[-1].where(
            (F.col("item") == F.col("bin")) & (F.col("load") < capacity - slack)
        )
        items = underfull.select("item", "draw", F.col("load").alias("length"))
        # Relax the threshold each round. Best-fit leaves at most one bin per task under half full, so this converges.
        slack = min(4 * slack + 1, (capacity + 1) // 2)

    placements = rounds.pop()
    for previous_round in reversed(rounds):
        outer_bins = placements.select("item", "bin", "offset").toDF(
            "bin", "outer_bin", "outer_offset"
        )
        offset = F.col("offset") + F.coalesce("outer_offset", F.lit(0))
        joined = previous_round.join(outer_bins, "bin", "left")
        placements = joined.select(
            "item", F.coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
        )
    return placements.select("item", "bin", "offset")


def pack(
    chunks: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    items_per_task: int = 100_000,
    fill_threshold: float = 0.995,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Each sequence is filled contiguously from offset 0.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. A bin whose fill ratio reaches
    ``fill_threshold`` is final after the first round. Chunks of equal length are ordered by a hash of their ids.
    """
    if items_per_task < 4:
        raise ValueError("items_per_task must be at least 4")
    passthrough_cols = [
        column(name) for name in columns_except(chunks.columns, "sequence_id", "offset")
    ]
    item_col = unique_column_name(chunks, "item")
    with_ids = materialize(
        chunks.select(
            *passthrough_cols, F.monotonically_increasing_id().alias(item_col)
        )
    )
    length = F.col("length").cast("long")
    if not with_ids.where(length.isNull() | ~length.between(1, capacity)).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    short_chunks = with_ids.where(length < capacity)
    items = short_chunks.select(item_col, F.xxhash64("doc_id", "piece"), length).toDF(
        "item", "draw", "length"
    )
    placements = materialize(
        _place(items, capacity, items_per_task, fill_threshold).toDF(
            item_col, "sequence_id", "offset"
        )
    )
    full_chunks = with_ids.where(length == capacity).select(
        *passthrough_cols, item_col, F.lit(0).cast("long")
    )
    return (
        lookup(short_chunks, placements, [item_col], "inner")
        .select(*passthrough_cols, "sequence_id", "offset")
        .union(full_chunks)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``offsets`` and concatenated token ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", "parts.doc_id", "parts.offset", ids)
    )
    return sequences.toDF("sequence_id", "doc_ids", "offsets", "ids")
