"""Exact text deduplication using Grace hashing.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null counts as empty.
Records are spilled to shared storage and hash-partitioned into buckets. A bucket that fits in memory is deduplicated
with an open-addressing hash table that compares full texts. Oversized buckets are spilled and repartitioned with a
different hash. Duplicates are combined before every spill, so even a text that makes up a third of the rows does not
skew a single task.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import get_shuffle_partitions
from loadstone.common.scratch import materialize
from loadstone.llm.arrays import strings_to_buffers, strings_from_buffers
from loadstone.llm.tasks import Batches, column, columns_except, slice_text_batches
from loadstone.llm.words import is_white_space

BUCKET_BYTES = 8 * 2**20
# A bucket fits at least this many records of any length, so that combining always shrinks a group of duplicates.
_MIN_BUCKET_RECORDS = 8
_RECORD_BYTES = 128


class _PartitionLevel(NamedTuple):
    """One partitioning level: its spilled records, and the deduplication results for buckets that fit in memory."""

    spill: DataFrame
    settled: DataFrame


def normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Collapse each run of whitespace to a single space."""
    data, offsets = strings_to_buffers(texts.fill_null(""))
    is_space = is_white_space(data)
    is_redundant = np.zeros(len(data) + 1, bool)
    is_redundant[1:-1] = is_space[:-1] & is_space[1:]
    is_redundant[offsets] = False
    normalized = data + (0x20 - data) * is_space
    return strings_from_buffers(
        normalized[~is_redundant[:-1]],
        offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets),
    )


def find_first_occurrences(values: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence, using a hash table with linear probing.

    Probing is vectorised over all rows. Hashes only select slots and skip comparisons; equality is checked on the
    values themselves.
    """
    num_rows = len(values)
    table = np.full(2 * num_rows + 1, num_rows)
    first_indices = np.empty(num_rows, np.int64)
    pending_rows = np.arange(num_rows)
    slots = (hashes % len(table)).astype(np.int64)
    while len(pending_rows):
        is_empty = table[slots] == num_rows
        np.minimum.at(table, slots[is_empty], pending_rows[is_empty])
        stored_rows = table[slots]
        is_match = stored_rows == pending_rows
        hash_matches = np.flatnonzero(
            ~is_match & (hashes[stored_rows] == hashes[pending_rows])
        )
        is_match[hash_matches] = pc.equal(
            values.take(pending_rows[hash_matches]),
            values.take(stored_rows[hash_matches]),
        )
        first_indices[pending_rows[is_match]] = stored_rows[is_match]
        pending_rows = pending_rows[~is_match]
        slots = (slots[~is_match] + 1) % len(table)
    return first_indices


def _combine_duplicates(records: pa.Table) -> pa.Table:
    """Set each record's ``leader`` to its representative, the first record with the same normalised text.

    The representative gets the group's total weight. The other records get zero weight and a null text and payload.
    """
    records = records.sort_by([("doc_id", "ascending"), ("record", "ascending")])
    normalized_texts = normalize_whitespace(records["text"].combine_chunks())
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in normalized_texts]
    first_indices = find_first_occurrences(
        normalized_texts, np.frombuffer(b"".join(digests), np.uint64)[::4]
    )
    representative_indices = pa.array(
        first_indices, mask=first_indices != np.arange(len(first_indices))
    )
    updated_columns = {
        "leader": records["record"].take(first_indices),
        "weight": np.bincount(
            first_indices, records["weight"].to_numpy(), len(first_indices)
        ).astype(np.int64),
        "digest": digests,
        "text": records["text"].take(representative_indices),
        "payload": records["payload"].take(representative_indices),
    }
    return pa.table(
        [updated_columns.get(name, records[name]) for name in records.column_names],
        schema=records.schema,
    )


def _filter_representatives(records: DataFrame) -> DataFrame:
    return records.where(F.col("weight") > 0)


def _partition_recursively(
    docs: DataFrame, payload: Column, bucket_bytes: int
) -> Iterator[_PartitionLevel]:
    """Spill and hash-partition the documents until every bucket fits in ``bucket_bytes``, yielding each level."""

    def combine_slices(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, bucket_bytes):
            yield from _combine_duplicates(pa.table(batch)).to_batches()

    record_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _RECORD_BYTES
    records = docs.select(
        F.monotonically_increasing_id().alias("record"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(None).cast("long").alias("leader"),
        F.lit(1).cast("long").alias("weight"),
        F.least(record_bytes, F.lit(bucket_bytes // _MIN_BUCKET_RECORDS)).alias("size"),
        F.lit(None).cast("binary").alias("digest"),
        F.col("text").alias("text"),
        payload.alias("payload"),
    )
    combined = records.mapInArrow(combine_slices, records.schema.toNullable())
    for level in count():
        spill = materialize(combined)
        total_bytes = _filter_representatives(spill).agg(F.sum("size")).first()[0] or 0
        num_buckets = max(
            2 * total_bytes // bucket_bytes, 4 * get_shuffle_partitions(docs)
        )
        bucketed = _filter_representatives(spill).withColumn(
            "bucket", F.pmod(F.xxhash64("digest", F.lit(level)), F.lit(num_buckets))
        )
        split_counts = bucketed.groupBy("bucket").agg(
            F.ceil(F.sum("size") / bucket_bytes).alias("parts")
        )
        oversized_buckets = split_counts.where(F.col("parts") > 1)
        if oversized_buckets.isEmpty():
            yield _PartitionLevel(
                spill,
                bucketed.groupBy("bucket").applyInArrow(
                    _combine_duplicates, bucketed.schema
                ),
            )
            return
        with_split_counts = lookup(bucketed, materialize(oversized_buckets), ["bucket"])
        within_limit = with_split_counts.where(F.isnull("parts"))
        yield _PartitionLevel(
            spill,
            within_limit.groupBy("bucket").applyInArrow(
                _combine_duplicates, within_limit.schema
            ),
        )
        salted = with_split_counts.where(F.isnotnull("parts")).withColumn(
            "part", F.pmod(F.xxhash64("record"), "parts")
        )
        combined = (
            salted.groupBy("bucket", "part")
            .applyInArrow(_combine_duplicates, salted.schema)
            .select(records.columns)
        )


def duplicate_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` for every row.

    Exactly one row per duplicate group is kept: the one with the smallest id, with nulls last. A repeated row counts
    as another duplicate. Other columns are ignored.
    """
    levels = list(_partition_recursively(docs, F.lit(True), bucket_bytes))
    link_cols = ["record", "doc_id", "leader", "weight", "digest"]
    settled = materialize(
        reduce(DataFrame.union, (level.settled.select(link_cols) for level in levels))
    )
    group_cols = ["keep_id", "group_size", "digest"]
    resolved = _filter_representatives(settled).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.col("weight")}
    )
    resolved = resolved.select(
        "record", "doc_id", *group_cols, F.lit(True).alias("kept")
    )
    # Propagate results back through the levels. Each join key matches at most one bucket's worth of duplicates.
    for records in (settled, *(level.spill for level in reversed(levels))):
        duplicates = records.where(F.col("weight") == 0).select(
            "record", "doc_id", "leader"
        )
        leader_groups = resolved.select(F.col("record").alias("leader"), *group_cols)
        resolved = resolved.union(
            duplicates.join(leader_groups, "leader").select(
                "record", "doc_id", *group_cols, F.lit(False)
            )
        )
        if len(levels) > 1:
            resolved = materialize(resolved)
    return resolved.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return the rows that ``duplicate_groups`` keeps, unchanged and with all their columns.

    The other columns are carried in a payload struct alongside the text, so the documents are shuffled only once.
    """
    payload_fields = {
        name: f"_{i}" for i, name in enumerate(columns_except(docs.columns, "text"))
    }
    levels = _partition_recursively(
        docs,
        F.struct(
            *(column(name).alias(field) for name, field in payload_fields.items())
        ),
        bucket_bytes,
    )
    output_cols = [
        F.col(
            f"payload.{payload_fields[name]}" if name in payload_fields else "text"
        ).alias(name)
        for name in docs.columns
    ]
    return reduce(
        DataFrame.union,
        (
            _filter_representatives(level.settled).select(output_cols)
            for level in levels
        ),
    )
