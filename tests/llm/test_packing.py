import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import functions as F

from loadstone.llm import bpe, packing, queries
from tests.llm.corpora import DOCS_SCHEMA, sort_rows, generate_text, collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer(queries.get_vocabulary_path(queries.BYTE_TOKENIZER))


def reference_pieces(rows, capacity):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        queries.get_vocabulary_path(queries.BYTE_TOKENIZER)
    )
    for doc_id, text in rows:
        token_ids = np.array(
            [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def get_sequence_lengths(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.best_fit([6, 8, 2, 5, 4, 10], 10) == (
        [0, 1, 1, 3, 0, 5],
        [0, 0, 8, 0, 6, 0],
    )


def test_pack_matches_reference_best_fit_decreasing(frame):
    lengths, bins = random.Random(2).sample(range(1, 1024), 300), []
    for length in sorted(lengths, reverse=True):
        # Break ties between equally full bins by choosing the most recently updated one.
        best_bin = max(
            (items for items in reversed(bins) if sum(items) + length <= 1024),
            key=sum,
            default=[],
        )
        bins = [items for items in bins if items is not best_bin] + [
            [*best_bin, length]
        ]
    actual_bins = defaultdict(list)
    packed = packing.pack(
        frame([(length, 0, length) for length in lengths], PIECES_SCHEMA)
    )
    for sequence_id, _, length in collect_sorted_rows(
        packed.select("sequence_id", "offset", "length")
    ):
        actual_bins[sequence_id].append(length)
    assert sorted(actual_bins.values()) == sorted(bins)


def test_chunks_packs_and_assembles_edge_case_rows(frame, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 15),
        (5, " a" * 16),
    ]
    rows.append((6, generate_text(random.Random(1), 20_000)))
    pieces = packing.tokenize_and_chunk(
        frame(rows, DOCS_SCHEMA).withColumn("length", F.lit("clash")),
        tokenizer,
        2,
        capacity=16,
    )
    packed = packing.pack(
        pieces.withColumns({"item": F.lit("kept"), "Offset": F.lit("replaced")}),
        capacity=16,
    )
    assert packed.columns == [*pieces.columns, "item", "sequence_id", "offset"]
    assert collect_sorted_rows(packed.select(pieces.columns)) == sort_rows(
        reference_pieces(rows, 16)
    )

    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert len(sequences) == len(get_sequence_lengths(packed, 16))
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_empty_input_returns_no_sequences(frame, tokenizer):
    assert packing.pack(
        packing.tokenize_and_chunk(frame([], DOCS_SCHEMA), tokenizer, 2)
    ).isEmpty()


def test_merges_underfilled_bins_across_tasks(frame, as_if_huge):
    pieces = frame(
        [(doc_id, 0, 1 + doc_id % 3) for doc_id in range(600)], PIECES_SCHEMA
    )
    lengths = get_sequence_lengths(
        packing.pack(pieces, capacity=100, items_per_task=10), 100
    )
    assert sum(lengths) == 1200 and len(lengths) <= 18


def test_pack_terminates_when_no_bins_can_be_merged(frame):
    pieces = frame([(7, 0, 51)] * 40, PIECES_SCHEMA)
    assert (
        get_sequence_lengths(packing.pack(pieces, capacity=100, items_per_task=4), 100)
        == [51] * 40
    )


@pytest.mark.parametrize("length", [0, 1025, None])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="length"):
        packing.pack(frame([(1, 0, length)], PIECES_SCHEMA))


def test_packed_sequences_query_achieves_high_packing_efficiency(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in reference_pieces(zip(docs["doc_id"], docs["text"]), 1024)
    ]
    packed = queries.packed_sequences(spark, data_dir)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    assert np.mean(get_sequence_lengths(packed, 1024)) > 0.99 * 1024
