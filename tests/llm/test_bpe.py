import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from loadstone.llm import bpe, queries
from loadstone.llm.arrays import lengths_to_offsets
from loadstone.llm.merges import MergeTable
from tests.llm.corpora import DOCS_SCHEMA, sort_rows, generate_text, collect_sorted_rows

FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "É",
        "é",
        "é",
        "̸",
        "Σ",
        "ς",
        "İ",
        "ß",
        "Я",
        "中",
        "が",
        "😀",
        "a" * 70,
    ),
    *(
        "'s",
        "'",
        "'ll",
        ".",
        "!!",
        "=",
        "<",
        "1",
        "23",
        "\x00",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
    *(" ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\x1c", " ", "　"),
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def both(request):
    path = queries.get_vocabulary_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def encode_with_library(hf_tokenizer, text):
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_merges_sequentially(symbols, merges, first):
    tokens = list(symbols)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [first + rank]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_detects_and_repairs_only_incorrect_merge_proposals(seed):
    rng, merges = random.Random(seed), []
    while len(merges) < 25:
        pair = tuple(
            min(rng.randrange(3 + len(merges)) for _ in range(3)) for _ in range(2)
        )
        merges += [pair] * (pair not in merges)
    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 3, 5, 8, 13, 64, 65, 150]))
        for _ in range(200)
    ]
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets([len(word) for word in words])
    merge_table = MergeTable(3, merges)
    expected = [apply_merges_sequentially(word, merges, 3) for word in words]

    proposal = merge_table.propose(symbols, offsets)
    proposed_tokens = [
        part[part >= 0].tolist() for part in np.split(proposal, offsets[1:-1])
    ]
    mismatches = [i for i in range(len(words)) if proposed_tokens[i] != expected[i]]
    assert (
        0 < len(mismatches) < len(words)
        and merge_table.failing_words(proposal, offsets).tolist() == mismatches
    )
    assert merge_table.encode(symbols, offsets).to_pylist() == expected


def test_edge_case_texts_match_hf_tokenizer(both):
    tokenizer, hf_tokenizer = both
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [
        f"a{chr(code_point)}b {chr(code_point)}"
        for code_point in [*range(0x600), *range(0x3000, 0x3100)]
    ]
    expected = [encode_with_library(hf_tokenizer, text) for text in texts]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == hf_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_edge_case_rows_without_truncation(both, frame):
    tokenizer, hf_tokenizer = both
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 20_000),
    ]
    rows.append((5, generate_text(random.Random(2), 100_000)))
    docs = frame(
        [(*row, "clash", 7) for row in rows], f"{DOCS_SCHEMA}, IDS string, `_0.a` int"
    )
    encoded_df = bpe.encode(docs, tokenizer, keep=["doc_id", "IDS", "_0.a"])
    assert encoded_df.columns == ["doc_id", "_0.a", "ids"]
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, 7, encode_with_library(hf_tokenizer, text)) for doc_id, text in rows
    )
    assert bpe.decode(
        bpe.encode(frame([], DOCS_SCHEMA), tokenizer), tokenizer
    ).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(both, frame):
    tokenizer, hf_tokenizer = both
    rows = [(1, None), (2, []), (3, [5, None, -1, 99_999, 700]), (4, [127, 64])]
    expected = [
        (1, ""),
        (2, ""),
        (3, hf_tokenizer.decode([5, 700])),
        (4, hf_tokenizer.decode([127, 64])),
    ]
    assert (
        collect_sorted_rows(
            bpe.decode(frame(rows, "doc_id long, ids array<int>"), tokenizer)
        )
        == expected
    )


def test_byte_level_round_trip_is_lossless(frame):
    tokenizer = bpe.Tokenizer(queries.get_vocabulary_path(queries.BYTE_TOKENIZER))
    rows = list(enumerate([*FRAGMENTS, "".join(FRAGMENTS)]))
    assert (
        collect_sorted_rows(
            bpe.decode(bpe.encode(frame(rows, DOCS_SCHEMA), tokenizer), tokenizer)
        )
        == rows
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with open(
        queries.get_vocabulary_path(queries.BYTE_TOKENIZER), encoding="utf-8"
    ) as file:
        (tmp_path / "other.json").write_text(
            json.dumps(json.load(file) | {"normalizer": {"type": "NFKC"}})
        )
    with pytest.raises(ValueError, match="supported"):
        bpe.Tokenizer(str(tmp_path / "other.json"))


def test_round_trip_digests_match_hf_tokenizer(spark, data_dir):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        queries.get_vocabulary_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = encode_with_library(hf_tokenizer, doc["text"])
        texts = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sort_rows(
        expected
    )
