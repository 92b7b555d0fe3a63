import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from loadstone.llm import queries
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy credential used only in tests.
PASSWORD = "made-up-password"


def document(doc_id, text, lang="aa"):
    return doc_id, text, lang, None, text and len(text) or None


def test_pipeline_applies_all_stages(spark, frame, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_text(rng, 3000 if doc_id == 5 else 150) for doc_id in range(10)
    }
    rows = [document(*row) for row in clean_texts.items()]
    rows += [
        document(20, "12345 !"),
        document(21, None),
        document(22, clean_texts[1].replace(" ", "  ")),
    ]
    rows += [
        document(23, replace_random_words(rng, clean_texts[2], 2)),
        document(24, f"kaki password={PASSWORD} tomu", None),
    ]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    tokens_by_doc = {}
    for doc_id, _, packed_ids in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece", "ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(packed_ids, "<u4").tolist()
        )
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        queries.get_vocabulary_path(queries.BYTE_TOKENIZER)
    )
    decoded_texts = {
        doc_id: hf_tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == clean_texts | {24: "kaki password=[REDACTED] tomu"}


LONG_TEXT = generate_text(random.Random(2), 100_000)
EDGE_CASE_ROWS = [
    document(1, None),
    document(2, ""),
    document(3, "kaki"),
    document(3, "kaki"),
    document(None, "tomu", None),
]
EDGE_CASE_ROWS.append(document(4, LONG_TEXT))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", EDGE_CASE_ROWS[2:]),
        ("exact_dedup", [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]]),
        ("near_dedup", EDGE_CASE_ROWS),
        ("secret_scan", EDGE_CASE_ROWS),
    ],
    ids=lambda value: value if isinstance(value, str) else "rows",
)
def test_stages_handle_edge_case_rows_and_preserve_columns(spark, frame, name, kept):
    conflicting_columns = dict.fromkeys(
        ["score", "accepted", "kept", "payload", "row", "redacted"], F.lit(0)
    )
    docs = frame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes and collect_sorted_rows(
        result_df.drop(*conflicting_columns)
    ) == sort_rows(kept)


def test_language_filter_does_not_drop_unlabelled_corpus(spark, frame):
    rows = [document(1, "kaki", None), document(2, "42", None), document(3, None, None)]
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_known_languages(
                spark, frame(rows, DOCUMENTS_SCHEMA), ""
            )
        )
        == rows[:1]
    )


def test_packing_handles_edge_case_rows(spark, frame):
    packed_df = corpus_pipeline.pack_sequences(
        spark, frame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumn("ids", F.lit(0)), ""
    )
    assert collect_sorted_rows(
        packed_df.where("piece = 0").select("doc_id")
    ) == sort_rows(row[:1] for row in EDGE_CASE_ROWS)


def test_redaction_updates_n_chars(spark, frame):
    redacted_df = corpus_pipeline.redact_secrets(
        spark, frame([document(1, f"token: {PASSWORD}")], DOCUMENTS_SCHEMA), ""
    )
    assert collect_sorted_rows(redacted_df) == [document(1, "token: [REDACTED]")]


def test_empty_input_produces_no_sequences(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
