import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadstone.llm import lm_scoring, queries
from loadstone.llm.arrays import hash_strings
from loadstone.llm.hmm import HiddenMarkovModel
from tests.llm.corpora import DOCS_SCHEMA, sort_rows, generate_text, collect_sorted_rows
from tests.llm.sql import collect_sql_rows

FAST_SETTINGS = lm_scoring.Settings(iterations=1)


def reference_unigram_scores(rows):
    tokens = [[*(text or "").encode().lower().split(), b""] for _, text, _ in rows]
    counts = Counter(
        token
        for (_, _, is_train), words in zip(rows, tokens)
        if is_train
        for token in words
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for (doc_id, _, is_train), words in zip(rows, tokens):
        score = sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in words)
        yield doc_id, bool(is_train), len(words), sum(
            word in counts for word in words
        ), counts.total(), score


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force_for_any_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr("loadstone.llm.hmm._LONG_SEQUENCE", stretch)
    monkeypatch.setattr("loadstone.llm.hmm._STRETCH", stretch)
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2, 0], [1], [3, 3, 1, 0, 2], [0, 1, 2], [1, 1]]
    likelihoods = []
    expected = np.zeros(model.counts_shape)
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        weights = model.first[paths[:, 0]] * model.transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        weights *= model.emissions[symbols, paths].prod(axis=1)
        likelihoods.append(weights.sum())
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(
                expected,
                ([0, *(1 + path[:-1]), *(4 + np.array(symbols))], [*path, *path]),
                posterior,
            )
    counts = np.zeros(model.counts_shape)
    model.add_expected_counts(pa.array(sequences), counts)
    assert model.log10_likelihoods(pa.array(sequences)) == pytest.approx(
        np.log10(likelihoods), abs=1e-12
    )
    assert counts == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_edge_case_counts_are_exact_for_any_common_words_limit(frame, common_words):
    rows = [
        (1, None, True),
        (2, " \n", False),
        (None, "A a\tÉ é\xa0b", True),
        (3, "ka ki", True),
        (3, "ka ki", True),
    ]
    rows += [
        (4, generate_text(random.Random(1), 200_000), True),
        (5, "ka unseen " + "w" * 5000, None),
        (6, "w" * 5000, True),
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, score boolean").withColumns(
        {"learn": F.lit("clash"), "row": F.lit(1)}
    )
    actual = collect_sorted_rows(
        lm_scoring.score_corpus(
            docs, F.col("score"), FAST_SETTINGS._replace(common_words=common_words)
        )
    )
    assert [row[:-1] for row in actual] == [
        pytest.approx(row) for row in sort_rows(reference_unigram_scores(rows))
    ]
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_frequent_long_word_is_excluded_from_rare_word_join(frame, monkeypatch):
    original_encode = lm_scoring._encode
    joined_words = []

    def encode_spy(docs, common):
        encoded_df = original_encode(docs, common)
        joined_words.extend(
            bytes(word) for row in encoded_df.collect() for word in row.rare
        )
        return encoded_df

    monkeypatch.setattr(lm_scoring, "_encode", encode_spy)
    rows = [
        (doc_id, f"{'=' * 80} {'=' * 80}{doc_id}", doc_id > 0) for doc_id in range(40)
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, learn boolean")
    actual = collect_sorted_rows(
        lm_scoring.score_corpus(
            docs, F.col("learn"), FAST_SETTINGS._replace(common_words=10)
        )
    )
    assert [row[:-1] for row in actual] == [
        pytest.approx(row) for row in reference_unigram_scores(rows)
    ]
    assert len(joined_words) == len(set(joined_words)) == 40


def test_single_state_hmm_matches_unigram_model_with_one_oov_word_per_symbol(frame):
    docs = frame([(1, "a b a c"), (2, "b d")], DOCS_SCHEMA)
    for row in lm_scoring.score_corpus(
        docs, F.col("doc_id") == 1, FAST_SETTINGS._replace(states=1)
    ).collect():
        log_correction = math.log10(
            (5 + 0.1 * 5) / (5 + 0.1 * (3 + lm_scoring.SYMBOLS))
        )
        assert row.score == pytest.approx(
            row.unigram_score + row.n_tokens * log_correction
        )


def test_multi_state_score_matches_sum_over_all_paths(frame, monkeypatch):
    original_fit, models = lm_scoring.baum_welch, []
    monkeypatch.setattr(
        lm_scoring,
        "baum_welch",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    rows = [(1, "a b a c"), (2, "B a b"), (3, "c d a"), (4, "")]
    scores_df = lm_scoring.score_corpus(
        frame(rows, DOCS_SCHEMA),
        F.col("doc_id") < 3,
        lm_scoring.Settings(states=3, iterations=2),
    )
    (model,), counts = models, Counter({"a": 3, "b": 3, "c": 1, "": 2})
    symbols = dict(
        zip("abcd", lm_scoring.hashes_to_symbols(hash_strings(pa.array("abcd"))))
    ) | {"": 0}

    def compute_probability(text):
        words = [*text.lower().split(), ""]
        # An in-vocabulary word shares its symbol's probability mass with out-of-vocabulary words.
        word_probs = [
            (counts[word] + 0.1) / (counts[word] + 0.2) if word and counts[word] else 1
            for word in words
        ]
        paths = np.array(list(itertools.product(range(3), repeat=len(words))))
        path_probs = model.first[paths[:, 0]] * model.transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        return (
            path_probs
            @ model.emissions[[symbols[word] for word in words], paths].prod(axis=1)
            * math.prod(word_probs)
        )

    expected = [
        (doc_id, pytest.approx(math.log10(compute_probability(text)), rel=1e-5))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(scores_df.select("doc_id", "score")) == expected


def test_all_tokens_are_oov_without_training_rows(frame):
    (row,) = lm_scoring.score_corpus(
        frame([(1, "a b")], DOCS_SCHEMA), F.lit(False), FAST_SETTINGS
    ).collect()
    assert row[:-1] == (1, False, 3, 0, 0, pytest.approx(0)) and math.isfinite(
        row.score
    )
    assert lm_scoring.score_corpus(
        frame([], DOCS_SCHEMA), F.lit(True), FAST_SETTINGS
    ).isEmpty()


def test_hmm_outperforms_unigram_model_on_held_out_documents(spark, data_dir):
    actual = collect_sorted_rows(queries.language_model_scores(spark, data_dir))
    assert [row[:-1] for row in actual] == [
        pytest.approx(row)
        for row in collect_sql_rows(queries.UNIGRAM_SCORES_SQL, data_dir)
    ]
    gains = [
        (score - unigram_score) / n_tokens
        for _, held_out, n_tokens, _, _, unigram_score, score in actual
        if held_out
    ]
    assert np.mean(gains) > 0.15
