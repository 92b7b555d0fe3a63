import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstone.llm import language_id, queries
from loadstone.llm.lattice import Lattice
from loadstone.llm.trie import Trie
from tests.llm.corpora import DOCS_SCHEMA, generate_text, collect_sorted_rows

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def pieces():
    return language_id.read_vocabulary(
        queries.get_vocabulary_path(queries.MULTILINGUAL_PIECES)
    )


@pytest.fixture(scope="module")
def models(frame, pieces):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 200 + ["bb"] * 20 + ["cc"] * 20)
    ]
    return language_id.train(
        frame([*rows, (0, None, "aa"), (0, "ka", None)], LABELLED_SCHEMA),
        pieces,
        sample_docs=30,
    )


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_lattice_sums_over_all_segmentations(monkeypatch, stretch):
    monkeypatch.setattr("loadstone.llm.lattice._STRETCH", stretch)
    pieces = [b"a", b"b", b"ab", b"ba", b"aa", b"abab"]
    words = [b"ab", b"b", b"ababab", b"aaaab", b"bb"]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(6))
    weights = np.arange(1.0, 6)
    likelihoods, counts = [], np.zeros(6)
    for word, weight in zip(words, weights):
        segmentations = [
            (piece_ids, probabilities[piece_ids].prod())
            for piece_ids in enumerate_segmentations(word, pieces)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(counts, piece_ids, weight * probability / likelihoods[-1])
    lattice = Lattice(pa.array(words), Trie(dict(enumerate(pieces))))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, weights) == pytest.approx(counts)


def test_long_word_likelihood_does_not_underflow():
    lattice = Lattice(pa.array([b"a" * 5000]), Trie({0: b"a"}))
    assert lattice.log_likelihoods(np.array([1e-9])) == pytest.approx(
        [5000 * math.log(1e-9)]
    )


def reference_log_likelihood(word, piece_probs):
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - 64, 0), end)
            if word[start:end] in piece_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[start] + math.log(piece_probs[word[start:end]])
                    for start in starts
                ]
            )
        )
    return forward[-1]


def test_long_words_and_pieces_match_reference_forward_algorithm(models, pieces):
    unspaced_text = generate_text(random.Random(3), 900, "cc").replace(" ", "")
    words = [
        unspaced_text.encode(),
        "的一是我们这个".encode() * 240,
        b"a" * 2048,
        b"a" * 2049,
        max(pieces, key=len),
    ]
    piece_probs = dict(zip(pieces, models.probabilities[2]))
    lattice = Lattice(pa.array(words), models.vocabulary)
    expected = [reference_log_likelihood(word, piece_probs) for word in words]
    assert lattice.log_likelihoods(models.probabilities[2]) == pytest.approx(
        expected, rel=1e-12
    )
    counts = lattice.expected_counts(models.probabilities[2], np.ones(len(words)))
    assert counts @ list(map(len, pieces)) == pytest.approx(sum(map(len, words)))


def test_predictions_and_scores_match_reference(frame, models, pieces):
    distributions = [
        *(dict(zip(pieces, row)) for row in models.probabilities),
        dict.fromkeys(pieces, 1 / len(pieces)),
    ]

    def predict(text):
        weights = np.array([*models.priors, 0.001])
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()):
            likelihoods = np.exp(
                [
                    reference_log_likelihood(b" " + word, piece_probs)
                    for piece_probs in distributions
                ]
            )
            weights *= 0.95 * likelihoods + 0.05 * likelihoods.mean()
        return models.languages[weights[:-1].argmax()], pytest.approx(
            weights[:-1].max() / weights.sum(), rel=1e-5
        )

    rows = list(
        enumerate(
            [
                "Kaki, verge!",
                "e",
                "ou ein ta",
                "zzyzx",
                "schein2eau ELLE",
                "kaki mu zzyzx",
            ]
        )
    )
    assert collect_sorted_rows(
        language_id.identify_languages(frame(rows, DOCS_SCHEMA), models)
    ) == [(doc_id, *predict(text)) for doc_id, text in rows]


def test_duplicate_texts_do_not_affect_training(spark, frame, pieces):
    rng = random.Random(4)
    docs = frame(
        [
            (doc_id, generate_text(rng, 30, lang), lang)
            for doc_id, lang in enumerate(["aa", "bb"] * 20)
        ],
        LABELLED_SCHEMA,
    )
    duplicates_df = spark.range(300_000).select(
        "id", *map(F.lit, docs.where("doc_id = 1").first()[1:])
    )
    baseline = language_id.train(docs, pieces, sample_docs=15, iterations=1)
    with_duplicates = language_id.train(
        docs.union(duplicates_df), pieces, sample_docs=15, iterations=1
    )
    assert np.allclose(with_duplicates.probabilities, baseline.probabilities) and list(
        with_duplicates.priors
    ) == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_predictions(spark, frame, tmp_path):
    rng, results = random.Random(5), []
    rows = [
        (doc_id, generate_text(rng, 2, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    for name, wrong_label in (("true", None), ("changed", "cc")):
        relabelled = [
            (doc_id, text, zlib.crc32(b"%d" % doc_id) % 3 == 1 and wrong_label or lang)
            for doc_id, text, lang in rows
        ]
        frame(relabelled, LABELLED_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            collect_sorted_rows(queries.document_languages(spark, f"{tmp_path}/{name}"))
        )
    assert results[0] == [pytest.approx(row) for row in results[1]]


def test_edge_case_rows_are_identified_or_undetermined(frame, models):
    rng = random.Random(2)
    mixed_language_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 80_000, 'cc')}"
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 … 😀 ?", "und"),
        ("SCHEIN Verlichkeit", "bb"),
        (mixed_language_text, "cc"),
    ]
    cases += [("kakito" * 5000, "aa")]
    rows = [
        (doc_id, text, "wrong", lang) for text, lang in cases for doc_id in (1, 1, None)
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, lang_pred string, expected string")
    predictions = language_id.identify_languages(
        docs, models, keep=["lang_pred", "expected"]
    ).collect()
    assert len(predictions) == len(rows) and all(
        row.lang_pred == row.expected for row in predictions
    )
    assert all(
        row.score == 0 if row.expected == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_filter_returns_matching_rows_unchanged(frame, models):
    rows = [
        (1, "kaki tomu", "x"),
        (2, "verschein", "y"),
        (3, None, "z"),
        (4, "42", None),
    ]
    rows.append(
        (
            5,
            "это совсем другой язык, которого модель никогда не видела и поэтому не может узнать",
            "unlearned",
        )
    )
    docs = frame(rows, f"{DOCS_SCHEMA}, accepted string")
    assert collect_sorted_rows(language_id.filter_by_language(docs, models)) == rows[:2]
    assert (
        collect_sorted_rows(
            language_id.filter_by_language(docs, models, languages=["bb"])
        )
        == rows[1:2]
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(frame, pieces):
    docs = frame([(1, "same text", "zz"), (2, "same text", "yy")], LABELLED_SCHEMA)
    tied_models = language_id.train(docs, pieces, iterations=1)
    assert collect_sorted_rows(language_id.identify_languages(docs, tied_models)) == [
        (doc_id, "yy", pytest.approx(0.5, 1e-3)) for doc_id in (1, 2)
    ]
    assert language_id.filter_by_language(docs, tied_models).isEmpty()


def test_predicts_undetermined_without_training_labels(frame, pieces):
    empty_models = language_id.train(frame([], LABELLED_SCHEMA), pieces)
    assert collect_sorted_rows(
        language_id.identify_languages(frame([(1, "text")], DOCS_SCHEMA), empty_models)
    ) == [(1, "und", 0)]
    assert language_id.identify_languages(
        frame([], DOCS_SCHEMA), empty_models
    ).isEmpty()


def test_rejects_too_many_languages(spark, pieces):
    docs = spark.range(300).select(
        F.lit("a").alias("text"), F.col("id").cast("string").alias("lang")
    )
    with pytest.raises(ValueError, match="languages"):
        language_id.train(docs, pieces)


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
