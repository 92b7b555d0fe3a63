import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadstone.llm import quality, queries
from tests.llm.corpora import DOCS_SCHEMA, generate_text, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, label int"


def to_noisy_uppercase(text):
    return " ".join(f"{word.upper()}!!" for word in text.split())


def test_ngram_features_are_binary_and_independent_of_batching():
    texts = ["a b c", "", "c a b a b a b", "c a b a b a b a b", "é"]
    batch_features = quality.ngram_features(pa.array(texts)).to_pylist()
    assert batch_features == [
        quality.ngram_features(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert batch_features[1] == [] and batch_features[2] == batch_features[3] == sorted(
        set(batch_features[2])
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 6)) < 0.5
    labels = rng.choice([-1.0, 1.0], 60)
    ratios = rng.normal(size=6)
    scaled = feature_mask * ratios
    design_matrix = np.column_stack(
        [
            scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12),
            np.ones(60),
        ]
    )
    settings = quality.Settings(cost=1.0, epochs=3000, tolerance=1e-8)
    fitted_weights = np.append(
        *quality.fit_svm(
            [row.nonzero()[0] for row in feature_mask], labels, ratios, settings
        )
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - labels * (design_matrix @ weights), 0).sum()
        )

    assert all(
        objective(fitted_weights) <= objective(fitted_weights + step) + 1e-6
        for step in rng.normal(0, 0.01, (300, 7))
    )


def test_ratios_and_scores_match_reference_with_duplicate_and_conflicting_labels(frame):
    def extract_features(text):
        return quality.ngram_features(pa.array([text])).to_pylist()[0]

    rng = random.Random(2)
    examples = [(generate_text(rng, 8), 1) for _ in range(9)] + [
        (to_noisy_uppercase(generate_text(rng, 8)), 0) for _ in range(6)
    ]
    examples += [("in dispute", 1)] * 3 + [("in dispute", 0)]
    model = quality.train(frame(examples, LABELLED_TEXT_SCHEMA))

    counts = [
        Counter(
            f
            for text, example_label in examples
            if example_label == label
            for f in extract_features(text)
        )
        for label in (0, 1)
    ]
    smoothed_totals = [count.total() + quality.NUM_FEATURES for count in counts]
    negative_probs, positive_probs = (
        [(count[f] + 1) / total for f in range(quality.NUM_FEATURES)]
        for count, total in zip(counts, smoothed_totals)
    )
    ratios = [math.log(p / q) for p, q in zip(positive_probs, negative_probs)]
    assert np.allclose(model.ratios, ratios)

    def reference_score(text):
        norm = math.hypot(*(ratios[f] for f in extract_features(text))) or 1
        margin = (
            sum(ratios[f] * model.weights[f] for f in extract_features(text)) / norm
            + model.bias
        )
        return 1 / (1 + math.exp(-3 * margin))

    rows = list(
        enumerate(
            [
                "in dispute",
                "",
                generate_text(rng, 9),
                to_noisy_uppercase(generate_text(rng, 9)),
            ]
        )
    )
    expected = [
        (doc_id, pytest.approx(reference_score(text)), reference_score(text) >= 0.5)
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(quality.classify(frame(rows, DOCS_SCHEMA), model))
        == expected
        and reference_score("in dispute") > 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, frame, tmp_path):
    rng, results = random.Random(3), []
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 9)
                if doc_id % 2
                else to_noisy_uppercase(generate_text(rng, 9))
            ),
        )
        for doc_id in range(40)
    ]
    for variant in ("true", "flipped"):
        labels = [
            (
                doc_id,
                doc_id % 2
                ^ (variant == "flipped" and zlib.crc32(b"%d" % doc_id) % 3 == 1),
            )
            for doc_id, _ in rows
        ]
        frame(rows, DOCS_SCHEMA).write.parquet(
            f"{tmp_path}/{variant}/documents.parquet"
        )
        frame(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/{variant}/labels.parquet"
        )
        results.append(
            collect_sorted_rows(queries.quality_scores(spark, f"{tmp_path}/{variant}"))
        )
    assert results[0] == results[1]


def test_scores_edge_case_rows_without_truncation(frame):
    rng = random.Random(1)
    examples = [(generate_text(rng, 30), 1) for _ in range(90)] + [
        (to_noisy_uppercase(generate_text(rng, 30)), 0) for _ in range(30)
    ]
    examples += [(None, 1), ("unlabelled", None), ("mislabelled", 7)]
    model = quality.train(
        frame(examples, LABELLED_TEXT_SCHEMA), settings=quality.Settings(sample_rows=60)
    )

    long_text = generate_text(rng, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " " + to_noisy_uppercase(long_text)),
        (5, "ka ki to"),
        (5, "ka ki to"),
    ]
    rows.append((None, to_noisy_uppercase(generate_text(rng, 30))))
    docs = frame([(*row, 1) for row in rows], f"{DOCS_SCHEMA}, score int")
    predictions = collect_sorted_rows(
        quality.classify(docs, model, keep=["doc_id", "score"])
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in predictions
    )
    scores = [score for _, score, _ in predictions]
    assert (
        scores[0] == scores[1]
        and scores[2] > scores[3]
        and scores[4] == scores[5] > 0.5 > scores[6]
    )
    assert quality.classify(frame([], DOCS_SCHEMA), model).isEmpty()


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([0, 0], -1), ([1], 1)])
def test_trains_with_fewer_than_two_classes(frame, labels, side):
    model = quality.train(
        frame([("some text", label) for label in labels], LABELLED_TEXT_SCHEMA)
    )
    assert np.sign(model.scores(pa.array(["other words"])) - 0.5) == [side]


def test_quality_scores_query_predicts_held_out_labels(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    predictions = {
        row.doc_id: row.predicted
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out
    }
    for label in (0, 1):
        ids = [
            doc_id
            for doc_id, value in zip(labels["doc_id"], labels["quality"])
            if value == label
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in ids
                    if doc_id in predictions
                ]
            )
            > 0.9
        )
