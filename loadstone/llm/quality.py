"""Text quality classifier: a linear SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps text, symbols and
repeated words in any language. Each binary feature is scaled by its log-count ratio between the classes, and the hinge
loss is minimised by dual coordinate descent (Hsieh et al., 2008). Scoring requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common.scratch import materialize, scratch_scope
from loadstone.llm.arrays import (
    strings_to_buffers,
    flatten_lists,
    hash_strings,
    list_sums,
    build_list_array,
    mix64,
    parent_indices,
    sorted_distinct,
)
from loadstone.llm.tasks import Batches, column, map_texts, sum_over_tasks
from loadstone.llm.words import split_words

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

# Maximum n-gram order for words and word shapes.
_WORD_ORDER, _SHAPE_ORDER = 2, 3
# Scales the sigmoid so that a margin of 1 maps to a score of about 0.95.
_SIGMOID_SCALE = 3.0


class Settings(NamedTuple):
    """Training settings.

    Log-count ratios are computed over all labelled rows, with additive ``smoothing``. The SVM is fitted on a hash-based
    sample of at most ``sample_rows`` rows and ``sample_features`` non-zero features in total, with hinge loss penalty
    ``cost``. Training stops after ``epochs`` epochs, or once it converges to within ``tolerance``.
    """

    smoothing: float = 1.0
    cost: float = 10.0
    epochs: int = 30
    tolerance: float = 0.05
    sample_rows: int = 20_000
    sample_features: int = 2**24


class QualityModel(NamedTuple):
    """A fitted model: per-feature log-count ``ratios`` and ``weights``, plus the ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return scores between 0 and 1, with the decision boundary at 0.5."""
        features, offsets = flatten_lists(ngram_features(texts))
        scaled = self.ratios[features]
        margins = (
            list_sums(scaled * self.weights[features], offsets)
            / _norms(scaled, offsets)
            + self.bias
        )
        return (1 + np.tanh(_SIGMOID_SCALE * margins / 2)) / 2


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, bucketed length and the character classes of its first and last bytes."""
    data, offsets = strings_to_buffers(words)
    char_classes = np.array(
        [
            ord("a") if byte > 0x7F or chr(byte).isalpha() else byte
            for byte in range(256)
        ]
    )
    char_classes[ord("0") : ord("9") + 1] = ord("0")
    first = char_classes[data[offsets[:-1]]]
    last = char_classes[data[offsets[1:] - 1]]
    shapes = np.log2(np.diff(offsets)).astype(np.int64) << 16 | first << 8 | last
    for has_case in (pc.utf8_is_upper, pc.utf8_is_lower):
        shapes = shapes << 1 | np.asarray(has_case(words))
    return shapes


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed feature indices of each text."""
    vocab, word_ids, offsets = split_words(texts)
    vocab = vocab.cast(pa.large_string())
    text_ids = parent_indices(offsets)
    is_repeat = np.zeros(len(word_ids), bool)
    is_repeat[1:] = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    word_hashes = hash_strings(pc.utf8_lower(vocab))[word_ids]
    shape_hashes = mix64(_word_shapes(vocab)[word_ids] << 1 | is_repeat)

    key_arrays = []
    text_prefix = text_ids.astype(np.uint64) << FEATURE_BITS
    for tokens, order in ((word_hashes, _WORD_ORDER), (shape_hashes, _SHAPE_ORDER)):
        ngrams = tokens
        key_arrays.append(text_prefix | ngrams >> (64 - FEATURE_BITS))
        for span in range(1, order):
            ngrams = mix64(ngrams[:-1]) + tokens[span:]
            key_arrays.append(
                (text_prefix[span:] | ngrams >> (64 - FEATURE_BITS))[
                    text_ids[span:] == text_ids[:-span]
                ]
            )
    keys = sorted_distinct(
        np.concatenate(key_arrays).astype(
            np.min_scalar_type(len(offsets) << FEATURE_BITS)
        )
    )
    feature_offsets = np.searchsorted(
        keys, (np.arange(len(offsets)) << FEATURE_BITS).astype(keys.dtype)
    )
    return build_list_array(
        (keys & (NUM_FEATURES - 1)).astype(np.int32), feature_offsets
    )


def _norms(scaled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the L2 norms used to normalize the scaled vectors, so that long texts don't outweigh short ones."""
    return np.maximum(np.sqrt(list_sums(scaled**2, offsets)), 1e-12)


def fit_svm(
    examples: Sequence[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    settings: Settings,
):
    """Return the weights and bias that minimise the hinge loss, using dual coordinate descent."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            values = ratios[features]
            values /= max(np.sqrt(values @ values), 1e-12)
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            step = (
                min(max(alphas[i] - gradient / (values @ values + 1), 0), settings.cost)
                - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[features] += step * signs[i] * values
                bias += step * signs[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < settings.tolerance:
            break
    return weights, bias


def _sample_examples(examples: DataFrame, settings: Settings) -> DataFrame:
    """Sample examples in hash order, up to the row and feature limits. Only keys are sorted, not feature arrays."""
    candidates = (
        examples.select("row", "draw", "size")
        .orderBy("draw", "row")
        .limit(settings.sample_rows)
    )
    cumulative_size = F.sum("size").over(Window.orderBy("draw", "row"))
    sampled_ids = (
        candidates.withColumn("held", cumulative_size)
        .where(F.col("held") <= settings.sample_features)
        .select("row")
    )
    return examples.join(F.broadcast(sampled_ids), "row", "semi")


def train(
    labelled: DataFrame, label: str = "label", settings: Settings = Settings()
) -> QualityModel:
    """Fit a model on the ``text`` and ``label`` columns, ignoring rows whose label isn't 0 or 1.

    Rows are not deduplicated: each duplicate adds weight, and a text with both labels counts toward both classes.
    If only one class is present, the model predicts that class. With no rows, every score is 0.5.
    """

    def add_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for class_label in (0, 1):
            features = (
                batch["features"]
                .filter(pc.equal(batch["label"], class_label))
                .flatten()
                .to_numpy()
            )
            np.add.at(counts[class_label], features, 1.0)

    def fit_partition(batches: Batches) -> Batches:
        examples, labels = [], []
        for batch in batches:
            features, offsets = flatten_lists(batch["features"])
            examples += np.split(features, offsets[1:-1])
            labels += batch["label"].to_pylist()
        weights, bias = fit_svm(examples, 2.0 * np.array(labels) - 1, ratios, settings)
        yield pa.record_batch([[weights], [float(bias)]], ["weights", "bias"])

    source = labelled.where(column(label).isin(0, 1)).select(
        column(label).cast("int").alias("label"), "text"
    )
    source = source.withColumn("draw", F.xxhash64("text", "label"))
    examples = map_texts(
        source,
        lambda texts: [ngram_features(texts)],
        "features array<int>",
        ["label", "draw"],
    )
    examples = examples.withColumns(
        {"row": F.monotonically_increasing_id(), "size": F.size("features")}
    )
    with scratch_scope():
        examples = materialize(examples)
        counts = (
            sum_over_tasks(
                examples.select("label", "features"), add_counts, (2, NUM_FEATURES)
            )
            + settings.smoothing
        )
        log_prob_neg, log_prob_pos = np.log(counts / counts.sum(axis=1, keepdims=True))
        ratios = log_prob_pos - log_prob_neg
        sample = (
            _sample_examples(examples, settings)
            .repartition(1)
            .sortWithinPartitions("draw")
            .select("label", "features")
        )
        fitted = sample.mapInArrow(
            fit_partition, "weights array<double>, bias double"
        ).first()
    weights, bias = fitted or (np.zeros(NUM_FEATURES), 0.0)
    return QualityModel(ratios, np.array(weights), bias)


def classify(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, the ``score`` of each full text, and ``predicted`` (1 if the score is at least 0.5).

    A null or empty text has no features, so only the bias determines its score. Each input row produces one output
    row, scored on its text alone.
    """

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        scores = model.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, score_texts, "score double, predicted int", keep)
