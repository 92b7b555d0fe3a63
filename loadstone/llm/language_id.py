"""Language identification with unigram models, marginalized over segmentations.

All languages share a fixed vocabulary of subword pieces, with per-language probabilities fitted by expectation
maximization (EM). The forward algorithm computes a word's likelihood as the sum over all its segmentations, and
a text's likelihood is the product over its words. Prediction requires no shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.ordering import top_n_per_group
from loadstone.common.rows import collect_bounded
from loadstone.common.scratch import materialize, scratch_scope
from loadstone.llm.arrays import list_sums, slices_by_size
from loadstone.llm.lattice import Lattice
from loadstone.llm.tasks import (
    Batches,
    unique_column_name,
    map_texts,
    sum_over_tasks,
    slice_text_batches,
    sanitized_text,
)
from loadstone.llm.trie import Trie
from loadstone.llm.words import EncodedWords, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SMOOTHING = 0.05
# Fraction of words assumed to come from any language. Keeps a few long names or quotations from dominating the score.
_FOREIGN_WORD_RATE = 0.05
_UNTRAINED_PRIOR = 0.001
_SLICE_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**18


class LanguageModels(NamedTuple):
    """The sorted ``languages``, their ``priors``, and the ``probabilities`` indexed by language and piece."""

    vocabulary: Trie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely trained language for each text, and its posterior probability.

        A uniform background model represents unseen languages. It is never predicted but absorbs posterior mass,
        so a sentence or more in an unseen language scores near 0.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        models = np.vstack(
            [
                self.probabilities,
                np.full(self.probabilities.shape[1], self.probabilities.mean()),
            ]
        )
        unique_words, word_ids, offsets = _words(texts)
        word_scores = np.empty((len(models), len(unique_words)), np.float32)
        for word_slice, lattice in _build_lattices(unique_words, self.vocabulary):
            log_probs = np.array(
                [lattice.log_likelihoods(probabilities) for probabilities in models]
            )
            ratios = np.exp(log_probs - log_probs.max(axis=0))
            word_scores[:, word_slice] = np.log(
                (1 - _FOREIGN_WORD_RATE) * ratios
                + _FOREIGN_WORD_RATE * ratios.mean(axis=0)
            )
        log_scores = np.column_stack(
            [list_sums(row.astype(float)[word_ids], offsets) for row in word_scores]
        )
        log_scores += np.log([*self.priors, _UNTRAINED_PRIOR])
        posteriors = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        best_posterior = posteriors[:, :-1].max(axis=1) / posteriors.sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_index = np.where(has_letter, log_scores[:, :-1].argmax(axis=1), -1)
        return (
            np.array([*self.languages, UNDETERMINED], object)[best_index],
            best_posterior * has_letter,
        )

    @property
    def slice_bytes(self) -> int:
        """Bytes of text to score per batch. Memory use per distinct word grows with the number of languages."""
        return _SLICE_BYTES // (1 + len(self.languages) // 32)


def read_vocabulary(path: str) -> list[bytes]:
    """Read the vocabulary from a ``tiktoken`` rank file, adding all single bytes so that any text can be scored."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    )
    return sorted(
        {bytes([byte]) for byte in range(256)} | {piece for piece in pieces if piece}
    )


def _words(texts: pa.Array) -> EncodedWords:
    """Lowercase texts and split on ASCII digits, punctuation and whitespace, which carry little language signal."""
    return split_words(
        pc.utf8_lower(texts),
        lambda data: (data < 0x61) | ((data > 0x7A) & (data < 0x80)),
    )


def _build_lattices(
    words: pa.Array, vocabulary: Trie
) -> Iterator[tuple[slice, Lattice]]:
    """Build lattices of bounded size. Each word is prefixed with a space, the vocabulary's word-start marker."""
    prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
    for word_slice in slices_by_size(
        pc.binary_length(prefixed_words).to_numpy(), _LATTICE_BYTES
    ):
        yield word_slice, Lattice(prefixed_words[word_slice], vocabulary)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in batch["language"].unique().to_pylist():
        yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for language, rows in _group_by_language(batch):
            unique_words, word_ids, _ = _words(rows["text"])
            columns = [
                np.full(len(unique_words), language),
                unique_words.cast(pa.binary()),
                np.bincount(word_ids),
            ]
            yield pa.record_batch(columns, ["language", "word", "count"])


def _sample_per_language(
    docs: DataFrame, sample_docs: int
) -> tuple[dict[str, int], DataFrame]:
    """Return the distinct text count per language, and a hash-based sample of up to ``sample_docs`` texts for each."""
    labeled_df = docs.where(F.isnotnull("lang")).select(
        F.col("lang").alias("lang"), sanitized_text().alias("text")
    )
    labeled_df = labeled_df.withColumn("draw", F.xxhash64("text"))
    hashes_df = materialize(labeled_df.select("lang", "draw").distinct())
    counts_df = hashes_df.groupBy("lang").count().select(F.struct("lang", "count"))
    doc_counts = dict(
        sorted(
            tuple(row.values())
            for row in collect_bounded(counts_df, MAX_LANGUAGES, "languages")
        )
    )
    if not doc_counts:
        return doc_counts, labeled_df
    # Prefilter to twice the required fraction: enough to fill the sample without ranking every text of a language.
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    candidates_df = hashes_df.where(F.pmod("draw", doc_count) < 2 * sample_docs + 100)
    sampled_df = materialize(
        top_n_per_group(candidates_df, ["lang"], ["draw"], sample_docs, "rank").drop(
            "rank"
        )
    )
    return (
        doc_counts,
        lookup(labeled_df, sampled_df, ["lang", "draw"], "semi")
        .select("lang", "text")
        .distinct(),
    )


@scratch_scope()
def train(
    docs: DataFrame,
    pieces: Sequence[bytes],
    sample_docs: int = 3000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit a model for each non-null ``lang`` value. Raise ``ValueError`` if there are more than ``MAX_LANGUAGES``.

    Texts are deduplicated per language, and null texts are treated as empty. Priors use all distinct texts.
    Piece probabilities are fitted on a hash-based sample of up to ``sample_docs`` texts per language.
    """
    vocabulary = Trie(dict(enumerate(pieces)))
    doc_counts, sample_df = _sample_per_language(docs, sample_docs)
    probabilities = np.full((len(doc_counts), len(pieces)), 1 / len(pieces))
    if not doc_counts:
        return LanguageModels(vocabulary, [], np.zeros(0), probabilities)

    sample_df = sample_df.select(
        (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).alias(
            "language"
        ),
        "text",
    )
    partial_df = sample_df.mapInArrow(
        _count_words, "language long, word binary, count long"
    )
    by_word = partial_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "word"
    ).groupBy("word", "language")
    word_counts_df = materialize(by_word.agg(F.sum("count").alias("count")))

    def add_expected_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for language, rows in _group_by_language(batch):
            for word_slice, lattice in _build_lattices(rows["word"], vocabulary):
                counts[language] += lattice.expected_counts(
                    probabilities[language], rows["count"][word_slice].to_numpy()
                )

    for _ in range(iterations):
        counts = (
            sum_over_tasks(word_counts_df, add_expected_counts, probabilities.shape)
            + _SMOOTHING
        )
        probabilities = counts / counts.sum(axis=1, keepdims=True)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModels(vocabulary, list(doc_counts), priors, probabilities)


def identify_languages(
    docs: DataFrame, models: LanguageModels, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, the predicted language ``lang_pred`` of each full text, and its posterior ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained. Ties
    are broken by language name. Each input row produces one output row, and the prediction depends only on its text.
    """
    return map_texts(
        docs, models.predict, "lang_pred string, score double", keep, models.slice_bytes
    )


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted as one of ``languages`` (default: any trained language) with at least ``min_score``."""
    allowed_languages = list(models.languages if languages is None else languages)
    flag_col = unique_column_name(docs, "accepted")

    def is_accepted(texts: pa.Array) -> list[np.ndarray]:
        predictions, scores = models.predict(texts)
        return [np.isin(predictions, allowed_languages) & (scores >= min_score)]

    flagged_df = map_texts(
        docs, is_accepted, f"{flag_col} boolean", docs.columns, models.slice_bytes
    )
    return flagged_df.where(flag_col).drop(flag_col)
