"""Score texts with a hidden Markov language model, trained by Baum-Welch on the corpus itself.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end-of-text token. Because the
vocabulary is unbounded, each state emits one of a fixed number of symbols (word hash buckets), and each symbol emits
a word according to its exact count in the training texts. Every symbol reserves smoothing mass for unknown words.

Frequent words are looked up map-side and the rest through a join, which keeps hot keys out of the join.
Long words are replaced by their SHA-256 digest, so any frequent word fits in the in-memory lookup table.
"""

import hashlib
import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.scratch import materialize
from loadstone.llm.arrays import (
    strings_to_buffers,
    hash_strings,
    list_sums,
    build_list_array,
    lengths_to_offsets,
    slices_by_size,
    strings_from_buffers,
)
from loadstone.llm.hmm import HiddenMarkovModel
from loadstone.llm.tasks import (
    Batches,
    map_texts,
    sum_over_tasks,
    slice_text_batches,
    sanitized_text,
)
from loadstone.llm.words import EncodedWords, split_words

SYMBOLS = 2**16
SMOOTHING = 0.1

_END = 0
_LONGEST_PLAIN_WORD = 64
_SLICE_BYTES = 4 * 2**20
_TOKENS_AT_ONCE = 2**19
_COUNTS_AT_ONCE = 2**20

_log = logging.getLogger(__name__)


class Settings(NamedTuple):
    """The number of hidden ``states`` and Baum-Welch ``iterations``, and the cap on map-side ``common_words``."""

    states: int = 8
    iterations: int = 4
    seed: int = 0
    common_words: int = 2**19


class _FrequentWordCounts:
    """A bounded word count lookup table, indexed by hash. Words are compared to rule out hash collisions."""

    def __init__(self, counts: pa.Table):
        words = counts["word"].combine_chunks().cast(pa.large_binary())
        hashes, indices = np.unique(hash_strings(words), return_index=True)
        self._hashes = pd.Index(hashes)
        self._words = words.take(indices)
        self._counts = np.append(counts["count"].to_numpy()[indices], -1)

    def counts(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's count, or -1 if it isn't in the table."""
        indices = self._hashes.get_indexer(hashes)
        is_match = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)), words
        ).fill_null(False)
        return self._counts[np.where(is_match, indices, -1)]


def _words(texts: pa.Array) -> EncodedWords:
    unique_words, word_ids, offsets = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(unique_words), _LONGEST_PLAIN_WORD)
    # Prefix digests with a space so they can't collide with a real word, which never starts with one.
    digests = [
        b" " + hashlib.sha256(word.as_buffer()).digest()
        for word in unique_words.filter(is_long)
    ]
    return EncodedWords(
        pc.replace_with_mask(
            unique_words, is_long, pa.array(digests, unique_words.type)
        ),
        word_ids,
        offsets,
    )


def hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to symbols. Symbol 0 is reserved for the end-of-text token."""
    return (1 + hashes % (SYMBOLS - 1)).astype(np.uint16)


def _count_words(batches: Batches) -> Batches:
    """Yield each word's ``count`` in the training texts and its ``uses`` in all texts, pre-aggregated map-side."""

    def combine_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(partial_counts).group_by("word", use_threads=False)
        sums = sums.aggregate([("count", "sum"), ("uses", "sum")]).select(
            ["word", "count_sum", "uses_sum"]
        )
        return sums.rename_columns(["word", "count", "uses"]).to_batches()

    buffered = []
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        unique_words, word_ids, offsets = _words(batch["text"])
        is_training = np.repeat(np.asarray(batch["learn"]), np.diff(offsets))
        train_counts = np.bincount(word_ids[is_training], minlength=len(unique_words))
        total_counts = np.bincount(word_ids)
        buffered.append(
            pa.record_batch(
                [unique_words.cast(pa.binary()), train_counts, total_counts],
                ["word", "count", "uses"],
            )
        )
        if (
            sum(map(len, buffered)) >= _COUNTS_AT_ONCE
            or sum(part.nbytes for part in buffered) >= 8 * _SLICE_BYTES
        ):
            yield from combine_counts(buffered)
            buffered = []
    if buffered:
        yield from combine_counts(buffered)


def _add_symbol_totals(batch: pa.RecordBatch, totals: np.ndarray) -> None:
    """Accumulate each symbol's token count and distinct word count in the training texts into ``totals``."""
    symbols = hashes_to_symbols(hash_strings(batch["word"]))
    counts = batch["count"].to_numpy()
    np.add.at(totals[0], symbols, counts.astype(float))
    np.add.at(totals[1], symbols, (counts > 0).astype(float))


def _collect_frequent_words(vocabulary: DataFrame, most: int) -> _FrequentWordCounts:
    """Collect up to ``most`` frequent words, using the lowest power-of-two threshold on ``uses`` that fits."""
    bucketed = vocabulary.withColumn("level", F.floor(F.log2("uses")))
    min_level, total_words = 64, 0
    for level, n_words in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        if (total_words := total_words + n_words) > most:
            break
        min_level = level
    return _FrequentWordCounts(
        bucketed.where(F.col("level") >= min_level).select("word", "count").toArrow()
    )


def _encode(docs: DataFrame, common: _FrequentWordCounts) -> DataFrame:
    """Encode texts as ``symbols`` and sum the log counts of frequent words; ``rare`` lists the words left to join."""

    def encode(texts: pa.Array) -> list:
        unique_words, word_ids, offsets = _words(texts)
        hashes = hash_strings(unique_words)
        counts = common.counts(unique_words, hashes)
        log_counts = np.where(
            counts < 0, 0, np.log10(np.maximum(counts, 0) + SMOOTHING)
        )
        rare_positions = np.flatnonzero((counts < 0)[word_ids])
        n_tokens = np.diff(offsets) + 1
        symbols = np.insert(
            hashes_to_symbols(hashes)[word_ids], offsets[1:], _END
        ).astype("<u2")
        return [
            n_tokens,
            strings_from_buffers(
                symbols.view(np.uint8), 2 * lengths_to_offsets(n_tokens)
            ),
            list_sums((counts > 0).astype(np.int64)[word_ids], offsets),
            list_sums(log_counts[word_ids], offsets),
            build_list_array(
                unique_words.take(word_ids[rare_positions]),
                np.searchsorted(rare_positions, offsets),
            ),
        ]

    output_schema = "n_tokens long, symbols binary, n_known long, log_counts double, rare array<binary>"
    encoded = map_texts(docs, encode, output_schema, ["doc_id", "learn"], _SLICE_BYTES)
    # The HMM recursions are vectorized across texts, so sorting by length minimizes wasted work.
    return encoded.sortWithinPartitions("n_tokens").withColumn(
        "row", F.monotonically_increasing_id()
    )


def _iter_symbol_sequences(batch: pa.RecordBatch):
    for row_slice in slices_by_size(
        pc.binary_length(batch["symbols"]).to_numpy(), 2 * _TOKENS_AT_ONCE
    ):
        data, offsets = strings_to_buffers(batch["symbols"][row_slice])
        yield build_list_array(data.view("<u2"), offsets // 2)


def baum_welch(
    encoded: DataFrame, frequencies: np.ndarray, settings: Settings
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` of all rows. Each iteration sums the expected counts across partitions."""
    model = HiddenMarkovModel.initial(frequencies, settings.states, settings.seed)

    def add_expected_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for sequences in _iter_symbol_sequences(batch):
            model.add_expected_counts(sequences, counts)

    for iteration in range(settings.iterations):
        counts = sum_over_tasks(
            encoded.select("symbols"), add_expected_counts, model.counts_shape
        )
        model = HiddenMarkovModel.estimate(counts, frequencies)
        _log.info(
            "finished Baum-Welch iteration %d of %d", iteration + 1, settings.iterations
        )
    return model


def _score_symbols(
    encoded: DataFrame, model: HiddenMarkovModel, symbol_masses: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with ``log_symbols``: the sequence's log10 likelihood minus each symbol's log10 mass."""
    log_masses = np.log10(symbol_masses)

    def score(batches: Batches) -> Batches:
        for batch in batches:
            scores = [
                model.log10_likelihoods(seqs)
                - list_sums(log_masses[seqs.values.to_numpy()], seqs.offsets.to_numpy())
                for seqs in _iter_symbol_sequences(batch)
            ]
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(np.concatenate(scores))
            )

    return encoded.mapInArrow(
        score, f"{encoded.drop('symbols').schema.toDDL()}, log_symbols double"
    )


def score_corpus(
    docs: DataFrame, learn: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the rows where ``learn`` is true, then score the full text of every row.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``unigram_score`` (log10 probability under smoothed word counts) and ``score`` (log10 probability under the model).
    A null or empty text consists of only the end-of-text token. Each input row is counted and produces one output row,
    regardless of its id; other columns are ignored. With no training rows, all tokens are unknown but scores are finite.
    """
    is_training = F.coalesce(learn, F.lit(False)).alias("learn")
    docs = docs.select(
        F.col("doc_id").alias("doc_id"), is_training, sanitized_text().alias("text")
    )
    partial_counts = docs.drop("doc_id").mapInArrow(
        _count_words, "word binary, count long, uses long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        )
    )
    encoded = materialize(
        _encode(docs, _collect_frequent_words(vocabulary, settings.common_words))
    )

    token_counts, distinct_counts = sum_over_tasks(
        vocabulary.select("word", "count"), _add_symbol_totals, (2, SYMBOLS)
    )
    token_counts[_END] = n_train_docs = encoded.where("learn").count()
    symbol_masses = token_counts + SMOOTHING * (distinct_counts + 1)
    model = baum_welch(
        encoded.where("learn"), symbol_masses / symbol_masses.sum(), settings
    )

    rare_counts = encoded.select("row", F.explode("rare").alias("word")).join(
        vocabulary, "word"
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count_if(F.col("count") > 0).alias("rare_known"),
        F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_log"),
    )
    scored = _score_symbols(encoded.drop("rare"), model, symbol_masses).join(
        rare_counts, "row", "left"
    )
    log_counts = (
        F.col("log_counts")
        + F.coalesce("rare_log", F.lit(0.0))
        + float(np.log10(n_train_docs + SMOOTHING))
    )
    total_mass = token_counts.sum() + SMOOTHING * (
        distinct_counts.sum() + (n_train_docs > 0) + 1
    )
    return scored.select(
        "doc_id",
        F.col("learn").alias("learned"),
        "n_tokens",
        (
            F.col("n_known")
            + F.coalesce("rare_known", F.lit(0))
            + int(n_train_docs > 0)
        ).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total_mass))).alias(
            "unigram_score"
        ),
        (log_counts + F.col("log_symbols")).alias("score"),
    )
