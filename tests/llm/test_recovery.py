"""Test recovery from executor loss: task retries, nondeterministic input order and lost shuffle files."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loadstone.llm import (
    exact_dedup,
    fill_in_middle,
    line_dedup,
    lm_scoring,
    manifest,
    near_dedup,
    packing,
    simhash,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_fill_in_middle import reference_digests
from tests.llm.test_line_dedup import REPORT_COLUMNS, reference_line_dedup
from tests.llm.test_lm_scoring import FAST_SETTINGS, reference_unigram_scores
from tests.llm.test_manifest import ROW_SCHEMA, assert_proofs
from tests.llm.test_near_dedup import reference_duplicate_groups
from tests.llm.test_packing import PIECES_SCHEMA, get_sequence_lengths
from tests.llm.test_simhash import reference_fingerprint_groups


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ["\n".join(generate_text(rng, 20) for _ in range(8)) for _ in range(30)]
    texts += [
        *texts[:10],
        *(replace_random_words(rng, text, 1) for text in texts[5:20]),
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def make_flaky_and_nondeterministic(df):
    """Randomly repartition and reorder ``df`` on each evaluation, and fail the first task attempt for partition 0."""

    def fail_once(batches):
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a failure that is made up for the test")
        yield from batches

    random_key_df = df.withColumn(
        "draw", F.reflect(F.lit("java.lang.Math"), F.lit("random"))
    )
    return (
        random_key_df.repartition(3, "draw")
        .sortWithinPartitions("draw")
        .drop("draw")
        .mapInArrow(fail_once, df.schema)
    )


def simulate_executor_loss(df):
    """Discard the executor's shuffle outputs and all cached blocks, then return ``df`` unchanged."""
    sc = df.sparkSession.sparkContext
    sc._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return df


def test_exact_duplicates(frame, rows):
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    groups = simulate_executor_loss(
        exact_dedup.duplicate_groups(
            make_flaky_and_nondeterministic(frame(rows, DOCS_SCHEMA))
        )
    )
    assert collect_sorted_rows(groups.select("doc_id", "keep_id")) == [
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    ]


def test_near_duplicates(frame, rows):
    groups = simulate_executor_loss(
        near_dedup.near_duplicate_groups(
            make_flaky_and_nondeterministic(frame(rows, DOCS_SCHEMA))
        )
    )
    assert collect_sorted_rows(groups) == reference_duplicate_groups(rows, 5)


def test_repeated_lines(frame, rows):
    cleaned = simulate_executor_loss(
        line_dedup.remove_repeated_lines(
            make_flaky_and_nondeterministic(frame(rows, DOCS_SCHEMA))
        )
    )
    assert collect_sorted_rows(cleaned.select(REPORT_COLUMNS)) == reference_line_dedup(
        rows
    )


def test_language_model_scores(frame, rows):
    scores = simulate_executor_loss(
        lm_scoring.score_corpus(
            make_flaky_and_nondeterministic(frame(rows, DOCS_SCHEMA)),
            F.lit(True),
            FAST_SETTINGS,
        )
    )
    expected = sort_rows(reference_unigram_scores([(*row, True) for row in rows]))
    assert collect_sorted_rows(scores.drop("score")) == [
        pytest.approx(row) for row in expected
    ]


def test_packing(frame):
    pieces = [(doc_id, 0, 1 + doc_id % 60) for doc_id in range(200)]
    packed = simulate_executor_loss(
        packing.pack(
            make_flaky_and_nondeterministic(frame(pieces, PIECES_SCHEMA)),
            capacity=100,
            items_per_task=80,
        )
    )
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == pieces
    assert sum(get_sequence_lengths(packed, 100)) == sum(
        length for *_, length in pieces
    )


def test_fill_in_middle(frame, rows):
    digests = fill_in_middle.round_trip_digests(
        make_flaky_and_nondeterministic(frame(rows, DOCS_SCHEMA)),
        fill_in_middle.Settings(piece_chars=100),
    )
    assert (
        collect_sorted_rows(digests)
        == collect_sorted_rows(simulate_executor_loss(digests))
        == reference_digests(rows)
    )


def test_manifest(frame, rows):
    rows = [(doc_id, "web", "ab"[doc_id % 2], len(text), text) for doc_id, text in rows]
    result = manifest.build(make_flaky_and_nondeterministic(frame(rows, ROW_SCHEMA)))
    assert_proofs(result._replace(log=simulate_executor_loss(result.log)), rows)


def test_simhash(frame, rows):
    groups = simulate_executor_loss(
        simhash.fingerprint_groups(
            make_flaky_and_nondeterministic(frame(rows, DOCS_SCHEMA))
        )
    )
    assert collect_sorted_rows(groups) == list(reference_fingerprint_groups(rows))
