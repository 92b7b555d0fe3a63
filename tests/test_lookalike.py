"""Tests for weighted sampling from observed frequencies and the synthetic datasets built from it."""

import math
import random
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loadstone.common import joins, limits
from loadstone.operators.lookalike import (
    generate_lookalike_documents,
    compute_value_frequencies,
)
from loadstone.operators.sampling import Sampler, build_alias_table
from loadstone.plans.synthetic import write_lookalike
from loadstone.queries.synthetic import generate_lookalike_dataset
from loadstone.schema import DOCUMENT_FIELDS, is_text_field
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table
from tests.comparison import assert_same_rows, assert_proportion


@pytest.mark.parametrize(
    "weights",
    [[5], [1, 1, 1], [2**62, 1, 1], random.Random(0).choices(range(1, 50), k=500)],
)
def test_alias_table_preserves_exact_weights(weights):
    masses = Counter()
    for slot, (threshold, alias) in enumerate(zip(*build_alias_table(weights))):
        masses[slot] += threshold
        masses[alias] += sum(weights) - threshold
    assert [masses[slot] for slot in range(len(weights))] == [
        weight * len(weights) for weight in weights
    ]


def test_samples_match_weights_across_buckets_regardless_of_partitioning(
    spark, frame, request
):
    weights = {"hot": 3000, None: 500, "never": 0} | {
        f"w{rank}": 1 + 600 // rank for rank in range(1, 300)
    }
    rows = [*(("words", *entry) for entry in weights.items()), ("other", "x", 7)]
    frequencies = frame(rows, "distribution string, value string, weight int")

    def draw_samples(num_partitions):
        input_df = spark.range(0, 60_000, 1, num_partitions).withColumn(
            "distribution", F.lit("words")
        )
        return (
            Sampler.of(frequencies.repartition(num_partitions), values_per_bucket=16)
            .draw(input_df, seed=1)
            .collect()
        )

    single_partition_samples = draw_samples(1)
    counts = Counter(row.value for row in single_partition_samples)
    for value, weight in weights.items():
        assert_proportion(counts[value], 60_000, weight / sum(weights.values()))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(draw_samples(7), single_partition_samples)


def count_field_frequencies(rows, field):
    """Return a field's value frequencies, or its length and token frequencies if it is a text field."""
    if not is_text_field(field):
        return [Counter(repr(row[field]) for row in rows)]
    token_lists = [
        None if row[field] is None else re.findall(r"[^\W_]+", row[field].lower())
        for row in rows
    ]
    length_counts = Counter(
        None if tokens is None else len(tokens) for tokens in token_lists
    )
    return [
        length_counts,
        Counter(token for tokens in token_lists for token in tokens or ()),
    ]


def test_lookalike_matches_source_distribution_including_rare_values(spark, data_dir):
    source, generated = read_table(
        spark, data_dir, "indexed_docs"
    ), generate_lookalike_dataset(spark, data_dir)
    assert generated.dtypes == source.select("id", *DOCUMENT_FIELDS).dtypes
    source, generated = source.collect(), generated.collect()
    assert sorted(row.id for row in generated) == sorted(
        f"like-{i}" for i in range(2 * len(source))
    )
    for field in DOCUMENT_FIELDS:
        for source_counts, generated_counts in zip(
            count_field_frequencies(source, field),
            count_field_frequencies(generated, field),
        ):
            assert generated_counts.keys() <= source_counts.keys()
            singletons = [value for value, count in source_counts.items() if count == 1]
            for values in (
                singletons,
                *([value] for value, count in source_counts.items() if count >= 50),
            ):
                probability = (
                    sum(source_counts[value] for value in values)
                    / source_counts.total()
                )
                assert_proportion(
                    sum(generated_counts[value] for value in values),
                    generated_counts.total(),
                    probability,
                )
    both_null_count = sum(
        row.integer2_i is None and row.boolean2_b is None for row in generated
    )
    null_rates = (
        sum(row[field] is None for row in source) / len(source)
        for field in ("integer2_i", "boolean2_b")
    )
    assert_proportion(both_null_count, len(generated), math.prod(null_rates))


def test_lookalike_preserves_edge_case_values(spark, odd_dir, tmp_path):
    source = read_table(spark, odd_dir, "indexed_docs")
    output = Table(spark, str(tmp_path))
    write_lookalike(
        source.select(
            *(field for field in DOCUMENT_FIELDS if not is_text_field(field))
        ),
        output,
        1500,
        seed=2,
    )
    source = source.collect()
    generated = output.read().collect()
    for field in output.read().columns[1:]:
        assert (
            count_field_frequencies(generated, field)[0].keys()
            == count_field_frequencies(source, field)[0].keys()
        )


def test_text_without_tokens_becomes_empty_and_nulls_are_preserved(
    spark, frame, tmp_path
):
    output = Table(spark, str(tmp_path))
    write_lookalike(
        frame([(None,), ("...",), ("É, é",)], "body_txt string"), output, 60
    )
    assert_same_rows(
        output.read().select("body_txt").distinct(), [(None,), ("",), ("é é",)]
    )


def test_empty_collection_generates_no_documents(spark, empty_dir, tmp_path):
    assert generate_lookalike_dataset(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="no documents"):
        write_lookalike(
            read_table(spark, empty_dir, "indexed_docs"), Table(spark, str(tmp_path)), 5
        )


def test_only_high_cardinality_field_is_sampled_with_shuffle_join(spark, configure):
    text = F.format_string("red w%d fox w%d", F.col("id") % 7, F.col("id") % 3)
    source = (
        spark.range(3000)
        .select("id", F.col("id") % 2 == 0, text)
        .toDF("serial_l", "even_b", "body_txt")
    )
    sampler = Sampler.of(compute_value_frequencies(source))
    dtypes = dict(source.dtypes)
    broadcast_result = generate_lookalike_documents(sampler, dtypes, 200).collect()
    configure({limits.BROADCAST_BYTES: "20000"})
    with mock.patch.object(
        joins, "salted_join", wraps=joins.salted_join
    ) as salted_join_spy:
        assert_same_rows(
            generate_lookalike_documents(sampler, dtypes, 200), broadcast_result
        )
    assert sum(call.args[0].count() for call in salted_join_spy.call_args_list) == 200
