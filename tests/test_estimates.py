"""Test sketch estimates and the latency model against exact results computed locally."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.operators import latency, profiling
from loadstone.plans.query_runs import train_latency_model
from loadstone.queries import measurements, profiles
from loadstone.schema import DOCUMENT_FIELDS, REQUEST_SCHEMA, SAMPLE_SCHEMA
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table
from tests.comparison import assert_same_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_rank_error(estimates, samples):
    latencies_by_server = defaultdict(list)
    for server, latency_ms in samples.select("server_node", "round_trip_ms").collect():
        if server is not None and math.isfinite(latency_ms):
            latencies_by_server[server].append(latency_ms)
    rows = estimates.collect()
    assert len(rows) == 6 * len(latencies_by_server)
    for row in rows:
        values = np.array(latencies_by_server[row.server_node])
        quantile = latency.QUANTILES[row.quantile_name]
        assert row.samples == len(values) and row.estimate_ms in values
        assert (values < row.estimate_ms).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.estimate_ms).sum() >= (quantile - 0.001) * len(values) - 1


def test_server_quantiles(spark, folder):
    samples = read_table(spark, folder, "query_samples")
    assert_quantiles_within_rank_error(
        measurements.approx_latency_quantiles(spark, folder), samples
    )


def test_server_quantiles_across_many_partitions(spark):
    latency_ms = F.when(F.col("id") % 1000 == 0, math.nan).otherwise(F.exp(F.randn(1)))
    samples = spark.range(0, 200_000, 1, 40).select(
        F.lit("n0").alias("server_node"), latency_ms.alias("round_trip_ms")
    )
    assert_quantiles_within_rank_error(
        latency.estimate_server_quantiles(samples), samples
    )


def test_timer_stats_ignore_non_finite_latencies(frame):
    rows = [
        {"run_id": 1, "failed": False, "round_trip_ms": value}
        for value in (1.0, 3.0, math.nan, math.inf)
    ]
    timer_stats = latency.compute_query_timer_stats(frame(rows, SAMPLE_SCHEMA))
    assert_same_rows(
        timer_stats.select("timer", "samples", "max_ms", "p75_ms"),
        [("round_trip", 2, 3.0, 2.5)],
    )


def test_approx_field_cardinality(spark, folder):
    values_by_group = defaultdict(list)
    for document in read_table(spark, folder, "indexed_docs").collect():
        for field in ("id", *DOCUMENT_FIELDS):
            value = document[field]
            non_null_values = (
                [] if value is None else [value if value == value else "NaN"]
            )
            values_by_group["collection", "", field] += non_null_values
            values_by_group["shard", document.shard, field] += non_null_values
    rows = profiles.approx_field_cardinality(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values)) for key, values in values_by_group.items()],
    )
    for row in rows:
        exact_count = len(set(values_by_group[row[:3]]))
        assert abs(row.distinct_estimate - exact_count) <= 0.05 * exact_count


def assert_frequent_terms(estimates, documents, fields):
    docs = documents.collect()
    rows = estimates.collect()
    for field in fields:
        counts = Counter(
            token
            for doc in docs
            for token in re.findall(r"[^\W_]+", (doc[field] or "").lower())
        )
        total, rows_by_term = counts.total(), {
            row.term: row for row in rows if row.field == field
        }
        assert {term for term, count in counts.items() if count > 0.002 * total} <= set(
            rows_by_term
        )
        for term, row in rows_by_term.items():
            assert row.total_tokens == total and counts[term] >= 0.001 * total
            assert abs(row.occurrences_estimate - counts[term]) <= 0.001 * total


def test_frequent_terms(spark, folder):
    documents = read_table(spark, folder, "indexed_docs")
    fields = ["text1_txt_en", "text2_txt_en", "text3_txt_en"]
    assert_frequent_terms(
        profiles.approx_frequent_terms(spark, folder), documents, fields
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    skewed = F.floor(F.pow(1000, F.rand(2)))
    documents = spark.range(0, 150_000, 1, 3).select(
        "id", F.format_string("rare%d w%d", "id", skewed).alias("a_txt")
    )
    assert_frequent_terms(
        profiling.find_frequent_terms(documents, ["a_txt"]), documents, ["a_txt"]
    )


def test_latency_model_matches_least_squares_fit(spark, folder):
    features = {
        row.query_id: [
            1,
            *(
                len(row[name] or [])
                for name in ("clauses", "filters", "facet_fields", "sort_keys")
            ),
        ]
        for row in read_table(spark, folder, "query_specs").collect()
    }
    samples = read_table(spark, folder, "query_samples").collect()
    valid = [
        row
        for row in samples
        if not row.failed and row.round_trip_ms > 0 and row.query_id in features
    ]
    coefs = np.linalg.lstsq(
        [features[row.query_id] for row in valid],
        np.log([row.round_trip_ms for row in valid]),
    )[0]
    counts = Counter(row.query_id for row in valid)
    expected = [
        (query_id, counts[query_id], math.exp(coefs @ values))
        for query_id, values in features.items()
    ]
    assert_same_rows(measurements.query_latency_model(spark, folder), expected)


def test_latency_model_predicts_held_out_requests(spark, frame, tmp_path):
    rng = random.Random(3)
    weights = {"clauses": 0.3, "filters": -0.2, "facet_fields": 0.5, "sort_keys": 0.1}
    requests = [
        {"query_id": n, **{name: [None] * rng.randrange(4) for name in weights}}
        for n in range(60)
    ]
    expected_ms = [
        math.exp(2 + sum(weight * len(req[name]) for name, weight in weights.items()))
        for req in requests
    ]
    samples = [
        {
            "query_id": n,
            "failed": False,
            "round_trip_ms": expected_ms[n] * rng.lognormvariate(0, 0.1),
        }
        for n in list(range(30)) * 40
    ]
    model = Table(spark, str(tmp_path))
    predictions = train_latency_model(
        frame(samples, SAMPLE_SCHEMA), frame(requests, REQUEST_SCHEMA), model
    ).collect()
    held_out = {
        row.query_id: row.predicted_ms for row in predictions if row.samples == 0
    }
    assert held_out == pytest.approx(
        {n: expected_ms[n] for n in range(30, 60)}, rel=0.05
    )
    assert dict(model.read().collect()) == pytest.approx(
        {"constant": 2, **weights}, abs=0.03
    )

    small_sample = frame(samples, SAMPLE_SCHEMA).where("query_id < 4")
    assert {
        row.predicted_ms
        for row in train_latency_model(
            small_sample, frame(requests, REQUEST_SCHEMA), model
        ).collect()
    } == {None}
