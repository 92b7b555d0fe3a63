import math
import random
from datetime import datetime
from unittest import mock

from loadstone.common import limits
from loadstone.operators import latency
from loadstone.plans.query_runs import compare_runs
from loadstone.sources.table import Table
from tests.comparison import assert_same_rows

SAMPLE_SCHEMA = "run_mode string, run_id long, sent_at timestamp_ntz, query_text string, round_trip_ms double, failed boolean"
NOISE_FACTOR = 1.0000001


def test_runs_are_compared_in_order_of_first_successful_request(spark, frame, tmp_path):
    runs = {
        ("random", 9, 1): {"a": [10, 30], "b": [5], "c": [8], "same": [1]},
        ("random", 2, 2): {
            "a": [40, 40, 9000],
            "b": [10],
            "c": [2],
            "same": [NOISE_FACTOR],
            "new": [1],
        },
        ("random", 3, 2): {"a": [0, -1, math.nan, math.inf], "other": [1]},
        ("replay", 4, 3): {"a": [1]},
    }
    rows = [
        (mode, run_id, datetime(2024, 1, day), query_text, ms, False)
        for (mode, run_id, day), queries in runs.items()
        for query_text, latencies in queries.items()
        for ms in latencies
    ]
    per_query_table = Table(spark, str(tmp_path))
    report = compare_runs(
        frame(
            [*rows, ("random", 3, datetime(2020, 1, 1), "a", 1, True)], SAMPLE_SCHEMA
        ),
        per_query_table,
    )
    assert_same_rows(
        report.drop("run_mode"),
        [(2, 9, 4, 2, 1, NOISE_FACTOR**0.25, "a", 2.0), (3, 2, 0, 0, 0, *[None] * 3)],
    )
    expected = [
        ("a", 40.0, 20.0, 2.0),
        ("b", 10.0, 5.0, 2.0),
        ("c", 2.0, 8.0, 0.25),
        ("same", NOISE_FACTOR, 1.0, NOISE_FACTOR),
    ]
    assert_same_rows(
        per_query_table.read().select(
            "query_text", "median_ms", "baseline_ms", "ratio"
        ),
        expected,
    )


def test_only_skewed_queries_use_distributed_sort(spark, frame, configure, tmp_path):
    configure({limits.ROWS_PER_TASK: "1280"})
    latencies_by_query = {"common": range(1, 42), None: [1, 2]} | {
        f"rare{i}": [4, 4, 7] for i in range(50)
    }
    rows = [
        ("random", run_id, datetime(2024, 1, run_id), query_text, run_id * ms, False)
        for run_id in (1, 2)
        for query_text, latencies in latencies_by_query.items()
        for ms in latencies
    ]
    with mock.patch.object(
        latency, "running_total", wraps=latency.running_total
    ) as running_total_spy:
        report = compare_runs(frame(rows, SAMPLE_SCHEMA), Table(spark, str(tmp_path)))
    assert_same_rows(report, [("random", 2, 1, 51, 51, 0, 2.0, "common", 2.0)])
    assert {
        row.query_text for row in running_total_spy.call_args.args[0].collect()
    } == {"common"}


def test_quantile_strategies_agree_for_small_and_large_groups(frame, configure):
    configure({limits.ROWS_PER_TASK: "1280"})
    rng = random.Random(1)
    group_sizes = {
        None: 4,
        "": 11,
        "one": 1,
        "two": 2,
        "at the limit": 10,
        "large": 200,
    }
    rows = [
        (key, rng.random()) for key, size in group_sizes.items() for _ in range(size)
    ]
    latencies = frame(
        [*rows, *rows[:3], ("one", None), ("only null", None)], "key string, ms double"
    )
    baseline, split = (
        latency.compute_exact_quantiles(
            latencies, ["key"], "ms", latency.QUANTILES, many_groups
        )
        for many_groups in (False, True)
    )
    assert (
        split.dtypes == baseline.dtypes
        and split.count() == len(group_sizes)
        and set(split.collect()) == set(baseline.collect())
    )
