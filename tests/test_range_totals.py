"""Range aggregates match a brute-force reference, at a cost that doesn't scale with the points per range."""

import random
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loadstone.operators import host_conditions, range_totals
from loadstone.operators.range_totals import RangeAggregate, aggregate_over_ranges
from loadstone.schema import EVENT_SCHEMA, SAMPLE_SCHEMA
from tests.comparison import assert_same_rows

RANGES = "key string, lo bigint, hi bigint"
POINTS = "key string, at bigint, value bigint"


def totals(ranges, points):
    aggregates = {
        "sum": RangeAggregate(F.col("value")),
        "least": RangeAggregate(F.col("value"), F.min),
    }
    return aggregate_over_ranges(
        ranges, (F.col("lo"), F.col("hi")), points, F.col("at"), ["key"], aggregates
    )


def reference_range_totals(ranges, points):
    for key, lo, hi in ranges:
        values = [
            value
            for point_key, pos, value in points
            if None not in (key, lo, hi, pos) and point_key == key and lo <= pos <= hi
        ]
        yield key, lo, hi, sum(values) if values else None, min(values, default=None)


@pytest.mark.parametrize(
    "huge", [False, True], ids=["usual routes", "routes for huge tables"]
)
def test_range_aggregates_match_brute_force(request, frame, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "cold", None]
    points = [
        (rng.choice(keys), rng.randint(-70, 70), rng.randint(-99, 99))
        for _ in range(400)
    ]
    points += [*points[:5], ("hot", None, 1), ("hot", 2**50, 7), ("hot", -(2**45), 9)]
    ranges = [
        (rng.choice(keys), rng.randint(-80, 60), rng.randint(-60, 80))
        for _ in range(300)
    ]
    ranges += [
        ("hot", lo, lo + width) for lo in range(-9, 9) for width in (0, 1, 3, 7, 8)
    ]
    ranges += [
        *ranges[:5],
        ("hot", None, 5),
        ("hot", 5, None),
        ("other", 0, 9),
        ("hot", -(2**63), 2**63 - 1),
    ]
    assert_same_rows(
        totals(frame(ranges, RANGES), frame(points, POINTS)),
        reference_range_totals(ranges, points),
    )


@pytest.mark.parametrize(
    ("ranges", "points"),
    [
        ([], [("a", 1, 1)]),
        ([("a", -3, 9)], []),
        ([("a", 0, 7)], [("a", 0, 1), ("a", 7, 2)]),
    ],
    ids=["no ranges", "no points", "one whole cell"],
)
def test_empty_and_single_cell_inputs(frame, ranges, points):
    assert_same_rows(
        totals(frame(ranges, RANGES), frame(points, POINTS)),
        reference_range_totals(ranges, points),
    )


def test_wide_ranges_join_few_cells(spark):
    points = spark.range(50_000).selectExpr("'hot' AS key", "id AS at", "1 AS value")
    ranges = spark.range(10_000).selectExpr(
        "'hot' AS key", "id AS lo", "id + 29999 AS hi"
    )
    with mock.patch.object(
        range_totals, "lookup", wraps=range_totals.lookup
    ) as lookup_spy:
        assert_same_rows(
            totals(ranges, points).groupBy("sum").count(), [(30_000, 10_000)]
        )
    assert lookup_spy.call_args_list[0].args[0].count() < 20 * 10_000


def test_slow_request_host_summary_covers_prior_minute_until_response(frame):
    def timestamp_at(seconds):
        return datetime(2024, 3, 10, 2, 30) + timedelta(seconds=seconds)

    base_sample = {
        "run_id": 1,
        "run_mode": "random",
        "sent_at": timestamp_at(100.5),
        "failed": False,
    }
    requests = [
        ("a:1", 1500.0),
        ("a:2", 200.0),
        ("a:1", 150.9),
        ("b:1", 999.0),
        (None, 999.0),
    ]
    samples = frame(
        [
            base_sample | {"server_node": node, "round_trip_ms": ms}
            for node, ms in requests
        ],
        SAMPLE_SCHEMA,
    )
    loads = [(39.999, 9.0), (40, 1.0), (102.999, 2.0), (103, 9.0)]
    events = [
        {
            "event_timestamp": timestamp_at(time),
            "collectd_type": "load",
            "midterm": load,
        }
        for time, load in loads
    ]
    log_entries = [(50, "ERROR"), (101, "WARN"), (102, "INFO")]
    events += [
        {
            "event_timestamp": timestamp_at(time),
            "log_level": level,
            "message": level.lower(),
        }
        for time, level in log_entries
    ]
    events = frame(
        [
            event | {"event_id": event_id, "host": "a"}
            for event_id, event in enumerate(events)
        ]
        * 2,
        EVENT_SCHEMA,
    )
    actual = host_conditions.summarize_hosts_for_slow_requests(samples, events).drop(
        "run_id", "thread_no", "sent_at", "query_text"
    )
    expected = [
        (1500.0, "a", 2, 1.5, 2.0, 2, "warn"),
        (200.0, "a", 1, 1.0, 1.0, 1, "error"),
    ]
    assert_same_rows(actual, [*expected, (999.0, "b", 0, None, None, 0, None)])
