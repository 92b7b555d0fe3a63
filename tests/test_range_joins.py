"""Tests that range joins pair each request only with candidate documents in or near its filter ranges."""

import random
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loadstone.functions.intervals import (
    DEPTH,
    MAX_POSITION,
    covering_cells,
    finest_level,
    quantile_position,
)
from loadstone.operators import keying, matching
from loadstone.operators.matching import HIGHEST, LOWEST
from loadstone.operators.workload import Workload
from loadstone.queries import search
from loadstone.schema import REQUEST_SCHEMA, SEARCH_FIELDS, build_ddl_schema
from loadstone.sources.datasets import read_table
from tests.comparison import assert_matches_sql, assert_same_rows

BASE_TIME = datetime(1969, 6, 1)


def test_cells_cover_range_tightly_without_gaps_or_overlap(frame):
    rng = random.Random(0)
    bounds = [(lo, hi) for lo in range(-35, 35, 3) for hi in range(lo, 70)]
    bounds += [
        (lo, lo + rng.getrandbits(bits))
        for bits in range(62)
        for lo in (rng.randrange(-(2**62), 2**62), 0)
    ]
    bounds += [
        (LOWEST, HIGHEST),
        (LOWEST, LOWEST),
        (HIGHEST, HIGHEST),
        (HIGHEST - 9, HIGHEST),
        (-1, HIGHEST),
    ]
    lo, hi = F.col("lo"), F.col("hi")
    cells_df = frame(bounds, "lo bigint, hi bigint").select(
        lo, hi, covering_cells(lo, hi, finest_level(lo, hi))
    )
    for lo, hi, cells in cells_df.collect():
        starts, stops = zip(
            *sorted((cell << level, (cell + 1) << level) for level, cell in cells)
        )
        assert starts[0] <= lo and hi < stops[-1] and starts[1:] == stops[:-1]
        assert len(cells) <= 2 * DEPTH and stops[-1] - starts[0] <= 1.13 * (hi - lo + 1)


@pytest.mark.parametrize(
    "quantiles", [[], [5], [LOWEST, 0, 5, 5, 5, 9, 2**62, 2**62 + 3, HIGHEST]]
)
def test_quantile_position_is_monotonic_and_isolates_frequent_values(frame, quantiles):
    values = [
        LOWEST,
        LOWEST + 1,
        *range(-2, 12),
        *range(2**62 - 1, 2**62 + 5),
        HIGHEST - 1,
        HIGHEST,
    ]
    pos_by_value = dict(
        frame(zip([*values, None]), "n bigint")
        .select("n", quantile_position(F.col("n"), quantiles))
        .collect()
    )
    positions = [0, *(pos_by_value[value] for value in values), MAX_POSITION]
    assert positions == sorted(positions) and pos_by_value[None] is None
    assert (
        len(quantiles) < 2
        or min(pos_by_value[5] - pos_by_value[4], pos_by_value[6] - pos_by_value[5])
        > MAX_POSITION / 10
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    return [
        {
            "id": f"d{i:04}",
            "string1_s": "hot" if i % 3 else f"w{i % 50}",
            "string2_s": rng.choice("abc"),
            "integer1_i": rng.choice(
                [None, rng.randrange(100_000), rng.randrange(100_000)]
            ),
            "long1_l": rng.choice(
                [LOWEST, HIGHEST, *(int(rng.gauss(0, 10**12)) for _ in range(20))]
            ),
            "timestamp1_tdt": BASE_TIME + timedelta(minutes=30 * rng.randrange(20_000)),
        }
        for i in range(2000)
    ]


@pytest.fixture(scope="module")
def requests():
    """Return requests, each with a required term (or None) and inclusive ranges, at least one of them narrow."""
    rng = random.Random(2)

    def generate_ranges():
        int_value = rng.randrange(100_000)
        long_value = int(rng.gauss(0, 10**12))
        hour = rng.randrange(10_000)
        narrow_ranges = [
            ("integer1_i", int_value, int_value + rng.choice([1, 40, 900, -5])),
            ("long1_l", long_value, long_value + 10 ** rng.randint(8, 10)),
            ("long1_l", 2 * 10**12 + abs(long_value), HIGHEST),
            (
                "timestamp1_tdt",
                BASE_TIME + timedelta(hours=hour),
                BASE_TIME + timedelta(hours=hour + rng.randrange(99)),
            ),
        ]
        return [
            rng.choice(narrow_ranges),
            *rng.choice([[], [("integer1_i", 9, 80_000 + int_value)]]),
        ]

    return [
        (query_id, rng.choice(["hot", "hot", None, "w1"]), generate_ranges())
        for query_id in range(900)
    ]


@pytest.mark.parametrize("route", ["broadcast", "salted"])
def test_pages_and_facets_equal_brute_force_with_bounded_candidate_pairs(
    frame, documents, requests, request, route
):
    def build_filter(field, lo, hi):
        op, format_spec = (
            ("hours", "%FT%TZ") if field.endswith("_tdt") else ("range", "d")
        )
        return field, op, format(lo, format_spec), format(hi, format_spec)

    def is_match(document, term, ranges):
        in_ranges = all(
            document[field] is not None and lo <= document[field] <= hi
            for field, lo, hi in ranges
        )
        return in_ranges and term in (None, document["string1_s"])

    if route == "salted":
        request.getfixturevalue("as_if_huge")
    settings = {
        "facet_fields": ["string2_s"],
        "sort_keys": [("long1_l", True)],
        "page_rows": 4,
    }
    rows = [
        {
            "query_id": query_id,
            "clauses": term and [("string1_s", term, True, 1.0)],
            **settings,
        }
        | {"filters": [build_filter(*field_range) for field_range in ranges]}
        for query_id, term, ranges in requests
    ]
    workload = Workload(
        frame(rows, REQUEST_SCHEMA),
        frame(documents, build_ddl_schema(documents[0])),
        ["string1_s"],
    )
    with mock.patch.object(
        matching, "candidate_pairs", wraps=matching.candidate_pairs
    ) as candidate_pairs_spy:
        pages = workload.page_hits()
        facets = workload.facet_counts()

    sorted_docs = sorted(documents, key=lambda document: -document["long1_l"])
    hits_by_query = {
        query_id: [doc for doc in sorted_docs if is_match(doc, *criteria)]
        for query_id, *criteria in requests
    }
    expected = [
        (query_id, rank, hit["id"])
        for query_id, hits in hits_by_query.items()
        for rank, hit in enumerate(hits[:4], 1)
    ]
    assert_same_rows(pages.drop("score"), expected)
    counts = Counter(
        (query_id, hit["string2_s"])
        for query_id, hits in hits_by_query.items()
        for hit in hits
    )
    assert_same_rows(
        facets.select("query_id", "facet_value", "documents"),
        [(*key, n) for key, n in counts.items()],
    )
    pairs, _ = matching.candidate_pairs(*candidate_pairs_spy.call_args.args)
    assert pairs.count() < 2 * counts.total() < len(requests) * len(documents) / 30


@pytest.mark.parametrize(
    "name", ["search_workload_run", "workload_facets", "workload_hit_counts"]
)
def test_edge_case_requests_match_sql_when_all_ranges_are_split_into_cells(
    spark, odd_dir, monkeypatch, name
):
    for setting, value in {
        "RANGES_WORTH_CELLS": 1,
        "NARROW_RANGES_PER_ANCHOR": 1,
        "_NARROW_SHARE": 2,
    }.items():
        monkeypatch.setattr(matching, setting, value)
    assert_matches_sql(
        getattr(search, name)(spark, odd_dir),
        getattr(search, f"{name.upper()}_SQL"),
        odd_dir,
    )


def test_keying_shuffles_one_row_per_document(spark, data_dir):
    documents = read_table(spark, data_dir, "indexed_docs")
    with mock.patch.object(
        keying, "materialize_observing", wraps=keying.materialize_observing
    ) as materialize_spy:
        Workload(read_table(spark, data_dir, "query_specs"), documents, SEARCH_FIELDS)
    keyed_df = materialize_spy.call_args.args[0]
    keyed_df.collect()

    def count_shuffled_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert (
        count_shuffled_rows(
            keyed_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        == documents.count()
    )
