"""Pages built from the leading range of the sort field match those from a full sort of all matches."""

import random
from datetime import datetime, timedelta
from unittest import mock

import pytest

from loadstone.operators import matching
from loadstone.operators.matching import HIGHEST, LOWEST
from loadstone.operators.workload import Workload
from loadstone.schema import REQUEST_SCHEMA, build_ddl_schema

WORD = "string1_s"
FLAG = "boolean1_b"
TIME = "timestamp1_tdt"
NUMBER = "integer1_i"
TIED = "integer2_i"
EXTREME = "long1_l"
EMPTY = "long2_l"
REAL = "double1_d"
SCHEMA = build_ddl_schema(["id", WORD, FLAG, TIME, NUMBER, TIED, EXTREME, EMPTY, REAL])


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(0)

    def make_document(i):
        value = rng.choice([None, *(int(rng.expovariate(1e-5)) for _ in range(9))])
        return {
            "id": f"{rng.getrandbits(60):x}",
            WORD: (
                "late"
                if (value or 0) > 150_000
                else rng.choice(["hot", "hot", "warm", f"w{i % 500}"])
            ),
            FLAG: rng.random() < 0.5,
            TIME: datetime(1969, 6, 1) + timedelta(hours=rng.randrange(9000)),
            NUMBER: value,
            TIED: rng.choice([0, 0, rng.randrange(100)]),
            EXTREME: rng.choice(
                [LOWEST + i % 300, HIGHEST - i % 300, rng.randrange(-99, 99)]
            ),
            EMPTY: None,
            REAL: rng.random(),
        }

    return [make_document(i) for i in range(20_000)]


def request(terms=(), sort_keys=(), ranges=(), **overrides):
    filters = [(field, "range", str(lo), str(hi)) for field, lo, hi in ranges]
    return {
        "clauses": [(WORD, term, False, 1.0) for term in terms],
        "sort_keys": sort_keys,
        "filters": filters,
        **overrides,
    }


def matches_filter(document, field, op, lo, hi):
    value = document[field]
    return (
        value is None
        if op == "missing"
        else value is not None and int(lo) <= value <= int(hi)
    )


def reference_pages(documents, requests):
    sorted_docs = sorted(documents, key=lambda doc: doc["id"])
    for query_id, spec in enumerate(requests):
        terms = [term for _, term, *_ in spec["clauses"]]
        matches = [doc for doc in sorted_docs if not terms or doc[WORD] in terms]
        matches = [
            doc
            for doc in matches
            if all(matches_filter(doc, *filter_spec) for filter_spec in spec["filters"])
        ]
        for field, descending in reversed(spec["sort_keys"]):
            non_null_docs = [doc for doc in matches if doc[field] is not None]
            non_null_docs.sort(
                key=lambda doc, field=field: doc[field], reverse=bool(descending)
            )
            matches = non_null_docs + [doc for doc in matches if doc[field] is None]
        start = spec.get("page_start", 0)
        page = matches[start : start + spec.get("page_rows", 10)]
        yield from (
            (query_id, rank, doc["id"]) for rank, doc in enumerate(page, start + 1)
        )


def assert_exact_pages(frame, documents, requests):
    """Assert that pages match the reference and return the number of (condition, document) candidate pairs."""
    rows = [{"query_id": query_id, **spec} for query_id, spec in enumerate(requests)]
    workload = Workload(
        frame(rows, REQUEST_SCHEMA), frame(documents, SCHEMA), [WORD, FLAG]
    )
    pair_counts = []

    def record_pair_count(*args, original=matching.candidate_pairs):
        pairs, predicate = original(*args)
        pair_counts.append(pairs.count())
        return pairs, predicate

    with mock.patch.object(matching, "candidate_pairs", record_pair_count):
        hits = workload.page_hits(narrow_from=0).select("query_id", "hit_rank", "id")
    assert sorted(map(tuple, hits.collect())) == list(
        reference_pages(documents, requests)
    )
    return sum(pair_counts)


def test_candidate_pairs_scale_with_page_size_not_match_count(frame, documents):
    rng = random.Random(1)
    sort_orders = [
        [(TIME, True)],
        [(TIME, True), (NUMBER, False)],
        [(NUMBER, False)],
        [(NUMBER, True)],
    ]
    ranges = (
        (NUMBER, rng.randrange(20_000), rng.randrange(100_000, 150_000))
        for _ in range(600)
    )
    requests = [
        request(["hot"], rng.choice(sort_orders), [range_filter])
        for range_filter in ranges
    ]
    doc_freq = sum(doc[WORD] == "hot" for doc in documents)
    assert (
        assert_exact_pages(frame, documents, requests) < len(requests) * doc_freq / 25
    )


EDGE_CASE_REQUESTS = [
    *(
        request([], [(field, descending)])
        for field in (TIED, EXTREME, EMPTY, REAL, TIME)
        for descending in (True, False, None)
    ),
    request(
        ["hot", "warm"], [(TIED, False), (TIME, True)], page_start=10, page_rows=20
    ),
    # This term occurs only at the end of the sort order, so no leading range fills its page.
    request(["late"], [(NUMBER, False)]),
    request(["hot"], [(TIME, False)], [(TIED, 1, 20)]),
    request(["hot"], [(TIME, True)], [(NUMBER, 5, 300)]),
    request(["hot"], [(NUMBER, True)], [(NUMBER, 900, 100)]),
    request(["hot"], [(EXTREME, True)], [(EXTREME, LOWEST, HIGHEST - 7)]),
    request(["hot"], [(NUMBER, False)], filters=[(NUMBER, "missing", None, None)]),
    request(["w7", "unknown"], [(NUMBER, True)]),
    request(["unknown"], [(TIME, True)]),
    request(["hot"], [(TIME, True)], page_rows=0),
    request(),
]


def test_pages_are_exact_with_ties_nulls_extremes_and_bad_estimates(frame, documents):
    assert_exact_pages(frame, documents, EDGE_CASE_REQUESTS)


def test_pages_are_exact_without_broadcast(frame, documents, as_if_huge):
    small_page_requests = [
        spec | {"page_start": 0, "page_rows": 2} for spec in EDGE_CASE_REQUESTS
    ]
    assert_exact_pages(frame, documents[:700], small_page_requests)


def test_incomplete_page_is_retried_with_wider_range(frame, documents):
    requests = [
        request([], [(TIME, True)], [(NUMBER, lo, lo + 1000)], page_rows=1)
        for lo in range(0, 20_000, 1000)
    ]
    with mock.patch.object(
        matching, "match_conditions", wraps=matching.match_conditions
    ) as match_spy:
        assert_exact_pages(frame, documents, requests)
    first_count, second_count, last_count = (
        call.args[0].count() for call in match_spy.call_args_list
    )
    assert (
        first_count == len(requests)
        and second_count > len(requests) / 2
        and last_count < second_count / 2
    )
