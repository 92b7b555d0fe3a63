"""Tests that block-max pruning returns the same hits as exhaustive scoring while scoring far fewer documents."""

import math
import random
from unittest import mock

import pytest

from loadstone.operators import matching
from loadstone.operators.workload import Workload
from loadstone.schema import REQUEST_SCHEMA, build_ddl_schema
from tests.comparison import collect_rows

TEXT, FLAG = "text1_txt_en", "boolean1_b"
VOCABULARY = [f"w{rank}" for rank in range(300)]


@pytest.fixture(scope="module")
def documents(frame):
    rng = random.Random(0)
    weights = [1 / (rank + 1) for rank in range(len(VOCABULARY))]
    texts = (
        " ".join(rng.choices(VOCABULARY, weights, k=rng.randint(1, 12)))
        for _ in range(20_000)
    )
    rows = [
        (f"{rng.getrandbits(60):x}", text, rng.random() < 0.5, rng.randrange(1000))
        for text in texts
    ]
    return frame(rows, build_ddl_schema(["id", TEXT, FLAG, "integer1_i"]))


def get_hits_and_scored_counts(frame, documents, requests):
    """Yield the hits and the number of documents and block summaries scored, first without pruning, then with it."""
    rows = [
        {"query_id": query_id, **request} for query_id, request in enumerate(requests)
    ]
    workload = Workload(frame(rows, REQUEST_SCHEMA), documents, [TEXT, FLAG])
    for pruning_threshold in (10**9, 1000):
        scored_counts = []

        def match_and_count(
            *args, match_fn=matching.match_conditions, scored_counts=scored_counts
        ):
            scored_counts.append((matches := match_fn(*args)).count())
            return matches

        with mock.patch.object(matching, "match_conditions", match_and_count):
            yield sorted(
                map(repr, collect_rows(workload.page_hits(pruning_threshold)))
            ), sum(scored_counts)


def test_pruning_returns_same_hits_and_scores_fewer_documents(frame, documents):
    requests = [{"clauses": [(TEXT, word, False, 2.0)]} for word in VOCABULARY[:3]]
    requests += [{"clauses": [(FLAG, flag, True, 1.0)]} for flag in ("true", "false")]
    requests += [
        {"clauses": [(TEXT, "w0", True, 1.0), (TEXT, word, False, 9.0)]}
        for word in VOCABULARY[100:105]
    ]
    requests += [
        {
            "clauses": [(TEXT, "w0", True, 1.0)],
            "filters": [("integer1_i", "range", "0", "700")],
        }
    ]
    (baseline_hits, baseline_count), (hits, scored_count) = get_hits_and_scored_counts(
        frame, documents, requests
    )
    assert (
        hits == baseline_hits
        and len(hits) == 10 * len(requests)
        and scored_count < baseline_count / 5
    )


def test_pruning_preserves_hits_with_edge_case_boosts_selective_filters_and_deep_paging(
    frame, documents
):
    boosts = [
        (-1.0, 5.0),
        (0.0, 0.0),
        (3.0, -2.0),
        (math.inf, -math.inf),
        (math.nan, 1.0),
        (1e-7, 1e-7),
    ]
    requests = [
        {
            "clauses": [
                (TEXT, "w0", required, first_boost),
                (TEXT, "w1", False, second_boost),
            ]
        }
        for first_boost, second_boost in boosts
        for required in (True, False)
    ]
    requests += [
        {
            "clauses": [(TEXT, "w0", True, 1.0)],
            "filters": [("integer1_i", "range", "5", "6")],
        }
    ]
    requests += [
        {
            "clauses": [(FLAG, "true", False, 1.0), (TEXT, "w2", False, 1.0)],
            "page_start": 1200,
        },
        {},
    ]
    (baseline_hits, _), (hits, _) = get_hits_and_scored_counts(
        frame, documents, requests
    )
    assert hits == baseline_hits and len(hits) == 10 * len(requests)
