"""Tests for counting hits in large result sets using tiled bitsets."""

import random

import pytest

from loadstone.common import limits
from loadstone.operators.hit_counting import count_hits
from loadstone.operators.keying import EVERY_DOCUMENT
from tests.comparison import assert_same_rows, get_physical_plan

DOCUMENT_SCHEMA = "id string, keys array<bigint>, a_i int, b_l bigint"
SEARCH_SCHEMA = """query_id int, all_of array<bigint>, any_of array<bigint>,
    bounds array<struct<field: string, present: boolean, lo: bigint, hi: bigint>>,
    weights array<struct<key: bigint, doc_freq: bigint>>"""


def holds(document, all_of, any_of, bounds):
    def in_bounds(field, present, lo, hi):
        if (value := document[field]) is None:
            return not present
        return present and (lo is None or lo <= value) and (hi is None or value <= hi)

    keys = set(document["keys"])
    return (
        keys >= set(all_of)
        and bool(not any_of or keys & set(any_of))
        and all(in_bounds(*bound) for bound in bounds)
    )


@pytest.mark.parametrize(
    ("size", "rows_per_task"),
    [(300, 100), (20_000, 100_000)],
    ids=["many tiles", "large tiles"],
)
def test_broad_search_hit_counts_are_exact_without_joining_matches(
    frame, configure, size, rows_per_task
):
    configure({limits.ROWS_PER_TASK: str(rows_per_task)})
    rng = random.Random(4)
    int_values = [None, *range(-4, 5)]
    long_values = [*int_values, -(2**63), 2**63 - 1]

    def make_document(doc_id):
        keys = [EVERY_DOCUMENT, *rng.sample(range(12), 6)]
        return {
            "id": str(doc_id),
            "keys": keys,
            "a_i": rng.choice(int_values),
            "b_l": rng.choice(long_values),
        }

    def make_condition():
        bounds = [
            ("a_i", False, None, None),
            *(
                (field, True, *rng.choices(long_values, k=2))
                for field in ("a_i", "b_l")
            ),
        ]
        return [
            rng.sample(choices, rng.randint(0, 2))
            for choices in (range(13), range(13), bounds)
        ]

    documents = list(map(make_document, range(size)))
    conditions = [make_condition() for _ in range(150)]
    searches = [
        (i, *cond, [(key, size // 2) for key in cond[0] + cond[1]])
        for i, cond in enumerate(conditions)
    ]
    hit_counts = count_hits(
        frame(searches, SEARCH_SCHEMA),
        frame(documents, DOCUMENT_SCHEMA),
        ["a_i", "b_l"],
    )
    assert "count_in_tile" in get_physical_plan(hit_counts)
    expected_counts = (
        sum(holds(document, *cond) for document in documents) for cond in conditions
    )
    assert_same_rows(
        hit_counts, [(i, count) for i, count in enumerate(expected_counts) if count]
    )
