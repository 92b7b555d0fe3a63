import itertools
import random

import pytest

from loadstone.operators.phrases import match_phrases
from tests.comparison import assert_same_rows, get_physical_plan

TERM_SCHEMA = "key long, field string, term string"
DOCUMENT_SCHEMA = "id string, title_txt string, body_txt string"


def reference_phrase_match(tokens, phrase, slop):
    candidate_positions = [
        [position for position, token in enumerate(tokens) if token == word]
        for word in phrase
    ]
    for positions in itertools.product(*candidate_positions):
        starts = [position - offset for offset, position in enumerate(positions)]
        if len(set(positions)) == len(phrase) and max(starts) - min(starts) <= slop:
            return True
    return False


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "salted"])
def test_phrase_matches_equal_brute_force(frame, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    tokens_by_id = {
        f"d{i}": rng.choices("aaabcd", k=rng.randint(0, 12)) for i in range(50)
    }
    phrases = [
        (rng.choices("aabcd", k=rng.randint(1, 4)), rng.randint(0, 4))
        for _ in range(60)
    ]
    terms = [
        (key, "body_txt", f'"{" ".join(words)}"~{slop}')
        for key, (words, slop) in enumerate(phrases)
    ]
    documents = frame(
        [(doc_id, None, " ".join(tokens)) for doc_id, tokens in tokens_by_id.items()],
        DOCUMENT_SCHEMA,
    )
    pairs = itertools.product(range(len(phrases)), tokens_by_id)
    expected = [
        (key, doc_id)
        for key, doc_id in pairs
        if reference_phrase_match(tokens_by_id[doc_id], *phrases[key])
    ]
    assert_same_rows(
        match_phrases(frame(terms, TERM_SCHEMA), documents, ["body_txt"]), expected
    )


def test_handles_word_order_slop_fields_and_edge_cases(frame):
    rows = [
        ("near", None, "Red, FOX!"),
        ("gap", "fox", "red old fox"),
        ("turned", "red fox", "fox red"),
    ]
    rows += [("none", None, None), ("long", "", "red " * 20_000 + "fox")]
    expected_ids_by_term = {
        ("body_txt", '"red fox"'): ["near", "long"],
        ("body_txt", '"RED-fox"~1'): ["near", "gap", "long"],
        ("body_txt", '"red fox"~2'): ["near", "gap", "turned", "long"],
        ("body_txt", '"red red"~999999999'): ["long"],
        ("title_txt", '"red fox"'): ["turned"],
        ("body_txt", '"red wolf"~9'): [],
        ("body_txt", '""'): [],
        ("body_txt", "red"): [],
        (None, None): [],
    }
    terms = frame(
        [(key, *term) for key, term in enumerate(expected_ids_by_term)], TERM_SCHEMA
    )
    expected = [
        (key, doc_id)
        for key, doc_ids in enumerate(expected_ids_by_term.values())
        for doc_id in doc_ids
    ]
    assert_same_rows(
        match_phrases(terms, frame(rows, DOCUMENT_SCHEMA), ["title_txt", "body_txt"]),
        expected,
    )


def test_two_word_phrases_match_without_aggregating_positions(frame):
    words = [f"w{i}" for i in range(30)]
    pairs = list(itertools.product(words, words))
    terms = frame(
        [
            (key, "body_txt", f'"{" ".join(pair)}"~{key % 9}')
            for key, pair in enumerate(pairs)
        ],
        TERM_SCHEMA,
    )
    result_df = match_phrases(
        terms, frame([("all", None, " ".join(words))], DOCUMENT_SCHEMA), ["body_txt"]
    )
    assert "collect_list" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df,
        [
            (key, "all")
            for key, pair in enumerate(pairs)
            if reference_phrase_match(words, pair, key % 9)
        ],
    )
