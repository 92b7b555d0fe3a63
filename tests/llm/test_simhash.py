import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from loadstone.llm import queries, simhash
from loadstone.llm.simhash import Settings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_fingerprint_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in itertools.combinations(list(groups), 2):
        if distance(left, right) <= 2:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    for (doc_id, _), value in zip(rows, fingerprints):
        member_ids = (
            other_id
            for (other_id, _), other in zip(rows, fingerprints)
            if other in groups[value] and other_id is not None
        )
        component_id = min(member_ids, default=None)
        yield doc_id, value, component_id, doc_id == component_id


def generate_clustered_fingerprints(rng, size, bit_positions, max_flips):
    """Return fingerprints that differ from a random centre in at most ``max_flips`` of the given ``bit_positions``."""
    centre = rng.getrandbits(64)
    masks = (
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips)))
        for _ in range(size)
    )
    return {to_signed_int64(centre ^ mask) for mask in masks}


@pytest.mark.parametrize(
    ("radius", "bucket_rows"),
    [(0, 64), (1, 10_000), (2, 10_000), (2, 2), (3, 64), (5, 300)],
)
def test_near_pairs_match_brute_force(frame, radius, bucket_rows):
    rng = random.Random(radius)
    fingerprints = (
        generate_clustered_fingerprints(rng, 250, range(64), 4)
        | generate_clustered_fingerprints(rng, 150, range(56, 64), 8)
        | generate_clustered_fingerprints(rng, 99, range(32), 3)
    )
    fingerprints |= {0, -1, 1, -(2**63), 2**63 - 1}
    df = frame([(value,) for value in fingerprints], "fingerprint long")
    actual = simhash.find_near_pairs(
        df, Settings(radius=radius, bucket_rows=bucket_rows)
    ).collect()
    expected = {
        frozenset(pair)
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*pair) <= radius
    }
    assert set(map(frozenset, actual)) == expected


def test_candidate_pairs_stay_bounded_when_fingerprints_share_high_bits(frame):
    rng = random.Random(0)
    df = frame(
        [(5 << 32 | low_bits,) for low_bits in rng.sample(range(2**32), 20_000)],
        "fingerprint long",
    )
    assert simhash.candidate_pairs(df).count() < 5 * 20_000


def test_groups_match_brute_force_on_edge_case_rows(frame, as_if_huge):
    rng = random.Random(1)
    texts = [generate_text(rng, 300) for _ in range(6)]
    texts += [
        replace_random_words(rng, texts[i % 2], 1 + i % 3) for i in range(120)
    ] + texts[2:3] * 60
    texts += [
        None,
        "",
        " \t\v",
        "one",
        "ONE\r\n",
        "É b",
        "é B",
        "a\x1cb\xa0c d",
        "a b c a b c",
        generate_text(rng, 40_000),
    ]
    rows = [
        *enumerate(rng.sample(texts, len(texts)), -5),
        (None, "one"),
        (None, "alone"),
        *[(3, "again")] * 2,
    ]
    docs = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("fingerprint", "label", "kept", "rows")}
    )
    expected = sort_rows(reference_fingerprint_groups(rows))
    assert collect_sorted_rows(simhash.fingerprint_groups(docs)) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20


def test_empty_input_returns_no_groups(frame):
    assert simhash.fingerprint_groups(frame([], DOCS_SCHEMA)).isEmpty()


def test_rejects_excessive_hamming_radius(frame):
    with pytest.raises(ValueError, match="unusable"):
        simhash.find_near_pairs(frame([], "fingerprint long"), Settings(radius=12))


def test_simhash_duplicates_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    groups = reference_fingerprint_groups(list(zip(docs["doc_id"], docs["text"])))
    expected = sort_rows(
        (doc_id, f"{value % 2**64:016x}", *rest) for doc_id, value, *rest in groups
    )
    assert collect_sorted_rows(queries.simhash_duplicates(spark, data_dir)) == expected


def reference_nearest_match(fingerprint, corpus_fingerprints, radius=2):
    candidates = (
        (distance(fingerprint, other), doc_id)
        for doc_id, other in corpus_fingerprints
        if None not in (doc_id, other)
    )
    return min(
        (match for match in candidates if match[0] <= radius), default=(None, None)
    )


@pytest.mark.parametrize(("radius", "bucket_rows"), [(0, 64), (2, 10_000), (3, 40)])
def test_nearest_fingerprints_match_brute_force(frame, radius, bucket_rows):
    rng = random.Random(radius)
    fingerprints = [
        *generate_clustered_fingerprints(rng, 300, range(64), 5),
        *generate_clustered_fingerprints(rng, 150, range(56, 64), 8),
        0,
        -1,
        -(2**63),
    ]
    query_fingerprints = rng.choices(fingerprints, k=200)
    corpus_fingerprints = [
        *enumerate(rng.choices(fingerprints, k=200)),
        (None, 0),
        (-1, None),
    ]
    input_dfs = frame(
        [(value,) for value in query_fingerprints], "fingerprint long"
    ), frame(corpus_fingerprints, "doc_id long, fingerprint long")
    result = simhash.find_nearest_fingerprints(
        *input_dfs, Settings(radius=radius, bucket_rows=bucket_rows)
    )
    expected = {
        (value, *reference_nearest_match(value, corpus_fingerprints, radius))
        for value in query_fingerprints
    }
    assert collect_sorted_rows(result) == sort_rows(
        row for row in expected if row[1] is not None
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [(99, 99), (0, 99), (99, 0)],
    ids=["odd rows", "none known", "none new"],
)
def test_matches_new_documents_against_corpus_fingerprints(frame, old, new):
    rng = random.Random(3)
    texts = [generate_text(rng, 2000) for _ in range(12)]
    corpus_rows = list(enumerate([*texts[:9], texts[0], ""]))[:old]
    new_rows = [
        *enumerate(
            [*(replace_random_words(rng, text, 1) for text in texts), None], 100
        ),
        *[(None, texts[0])] * 2,
    ][:new]
    docs = frame(new_rows, DOCS_SCHEMA).withColumns(
        {"fingerprint": F.lit("clash"), "distance": F.lit("clash")}
    )
    result = simhash.match_against_corpus(
        docs, simhash.compute_fingerprints(frame(corpus_rows, DOCS_SCHEMA))
    )
    corpus_fingerprints, query_fingerprints = (
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
        for rows in (corpus_rows, new_rows)
    )
    assert collect_sorted_rows(result) == sort_rows(
        (*row, *reference_nearest_match(row[1], corpus_fingerprints))
        for row in query_fingerprints
    )


def test_drop_near_duplicates_preserves_columns_and_group_representatives(frame):
    rng = random.Random(3)
    texts = [generate_text(rng, 400) for _ in range(4)]
    texts += [
        *(replace_random_words(rng, texts[i % 2], 1) for i in range(30)),
        texts[3].upper(),
        None,
        "",
        " ",
    ]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (90, texts[1]),
        (90, "a text of its own"),
        *[(91, texts[2])] * 2,
    ]
    retained_ids = {None} | {
        doc_id
        for doc_id, _, _, is_retained in reference_fingerprint_groups(rows)
        if is_retained
    }
    docs = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("row", "kept", "a.b")}
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and 90 in retained_ids
        and len(retained_ids) < len(texts) - 10
    )
    assert collect_sorted_rows(deduplicated) == sort_rows(
        (*row, "clash", "clash", "clash") for row in rows if row[0] in retained_ids
    )
    assert simhash.drop_near_duplicates(frame([], DOCS_SCHEMA)).isEmpty()
