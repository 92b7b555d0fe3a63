import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstone.llm import linking, near_dedup, queries
from loadstone.llm.arrays import hash_strings, mix64, lengths_to_offsets
from loadstone.llm.components import connected_components
from loadstone.llm.linking import cluster_similar_nodes, build_spanning_forest
from loadstone.llm.sketches import Banding, sketch
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(
            sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
        )
        if 5 * len(shingles[a]) >= 4 * len(shingles[b]) > 0
        and 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    components = reference_connected_components(shingles, edges)
    return sort_rows(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def compute_sketches(sets, size):
    return sketch(
        mix64(np.concatenate(sets)),
        lengths_to_offsets([len(elements) for elements in sets]),
        size,
    )


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    sets = [np.arange(start, start + union) for start in range(0, 200 * union, union)]
    full_sketches = compute_sketches(sets, 128)
    subset_sketches = compute_sketches(
        [elements[union // 5 :] for elements in sets], 128
    )
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches >> 32 < 256).all()
    assert (
        agreement.mean() == pytest.approx(0.8, abs=0.01)
        and agreement.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5
    )


def test_sketches_are_independent_of_batching():
    sets = [np.arange(1), np.arange(0), np.arange(40_000), np.arange(30)]
    assert (
        compute_sketches(sets, 64)
        == np.vstack([compute_sketches([elements], 64) for elements in sets])
    ).all()


def test_sketches_ignore_duplicate_elements():
    sets = [np.arange(1), np.arange(7), np.arange(7), np.arange(60)]
    assert (
        compute_sketches([np.tile(elements, 2000) for elements in sets], 256)
        == compute_sketches(sets, 256)
    ).all()


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.95, 1.0])
def test_banding_bounds_false_negative_rate_at_threshold(similarity):
    bands, rows, agreements = Banding.choose(similarity, 1e-5)
    assert (
        1 - similarity**rows
    ) ** bands <= 1e-5 and agreements <= similarity * bands * rows


def test_spanning_forest_uses_one_comparison_per_duplicate():
    compared = []

    def always_similar(left, right):
        compared.extend(right)
        return np.ones(len(left), bool)

    a, b = build_spanning_forest(
        np.zeros(500, np.int64), np.arange(500), always_similar
    )
    assert len(compared) == len(a) == 499 and not b.any()


def test_splitting_groups_preserves_connectivity(frame):
    values = dict(enumerate(random.Random(1).sample(range(260), 120)))

    def make_distance_predicate(contents, _):
        return (
            lambda left, right: abs(
                contents.to_numpy()[left] - contents.to_numpy()[right]
            )
            <= 2
        )

    members = frame(
        [(node % 2, node, 0.25) for node in values],
        "group long, node long, share double",
    )
    labels = dict(
        cluster_similar_nodes(
            members,
            frame(values.items(), "node long, content long"),
            make_distance_predicate,
        ).collect()
    )
    edges = [
        (a, b)
        for a in values
        for b in values
        if a % 2 == b % 2 and abs(values[a] - values[b]) <= 2
    ]
    assert {
        node: labels.get(node, node) for node in values
    } == reference_connected_components(values, edges)


def test_nodes_sharing_many_groups_are_shuffled_once_and_singletons_are_skipped(
    frame, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tiled_dfs = []
    original_map_groups = linking.map_groups
    monkeypatch.setattr(
        linking,
        "map_groups",
        lambda df, *args: tiled_dfs.append(df) or original_map_groups(df, *args),
    )

    def make_equality_predicate(contents, _):
        return (
            lambda left, right: contents.to_numpy()[left] == contents.to_numpy()[right]
        )

    rows = [(group, node, 0.25) for group in range(30) for node in (1, 2)] + [
        (30, 2, 0.25),
        (30, 3, 0.25),
    ]
    members = frame([*rows, (31, 4, 0.25)], "group long, node long, share double")
    result = cluster_similar_nodes(
        members,
        frame([(node, 0) for node in range(100)], "node long, content long"),
        make_equality_predicate,
    )
    assert dict(result.collect()) == {1: 1, 2: 1, 3: 1}
    assert [df.count() for df in tiled_dfs] == [
        4
    ] and "hashpartitioning" not in get_physical_plan(tiled_dfs[0])


def test_groups_null_and_duplicate_rows_without_broadcast(frame, as_if_huge):
    text = generate_text(random.Random(7), 100)
    rows = [(1, text), (1, text), (2, f"{text} more"), (3, None), (4, "")]
    result = near_dedup.near_duplicate_groups(frame([*rows, (None, text)], DOCS_SCHEMA))
    assert collect_sorted_rows(result.drop("n_shingles")) == sort_rows(
        [
            (1, 1, True),
            (1, 1, True),
            (2, 1, False),
            (3, 3, True),
            (4, 4, True),
            (None, None, True),
        ]
    )


def test_connected_components_contracts_graphs_too_large_for_one_task(
    frame, as_if_huge
):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 290)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    expected = reference_connected_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    assert (
        dict(connected_components(frame(edges, "a long, b long")).collect()) == expected
    )


@pytest.mark.parametrize("width", [2, 5])
def test_large_groups_and_chains_match_brute_force(frame, width):
    rng = random.Random(width)
    hot_text = generate_text(rng, 100)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 10 // width))
    texts = [
        *chain,
        *[hot_text] * 60,
        *(
            replace_random_words(rng, hot_text, rng.randint(1, 16 // width))
            for _ in range(200)
        ),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(80)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = near_dedup.near_duplicate_groups(
        frame(rows, DOCS_SCHEMA), near_dedup.Settings(words=width, tile_rows=16)
    )
    assert collect_sorted_rows(result) == reference_duplicate_groups(rows, width)


def test_linkable_requires_sufficient_shingle_overlap_with_other_components(
    frame, as_if_huge
):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e e"),
        (3, "a b c x y"),
        (4, "a b c x y"),
        (5, "p q"),
        (5, "a"),
        (6, None),
    ]
    labels = frame(
        [(1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, 6)], "node long, label long"
    )
    result = near_dedup.linkable(
        frame([*rows, (7, "x y")], DOCS_SCHEMA), labels, near_dedup.Settings(words=1)
    )
    assert collect_sorted_rows(result) == [(1,), (2,), (5,)]


def test_prefilter_prunes_documents_sharing_boilerplate_without_missing_duplicates(
    frame, monkeypatch
):
    rng = random.Random(4)
    original_linkable = near_dedup.linkable
    row_counts = []

    def linkable_spy(docs, labels, settings):
        candidates = original_linkable(docs, labels, settings)
        row_counts.append((labels.count(), candidates.count()))
        return candidates

    monkeypatch.setattr(near_dedup, "linkable", linkable_spy)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, rng.randint(26, 36))}" for _ in range(600)]
    rows = list(
        enumerate(
            [*texts, *(replace_random_words(rng, text, 2) for text in texts[:20])]
        )
    )
    result = near_dedup.near_duplicate_groups(
        frame(rows, DOCS_SCHEMA), near_dedup.Settings(tile_rows=4)
    )
    assert collect_sorted_rows(result) == reference_duplicate_groups(rows, 5)
    assert row_counts[0][0] > 300 and row_counts[0][1] <= 40


def test_deduplicates_edge_case_rows(frame):
    long_text = generate_text(random.Random(3), 200_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                "x x",
                "x x x",
                long_text,
                long_text + " more",
                long_text[: len(long_text) // 2],
            ],
            -2,
        )
    )
    rows.append(rows[4])
    docs = frame([*rows, (None, "one")], DOCS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("kept", "node", "row")}
    )
    settings = near_dedup.Settings(words=2)
    expected = [*reference_duplicate_groups(rows, 2), (None, 1, None, True)]
    assert (
        collect_sorted_rows(near_dedup.near_duplicate_groups(docs, settings))
        == expected
    )
    deduplicated = near_dedup.drop_near_duplicates(docs, settings)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated.select("doc_id")
    ) == [row[:1] for row in expected if row[3]]


def test_id_with_multiple_texts_merges_their_components(frame):
    rows = [
        (1, "a b"),
        (2, "c d"),
        (5, "a b"),
        (5, "c d"),
        (5, "e f"),
        (5, None),
        (7, "e f"),
        (8, "g h"),
        (8, "g h"),
    ]
    result = near_dedup.near_duplicate_groups(frame(rows, DOCS_SCHEMA)).select(
        "doc_id", "component_id", "kept"
    )
    assert collect_sorted_rows(result) == [
        (doc_id, 8 if doc_id == 8 else 1, doc_id in (1, 8)) for doc_id, _ in rows
    ]


def test_words_with_colliding_hashes_are_not_duplicates(frame):
    rows = [(1, "aaaaaaaabbbbbbbb"), (2, "unsnjrdsuaaj8.fh")]
    assert len(set(hash_strings(pa.array(text for _, text in rows)))) == 1
    assert collect_sorted_rows(
        near_dedup.near_duplicate_groups(frame(rows, DOCS_SCHEMA))
    ) == [(1, 1, 1, True), (2, 1, 2, True)]


def test_groups_are_correct_when_all_hashes_collide(frame, monkeypatch):
    monkeypatch.setattr(
        "loadstone.llm.sketches.hash_strings",
        lambda words: np.ones(len(words), np.uint64),
    )
    rng = random.Random(6)
    texts = [generate_text(rng, 80) for _ in range(20)]
    rows = list(
        enumerate([*texts, texts[0].upper(), replace_random_words(rng, texts[1], 1)])
    )
    assert collect_sorted_rows(
        near_dedup.near_duplicate_groups(frame(rows, DOCS_SCHEMA))
    ) == reference_duplicate_groups(rows, 5)


def test_empty_input_returns_no_groups(frame):
    assert near_dedup.near_duplicate_groups(frame([], DOCS_SCHEMA)).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = reference_duplicate_groups(list(zip(docs["doc_id"], docs["text"])), 2)
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected
