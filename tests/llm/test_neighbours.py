import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstone.llm import neighbours, queries
from loadstone.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    find_nearest_targets,
)
from tests.llm.corpora import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[i], pytest.approx(distances[i]))
            for rank, i in enumerate(nearest, 1)
        )


def recall(actual, expected):
    true_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        true_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(true_pairs)


def test_posting_lists_are_balanced_for_skewed_clusters():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 0.1, (3000, 8)), rng.normal(5, 1, (1000, 8))])
    sizes = np.bincount(
        find_nearest_targets(points, balanced_centroids(points, 40), 1)[0][:, 0]
    )
    assert len(sizes) == 40 and sizes.max() < 2 * sizes.mean()


@pytest.mark.parametrize("size", [1, 3, 70, 2000])
def test_graph_search_finds_nearest_centroids(size):
    centroids, points = np.random.default_rng(1).normal(size=(2, size, 16))
    actual, distances = CentroidGraph(centroids).search(points[:50], 40)
    expected, _ = find_nearest_targets(points[:50], centroids, 10)
    assert (
        np.mean([np.isin(row, beam).mean() for row, beam in zip(expected, actual)])
        > 0.97
    )
    assert (np.diff(distances) >= 0).all() and all(
        len(set(beam)) == min(size, 40) for beam in actual
    )


@pytest.mark.parametrize(
    ("spread", "share_compared"), [(0, 0.5), (4, 0.05)], ids=["uniform", "clustered"]
)
def test_reaches_target_recall_probing_subset_of_posting_lists(
    frame, spread, share_compared
):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(6000, 16))
        + spread * rng.normal(size=(30, 16))[rng.integers(30, size=6000)]
    )
    vectors = dict(enumerate(points.tolist()))
    df = frame(vectors.items(), VECTORS_SCHEMA)
    indexes = neighbours.build_index(
        df, neighbours.IndexSettings(list_size=64, sample_size=2000)
    )
    index = indexes[16]
    query_df = df.where("vec_id % 20 = 0")
    assert (
        index.postings.select("vec_id").distinct().count()
        == 6000
        < index.postings.count()
    )
    assert index.router.pruning.probes < len(index.router.graph.centroids) / 2
    assert (
        neighbours.select_probe_lists(index, query_df).agg(F.sum("size")).first()[0]
        < share_compared * 300 * 6000
    )
    actual = collect_sorted_rows(neighbours.search(indexes, query_df))
    assert (
        len(actual) == 3000
        and recall(actual, brute_force_knn(vectors, range(0, 6000, 20))) > 0.95
    )


def test_posting_lists_split_to_stay_bounded_when_data_exceeds_sample(frame):
    rng = np.random.default_rng(5)
    vectors = dict(
        enumerate(
            (rng.normal(size=(12_000, 4)) * rng.lognormal(size=(12_000, 1))).tolist()
        )
    )
    df = frame(vectors.items(), VECTORS_SCHEMA)
    indexes = neighbours.build_index(
        df, neighbours.IndexSettings(list_size=32, sample_numbers=4 * 64)
    )
    index = indexes[4]
    query_df = df.where("vec_id % 40 = 0")
    sizes = dict(index.postings.groupBy("list_id").count().collect())
    assert len(index.router.graph.centroids) == 16 and len(sizes) >= 12_000 / 32
    assert sizes == dict(index.lists.select("list_id", "size").collect()) and 16 < min(
        sizes.values()
    )
    assert max(sizes.values()) <= 32
    assert (
        neighbours.select_probe_lists(index, query_df).agg(F.sum("size")).first()[0]
        < 0.1 * 300 * 12_000
    )
    assert (
        recall(
            collect_sorted_rows(neighbours.search(indexes, query_df)),
            brute_force_knn(vectors, range(0, 12_000, 40)),
        )
        > 0.9
    )


def test_breaks_ties_by_id_for_heavily_duplicated_vector(frame, as_if_huge):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(600, 4)).tolist()))
    vectors |= {vec_id: [0.5] * 4 for vec_id in range(0, 600, 3)}
    df = frame(vectors.items(), VECTORS_SCHEMA)
    result = neighbours.search(
        neighbours.build_index(df), df.where("vec_id % 6 = 0"), block_rows=30
    )
    assert collect_sorted_rows(result) == list(
        brute_force_knn(vectors, range(0, 600, 6))
    )


def test_outlier_query_returns_k_neighbours(frame):
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(200, 2)).tolist()))
    vectors |= {200: [900.0, 900.0], 201: [901.0, 900.0]}
    df = frame(vectors.items(), VECTORS_SCHEMA)
    index = neighbours.build_index(df, neighbours.IndexSettings(list_size=8))[2]
    strictest_pruning = neighbours.Pruning()
    index = index._replace(
        router=index.router._replace(pruning=strictest_pruning),
        pruning=strictest_pruning,
    )
    assert (
        neighbours.search({2: index}, df)
        .groupBy("query_id")
        .count()
        .where("count = 10")
        .count()
        == 202
    )


def test_ignores_invalid_vectors(frame):
    valid = {0: [1, 0], 1: [0, 1], 2: [0, -1], 3: [3e38, -3e38], -4: [1, 0]}
    invalid = [None, [], [0, -0.0], [1, None], [1, float("nan")], [float("-inf"), 1]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1, 1]),
        (1, [0, 1]),
        (2, [5, 5]),
    ]
    df = frame(rows, VECTORS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("list_id", "score", "rank")}
    )
    assert collect_sorted_rows(
        neighbours.search(neighbours.build_index(df), df)
    ) == list(brute_force_knn(valid, sorted(valid)))


def test_vectors_of_different_dimensions_are_searched_separately(frame):
    vectors_2d = {0: [1, 0], 1: [0, 1], 2: [3, 3]}
    vectors_3d = {100: [1, 2, 3], 101: [1, 2, 5]}
    df = frame([*vectors_2d.items(), *vectors_3d.items(), (200, [7])], VECTORS_SCHEMA)
    actual = collect_sorted_rows(neighbours.search(neighbours.build_index(df), df))
    assert actual == [
        *brute_force_knn(vectors_2d, vectors_2d),
        *brute_force_knn(vectors_3d, vectors_3d),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(frame, rows):
    df = frame(rows, VECTORS_SCHEMA)
    assert neighbours.search(neighbours.build_index(df), df).isEmpty()


def test_nearest_neighbours_query_reaches_target_recall(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, data_dir)), expected
        )
        >= 0.9
    )
