"""Exact k-nearest-neighbour search within groups, computed in blocks so that large groups don't cause task skew."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.scratch import materialize
from loadstone.llm.arrays import flatten_lists, parent_indices, run_offsets
from loadstone.llm.centroids import row_blocks, squared_distances
from loadstone.llm.tasks import map_groups

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the ``embedding`` column as a float64 matrix. All vectors must have the same dimension."""
    return (
        flatten_lists(batch["embedding"])[0].astype(np.float64).reshape(len(batch), -1)
    )


def _top_k_per_query(
    candidates: list[tuple[np.ndarray, ...]], k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest distinct vectors, given tuples of query id, vector id and distance arrays."""
    query_ids, vec_ids, scores = (np.concatenate(arrays) for arrays in zip(*candidates))
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[
        np.union1d(run_offsets(query_ids[order]), run_offsets(vec_ids[order]))[:-1]
    ]
    offsets = run_offsets(query_ids[order])
    order = order[np.arange(len(order)) - offsets[parent_indices(offsets)] < k]
    return pa.record_batch(
        [query_ids[order], vec_ids[order], scores[order]],
        ["query_id", "vec_id", "score"],
    )


def _scan_candidates(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, k: int
) -> list[tuple[np.ndarray, ...]]:
    """Return exact distances for all pairs that could be in a query's top ``k``, allowing for rounding error."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    vector_matrix = to_embedding_matrix(vectors)
    candidates, kth = [], min(k, len(vectors)) - 1
    for block in row_blocks(len(queries), len(vectors)):
        query_matrix = to_embedding_matrix(queries[block])
        approx_squared = squared_distances(query_matrix, vector_matrix)
        tolerance = 1e-9 * (
            (query_matrix**2).sum(axis=1) + (vector_matrix**2).sum(axis=1).max()
        )
        rows, columns = np.nonzero(
            approx_squared
            <= (np.partition(approx_squared, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        scores = np.empty(len(rows))
        for pairs in row_blocks(len(rows), vector_matrix.shape[1]):
            scores[pairs] = np.sqrt(
                ((query_matrix[rows[pairs]] - vector_matrix[columns[pairs]]) ** 2).sum(
                    axis=1
                )
            )
        candidates.append((query_ids[block][rows], vec_ids[columns], scores))
    return candidates


def rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates, ordered by ``score`` and then ``vec_id``, with a 1-based ``rank``."""
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


def broadcast_knn(queries: pa.RecordBatch, vectors: DataFrame, k: int) -> DataFrame:
    """Rank the exact ``k`` nearest neighbours for a small batch of queries, which is sent to every task."""
    candidates = vectors.mapInArrow(
        lambda batches: (
            _top_k_per_query(_scan_candidates(queries, batch, k), k)
            for batch in batches
        ),
        _NEIGHBOUR_SCHEMA,
    )
    return rank_neighbours(candidates, k)


def grouped_knn(
    queries: DataFrame, vectors: DataFrame, group_col: str, k: int, block_rows: int
) -> DataFrame:
    """Rank each query's ``k`` nearest neighbours among the vectors that share a ``group_col`` value with it.

    Both inputs have ``vec_id`` and ``embedding``, with one row per group membership. Each group's queries and vectors
    are split into blocks of about ``block_rows`` rows, and each pair of blocks (a tile) is scanned independently.
    """
    is_query = F.col("asks")
    query_rows, vector_rows = (
        df.select(F.col(group_col).alias("group"), "vec_id", "embedding")
        for df in (queries, vectors)
    )
    rows = query_rows.withColumn("asks", F.lit(True)).union(
        vector_rows.withColumn("asks", F.lit(False))
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / block_rows)

    block_counts = rows.groupBy("group").agg(
        count_blocks(is_query).alias("query_blocks"),
        count_blocks(~is_query).alias("vector_blocks"),
    )
    block_counts = materialize(
        block_counts.where((F.col("query_blocks") > 0) & (F.col("vector_blocks") > 0))
    )
    block_id = F.pmod(
        F.xxhash64("vec_id", "group"),
        F.when(is_query, F.col("query_blocks")).otherwise(F.col("vector_blocks")),
    )
    other_side_block_ids = F.sequence(
        F.lit(0),
        F.when(is_query, F.col("vector_blocks")).otherwise(F.col("query_blocks")) - 1,
    )
    replicated = lookup(rows, block_counts, ["group"], "inner").withColumn(
        "facing", F.explode(other_side_block_ids)
    )
    tile_id = F.when(is_query, F.xxhash64("group", block_id, "facing")).otherwise(
        F.xxhash64("group", "facing", block_id)
    )

    def scan_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = run_offsets(batch["tile"].to_numpy())
        query_mask = np.asarray(batch["asks"])
        tile_candidates = []
        for tile in map(slice, offsets[:-1], offsets[1:]):
            tile_candidates += _scan_candidates(
                batch[tile].filter(query_mask[tile]),
                batch[tile].filter(~query_mask[tile]),
                k,
            )
        return _top_k_per_query(tile_candidates, k)

    candidates = map_groups(
        replicated.select(tile_id.alias("tile"), "asks", "vec_id", "embedding"),
        "tile",
        scan_tiles,
        _NEIGHBOUR_SCHEMA,
    )
    return rank_neighbours(candidates.repartition("query_id").distinct(), k)
