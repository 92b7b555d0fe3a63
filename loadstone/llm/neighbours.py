"""Approximate nearest neighbour search over balanced posting lists (based on Chen et al., "SPANN", 2021).

Each distinct vector is assigned to the *cell* of its nearest centroid, and boundary vectors are replicated to several
cells. Tasks then split every cell into balanced posting *lists* of bounded size, each with its own centroid, so the
number of lists scales with the table while the cell centroids still fit in memory. A query finds nearby cells by graph
search, then nearby lists within those cells, and scans the selected lists. Both stages prune candidates that are much
farther away than the nearest. The number of probes needed depends on the data, so it is tuned against brute-force
search when the index is built.

Vectors are excluded if they are null or zero, contain null or non-finite values, or have no id. Vectors of different
dimensions are not comparable, so each dimension is indexed and searched separately. Rows are deduplicated by id,
keeping the smallest vector.
"""

import logging
import math
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.ordering import top_n_per_group
from loadstone.common.rows import collect_bounded
from loadstone.common.scratch import materialize
from loadstone.llm.arrays import run_offsets
from loadstone.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    balanced_clusters,
    homes,
    row_blocks,
)
from loadstone.llm.distances import (
    to_embedding_matrix,
    grouped_knn,
    broadcast_knn,
    rank_neighbours,
)
from loadstone.llm.tasks import Batches, map_groups

MAX_LENGTHS = 256
BLOCK_ROWS = 2048

_ROUTING_BATCH_SIZE = 256
# Cells are split into blocks of about this many lists. A list id packs the cell, block and index within the block.
_LISTS_PER_BLOCK = 32
_BLOCK_BITS, _NUMBER_BITS = 28, 12

_log = logging.getLogger(__name__)


class IndexSettings(NamedTuple):
    """Index build settings.

    Each posting list holds at most ``list_size`` vectors. Cell centroids are fitted on a sample of at most
    ``sample_size`` vectors and ``sample_numbers`` values in total. There are two cells per ``list_size`` vectors,
    capped at one per four sampled vectors. A vector is assigned to up to ``replicas`` cells whose centroids are within
    ``closure`` times the distance to the nearest. Search is tuned to reach ``recall`` at ``k`` on ``trial_queries``
    vectors from the sample.
    """

    list_size: int = 256
    sample_size: int = 131_072
    sample_numbers: int = 2**23
    replicas: int = 4
    closure: float = 1.1
    recall: float = 0.98
    k: int = 10
    trial_queries: int = 256


class Pruning(NamedTuple):
    """Limits a search to at most ``probes`` centroids, all within ``ratio`` times the distance to the nearest."""

    probes: int = 1
    ratio: float = 1.0


class Router(NamedTuple):
    """Routes queries to cells. ``shares`` holds the cell sizes divided by the maximum replicas per vector."""

    graph: CentroidGraph
    shares: np.ndarray
    pruning: Pruning = Pruning()

    def choose(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest cells and a mask of those to probe, extended to cover over ``k`` vectors."""
        probes, ratio = self.pruning
        worst_case_cells = np.searchsorted(np.sort(self.shares).cumsum(), k + 1) + 1
        cells, distances = self.graph.search(queries, max(probes, worst_case_cells))
        within_limits = (np.arange(cells.shape[1]) < probes) & (
            _distance_ratios(distances, distances[:, :1]) <= ratio
        )
        return cells, within_limits | (
            self.shares[cells].cumsum(axis=1) - self.shares[cells] < k + 1
        )


class VectorIndex(NamedTuple):
    """An index over the vectors of one dimension.

    ``postings`` has the ``embedding``, smallest ``vec_id`` and ``list_id`` of each distinct vector. ``copies`` has
    every ``copy_id`` of each duplicated vector. ``lists`` has ``list_id``, ``cell``, ``size`` and ``centroid``.
    """

    postings: DataFrame
    copies: DataFrame
    lists: DataFrame
    replicas: int
    router: Router
    pruning: Pruning = Pruning()


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` of the valid rows, deduplicated by id."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _distance_ratios(distances: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num(distances / nearest, nan=1.0)


def _assign_to_cells(
    vectors: DataFrame,
    select_cells: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Materialize one copy of each row per selected ``cell``. ``select_cells`` returns candidate cells and a mask."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                candidates, mask = select_cells(points := to_embedding_matrix(chunk))
                row_indices = mask.nonzero()[0]
                cells = candidates[mask]
                for block in row_blocks(len(row_indices), points.shape[1]):
                    yield chunk.take(row_indices[block]).append_column(
                        "cell", pa.array(cells[block])
                    )

    return materialize(
        vectors.mapInArrow(assign_batches, f"{vectors.schema.toDDL()}, cell long")
    )


def _split_cells(
    assigned: DataFrame, cell_sizes: DataFrame, list_size: int
) -> DataFrame:
    """Assign each row a ``list_id``. The first row of each list also carries the list's ``size`` and ``centroid``."""

    def split_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = run_offsets(batch["block"].to_numpy())
        points = to_embedding_matrix(batch)
        list_ids = batch["block"].to_numpy() << _NUMBER_BITS
        list_stats = [(None, None)] * len(batch)
        for start, stop in zip(offsets, offsets[1:]):
            for list_index, rows in enumerate(
                balanced_clusters(points[start:stop], -((start - stop) // list_size))
            ):
                list_ids[start + rows] += list_index
                list_stats[start + rows[0]] = len(rows), points[start + rows].mean(
                    axis=0
                )
        new_columns = [list_ids, *map(list, zip(*list_stats))]
        return pa.record_batch(
            [*batch.columns[:-1], *new_columns],
            [*column_names, "list_id", "size", "centroid"],
        )

    column_names = assigned.columns
    num_blocks = F.ceil(F.col("count") / (_LISTS_PER_BLOCK * list_size))
    block_id = F.shiftleft("cell", _BLOCK_BITS) + F.pmod(
        F.xxhash64("vec_id"), num_blocks
    )
    # Safe to broadcast: there is one row per cell, and the number of cells is bounded by the sample size.
    bucketed = assigned.join(F.broadcast(cell_sizes), "cell").select(
        *column_names, block_id.alias("block")
    )
    schema = (
        f"{assigned.schema.toDDL()}, list_id long, size long, centroid array<double>"
    )
    return materialize(map_groups(bucketed, "block", split_blocks, schema))


def _rank_nearest_lists(
    index: VectorIndex, queries: DataFrame, k: int, most: int, block_rows: int
) -> DataFrame:
    """Rank the ``most`` nearest lists in each query's cells, with distance ``score`` and its minimum ``nearest``."""
    query_cells = _assign_to_cells(queries, partial(index.router.choose, k=k))
    centroids = index.lists.select("cell", "list_id", "centroid").toDF(
        "cell", "vec_id", "embedding"
    )
    ranked = grouped_knn(
        query_cells, centroids, "cell", most, block_rows
    ).withColumnRenamed("vec_id", "list_id")
    return ranked.withColumn(
        "nearest", F.min("score").over(Window.partitionBy("query_id"))
    )


def _fit_pruning(
    pair_ids: np.ndarray,
    ranks: np.ndarray,
    ratios: np.ndarray,
    probe_recall: float,
    recall: float,
) -> Pruning:
    """Return the fewest probes that reach ``probe_recall``, and the distance ratio that then reaches ``recall``.

    The arrays have one entry per posting of a true neighbour: the id of the (query, neighbour) pair, and the posting's
    rank and distance ratio relative to the query.
    """

    def find_threshold(values: np.ndarray, target_recall: float) -> float:
        best = np.full(pair_ids.max() + 1, np.inf)
        np.minimum.at(best, pair_ids, values)
        return float(
            min(
                np.quantile(best, target_recall, method="higher"),
                best[np.isfinite(best)].max(initial=1),
            )
        )

    probes = int(find_threshold(ranks, probe_recall))
    return Pruning(
        probes,
        math.nextafter(
            find_threshold(np.where(ranks <= probes, ratios, np.inf), recall), math.inf
        ),
    )


def _tune_index(
    index: VectorIndex,
    vectors: DataFrame,
    trial_queries: pa.RecordBatch,
    settings: IndexSettings,
) -> VectorIndex:
    """Tune cell and list pruning on the trial queries, splitting the allowed recall loss evenly across four limits."""
    recall_targets = np.linspace(1, settings.recall, 5)[1:]
    ground_truth = broadcast_knn(trial_queries, vectors, settings.k + 1).where(
        F.col("query_id") != F.col("vec_id")
    )
    true_postings = index.postings.join(F.broadcast(ground_truth), "vec_id").select(
        "query_id", "vec_id", "cell", "list_id"
    )
    true_postings = materialize(true_postings)
    if true_postings.isEmpty():
        return index

    def collect_pairs(df: DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        table = df.toArrow()
        columns = {name: table[name].to_numpy() for name in table.column_names}
        return (
            np.unique(
                [columns["query_id"], columns["vec_id"]], axis=1, return_inverse=True
            )[1],
            columns,
        )

    (pair_ids, postings), graph, query_ids = (
        collect_pairs(true_postings),
        index.router.graph,
        trial_queries["vec_id"].to_numpy(),
    )
    query_indices = query_ids.argsort()[
        np.searchsorted(np.sort(query_ids), postings["query_id"])
    ]
    beam_width = 4
    while True:
        cells, distances = graph.search(to_embedding_matrix(trial_queries), beam_width)
        hits = cells[query_indices] == postings["cell"][:, None]
        if len(set(pair_ids[hits.any(axis=1)])) >= recall_targets[0] * (
            pair_ids.max() + 1
        ) or beam_width >= len(graph.centroids):
            break
        beam_width += beam_width // 2
    ratios = np.where(
        hits, _distance_ratios(distances, distances[:, :1])[query_indices], np.inf
    ).min(axis=1)
    # A narrower beam would return different cells, so use the beam width as the rank of every hit.
    cell_pruning = _fit_pruning(
        pair_ids, np.full(len(pair_ids), beam_width), ratios, *recall_targets[:2]
    )
    index = index._replace(router=index.router._replace(pruning=cell_pruning))

    queries = vectors.where(F.col("vec_id").isin(query_ids.tolist()))
    ranked_lists = _rank_nearest_lists(
        index, queries, settings.k, index.lists.count(), BLOCK_ROWS
    )
    pair_ids, postings = collect_pairs(
        true_postings.join(ranked_lists, ["query_id", "list_id"], "left")
    )
    ranks = np.where(np.isnan(postings["score"]), np.inf, postings["rank"])
    list_pruning = _fit_pruning(
        pair_ids,
        ranks,
        _distance_ratios(postings["score"], postings["nearest"]),
        *recall_targets[2:],
    )
    _log.info(
        "cells are searched with %s and lists with %s", cell_pruning, list_pruning
    )
    return index._replace(pruning=list_pruning)


def _build_vector_index(
    vectors: DataFrame,
    copies: DataFrame,
    dim: int,
    num_vectors: int,
    settings: IndexSettings,
) -> VectorIndex:
    sample_size = max(min(settings.sample_size, settings.sample_numbers // dim), 1)
    # Oversampling by 2x is enough to fill the sample, and avoids sorting the rest of the table.
    oversampled = vectors.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(num_vectors)) < 2 * sample_size + 100
    )
    sample = pa.concat_batches(
        oversampled.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
        .to_batches()
    )
    num_cells = max(min(2 * num_vectors // settings.list_size, len(sample) // 4), 1)
    centroids = balanced_centroids(to_embedding_matrix(sample), num_cells)

    assigned = _assign_to_cells(
        vectors,
        partial(
            homes, centroids=centroids, most=settings.replicas, closure=settings.closure
        ),
    )
    cell_sizes = assigned.groupBy("cell").count().toArrow()
    postings = _split_cells(
        assigned, assigned.sparkSession.createDataFrame(cell_sizes), settings.list_size
    )
    lists = postings.where(F.isnotnull("size")).select(
        "list_id", "cell", "size", "centroid"
    )
    router = Router(
        CentroidGraph(centroids),
        np.bincount(cell_sizes["cell"], cell_sizes["count"], num_cells)
        / settings.replicas,
    )
    index = VectorIndex(
        postings.drop("size", "centroid"), copies, lists, settings.replicas, router
    )
    return _tune_index(
        index,
        vectors,
        sample.take(np.arange(min(settings.trial_queries, len(sample)))),
        settings,
    )


def build_index(
    df: DataFrame, settings: IndexSettings = IndexSettings()
) -> dict[int, VectorIndex]:
    """Build one index per vector dimension from the valid ``vec_id`` and ``embedding`` rows.

    Other columns are ignored. Raises ``ValueError`` if there are more than ``MAX_LENGTHS`` distinct dimensions.
    """
    vectors = materialize(filter_valid_vectors(df))
    dim_col = F.size("embedding").alias("length")
    by_embedding = vectors.groupBy("embedding")
    distinct = materialize(
        by_embedding.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("rows"))
    )
    duplicated = distinct.where(F.col("rows") > 1)
    copies = lookup(
        vectors.withColumnRenamed("vec_id", "copy_id"),
        duplicated,
        ["embedding"],
        "inner",
    )
    copies, distinct = materialize(copies.select("vec_id", "copy_id")), distinct.select(
        "vec_id", "embedding"
    )
    dim_counts = distinct.groupBy(dim_col).count().select(F.array("length", "count"))
    return {
        dim: _build_vector_index(
            distinct.where(dim_col == dim), copies, dim, num_vectors, settings
        )
        for dim, num_vectors in collect_bounded(
            dim_counts, MAX_LENGTHS, "lengths of vectors"
        )
    }


def select_probe_lists(
    index: VectorIndex, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, ``list_id`` and ``size`` of the posting lists to scan for each query.

    ``queries`` must be valid vectors of the index's dimension. Lists beyond the pruning limits are added until the
    selection is guaranteed to hold more than ``k`` distinct vectors.
    """
    (probes, ratio), min_postings = index.pruning, (k + 1) * index.replicas
    ranked = materialize(
        _rank_nearest_lists(index, queries, k, max(probes, min_postings), block_rows)
    )
    with_sizes = lookup(
        ranked, index.lists.select("list_id", "size"), ["list_id"], "inner"
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("query_id").orderBy("rank")
    ) - F.col("size")
    within_limits = (F.col("rank") <= probes) & (
        F.col("score") / ratio <= F.col("nearest")
    )
    selected = with_sizes.withColumn(
        "chosen", within_limits | (preceding_size < min_postings)
    ).where("chosen")
    return selected.select("query_id", "list_id", "size")


def _search(
    index: VectorIndex, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    lists_by_query = select_probe_lists(index, queries, k, block_rows).groupBy(
        F.col("query_id").alias("vec_id")
    )
    routed_queries = materialize(
        queries.join(
            lists_by_query.agg(F.collect_list("list_id").alias("list_ids")), "vec_id"
        )
    )
    probes = routed_queries.withColumn("list_id", F.explode("list_ids"))
    # Fetch one extra neighbour, since the results may include the query itself.
    neighbours = materialize(
        grouped_knn(probes, index.postings, "list_id", k + 1, block_rows)
    )
    first_copies = materialize(
        top_n_per_group(index.copies, ["vec_id"], ["copy_id"], k + 1, "copy").drop(
            "copy"
        )
    )
    expanded = lookup(neighbours, first_copies, ["vec_id"]).withColumn(
        "vec_id", F.coalesce("copy_id", "vec_id")
    )
    return rank_neighbours(expanded.where(F.col("vec_id") != F.col("query_id")), k)


def search(
    indexes: Mapping[int, VectorIndex],
    queries: DataFrame,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and the Euclidean distance ``score``. ``queries`` has
    the same columns as the indexed rows, and a query never matches its own id. Ties are broken by the smaller id.
    Each task compares about ``block_rows`` queries at a time, so a hot posting list doesn't cause task skew.
    """
    empty = queries.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double"
    ).limit(0)
    queries = materialize(filter_valid_vectors(queries))
    results = (
        _search(index, queries.where(F.size("embedding") == dim), k, block_rows)
        for dim, index in indexes.items()
    )
    return reduce(DataFrame.union, results, empty)
