"""Cluster similar nodes within groups of any size, without enumerating all pairs.

Groups are partitioned into tiles that fit in a task. Within a tile, only nodes that are not yet connected are compared,
and only edges that merge components are emitted. A first pass over random tiles connects most of a large group. A
second pass compares only the nodes outside its largest component (the core) with all the others. Every similar pair in
a group therefore ends up connected, and a huge group of duplicates costs about two comparisons per node. If a group has
very many non-core nodes, a candidate filter first prunes those nodes that cannot match any in another component.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.scratch import materialize
from loadstone.llm.arrays import parent_indices, run_offsets
from loadstone.llm.components import connected_components
from loadstone.llm.tasks import map_groups

# Vectorized similarity predicate over pairs of row indices. In each call, all pairs in a tile share the same left row.
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the similarity predicate from the rows' contents and tile ids.
Tester = Callable[[pa.Array, np.ndarray], Test]
# Given ``node`` and ``label`` rows, returns a superset of the nodes that are similar to a node with a different label.
CandidateFilter = Callable[[DataFrame], DataFrame]

# Members are replicated once per non-core block in their group. From this many blocks on, prefiltering is cheaper.
_CROWDED_BLOCKS = 16


def build_spanning_forest(
    tile_ids: np.ndarray, labels: np.ndarray, is_similar: Test
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest over ``labels`` that connects all similar rows within each tile.

    Rows must be sorted by tile, and rows that share a label count as connected. Each iteration takes the first row of
    every tile as a pivot, compares it with the rows not yet connected to it, and drops it. A tile is done once all its
    remaining rows are connected.
    """
    _, label_ids = np.unique(labels, return_inverse=True)
    _, first_rows, components = np.unique(
        tile_ids * len(labels) + label_ids, return_index=True, return_inverse=True
    )
    rows = np.arange(len(tile_ids))
    parents = np.arange(len(first_rows))
    while len(rows):
        offsets = run_offsets(tile_ids[rows])
        tile_indices = parent_indices(offsets)
        pivots = offsets[tile_indices]
        unconnected = np.flatnonzero(components != components[pivots])
        matches = unconnected[is_similar(rows[pivots[unconnected]], rows[unconnected])]
        parents[components[matches]] = components[pivots[matches]]
        is_active = np.bincount(
            tile_indices[unconnected], minlength=len(offsets)
        ).astype(bool)[tile_indices]
        is_active[offsets[:-1]] = False
        rows = rows[is_active]
        components = parents[components[is_active]]
    merged = np.flatnonzero(parents != np.arange(len(first_rows)))
    return labels[first_rows[merged]], labels[first_rows[parents[merged]]]


def _find_tile_edges(
    assignments_df: DataFrame, contents_df: DataFrame, predicate_factory: Tester
) -> DataFrame:
    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Sort the smallest label first so that overlapping tiles mostly emit the same edges.
        batch = batch.sort_by([("tile", "ascending"), ("label", "ascending")])
        tile_ids = parent_indices(run_offsets(batch["tile"].to_numpy()))
        edges = build_spanning_forest(
            tile_ids,
            batch["label"].to_numpy(),
            predicate_factory(batch["content"], tile_ids),
        )
        return pa.record_batch(list(edges), ["a", "b"])

    # Often only a few nodes are assigned to tiles. Computing their size first avoids shuffling all other contents.
    joined_df = lookup(
        contents_df, materialize_with_size(assignments_df), ["node"], "inner"
    )
    return map_groups(
        joined_df.select("tile", "label", "content"),
        "tile",
        find_edges,
        "a long, b long",
    )


def _deduplicate_tiles(assignments_df: DataFrame) -> DataFrame:
    """Keep one tile per distinct set of nodes, since identical tiles would produce the same edges."""
    tiles_df = assignments_df.groupBy("tile").agg(
        F.sort_array(F.collect_set("node")).alias("nodes")
    )
    distinct_df = tiles_df.groupBy("nodes").agg(F.min("tile").alias("tile"))
    return distinct_df.select("tile", F.explode("nodes").alias("node"))


def _find_multi_component_groups(members_df: DataFrame) -> DataFrame:
    """Return each multi-component ``group`` with its largest component (``core``) and non-core and core block counts."""
    components_df = members_df.groupBy("group", "label").agg(
        F.sum("share").alias("share"), F.count("*").alias("members")
    )
    core = F.max(F.struct("members", "label", "share")).alias("core")
    groups_df = components_df.groupBy("group").agg(
        core, F.sum("share").alias("share"), F.count("*").alias("components")
    )
    multi_component_df = groups_df.where(F.col("components") > 1).select(
        "group",
        F.col("core.label").alias("core"),
        F.ceil(F.col("share") - F.col("core.share")).alias("stray_blocks"),
        F.ceil("core.share").alias("core_blocks"),
    )
    return materialize(multi_component_df)


def _filter_candidates(
    members_df: DataFrame, groups_df: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Apply ``candidate_filter`` to the labeled members of the given groups, keeping all other members."""
    selected_df, others_df = (
        lookup(members_df, groups_df, ["group"], how) for how in ("semi", "anti")
    )
    candidates_df = candidate_filter(
        materialize(selected_df.select("node", "label").distinct())
    )
    return materialize(
        others_df.unionByName(selected_df.join(candidates_df, "node", "semi"))
    )


def _assign_non_core_tiles(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Assign labeled members to tiles so that each non-core member shares a tile with every other member of its group.

    Non-core members are hashed into the group's first blocks and core members into the rest. A tile is a block pair.
    """
    is_non_core = F.col("label") != F.col("core")
    node_hash = F.xxhash64("node", "group")
    non_core_blocks = F.col("stray_blocks")
    total_blocks = F.col("stray_blocks") + F.col("core_blocks")
    block_pairs_df = lookup(members_df, groups_df, ["group"], "inner").select(
        "group",
        "node",
        "label",
        F.when(is_non_core, F.pmod(node_hash, non_core_blocks))
        .otherwise(non_core_blocks + F.pmod(node_hash, "core_blocks"))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_non_core, total_blocks).otherwise(non_core_blocks) - 1,
            )
        ).alias("other"),
    )
    tile_id = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs_df.where(F.col("own") != F.col("other")).select(
        tile_id.alias("tile"), "node", "label"
    )


def cluster_similar_nodes(
    members_df: DataFrame,
    contents_df: DataFrame,
    predicate_factory: Tester,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for the graph whose edges connect similar nodes within each group.

    ``members_df`` has ``group``, ``node`` and ``share``, the fraction of a tile that the node occupies (at most 0.25).
    ``contents_df`` has one row per ``node``, with the ``content`` passed to ``predicate_factory``. Isolated nodes are
    omitted from the result.
    """
    sizes_df = members_df.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(F.sum("share")).alias("blocks")
    )
    multi_member_df = materialize(sizes_df.where(F.col("members") > 1).drop("members"))
    members_df = materialize(lookup(members_df, multi_member_df, ["group"], "inner"))

    # Partition multi-block groups twice, with independent hashes, so that their tiles overlap.
    is_split = F.col("blocks") > 1
    assignments_df = members_df.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), is_split.cast("int")))
    )
    tile_id = F.xxhash64(
        "group", "deal", F.pmod(F.xxhash64("node", "group", "deal"), "blocks")
    )
    assignments_df = _deduplicate_tiles(
        assignments_df.select(tile_id.alias("tile"), "node")
    ).withColumn("label", F.col("node"))
    components_df = connected_components(
        _find_tile_edges(assignments_df, contents_df, predicate_factory)
    )

    if members_df.where(is_split).isEmpty():
        return components_df
    labeled_df = members_df.where(is_split).join(components_df, "node", "left")
    labeled_df = labeled_df.select(
        "group", "node", "share", F.coalesce("component", "node").alias("label")
    )
    multi_component_df = _find_multi_component_groups(labeled_df)
    large_groups_df = multi_component_df.where(
        F.col("stray_blocks") >= _CROWDED_BLOCKS
    ).select("group")
    if candidate_filter and not large_groups_df.isEmpty():
        labeled_df = _filter_candidates(labeled_df, large_groups_df, candidate_filter)
        multi_component_df = _find_multi_component_groups(labeled_df)
    if multi_component_df.isEmpty():
        return components_df
    return connected_components(
        _find_tile_edges(
            _assign_non_core_tiles(labeled_df, multi_component_df),
            contents_df,
            predicate_factory,
        ).union(components_df)
    )
