"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.joins import lookup
from loadstone.common.scratch import materialize
from loadstone.llm.tasks import Batches


def _label_in_memory(batches: Batches) -> Batches:
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, (a, b) = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    yield pa.record_batch([nodes, nodes[root]], ["node", "component"])


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``node`` in ``edges`` (columns ``a`` and ``b``) and its ``component``, ignoring self-loops.

    A component's id is its smallest node id. Each round contracts every node into the node with the smallest hash
    among itself and its neighbours. This shrinks any graph by a constant factor, and repeats until the remaining
    edges fit in one task.
    """
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges = materialize(
        canonical_edges.where(F.col("a") < F.col("b")).distinct()
    )
    if distinct_edges.count() <= limits.rows_per_task(edges.sparkSession):
        return materialize(
            distinct_edges.coalesce(1).mapInArrow(
                _label_in_memory, "node long, component long"
            )
        )

    symmetric_edges = distinct_edges.union(distinct_edges.select("b", "a"))
    min_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
    )
    leaders = materialize(
        symmetric_edges.groupBy(F.col("a").alias("node")).agg(
            F.min(min_hash_endpoint)["node"].alias("leader")
        )
    )
    contracted = distinct_edges
    for endpoint in "ab":
        contracted = (
            lookup(contracted, leaders.toDF(endpoint, "leader"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )

    leader_components = connected_components(contracted, seed + 1).toDF(
        "leader", "merged"
    )
    labelled = lookup(leaders, leader_components, ["leader"]).select(
        "node", F.coalesce("merged", "leader").alias("label")
    )
    labelled = materialize(labelled)
    component_ids = materialize(
        labelled.groupBy("label").agg(F.min("node").alias("component"))
    )
    return materialize(
        lookup(labelled, component_ids, ["label"]).select("node", "component")
    )
