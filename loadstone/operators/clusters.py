"""Reports on collection shards, replicas and leaders, derived from cluster state.

``states`` has columns ``cluster_name``, ``collection_name``, ``num_docs`` and ``state_json``, which contains
``{<collection>: {"shards": {<shard>: {"replicas": {<replica>: {...}}}}}}``. Malformed JSON yields no shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import explode_variants
from loadstone.common.scratch import materialize
from loadstone.functions.json_values import members, parse_json, get_string_field

_COLLECTION_KEY = ("cluster_name", "collection_name")
# A node name is its hostname followed by a fixed-length suffix.
_NODE_SUFFIX_LENGTH = len(":8984_node")


def _explode_shards(states: DataFrame) -> DataFrame:
    """Return one row per shard, indexed by ``shard_no``. Collections without shards get one null-padded row."""
    state = F.try_element_at(
        members(parse_json("state_json")), F.col("collection_name")
    )
    shards = F.posexplode_outer(members(state, "$.shards")).alias(
        "shard_no", "shard", "shard_state"
    )
    return states.select(*_COLLECTION_KEY, "num_docs", shards)


def _explode_replicas(states: DataFrame) -> DataFrame:
    """Return one row per replica, indexed by ``replica_no`` and null-padded as in ``_explode_shards``."""
    replicas = F.posexplode_outer(members(F.col("shard_state"), "$.replicas"))
    return _explode_shards(states).select(
        "*", replicas.alias("replica_no", "replica", "replica_state")
    )


def _get_replica_field(name: str) -> Column:
    return get_string_field(F.col("replica_state"), f"$.{name}")


def _extract_host(node: Column) -> Column:
    return F.left(node, F.length(node) - _NODE_SUFFIX_LENGTH)


def leaders(states: DataFrame) -> DataFrame:
    """Return the ``host`` and ``core`` of every replica marked as a shard leader."""
    host = _extract_host(_get_replica_field("node_name"))
    core = _get_replica_field("core")
    leader_replicas = _explode_replicas(states).where(
        _get_replica_field("leader") == "true"
    )
    return leader_replicas.select(
        *_COLLECTION_KEY, "shard", "replica", host.alias("host"), core.alias("core")
    )


def roll_up_clusters(states: DataFrame) -> DataFrame:
    """Count replicas per node, host, collection and cluster, and documents per collection and cluster, in one pass."""
    is_first_row = (F.zeroifnull("shard_no") == 0) & (F.zeroifnull("replica_no") == 0)
    doc_count = F.when(is_first_row, F.col("num_docs"))
    null_bigint = F.lit(None).cast("bigint")
    scopes = {
        "node": {"name": F.col("node"), "documents": null_bigint},
        "host": {"name": _extract_host(F.col("node")), "documents": null_bigint},
        "collection": {"name": F.col("collection_name"), "documents": doc_count},
        "cluster": {
            "name": F.col("cluster_name"),
            "documents": F.zeroifnull(doc_count),
        },
    }
    return (
        _explode_replicas(states)
        .withColumn("node", _get_replica_field("node_name"))
        .select("cluster_name", "replica", explode_variants("scope", scopes))
        .where(F.col("name").isNotNull())
        .groupBy("cluster_name", "scope", "name")
        .agg(
            F.count("replica").alias("replicas"), F.sum("documents").alias("documents")
        )
    )


def health(states: DataFrame, instances: DataFrame) -> DataFrame:
    """Count each collection's shards and replicas by availability and derive its ``health`` status.

    A replica is up if it is active and its host is a running instance. A collection is ``unknown`` if it has no
    shards, ``down`` if a shard has no replica up, ``degraded`` if a shard has no leader up or any replica is down,
    and ``healthy`` otherwise.
    """
    running_hosts = (
        instances.where(F.col("instance_state") == "running")
        .select("host", F.lit(True).alias("runs"))
        .distinct()
    )
    replicas = _explode_replicas(states).select(
        *_COLLECTION_KEY,
        "shard_no",
        "replica_no",
        _extract_host(_get_replica_field("node_name")).alias("host"),
        (_get_replica_field("state") == "active").alias("active"),
        (_get_replica_field("leader") == "true").alias("leads"),
    )
    is_up = F.col("active") & F.col("runs")
    is_shard = F.col("shard_no").isNotNull()
    health_status = (
        F.when(F.col("shards") == 0, "unknown")
        .when(F.col("shards_down") > 0, "down")
        .when(
            (F.col("shards_without_leader") > 0)
            | (F.col("replicas_up") < F.col("replicas")),
            "degraded",
        )
    )
    return (
        lookup(replicas, running_hosts, ["host"])
        .groupBy(*_COLLECTION_KEY, "shard_no")
        .agg(
            F.count("replica_no").alias("replicas"),
            F.count_if(is_up).alias("up"),
            F.count_if(is_up & F.col("leads")).alias("leaders"),
        )
        .groupBy(*_COLLECTION_KEY)
        .agg(
            F.count("shard_no").alias("shards"),
            F.sum("replicas").alias("replicas"),
            F.sum("up").alias("replicas_up"),
            F.count_if(is_shard & (F.col("up") == 0)).alias("shards_down"),
            F.count_if(is_shard & (F.col("leaders") == 0)).alias(
                "shards_without_leader"
            ),
        )
        .withColumn("health", health_status.otherwise("healthy"))
    )


def check_restorable(states: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare each collection's shards with the ``shard`` values of the documents in a backup."""
    backup_shards = materialize(backup.select("shard").distinct())
    target_shards = _explode_shards(states).select(*_COLLECTION_KEY, "shard")
    flagged_shards = lookup(
        target_shards, backup_shards.withColumn("saved", F.lit(True)), ["shard"]
    )
    counts = flagged_shards.groupBy(*_COLLECTION_KEY).agg(
        F.count("shard").alias("target_shards"), F.count("saved").alias("shared")
    )
    missing_in_backup = F.col("target_shards") - F.col("shared")
    missing_in_target = backup_shards.count() - F.col("shared")
    return counts.select(
        *_COLLECTION_KEY,
        "target_shards",
        missing_in_backup.alias("missing_in_backup"),
        missing_in_target.alias("missing_in_target"),
        (
            (F.col("target_shards") > 0)
            & (missing_in_backup == 0)
            & (missing_in_target == 0)
        ).alias("restorable"),
    )
