"""Reports on clusters and their instances, from ``cluster_states`` and ``cloud_instances``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadstone.common.rows import spread
from loadstone.operators import clusters, instances
from loadstone.queries import sql_fragments as sql
from loadstone.sources.datasets import read_table

REPORT_TIME = datetime(2024, 1, 10, 14)


def _json_entries_sql(json_expr: str) -> str:
    return f"unnest(map_entries(if(json_type({json_expr}) = 'OBJECT', {json_expr}, NULL)::MAP(VARCHAR, JSON)))"


_REPLICAS_CTE = f"""collections AS (
    SELECT cluster_name, collection_name, {_json_entries_sql("try_cast(state_json AS JSON)")} AS collection FROM cluster_states
),
shards AS (
    SELECT cluster_name, collection_name, {_json_entries_sql("json_extract(collection.value, 'shards')")} AS shard
    FROM collections WHERE collection.key = collection_name
),
replicas AS (
    SELECT cluster_name, collection_name, shard.key AS shard, replica.key AS replica,
           json_extract_string(replica.value, 'node_name') AS node, left(node, greatest(length(node) - 10, 0)) AS host,
           json_extract_string(replica.value, 'core') AS core,
           json_extract(replica.value, 'leader')::VARCHAR = '"true"' AS leads,
           json_extract(replica.value, 'state')::VARCHAR = '"active"' AS active
    FROM (SELECT *, {_json_entries_sql("json_extract(shard.value, 'replicas')")} AS replica FROM shards)
)"""


def _read_cluster_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "cluster_states"))


def shard_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the host and core of every shard's leader."""
    return clusters.leaders(_read_cluster_states(spark, data_dir))


SHARD_LEADERS_SQL = f"WITH {_REPLICAS_CTE} SELECT * EXCLUDE (node, leads, active) FROM replicas WHERE leads"


def collection_healthcheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per collection, that every shard has a leader and all replicas are active on running instances."""
    return clusters.health(
        _read_cluster_states(spark, data_dir),
        read_table(spark, data_dir, "cloud_instances"),
    )


COLLECTION_HEALTHCHECK_SQL = f"""
WITH {_REPLICAS_CTE},
shard_counts AS (SELECT cluster_name, collection_name, count(*) AS n FROM shards GROUP BY ALL),
judged AS (
    SELECT *, active AND host IN (SELECT host FROM cloud_instances WHERE instance_state = 'running') AS up FROM replicas
),
counted AS (
    SELECT cluster_name, collection_name, coalesce(max(n), 0) AS shards, count(replica) AS replicas,
           count(*) FILTER (up) AS replicas_up, shards - count(DISTINCT shard) FILTER (up) AS shards_down,
           shards - count(DISTINCT shard) FILTER (up AND leads) AS shards_without_leader
    FROM cluster_states LEFT JOIN shard_counts USING (cluster_name, collection_name)
    LEFT JOIN judged USING (cluster_name, collection_name) GROUP BY cluster_name, collection_name
)
SELECT *, CASE WHEN shards = 0 THEN 'unknown' WHEN shards_down > 0 THEN 'down'
               WHEN shards_without_leader > 0 OR replicas_up < replicas THEN 'degraded' ELSE 'healthy' END AS health
FROM counted
"""


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cluster's replicas per node and host, and its documents per collection and in total."""
    return clusters.roll_up_clusters(_read_cluster_states(spark, data_dir))


CLUSTER_STATS_SQL = f"""
WITH {_REPLICAS_CTE},
sizes AS (
    SELECT cluster_name, collection_name, num_docs, count(replica) AS n
    FROM cluster_states LEFT JOIN replicas USING (cluster_name, collection_name) GROUP BY ALL
)
SELECT cluster_name, 'collection' AS scope, collection_name AS name, n AS replicas, num_docs AS documents FROM sizes
UNION ALL SELECT cluster_name, 'cluster', cluster_name, sum(n)::BIGINT, coalesce(sum(num_docs), 0)::BIGINT
          FROM sizes GROUP BY ALL
UNION ALL SELECT cluster_name, 'node', node, count(*), NULL FROM replicas WHERE node IS NOT NULL GROUP BY ALL
UNION ALL SELECT cluster_name, 'host', host, count(*), NULL FROM replicas WHERE node IS NOT NULL GROUP BY ALL
"""


def restore_shard_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each collection's shards exactly match those in a backup of ``indexed_docs``."""
    return clusters.check_restorable(
        _read_cluster_states(spark, data_dir),
        read_table(spark, data_dir, "indexed_docs"),
    )


RESTORE_SHARD_CHECK_SQL = f"""
WITH {_REPLICAS_CTE}, backup AS (SELECT DISTINCT shard AS saved FROM indexed_docs)
SELECT cluster_name, collection_name, count(shard.key) AS target_shards,
       target_shards - count(saved) AS missing_in_backup,
       any_value(backup_shards) - count(saved) AS missing_in_target,
       target_shards > 0 AND missing_in_backup = 0 AND missing_in_target = 0 AS restorable
FROM (SELECT *, (SELECT count(*) FROM backup) AS backup_shards FROM cluster_states)
LEFT JOIN shards USING (cluster_name, collection_name) LEFT JOIN backup ON saved = shard.key
GROUP BY cluster_name, collection_name
"""


def instance_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the running instances by user and cluster, with their uptime at ``REPORT_TIME``."""
    return instances.list_running_instances(
        read_table(spark, data_dir, "cloud_instances"), REPORT_TIME
    )


INSTANCE_LISTING_SQL = f"""
SELECT instance_id, username, cluster_name,
       row_number() OVER (PARTITION BY username, cluster_name ORDER BY host NULLS LAST, instance_id) - 1 AS member_no,
       count(*) OVER (PARTITION BY username, cluster_name) AS members, host, coalesce(name_tag, '?') AS name_tag,
       instance_type,
       floor((epoch_us(TIMESTAMP '{REPORT_TIME}') - epoch_us(launch_time)) / 1e6)::BIGINT AS uptime_s
FROM (
    SELECT * REPLACE (coalesce(username, '?user?') AS username, coalesce(cluster_name, '?CLUSTER?') AS cluster_name)
    FROM cloud_instances WHERE instance_state = 'running' AND launch_time IS NOT NULL
)
"""


def env_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each instance's environment file into its effective setting names and values."""
    return instances.parse_effective_settings(
        read_table(spark, data_dir, "cloud_instances")
    )


ENV_SETTINGS_SQL = f"""
WITH lines AS (
    SELECT instance_id, generate_subscripts(found, 1) AS line_no, {sql.trim_whitespace("unnest(found)")} AS line
    FROM (SELECT instance_id, string_split(env_text, chr(10)) AS found FROM cloud_instances)
),
assignments AS (
    SELECT *, {sql.trim_whitespace("split_part(regexp_replace(line, '^export ', ''), '=', 1)")} AS setting_name,
           {sql.trim_whitespace("line[strpos(line, '=') + 1:]")} AS raw
    FROM lines WHERE contains(line, '=') AND NOT starts_with(line, '#')
)
SELECT instance_id, setting_name,
       regexp_replace(regexp_replace(arg_max(raw, line_no), '^"', ''), '"$', '') AS setting_value
FROM assignments WHERE setting_name <> '' AND raw <> '' GROUP BY ALL
"""


def stage_counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hosts' indexed document counters by cluster and collection."""
    return instances.roll_up_stage_counters(
        read_table(spark, data_dir, "cloud_instances")
    )


STAGE_COUNTER_ROLLUP_SQL = f"""
WITH counters AS (
    SELECT cluster_name, {_json_entries_sql("json_extract(try_cast(metrics_json AS JSON), 'counters')")} AS counter
    FROM cloud_instances WHERE cluster_name IS NOT NULL
),
counts AS (
    SELECT cluster_name, counter.key[29:] AS collection_name, json_extract(counter.value, 'count') AS n FROM counters
    WHERE starts_with(counter.key, 'stage.id.indexer.collection.') AND json_type(n) IN ('BIGINT', 'UBIGINT')
)
SELECT cluster_name, collection_name, sum(n::BIGINT)::BIGINT AS docs_processed, count(*) AS hosts_reporting,
       count(*) FILTER (n::BIGINT > 0) AS hosts_active
FROM counts GROUP BY ALL
"""
