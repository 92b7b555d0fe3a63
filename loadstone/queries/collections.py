"""Maintenance queries on a stored copy of ``indexed_docs``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.scratch import create_scratch_folder
from loadstone.operators.search import exists, has_term, in_range
from loadstone.plans import maintenance
from loadstone.plans.searching import search_time_partitions
from loadstone.queries import sql_fragments as sql
from loadstone.schema import INGEST_TIME_FIELD
from loadstone.sources.collection import Collection, Periods, shard_index
from loadstone.sources.datasets import read_table

_PERIOD_START_SQL = sql.bucket("timestamp1_tdt", 30 * 86400)


def collection_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the collection by shard, then read the backup and summarise each shard's snapshot."""
    folder = f"{create_scratch_folder(spark)}/backup"
    maintenance.write_backup(read_table(spark, data_dir, "indexed_docs"), folder)
    snapshots = maintenance.read_backup(spark, folder).groupBy("shard")
    return snapshots.agg(
        F.count("*").alias("documents"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.zeroifnull(F.sum(F.length("text3_txt_en"))).alias("text_chars"),
        F.max(INGEST_TIME_FIELD).alias("last_indexed_at"),
    )


COLLECTION_BACKUP_SQL = """
SELECT shard, count(*) AS documents, min(id) AS first_id, max(id) AS last_id,
       coalesce(sum(length(text3_txt_en)), 0)::BIGINT AS text_chars, max(indexed_at_tdt) AS last_indexed_at
FROM indexed_docs GROUP BY shard
"""


def delete_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the documents with ``integer2_i`` in [0, 4999] or the term ``tolik``, and return the rest."""
    collection = Collection.from_documents(
        read_table(spark, data_dir, "indexed_docs"), create_scratch_folder(spark)
    )
    maintenance.delete_where(
        collection, in_range("integer2_i", 0, 4999) | has_term("text1_txt_en", "tolik")
    )
    return collection.read().select("id", "shard", "integer2_i", "text1_txt_en")


DELETE_BY_QUERY_SQL = f"""
SELECT id, shard, integer2_i, text1_txt_en FROM indexed_docs
WHERE (integer2_i BETWEEN 0 AND 4999) IS NOT TRUE AND NOT list_contains({sql.tokens("text1_txt_en")}, 'tolik')
"""


def reshard_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the collection into 12 balanced shards and return each document's old and new shard."""
    documents = read_table(spark, data_dir, "indexed_docs")
    resharded = maintenance.reshard(documents, create_scratch_folder(spark), 12).read()
    shard_assignments = resharded.join(
        documents.select("id", F.col("shard").alias("old_shard")), "id"
    )
    return shard_assignments.select(
        "id", "old_shard", "string1_s", shard_index("shard").alias("new_shard")
    )


RESHARD_COLLECTION_SQL = "SELECT id, shard AS old_shard, string1_s FROM indexed_docs"


def _build_time_partitioned_collection(
    spark: SparkSession, data_dir: str, partitioning: Periods
) -> Collection:
    timestamped_docs = read_table(spark, data_dir, "indexed_docs").where(
        exists(partitioning.field)
    )
    return Collection.from_documents(
        timestamped_docs, create_scratch_folder(spark), partitioning
    )


def expire_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the 12 latest 30-day partitions and count documents per partition before and after expiry."""
    collection = _build_time_partitioned_collection(
        spark, data_dir, Periods(max_active=12, delete_expired=True)
    )
    counts_before = (
        collection.read()
        .groupBy("period_start")
        .agg(F.count("*").alias("documents_before"))
    )
    counts_before = counts_before.withColumn("active", collection.is_active())
    collection.expire()
    counts_after = (
        collection.read()
        .groupBy("period_start")
        .agg(F.count("*").alias("documents_after"))
    )
    return counts_before.join(counts_after, "period_start", "left").fillna(
        {"documents_after": 0}
    )


EXPIRE_TIME_PARTITIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY period_start DESC) <= 12 AS active,
       if(active, documents_before, 0) AS documents_after
FROM (
    SELECT {_PERIOD_START_SQL} AS period_start, count(*) AS documents_before
    FROM indexed_docs WHERE timestamp1_tdt IS NOT NULL GROUP BY ALL
)
"""


def time_partition_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents from mid-January to the start of June 2013, using partition pruning."""
    collection = _build_time_partitioned_collection(spark, data_dir, Periods())
    matches = search_time_partitions(
        collection, datetime(2013, 1, 15, 0, 40, 10), datetime(2013, 6, 1, 0, 25)
    )
    return matches.select("id", "timestamp1_tdt", "string1_s", "period_start")


TIME_PARTITION_SEARCH_SQL = f"""
SELECT id, timestamp1_tdt, string1_s, {_PERIOD_START_SQL} AS period_start FROM indexed_docs
WHERE timestamp1_tdt BETWEEN TIMESTAMP '2013-01-15 00:00:00' AND TIMESTAMP '2013-06-01 00:00:00'
"""
