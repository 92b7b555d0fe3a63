"""Collection maintenance: merge, delete, compact, reshard, back up and restore.

Changes are copy-on-write: jobs find the files containing the affected documents and rewrite only those, so reading a
collection is always a plain scan.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.common import files
from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.rows import latest_per_key
from loadstone.common.scratch import materialize, scratch_scope
from loadstone.schema import LINE_KEY, get_key_columns
from loadstone.sources.collection import Collection, Periods
from loadstone.sources.table import MicroBatch, Table

_MANIFEST_FILE = "_backup.json"
_SNAPSHOT_PREFIX = "snapshot=of-"


def _replace_documents(
    collection: Collection,
    incoming: DataFrame,
    key: Sequence[str],
    batch: MicroBatch | None = None,
) -> None:
    """Upsert ``incoming`` by ``key``. Each row's ``_files`` column lists the files containing its stored versions."""
    affected_files = collection.files_of(
        incoming.select(F.explode("_files").alias("_file"))
    )
    matched_keys = incoming.where(F.isnotnull("_files")).select(*key)
    incoming = incoming.drop("_files")
    if not set(incoming.columns) <= set(collection.read().columns):
        # All files share one schema, so adding columns requires rewriting the whole collection.
        affected_files = collection.head().folders
    unchanged = lookup(
        collection.read_parts(affected_files), matched_keys, key, "anti"
    ).select(collection.read().columns)
    collection.swap(
        affected_files,
        collection.placed(unchanged.unionByName(incoming, allowMissingColumns=True)),
        batch,
    )


def _join_stored_documents(
    documents: DataFrame,
    collection: Collection,
    key: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Left-join ``documents`` to the ``_files`` and ``aggregations`` of stored documents with the same ``key``."""
    documents = materialize(documents)
    matched = lookup(collection.locate(), documents.select(*key), key, "semi")
    aggregated = matched.groupBy(*key).agg(
        F.collect_set("_file").alias("_files"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return lookup(documents, materialize_with_size(aggregated), key)


def merge(collection: Collection, documents: DataFrame) -> DataFrame:
    """Upsert ``documents`` by id in a single commit. Existing documents are fully replaced in their current shard.

    Returns each input ``id`` with its ``action``: ``replaced`` or ``inserted``.
    """
    incoming = _join_stored_documents(
        documents.drop("shard"), collection, ["id"], shard=F.min("shard")
    )
    _replace_documents(collection, incoming, ["id"])
    return incoming.select(
        "id",
        F.when(F.isnull("_files"), "inserted").otherwise("replaced").alias("action"),
    )


@scratch_scope()
def upsert(
    collection: Collection, documents: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Upsert parsed documents, keeping the latest stored or incoming version of each id by file name and line number.

    Calls are idempotent and order-independent.
    """
    partitioned = collection.placed(documents)
    key_columns = get_key_columns(partitioned.columns)
    line_position = F.struct(*LINE_KEY)
    latest = latest_per_key(partitioned, key_columns, LINE_KEY)
    if not collection.partitions():
        collection.append(latest, batch)
        return
    if set(LINE_KEY) <= set(collection.read().columns):
        joined = _join_stored_documents(
            latest, collection, key_columns, _place=F.max(line_position)
        )
        incoming = joined.where(
            F.isnull("_place") | (line_position > F.col("_place"))
        ).drop("_place")
    else:
        incoming = _join_stored_documents(latest, collection, key_columns)
    _replace_documents(collection, incoming, key_columns, batch)


def delete_where(collection: Collection, condition: Column | None = None) -> None:
    """Delete the documents matching ``condition`` in a single commit, or all documents if it is omitted."""
    if condition is None:
        collection.clear()
    elif affected_files := collection.files_of(collection.locate().where(condition)):
        collection.swap(
            affected_files,
            collection.read_parts(affected_files).where(~condition.eqNullSafe(True)),
        )


def compact_table(
    table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Compact the small files left by repeated appends, applying ``transform`` to their rows.

    Previously compacted files are skipped, so the cost depends only on the newly appended data.
    """
    if uncompacted := table.scattered():
        partition_columns = filter(None, [table.head().partition_by])
        table.swap(
            uncompacted,
            transform(table.read_parts(uncompacted)).hint(
                "rebalance", *partition_columns
            ),
            compacted=True,
        )


def compact(collection: Collection) -> None:
    """Compact the small files left by repeated upserts in a collection and its ledger."""
    compact_table(collection)
    compact_table(collection.ledger)


def reshard(
    documents: DataFrame,
    path: str,
    num_shards: int,
    partitioning: Periods | None = None,
) -> Collection:
    """Hash-partition documents by id into ``num_shards`` balanced shards. ``path`` may be the source path."""
    return Collection.create(
        documents.sparkSession, path, num_shards, partitioning, documents.drop("shard")
    )


def _list_snapshots(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping from shard name to snapshot folder."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.startswith(_SNAPSHOT_PREFIX)
    ]
    return {
        unquote(name.removeprefix(_SNAPSHOT_PREFIX)): f"{folder}/{name}"
        for name in names
    }


def write_backup(documents: DataFrame, folder: str, shards: Sequence[str] = ()) -> None:
    """Write one snapshot per shard to a new ``folder``, each as a standalone Parquet table.

    Pass the collection's ``shards`` to include empty shards in the manifest. The
    manifest is written last, and a backup without one is never restored.
    """
    spark = documents.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"the backup folder {folder} exists already")
    documents.withColumn("snapshot", F.concat(F.lit("of-"), "shard")).write.parquet(
        folder, partitionBy="snapshot"
    )
    snapshots = list(_list_snapshots(spark, folder))
    manifest = {
        "shards": sorted({*shards, *snapshots}),
        "snapshots": snapshots,
        "schema": documents.schema.jsonValue(),
    }
    files.write_json_atomic(spark, f"{folder}/{_MANIFEST_FILE}", manifest)


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    files.require_path_exists(spark, folder)
    if not files.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise ValueError(f"{folder} isn't a finished backup")
    return files.read_json(spark, f"{folder}/{_MANIFEST_FILE}")


def read_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Read all snapshots of a backup, after checking that none is missing."""
    manifest = _read_manifest(spark, folder)
    snapshots = _list_snapshots(spark, folder)
    if missing_shards := set(manifest["snapshots"]) - set(snapshots):
        raise ValueError(
            f"the backup at {folder} lacks the snapshots of {sorted(missing_shards)}"
        )
    schema = StructType.fromJson(manifest["schema"])
    return spark.read.schema(schema).parquet(
        *(snapshots[shard] for shard in manifest["snapshots"])
    )


def restore(folder: str, target: Collection) -> None:
    """Restore each shard of ``target`` from its snapshot. Raises before writing if the shard names don't match."""
    backup_shards = _read_manifest(target.spark, folder)["shards"]
    target_shards = target.shards
    if set(backup_shards) != set(target_shards):
        raise ValueError(
            f"the backup has the shards {backup_shards}, but the collection has {target_shards}"
        )
    target.store(read_backup(target.spark, folder))
