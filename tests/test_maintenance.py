import math
import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadstone.plans import maintenance
from loadstone.plans.searching import search_time_partitions
from loadstone.sources.collection import Collection, Periods
from loadstone.sources.datasets import read_table
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return read_table(spark, odd_dir, "indexed_docs")


@pytest.fixture
def collection(documents, tmp_path):
    return Collection.from_documents(documents, str(tmp_path / "collection"))


@pytest.fixture(scope="module")
def backup(documents, tmp_path_factory):
    backup_dir = tmp_path_factory.mktemp("backups") / "first"
    maintenance.write_backup(documents, str(backup_dir))
    return backup_dir


def test_delete_rewrites_only_affected_shards(collection, documents):
    unaffected_files = collection.read(["007"]).inputFiles()
    condition = (F.col("shard") == "shard1") & (F.col("integer2_i") == 0)
    maintenance.delete_where(collection, condition)
    assert_same_rows(
        collection.read(), documents.join(documents.where(condition), "id", "anti")
    )
    assert collection.read(["007"]).inputFiles() == unaffected_files

    head = collection.head()
    maintenance.delete_where(collection, condition)
    assert collection.head() == head


def test_delete_after_upsert_does_not_restore_previous_version(
    collection, documents, frame
):
    schema = "id string, file_name string, line_no bigint, string1_s string"
    updates_df = frame([(f"d{i}", "f", i, "new") for i in range(2)], schema)
    maintenance.upsert(collection, updates_df)
    assert collection.read().count() == documents.count()
    maintenance.delete_where(collection, F.col("string1_s") == "new")
    assert_same_rows(
        collection.read().select("id"),
        documents.select("id").subtract(updates_df.select("id")),
    )


def test_upsert_rewrites_only_affected_files_and_avoids_merge_on_read(
    spark, frame, tmp_path
):
    def upsert_and_get_rewritten_files(file_name, ids):
        files_before = set(collection.read().inputFiles())
        rows = [(f"d{i}", file_name, i, file_name) for i in ids]
        maintenance.upsert(
            collection,
            frame(
                rows, "id string, file_name string, line_no bigint, string1_s string"
            ),
        )
        return files_before - set(collection.read().inputFiles())

    collection = Collection.create(spark, str(tmp_path), shards=["a b+c=d/%20"])
    assert (
        not upsert_and_get_rewritten_files("f2", range(10))
        and not upsert_and_get_rewritten_files("f3", range(10, 20))
        and not upsert_and_get_rewritten_files("f1", [3, 20])
    )
    assert len(upsert_and_get_rewritten_files("f4", [12, 21])) == 1
    latest_file_by_id = {12: "f4", 20: "f1", 21: "f4"}
    expected = [
        (f"d{i}", latest_file_by_id.get(i, f"f{2 + i // 10}")) for i in range(22)
    ]
    assert_same_rows(collection.read().select("id", "string1_s"), expected)
    plan = get_physical_plan(collection.read().where("string1_s = 'f4'").select("id"))
    assert (
        "EqualTo(string1_s,f4)" in plan
        and "Exchange" not in plan
        and "line_no" not in plan
    )


def test_restore_recovers_cleared_collection_and_is_idempotent(
    collection, documents, backup
):
    maintenance.delete_where(collection)
    assert collection.read().isEmpty() and collection.read().dtypes == documents.dtypes
    for _ in range(2):
        maintenance.restore(str(backup), collection)
        assert_same_rows(collection.read(), documents)


def test_shard_snapshot_is_readable_as_standalone_parquet(spark, documents, backup):
    assert_same_rows(
        spark.read.parquet(str(backup / "snapshot=of-Shard1")),
        documents.where("shard = 'Shard1'"),
    )


def test_existing_backup_is_not_overwritten(documents, backup):
    paths_before = sorted(backup.rglob("*"))
    with pytest.raises(FileExistsError):
        maintenance.write_backup(documents.limit(1), str(backup))
    assert sorted(backup.rglob("*")) == paths_before


@pytest.mark.parametrize(
    ("left_out", "message"),
    [("snapshot=of-007", "lacks"), ("_backup.json", "finished")],
)
def test_restore_rejects_incomplete_backup_without_modifying_collection(
    collection, backup, tmp_path, left_out, message
):
    partial_backup = shutil.copytree(
        backup, tmp_path / "partial", ignore=shutil.ignore_patterns(left_out)
    )
    head = collection.head()
    with pytest.raises(ValueError, match=message):
        maintenance.restore(str(partial_backup), collection)
    assert collection.head() == head


def test_restore_rejects_missing_backup_or_mismatched_shards(spark, backup, tmp_path):
    target = Collection.create(spark, str(tmp_path / "target"))
    with pytest.raises(FileNotFoundError):
        maintenance.restore(str(tmp_path / "absent"), target)
    with pytest.raises(ValueError, match="shards"):
        maintenance.restore(str(backup), target)
    assert target.read().isEmpty()


def test_reshard_is_balanced_and_depends_only_on_id(spark, tmp_path):
    ids_df = spark.range(3000).select(F.concat(F.lit("same-prefix-"), "id").alias("id"))
    shard_by_id = dict(
        maintenance.reshard(ids_df, str(tmp_path / "all"), 12).read().collect()
    )
    shard_sizes = Counter(shard_by_id.values())
    assert len(shard_sizes) == 12 and all(
        abs(size - 250) <= 2 * math.sqrt(3000) for size in shard_sizes.values()
    )
    subset_df = ids_df.where(F.col("id").endswith("77")).withColumn(
        "shard", F.lit("other")
    )
    assert (
        dict(
            maintenance.reshard(subset_df, str(tmp_path / "some"), 12).read().collect()
        ).items()
        <= shard_by_id.items()
    )


def test_in_place_reshard_is_atomic(collection, documents):
    head = collection.head()
    with pytest.raises(Exception, match="broken"):
        maintenance.reshard(
            collection.read().where(F.raise_error("broken").isNull()),
            collection.path,
            2,
        )
    assert collection.head() == head
    maintenance.reshard(collection.read(), collection.path, 2)
    assert collection.partitions() == collection.shards == ["shard1", "shard2"]
    assert_same_rows(collection.read().drop("shard"), documents.drop("shard"))


@pytest.fixture
def daily(frame, tmp_path):
    def create_collection(**partition_options):
        rows = [(f"d{day}", "shard1", datetime(2013, 1, day)) for day in (1, 2, 3, 9)]
        documents = frame(rows, "id string, shard string, timestamp1_tdt timestamp_ntz")
        return Collection.from_documents(
            documents, str(tmp_path), Periods(days=1, **partition_options)
        )

    return create_collection


def test_retention_deletes_nothing_by_default(daily):
    collection = daily(max_active=2)
    assert collection.expire() == [] and collection.read().count() == 4
    assert_same_rows(
        collection.read().where(collection.is_active()).select("id"), [("d3",), ("d9",)]
    )


def test_retention_preserves_active_partitions(daily):
    collection = daily(max_active=2, delete_expired=True)
    active_files = set(collection.read(collection.partitions()[2:]).inputFiles())
    assert collection.expire() == ["2013-01-01 00:00:00", "2013-01-02 00:00:00"]
    assert (
        set(collection.read().inputFiles()) == active_files
        and collection.expire() == []
    )


def test_search_prunes_partitions_outside_time_range(daily):
    result_df = search_time_partitions(
        daily(), datetime(2013, 1, 2, 0, 59), datetime(2013, 1, 3, 0, 1)
    )
    assert_same_rows(result_df.select("id"), [("d2",), ("d3",)])
    assert len(result_df.inputFiles()) == 2


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    skewed_df = spark.range(0, 40_000, 1, 8).select(
        F.col("id").cast("string"),
        F.expr("TIMESTAMP_NTZ '2013-01-01 00:00:00'").alias("timestamp1_tdt"),
    )
    collection = Collection.create(spark, str(tmp_path), periods=Periods())
    collection.store(skewed_df)
    assert (
        len(collection.partitions()) == 1 and len(collection.read().inputFiles()) == 8
    )


def test_delete_supports_time_partitioned_collections(daily):
    collection = daily()
    maintenance.delete_where(collection, F.col("id") < "d3")
    assert collection.partitions() == ["2013-01-03 00:00:00", "2013-01-09 00:00:00"]
