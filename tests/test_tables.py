from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loadstone.common import files, scratch
from loadstone.plans.maintenance import compact_table
from loadstone.sources.table import MicroBatch, Table
from tests.comparison import assert_same_rows

SCHEMA = "part string, n bigint"


@pytest.fixture
def table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "a table"))
    table.replace(frame([("a", 1), ("b=c/*", 2), ("007", 3)], SCHEMA), "part")
    return table


@pytest.mark.parametrize("action", [Table.read, Table.clear])
def test_missing_table_raises(spark, tmp_path, action):
    with pytest.raises(FileNotFoundError):
        action(Table(spark, str(tmp_path)))


def test_replace_can_read_from_same_table(table):
    table.replace(table.read().withColumn("n", F.col("n") * 10))
    assert_same_rows(table.read(), [("a", 10), ("b=c/*", 20), ("007", 30)])


def test_failed_write_leaves_table_unchanged(table):
    original_rows = table.read().collect()
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn(
                "n", F.when(F.col("n") < 3, 0).otherwise(F.raise_error("broken"))
            )
        )
    assert_same_rows(table.read(), original_rows)


def test_partition_rewrite_preserves_files_of_other_partitions(table, frame):
    untouched_files = table.read(["b=c/*"]).inputFiles()
    superseded_files = table.read(["a", "007"]).inputFiles()
    table.rewrite(["a", "007"], frame([("a", 9)], SCHEMA))
    assert_same_rows(table.read(), [("a", 9), ("b=c/*", 2)])
    assert table.read(["b=c/*"]).inputFiles() == untouched_files
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "part=007",
        "part=a",
    ]
    assert sum(
        len(list(Path(folder).glob("*.parquet"))) for folder in table.unused_folders()
    ) == len(superseded_files)


def test_clear_preserves_schema(table):
    table.clear()
    assert table.read().isEmpty()
    assert table.read().dtypes == [("part", "string"), ("n", "bigint")]


def test_micro_batch_append_is_idempotent(table, frame):
    for batch_id in (0, 0, 1, 0):
        table.append(
            frame([("a", 100 + batch_id)], SCHEMA), MicroBatch("stream", batch_id)
        )
    assert_same_rows(table.read(["a"]), [("a", 1), ("a", 100), ("a", 101)])


def test_append_rejects_another_stream_until_table_is_cleared(table, frame):
    df = frame([("a", 5)], SCHEMA)
    table.append(df, MicroBatch("old", 5))
    with pytest.raises(ValueError, match="another stream"):
        table.append(df, MicroBatch("new", 0))
    table.clear()
    table.append(df, MicroBatch("new", 0))
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize(
    "schema", ["part string, n string", "part string, note string"]
)
def test_append_rejects_schema_mismatch(table, frame, schema):
    with pytest.raises(ValueError):
        table.append(frame([("a", "text")], schema))


def test_head_returns_latest_commit(table):
    for commit_number in range(2, 20):
        table.clear()
        assert table.head().number == commit_number


def test_compaction_rewrites_only_fragmented_partitions(table, frame):
    table.append(frame([("a", 4)], SCHEMA), MicroBatch("stream", 0))
    original_rows = table.read().collect()
    untouched_files = table.read(["007"]).inputFiles()
    compact_table(table)
    assert_same_rows(table.read(), original_rows)
    assert (
        len(table.head().folders) == 3
        and table.read(["007"]).inputFiles() == untouched_files
    )
    assert table.has_batch(MicroBatch("stream", 0))


def test_compacted_rows_are_not_rewritten(table, frame):
    for n in range(4, 10):
        table.append(frame([("a", n)], SCHEMA))
        compact_table(table)
    assert_same_rows(
        table.read(["a"]).select("n"), [(1,), *((n,) for n in range(4, 10))]
    )
    assert (
        table.spark.read.parquet(f"{table.path}/data")
        .groupBy("n")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 2
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_swap_replaces_single_file_in_folder(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path))
    table.replace(
        spark.range(0, 8, 1, 4).withColumn("part", F.lit("x:y")), partition_by
    )
    affected_files = table.files_of(table.locate().where("id = 5"))
    table.swap(affected_files, table.read_parts(affected_files).where("id != 5"))
    assert_same_rows(
        table.read(), [(row_id, "x:y") for row_id in range(8) if row_id != 5]
    )
    assert table.unused_folders() == [f"{table.path}/data/{affected_files[0]}"]


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.write_json_atomic(spark, path, {"writer": 1})
    with pytest.raises(FileExistsError):
        files.write_json_atomic(spark, path, {"writer": 2})
    assert files.read_json(spark, path) == {"writer": 1}


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.create_scratch_folder(spark).startswith(checkpoint_dir)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before_scope = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        in_scope = scratch.create_scratch_folder(spark)
    after_scope = scratch.create_scratch_folder(spark)
    assert [
        files.exists(spark, folder) for folder in (before_scope, in_scope, after_scope)
    ] == [True, False, True]


def test_checkpoint_dir_is_required_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.create_scratch_folder(session)
