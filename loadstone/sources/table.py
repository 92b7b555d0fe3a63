"""A Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job loses the table, and a job can't
read the table that it replaces. Here every write goes to a new directory under ``data``, and only
then is a small manifest listing the table's directories written under ``commits``. Readers use
the latest commit. Nothing is ever deleted. Concurrent writers are not supported.
"""

import bisect
import dataclasses
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.common import files

# Spark's partition directory name for nulls and empty strings.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITTEN, _COMPACTED = "write=w", "write=c"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. Each checkpoint has its own ``stream_id``, and its batch IDs start at 0."""

    stream_id: str
    batch_id: int


@dataclasses.dataclass(frozen=True)
class Commit:
    """The metadata of one table snapshot.

    ``folders`` holds ``write=<id>`` or ``write=<id>/<column>=<value>`` directories, or the remaining files of a
    partially replaced directory. ``stream_id`` and ``batch_id`` identify the last appended micro-batch.
    """

    number: int = 0
    schema: dict = dataclasses.field(default_factory=StructType().jsonValue)
    partition_by: str | None = None
    folders: list[str] = dataclasses.field(default_factory=list)
    stream_id: str | None = None
    batch_id: int = -1
    properties: dict = dataclasses.field(default_factory=dict)


def _get_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    value = unquote(f"{folder}/".split("/")[1].partition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


def _count_writes_per_partition(folders: Iterable[str]) -> Counter:
    return Counter(
        value
        for value, _ in {
            (_parse_partition_value(folder), _get_write_dir(folder))
            for folder in folders
        }
    )


class Table:
    """A table at ``path``, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(number))

        # Use exponential search: commit numbers are contiguous, and a stream creates too many commits to list.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            Commit(**files.read_json(self.spark, self._commit_path(latest)))
            if latest
            else Commit()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.head().number > 0

    def partitions(self, least_writes: int = 1) -> list[str]:
        """Return the partition values with rows from at least ``least_writes`` writes, as sorted strings."""
        head = self.head()
        write_counts = _count_writes_per_partition(
            head.folders if head.partition_by else ()
        )
        return sorted(
            value for value, count in write_counts.items() if count >= least_writes
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, other partitions are neither listed nor opened."""
        head = self._existing_head()
        if partitions is None:
            return self._read(head, head.folders)
        selected = set(partitions)
        return self._read(
            head,
            [
                folder
                for folder in head.folders
                if _parse_partition_value(folder) in selected
            ],
        )

    def locate(self) -> DataFrame:
        """Read the current snapshot with a ``_file`` column holding each row's file path."""
        head = self._existing_head()
        return self._read(
            head, head.folders, F.col("_metadata.file_path").alias("_file")
        )

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the relative file paths of rows from ``locate``, for use with ``read_parts`` and ``swap``."""
        depth = 3 if self.head().partition_by else 2
        paths_df = (
            df.select(F.substring_index("_file", "/", -depth)).dropna().distinct()
        )
        return [unquote(path) for (path,) in paths_df.collect()]

    def scattered(self) -> list[str]:
        """Return compaction candidates: the uncompacted folders of partitions with multiple uncompacted writes."""
        uncompacted = [
            folder for folder in self.head().folders if folder.startswith(_WRITTEN)
        ]
        write_counts = _count_writes_per_partition(uncompacted)
        return [
            folder
            for folder in uncompacted
            if write_counts[_parse_partition_value(folder)] > 1
        ]

    def read_parts(self, paths: list[str]) -> DataFrame:
        """Read the given folders or files of the table."""
        return self._read(self._existing_head(), paths)

    def declare(
        self,
        schema: StructType,
        partition_by: str | None = None,
        properties: dict | None = None,
    ) -> None:
        """Commit ``schema`` so that an empty table can be read. Do nothing if the table already has data."""
        head = self.head()
        if not head.folders:
            metadata = {
                "partition_by": partition_by or head.partition_by,
                "properties": properties or head.properties,
            }
            self._commit(head, schema=schema.jsonValue(), **metadata)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, keeping its partition column and properties unless new ones are given."""
        head = self.head()
        partition_by = partition_by or head.partition_by
        self._commit(
            head,
            schema=rows.schema.jsonValue(),
            partition_by=partition_by,
            folders=self._write(rows, partition_by),
            properties=properties or head.properties,
        )

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``rows``. Equivalent to ``swap`` with no paths to replace."""
        self.swap([], rows, batch)

    def swap(
        self,
        paths: list[str],
        rows: DataFrame,
        batch: MicroBatch | None = None,
        compacted: bool = False,
    ) -> None:
        """Replace the given folders or files with ``rows``, which must match the schema of any remaining data.

        An already committed ``batch`` is skipped, which makes replays idempotent.
        """
        if batch and self.has_batch(batch):
            return
        head = self.head()
        retained = list(self._without(head.folders, paths))
        schema = StructType.fromJson(head.schema) if retained else rows.schema
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{rows.schema.simpleString()} doesn't fit the table's {schema.simpleString()}"
            )
        added = self._write(
            rows, head.partition_by, _COMPACTED if compacted else _WRITTEN
        )
        self._commit(
            head,
            schema=schema.jsonValue(),
            folders=retained + added,
            **(batch._asdict() if batch else {}),
        )

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether a micro-batch has already been committed.

        Raises ``ValueError`` for a batch from another stream, since batch IDs are not comparable across streams.
        """
        head = self.head()
        if head.stream_id not in (None, batch.stream_id):
            raise ValueError(
                f"{self.path} was filled by another stream; bring its checkpoint back or clear the table"
            )
        return batch.batch_id <= head.batch_id

    def rewrite(self, partitions: Iterable[str], rows: DataFrame | None = None) -> None:
        """Overwrite only ``partitions`` with ``rows``, or drop them if ``rows`` is None."""
        head, dropped = self.head(), set(partitions)
        retained = [
            folder
            for folder in head.folders
            if _parse_partition_value(folder) not in dropped
        ]
        added = [] if rows is None else self._write(rows, head.partition_by)
        self._commit(head, folders=retained + added)

    def clear(self) -> None:
        """Truncate the table, keeping its schema, and reset batch tracking so that any stream can write to it."""
        self._commit(self._existing_head(), folders=[], stream_id=None, batch_id=-1)

    def unused_folders(self) -> list[str]:
        """List data folders and files that the latest commit doesn't reference. Delete them only when no job runs."""
        unused = self._without(
            files.list_names(self.spark, f"{self.path}/data"), self.head().folders
        )
        return [f"{self.path}/data/{path}" for path in unused]

    def _without(self, paths: Iterable[str], excluded: Iterable[str]) -> Iterator[str]:
        """Return ``paths`` minus ``excluded``, expanding a partially excluded folder into its remaining contents."""
        excluded = set(excluded)
        ancestors = {
            excluded_path.rsplit("/", levels)[0]
            for excluded_path in excluded
            for levels in (1, 2)
        }

        def iter_remaining(path: str) -> Iterator[str]:
            if path in excluded:
                return
            if path not in ancestors:
                yield path
                return
            for name in files.list_names(self.spark, f"{self.path}/data/{path}"):
                yield from iter_remaining(f"{path}/{name}")

        return (remaining for path in paths for remaining in iter_remaining(path))

    def _existing_head(self) -> Commit:
        head = self.head()
        if not head.number:
            raise FileNotFoundError(f"no table at {self.path}")
        return head

    def _read(
        self, commit: Commit, folders: list[str], *extra_cols: Column
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        data_dir = f"{self.path}/data"
        reader = self.spark.read.schema(schema).options(
            **({"basePath": data_dir} if folders else {})
        )
        return reader.parquet(*(f"{data_dir}/{folder}" for folder in folders)).select(
            *schema.names, *extra_cols
        )

    def _write(
        self, rows: DataFrame, partition_by: str | None, prefix: str = _WRITTEN
    ) -> list[str]:
        write_dir = f"{prefix}{uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{write_dir}"
        rows.write.parquet(output_path, partitionBy=partition_by)
        if partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}" for name in files.list_names(self.spark, output_path)
        ]

    def _commit(self, parent: Commit, **changes) -> None:
        commit = dataclasses.replace(parent, number=parent.number + 1, **changes)
        files.write_json_atomic(
            self.spark, self._commit_path(commit.number), dataclasses.asdict(commit)
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:012d}.json"
