"""A Spark data source for batch and streaming writes to indexing endpoints.

    indexer_format.register(spark)
    documents.write.format("indexer").options(endpoints=urls, ledger=folder).mode("append").save()
    stream_df.writeStream.format("indexer").options(endpoints=urls, ledger=folder, checkpointLocation=ckpt_dir).start()

Each task sends its rows in batches, as ``operators.delivery`` does, and writes the outcomes to its own file.
The commit then lists the files of the task attempts that Spark accepted in a small manifest. A retried task therefore
produces one ledger row per document, and an aborted write produces none, though its documents may have been delivered.
In a stream, each micro-batch is one write. A micro-batch that Spark replays after its commit isn't resent.

This module is pickled by value for Spark's Python workers, so the package modules it depends on must be too.
"""

import dataclasses
import itertools
import json
import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loadstone.operators.arrow_records import RECORD_FORMATS
from loadstone.operators.batch_tasks import (
    RECORD_COLUMN,
    RESULT_SCHEMA,
    Delivery,
    Request,
    split_into_batches,
    require_field_names,
    require_no_speculation,
    send_batches,
)
from loadstone.schema import INGEST_TIME_FIELD
from loadstone.sources.endpoints import post_over_http

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT_NAME = "indexer"
LEDGER_SCHEMA = pa.schema(
    [("id", pa.string()), ("write_no", pa.int32()), *RESULT_SCHEMA]
)

# Write option -> (``Delivery`` field, parser).
_DELIVERY_OPTIONS = {
    "endpoints": (
        "endpoints",
        lambda urls: [url.strip() for url in urls.split(",") if url.strip()],
    ),
    "batchSize": ("batch_size", int),
    "payloadFormat": ("payload_format", str.lower),
    "timeout": ("timeout", float),
    "retryWait": ("retry_wait", float),
}
_ROWS_PER_ROW_GROUP = 100_000


def _ledger_record_path(status: str, write_no: int) -> str:
    return f"{status}/{write_no:09d}.json"


@dataclasses.dataclass(frozen=True)
class Ledger:
    """A commit log stored in ``folder``, which must be a full URI on a cluster. Concurrent writes aren't supported.

    A ledger tracks either batch writes or a single streaming query, with one write per micro-batch.
    """

    folder: str

    def writes(self) -> list[dict]:
        """Return the ``write_no``, ``files`` and document counts of each completed write."""
        return [
            self.record("completed", write_no)
            for write_no in self._numbers("completed")
        ]

    def record(self, status: str, write_no: int) -> dict | None:
        """Return a write's ``begun`` or ``completed`` record, or None if it doesn't exist."""
        file_system, path = self.locate(_ledger_record_path(status, write_no))
        if not file_system.get_file_info(path).is_file:
            return None
        with file_system.open_input_stream(path) as file:
            return json.loads(file.readall())

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one ``LEDGER_SCHEMA`` row per document in each completed write, without resending anything."""
        paths = (
            self.spark_path(name) for write in self.writes() for name in write["files"]
        )
        return spark.read.schema(
            from_arrow_schema(LEDGER_SCHEMA, prefer_timestamp_ntz=True)
        ).parquet(*paths)

    def spark_path(self, name: str) -> str:
        """Return the Spark path of ``name``. URIs are percent-decoded here because Spark doesn't decode them."""
        return f"{unquote(self.folder) if urlsplit(self.folder).scheme else self.folder}/{name}"

    def locate(self, name: str) -> tuple[fs.FileSystem, str]:
        """Return the ledger's file system and the path of ``name`` in it."""
        is_uri = urlsplit(self.folder).scheme
        file_system, root = fs.FileSystem.from_uri(
            self.folder if is_uri else os.path.abspath(self.folder)
        )
        return file_system, f"{root}/{name}"

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing in the ledger directory."""
        file_system, path = self.locate(name)
        file_system.create_dir(os.path.dirname(path))
        return file_system.open_output_stream(path)

    def require_owner(self, stream_id: str | None) -> None:
        """Raise if the ledger belongs to a writer other than ``stream_id``; pass None for batch writes."""
        if (first_record := self.record("begun", 1)) and first_record.get(
            "stream"
        ) != stream_id:
            owner = "another stream" if "stream" in first_record else "table writes"
            raise ValueError(f"{self.folder} is the ledger of {owner}")

    def begin(self) -> int:
        """Allocate a sequence number for a new batch write. It is never reused, even if the write doesn't complete."""
        self.require_owner(None)
        write_no = len(self._numbers("begun")) + 1
        self.publish("begun", {"write_no": write_no})
        return write_no

    def publish(self, status: str, record: dict) -> None:
        """Atomically publish a write's ``begun`` or ``completed`` record."""
        temp_name = f"{status}/{uuid.uuid4().hex}.draft"
        with self.create(temp_name) as file:
            file.write(json.dumps(record).encode())
        file_system, path = self.locate(_ledger_record_path(status, record["write_no"]))
        if file_system.get_file_info(path).is_file:
            raise FileExistsError(f"another write has already created {path}")
        file_system.move(self.locate(temp_name)[1], path)

    def _numbers(self, status: str) -> list[int]:
        file_system, path = self.locate(status)
        files = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(
            int(file.base_name.removesuffix(".json"))
            for file in files
            if file.extension == "json"
        )


@dataclasses.dataclass
class _TaskCommitMessage(WriterCommitMessage):
    file: str | None = None
    stream: str | None = None
    processed: int = 0
    indexed: int = 0


@dataclasses.dataclass(frozen=True)
class _Sink:
    """Write, commit and abort logic shared by the batch and streaming writers."""

    delivery: Delivery
    ledger: Ledger
    id_field: str

    def send(
        self,
        chunks: Iterable[pa.RecordBatch],
        write_no: int,
        stream_id: str | None = None,
    ) -> _TaskCommitMessage:
        msg = _TaskCommitMessage(
            f"data/{write_no}/{uuid.uuid4().hex}.parquet", stream_id
        )
        results = send_batches(
            self._records(chunks, write_no), self.delivery, ["id", "write_no"]
        )
        with self.ledger.create(msg.file) as file, pq.ParquetWriter(
            file, LEDGER_SCHEMA
        ) as writer:
            for batches in itertools.batched(
                results, -(-_ROWS_PER_ROW_GROUP // self.delivery.batch_size)
            ):
                writer.write_table(entries := pa.Table.from_batches(batches))
                msg.processed += len(entries)
                msg.indexed += pc.sum(pc.equal(entries["outcome"], "indexed")).as_py()
        return msg

    def publish(self, messages: Sequence[_TaskCommitMessage], write_no: int) -> None:
        processed = sum(msg.processed for msg in messages)
        indexed = sum(msg.indexed for msg in messages)
        counts = {
            "docs_processed": processed,
            "docs_indexed": indexed,
            "docs_failed": processed - indexed,
        }
        self.ledger.publish(
            "completed",
            {"write_no": write_no, **counts, "files": [msg.file for msg in messages]},
        )

    def discard(self, messages: Sequence[_TaskCommitMessage | None]) -> None:
        for name in (msg.file for msg in messages if msg and msg.file):
            file_system, path = self.ledger.locate(name)
            file_system.delete_file(path)

    def _records(
        self, chunks: Iterable[pa.RecordBatch], write_no: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield serialized batches lazily, so that each is timestamped just before it is sent."""
        serialize = RECORD_FORMATS[self.delivery.payload_format]
        for rows, bounds in split_into_batches(chunks, self.delivery.batch_size):
            rows = rows.select(
                [name for name in rows.column_names if name != INGEST_TIME_FIELD]
            )
            for start, stop in itertools.pairwise(bounds):
                batch = rows[start:stop].append_column(
                    INGEST_TIME_FIELD, pa.repeat(datetime.now(UTC), stop - start)
                )
                ids = batch[self.id_field].cast(pa.string()).combine_chunks()
                write_numbers = pa.repeat(pa.scalar(write_no, pa.int32()), len(batch))
                yield pa.record_batch(
                    {
                        "id": ids,
                        "write_no": write_numbers,
                        RECORD_COLUMN: serialize(batch),
                    }
                )


class _TableWriter(DataSourceArrowWriter):
    def __init__(self, sink: _Sink):
        self._sink = sink
        self._write_no = sink.ledger.begin()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        return self._sink.send(iterator, self._write_no)

    def commit(self, messages: Sequence[_TaskCommitMessage]) -> None:
        self._sink.publish(messages, self._write_no)

    def abort(self, messages: Sequence[_TaskCommitMessage | None]) -> None:
        self._sink.discard(messages)


class _StreamWriter(DataSourceStreamArrowWriter):
    """Streaming writer. Spark creates a new instance for each step, so write numbers derive from micro-batch ids."""

    def __init__(self, sink: _Sink):
        self._sink, self._ledger = sink, sink.ledger

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        stream_id, batch_id = map(
            TaskContext.get().getLocalProperty,
            ("sql.streaming.queryId", "streaming.sql.batchId"),
        )
        self._ledger.require_owner(stream_id)
        if not self._ledger.record("completed", write_no := int(batch_id) + 1):
            return self._sink.send(iterator, write_no, stream_id)
        # Drain the iterator: upstream stateful operators commit their state only after all their rows are consumed.
        for _ in iterator:
            pass
        return _TaskCommitMessage()

    def commit(self, messages: Sequence[_TaskCommitMessage], batchId: int) -> None:
        if not any(msg.file for msg in messages):
            return
        if not self._ledger.record("begun", 1):
            self._ledger.publish("begun", {"write_no": 1, "stream": messages[0].stream})
        self._sink.publish(messages, batchId + 1)

    def abort(
        self, messages: Sequence[_TaskCommitMessage | None], batchId: int
    ) -> None:
        # Stopping a stream mid-commit also triggers an abort, possibly after the files have been committed.
        if not self._ledger.record("completed", batchId + 1):
            self._sink.discard(messages)


class IndexerDataSource(DataSource):
    """Sends each row as a document, appending the send timestamp as its last field, ``indexed_at_tdt``.

    Required options are ``endpoints`` (comma-separated URLs) and ``ledger`` (a directory, defaulting to the path passed
    to ``save``). Optional ones are ``batchSize``, ``payloadFormat`` (``json`` or ``csv``), ``timeout`` and
    ``retryWait`` in seconds, and ``idField``, the column that identifies documents in the ledger. The options and
    schema are validated before any task starts.
    """

    sender = staticmethod(post_over_http)

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _TableWriter(self._sink(schema, overwrite))

    def streamWriter(
        self, schema: StructType, overwrite: bool
    ) -> DataSourceStreamArrowWriter:
        return _StreamWriter(self._sink(schema, overwrite))

    def _sink(self, schema: StructType, overwrite: bool) -> _Sink:
        options = self.options
        id_field = self.options.get("idField", "id")
        require_field_names(schema.names)
        if id_field not in schema.names:
            raise ValueError(
                f"documents need the field {id_field}, or the option idField must name another"
            )
        if overwrite:
            raise ValueError(
                "an endpoint can't be overwritten; write with the mode append"
            )
        if (
            not (ledger_dir := options.get("ledger") or options.get("path"))
            or "endpoints" not in options
        ):
            raise ValueError("a write needs the options endpoints and ledger")
        settings = {
            name: parse(options[key])
            for key, (name, parse) in _DELIVERY_OPTIONS.items()
            if key in options
        }
        delivery = Delivery(sender=self.sender, **settings)
        if delivery.payload_format not in RECORD_FORMATS:
            raise ValueError(
                f"the payload format must be one of {list(RECORD_FORMATS)}"
            )
        return _Sink(delivery, Ledger(ledger_dir), id_field)


def to_write_options(delivery: Delivery) -> dict[str, str | float]:
    """Convert a ``Delivery`` to the equivalent write options."""
    options = {
        key: getattr(delivery, name) for key, (name, _) in _DELIVERY_OPTIONS.items()
    }
    return options | {"endpoints": ",".join(delivery.endpoints)}


def register(
    spark: SparkSession,
    name: str = FORMAT_NAME,
    sender: Callable[[Request], None] = post_over_http,
) -> None:
    """Register the data source under ``name``; ``sender`` sends each request, as in ``Delivery``."""
    require_no_speculation(spark)
    class_attrs = {
        "sender": staticmethod(sender),
        "name": classmethod(lambda _: name),
        "__module__": __name__,
    }
    spark.dataSource.register(
        type("NamedIndexerFormat", (IndexerDataSource,), class_attrs)
    )
