"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import json
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such folder: {path}")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that code outside the JVM can resolve it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path of ``path`` within its file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already created {path}")


class TemporaryFolder:
    """A uniquely named folder created under ``parent`` and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/loadstone-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the temporary folder."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
