"""Read and write folders of UTF-8 text files, plain or compressed, as DataFrames of lines."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loadstone.common import files
from loadstone.common.joins import lookup
from loadstone.common.scratch import materialize

# Identifies an input split: the part of a file that one task reads.
_SPLIT_KEY = ("_uri", "_start")


def _scan_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str, name_glob: str
) -> DataFrame:
    text_df = reader.text(folder, recursiveFileLookup=True, pathGlobFilter=name_glob)
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*_SPLIT_KEY, "line")


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each file's path relative to ``folder``, or its base name if ``folder`` is the file itself."""
    uri = F.url_decode(F.replace("_uri", F.lit("+"), F.lit("%2B")))
    root = re.escape(files.absolute_path(spark, folder).rstrip("/"))
    relative_path = F.regexp_extract(uri, f"(?s)^[^/]*(?://[^/]*)?{root}/(.*)", 1)
    return F.when(relative_path != "", relative_path).otherwise(
        F.substring_index(uri, "/", -1)
    )


def with_line_numbers(lines: DataFrame, **file_cols: Column) -> DataFrame:
    """Add ``line_no`` to a micro-batch from ``stream_lines``, unless the column already exists.

    The files are scanned once and the lines materialized with their split and position: a second scan could produce
    different splits, since Spark sizes them by the available executors. Offsets come from per-split row counts, so
    a large file is numbered in parallel. ``file_cols`` are extra columns to add, computed once per split.
    """
    if "line_no" in lines.columns:
        return lines
    indexed = materialize(lines.withColumn("_row", F.monotonically_increasing_id()))
    splits = indexed.groupBy(*_SPLIT_KEY).agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_lines")
    )
    lines_before = F.sum("_lines").over(
        Window.partitionBy("_uri").orderBy("_start")
    ) - F.col("_lines")
    offsets = splits.select(
        *_SPLIT_KEY, (lines_before - F.col("_first_row") + 1).alias("_offset")
    ).withColumns(file_cols)
    joined = lookup(indexed, materialize(offsets), _SPLIT_KEY, "inner")
    return joined.withColumn("line_no", F.col("_row") + F.col("_offset")).drop(
        *_SPLIT_KEY, "_row", "_offset"
    )


def read_text(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Return ``file_name`` (the base name) and ``line`` for the files whose name matches ``name_glob``."""
    files.require_path_exists(spark, folder)
    text_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def read_lines(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Return ``file_name`` (relative to ``folder``), ``line_no`` (1-based) and ``line``."""
    files.require_path_exists(spark, folder)
    lines = with_line_numbers(
        _scan_text_files(spark.read, folder, name_glob),
        file_name=_relative_path(spark, folder),
    )
    return lines.select("file_name", "line_no", "line")


def build_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits each micro-batch to about ``max_bytes``, if given."""
    return (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        if max_bytes
        else spark.readStream
    )


def stream_lines(
    spark: SparkSession, folder: str, name_glob: str = "*", max_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of the files that are moved into ``folder``; see ``with_line_numbers``."""
    return _scan_text_files(
        build_stream_reader(spark, max_bytes), folder, name_glob
    ).withColumn("file_name", _relative_path(spark, folder))


def parse_node_log_paths(lines: DataFrame) -> DataFrame:
    """Parse ``file_name`` as ``<host>/<port>/<file>`` into three columns, dropping rows that don't match."""
    host, port, name = (
        F.get(F.split("file_name", "/", 3), position) for position in range(3)
    )
    logs = lines.withColumns(
        {"host": host, "port": port.try_cast("int"), "file_name": name}
    )
    return logs.dropna(subset=["port", "file_name"])


def read_node_logs(
    spark: SparkSession, folder: str, name_glob: str = "*", host: str | None = None
) -> DataFrame:
    """Read logs laid out as ``<folder>/<host>/<port>/<file>``. If ``host`` is given, only its files are listed."""
    if host is None:
        return parse_node_log_paths(read_lines(spark, folder, name_glob))
    lines = read_lines(spark, f"{folder}/{host}", name_glob)
    return parse_node_log_paths(
        lines.withColumn("file_name", F.concat(F.lit(f"{host}/"), "file_name"))
    )


def read_key_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``key_base`` per line; empty lines become null."""
    return read_text(spark, folder).select(
        F.nullif("line", F.lit("")).alias("key_base")
    )


def write_text(lines: DataFrame, folder: str) -> DataFrame:
    """Write the ``line`` column to a new folder and read it back as ``file_name`` and ``line``."""
    lines.select("line").write.text(folder, lineSep="\n")
    written_df = lines.sparkSession.read.text(folder, lineSep="\n")
    return written_df.select("_metadata.file_name", F.col("value").alias("line"))
