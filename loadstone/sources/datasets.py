"""Batch and streaming readers for named Parquet tables in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream with an explicit schema."""
    # The file stream source accepts a single file only when its path is a glob pattern.
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", data_dir)
    return spark.readStream.schema(schema).parquet(f"{escaped_dir}/{{{name}}}.parquet")
