"""Ingest pipeline stages that transform documents before they are written to a collection.

A stage is any function from a DataFrame to a DataFrame, so custom stages are ordinary Spark code.
"""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.cells import format_cell, parse_cell
from loadstone.functions.times import timestamp_literal
from loadstone.schema import INGEST_TIME_FIELD, get_field_type

Stage = Callable[[DataFrame], DataFrame]

DEFAULT_SOURCE = "perf"


def run_stages(documents: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply ``stages`` in the given order."""
    return reduce(lambda df, stage: df.transform(stage), stages, documents)


def tag_with_source(documents: DataFrame, default: str = DEFAULT_SOURCE) -> DataFrame:
    """Append each document's source (``data_source_s``, or else ``default``) to its id and store it in ``foo_s``."""
    source = F.lit(default)
    if "data_source_s" in documents.columns:
        source = F.when(F.col("data_source_s") != "", F.col("data_source_s")).otherwise(
            source
        )
    return documents.withColumns(
        {"id": F.concat("id", F.lit("_"), source), "foo_s": source}
    )


def _cast_value(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == "string":
        return parse_cell(value, target_type)
    if target_type == "string":
        return format_cell(value, source_type)
    if target_type.startswith("array") and not source_type.startswith("array"):
        return parse_cell(format_cell(value, source_type), target_type)
    return value.try_cast(target_type)


def enforce_schema(documents: DataFrame) -> DataFrame:
    """Cast each field to the type implied by its name suffix; values that can't be cast become null."""
    return documents.withColumns(
        {
            name: _cast_value(F.col(name), source_type, get_field_type(name))
            for name, source_type in documents.dtypes
            if get_field_type(name) not in (None, source_type)
        }
    )


def stamp_ingest_time(documents: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set the ingest timestamp of all documents to ``now``, which defaults to the current time."""
    return documents.withColumn(
        INGEST_TIME_FIELD, timestamp_literal(now or datetime.now(UTC))
    )
