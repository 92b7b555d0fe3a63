"""Batched document delivery with retries and per-document outcomes."""

import dataclasses
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loadstone.operators.batch_tasks import (
    BATCH_START_COLUMN,
    RECORD_COLUMN,
    RESULT_SCHEMA,
    Delivery,
    require_field_names,
    require_no_speculation,
    send_batches,
)
from loadstone.operators.payloads import serialize_record
from loadstone.schema import INGEST_TIME_FIELD, LINE_FIELDS, LINE_KEY

SLOW_BATCH_MS = 10_000
# Per-document delivery result columns, excluding the ingest time.
LEDGER_COLUMNS = tuple(
    name for name in RESULT_SCHEMA.names if name != INGEST_TIME_FIELD
)

_SPARK_RESULT_SCHEMA = from_arrow_schema(RESULT_SCHEMA, prefer_timestamp_ntz=True)


def _build_noop_result_columns(batch_size: int) -> list[Column]:
    """Build JVM-only result columns, with per-row timestamps, for a delivery that has no sender."""
    # The lower 33 bits of the ID are the row number within the partition.
    row_no = F.monotonically_increasing_id() % 2**33
    result_values = {
        "writer_no": F.spark_partition_id(),
        "batch_no": F.floor(row_no / batch_size),
        "outcome": "indexed",
        "attempts": 1,
        "batch_timed_out": False,
        "batch_delivered": True,
        "batch_ms": 0,
        # Spark's current_timestamp() is constant within a query.
        INGEST_TIME_FIELD: F.reflect(F.lit("java.time.Instant"), F.lit("now")),
    }
    return [
        F.lit(result_values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in _SPARK_RESULT_SCHEMA
    ]


def deliver_documents(
    documents: DataFrame,
    delivery: Delivery,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    opens_batch: Column | None = None,
) -> DataFrame:
    """Deliver each partition in batches, preserving row order, and return every document with its result.

    A batch is attempted up to three times on connection errors and twice on timeouts. If it still
    fails, its documents are resent individually, so one bad document doesn't fail the others.

    ``fields`` selects the columns to send and ``keep`` the columns to return (both default to all).
    ``LEDGER_COLUMNS`` and the ingest time are appended. ``outcome`` is ``indexed``, ``failed`` or ``timed_out``.
    If given, ``opens_batch`` flags the first row of each batch, overriding size-based batching.

    Every action on the result resends the documents, so materialize it once and use the stored copy.
    """
    fields = documents.columns if fields is None else fields
    require_field_names(fields)
    keep = [name for name in keep or documents.columns if name != INGEST_TIME_FIELD]
    if delivery.sender is None and opens_batch is None:
        return documents.select(*keep, *_build_noop_result_columns(delivery.batch_size))
    input_columns = [F.col(name) for name in keep]
    if delivery.sender:
        require_no_speculation(documents.sparkSession)
        input_columns.append(
            serialize_record(documents, delivery.payload_format, fields).alias(
                RECORD_COLUMN
            )
        )
    if opens_batch is not None:
        input_columns.append(opens_batch.alias(BATCH_START_COLUMN))
    schema = StructType(
        [*(documents.schema[name] for name in keep), *_SPARK_RESULT_SCHEMA]
    )
    return documents.select(*input_columns).mapInArrow(
        partial(send_batches, delivery=delivery, keep=keep), schema
    )


def has_expected_cell_count(cells: Sequence[str] = LINE_FIELDS) -> Column:
    """Check whether ``line`` has the expected number of tab-separated cells."""
    return F.size(F.split("line", "\t")) == len(cells)


def add_schema_mismatch_lines(
    ledger: DataFrame, lines: DataFrame, cells: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Append lines with the wrong cell count to the ledger, with outcome ``schema_mismatch``."""
    mismatched_lines = lines.where(~has_expected_cell_count(cells)).select(
        *LINE_KEY, F.lit("schema_mismatch").alias("outcome"), F.lit(0).alias("attempts")
    )
    return ledger.unionByName(mismatched_lines, allowMissingColumns=True)


def deliver_lines(
    lines: DataFrame, delivery: Delivery, cells: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Deliver raw lines from document files and return a ledger with one row per line.

    Lines with the wrong cell count are skipped and recorded with outcome ``schema_mismatch``.
    """
    require_field_names(cells)
    lines_config = dataclasses.replace(delivery, payload_format="lines")
    return add_schema_mismatch_lines(
        deliver_documents(
            lines.where(has_expected_cell_count(cells)), lines_config, keep=LINE_KEY
        ),
        lines,
        cells,
    )


def build_request_records(
    ledger: DataFrame, run_id: int, doc_id: Column | None = None
) -> DataFrame:
    """Explode a materialized ledger into one row per request, in the schema ``delivery_reports`` expects.

    ``doc_id`` identifies an individually resent document and defaults to its file and line.
    """
    doc_id = F.concat_ws("#", *LINE_KEY) if doc_id is None else doc_id
    requests = ledger.select(
        "writer_no", "batch_no", doc_id.alias("doc_id"), F.inline("requests")
    )
    return requests.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("writer_no").alias("task_no"),
        "batch_no",
        "attempt_no",
        F.when(F.col("alone"), F.col("doc_id")).alias("doc_id"),
        *(
            "endpoint_url",
            "started_at",
            "elapsed_ms",
            "n_docs",
            "reply",
            "error_message",
            "root_cause",
        ),
    )


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Count a ledger's documents by outcome and its batches by delivery status."""
    batches = ledger.groupBy("writer_no", "batch_no").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("outcome") == "indexed").alias("indexed"),
        F.count_if(F.col("outcome") == "schema_mismatch").alias("mismatched"),
        F.bool_or("batch_timed_out").alias("timed_out"),
        F.bool_or("batch_delivered").alias("delivered"),
        F.max("batch_ms").alias("batch_ms"),
    )

    def sum_or_zero(column: Column) -> Column:
        return F.zeroifnull(F.sum(column))

    return batches.agg(
        sum_or_zero(F.col("documents")).alias("docs_processed"),
        sum_or_zero(F.col("indexed")).alias("docs_indexed"),
        sum_or_zero(F.col("documents") - F.col("indexed") - F.col("mismatched")).alias(
            "docs_failed"
        ),
        sum_or_zero(F.col("mismatched")).alias("schema_mismatches"),
        F.count("batch_no").alias("batches"),
        *build_batch_counters(),
    )


def build_batch_counters(slow_threshold_ms: int = SLOW_BATCH_MS) -> list[Column]:
    """Count slow, timed-out, recovered and failed batches from ``batch_ms``, ``timed_out`` and ``delivered``."""
    return [
        F.count_if(F.col("batch_ms") > slow_threshold_ms).alias("slow_batches"),
        F.count_if("timed_out").alias("batches_timed_out"),
        F.count_if(F.col("timed_out") & F.col("delivered")).alias("batches_recovered"),
        F.count_if(~F.col("delivered")).alias("batches_failed"),
    ]
