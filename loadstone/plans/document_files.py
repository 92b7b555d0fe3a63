"""Jobs that validate, export, copy, batch and send document files."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadstone.common.joins import lookup
from loadstone.common.ordering import add_group_row_number, add_row_number
from loadstone.common.rows import latest_per_key, get_shuffle_partitions
from loadstone.functions.times import parse_iso_timestamp
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.delivery import (
    deliver_documents,
    deliver_lines,
    has_expected_cell_count,
    summarize_ledger,
    build_request_records,
    add_schema_mismatch_lines,
)
from loadstone.operators.delivery_reports import compute_load_counters
from loadstone.operators.documents import validate_lines, serialize_documents
from loadstone.operators.payloads import pack_payloads
from loadstone.schema import (
    DEFAULT_SEED,
    LINE_FIELDS,
    LINE_KEY,
    TIMESTAMP_SUFFIX,
    build_ddl_schema,
)
from loadstone.sources import indexer_format
from loadstone.sources.table import Table
from loadstone.sources.text_files import write_text

log = logging.getLogger(__name__)

DEFAULT_COPY_FILES = 12


def quarantine_lines(
    lines: DataFrame, accepted_table: Table, quarantine_table: Table
) -> dict[str, int]:
    """Store lines that match the schema as typed documents and quarantine the rest with a rejection reason.

    Returns the ``read`` and ``accepted`` line counts, plus a count per rejection reason.
    """
    validated = validate_lines(lines)
    is_invalid = F.col("reason").isNotNull()
    accepted_table.replace(validated.where(~is_invalid).select(*LINE_KEY, *LINE_FIELDS))
    quarantine_table.replace(
        validated.where(is_invalid).select(
            *LINE_KEY, "reason", "bad_field", "n_cells", "line"
        )
    )
    outcomes = (
        quarantine_table.read()
        .select("reason")
        .union(accepted_table.read().select(F.lit("accepted")))
    )
    counts = dict(outcomes.groupBy("reason").count().collect())
    report = {"read": sum(counts.values()), "accepted": 0, **counts}
    log.info("Checked document lines: %s", report)
    return report


def export_documents(
    documents: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write documents as tab-separated files in a new folder and return the written lines."""
    return write_text(serialize_documents(documents, seed=seed), folder)


def copy_lines(
    lines: DataFrame, folder: str, num_files: int = DEFAULT_COPY_FILES
) -> DataFrame:
    """Copy lines to a new folder and return them. Round-robin partitioning balances the files despite duplicates."""
    return write_text(lines.select("line").repartition(num_files), folder)


def store_payloads(
    documents: DataFrame,
    payloads_table: Table,
    payload_format: str,
    batch_size: int = 100,
) -> DataFrame:
    """Store one JSON or CSV payload per batch of documents, and return the stored payloads."""
    payloads_table.replace(pack_payloads(documents, payload_format, batch_size))
    return payloads_table.read()


def send_lines(lines: DataFrame, ledger: Table, delivery: Delivery) -> dict[str, int]:
    """Send lines to endpoints once, record every line's outcome in ``ledger`` and return its counters."""
    ledger.replace(deliver_lines(lines, delivery))
    report = summarize_ledger(ledger.read()).first().asDict()
    log.info("Sent document lines: %s", report)
    return report


def _assign_file_batches(lines: DataFrame, batch_size: int) -> DataFrame:
    """Add zero-based ``task_no`` (file number), ``file_batch`` and ``place`` (offset in the batch) to valid lines.

    The result is partitioned by batch, so multiple tasks can send a large file in parallel.
    """
    file_numbers = add_row_number(
        lines.select("file_name").distinct(), ["file_name"], "task_no", start=0
    )
    numbered = add_group_row_number(
        lines.where(has_expected_cell_count()),
        ["file_name"],
        ["line_no"],
        "number",
        "sendable",
    )
    batched = lookup(numbered, file_numbers, ["file_name"], "inner").select(
        *lines.columns,
        F.col("task_no").cast("int"),
        F.floor((F.col("number") - 1) / batch_size).cast("int").alias("file_batch"),
        ((F.col("number") - 1) % batch_size).alias("place"),
    )
    batch_key = ["task_no", "file_batch"]
    return batched.repartition(
        get_shuffle_partitions(lines), *batch_key
    ).sortWithinPartitions(*batch_key, "place")


def send_recorded(lines: DataFrame, folder: str, delivery: Delivery) -> DataFrame:
    """Send lines in per-file batches, record every request, and return this run's request records.

    The records are appended to the ``requests`` table in ``folder`` under a new ``run_id``, for use by the delivery
    reports; ``task_no`` identifies the file. Each line's outcome is written to the ``ledger`` table.
    JSON and CSV payloads contain the raw cell values.
    """
    requests, ledger = (
        Table(lines.sparkSession, f"{folder}/{name}") for name in ("requests", "ledger")
    )
    cell_columns = {
        name: F.nullif(F.col("cells")[i], F.lit(""))
        for i, name in enumerate(LINE_FIELDS)
    }
    batched = (
        _assign_file_batches(lines, delivery.batch_size)
        .withColumn("cells", F.split("line", "\t"))
        .withColumns(cell_columns)
    )
    sent = deliver_documents(
        batched,
        delivery,
        LINE_FIELDS,
        [*LINE_KEY, "id", "task_no", "file_batch"],
        F.col("place") == 0,
    )
    sent_by_file = sent.drop("writer_no", "batch_no").withColumnsRenamed(
        {"task_no": "writer_no", "file_batch": "batch_no"}
    )
    ledger.replace(add_schema_mismatch_lines(sent_by_file, lines))

    run_id = requests.head().number + 1
    doc_id = F.concat_ws("#", F.coalesce("id", F.lit("")), "line_no")
    requests.append(build_request_records(ledger.read(), run_id, doc_id))
    records = requests.read().where(F.col("run_id") == run_id)
    log.info("Sent document lines: %s", compute_load_counters(records).first())
    return records


def _resolve_payload_format(spark: SparkSession, delivery: Delivery) -> str:
    format_name = f"{indexer_format.FORMAT_NAME}_{uuid.uuid4().hex}"
    indexer_format.register(spark, format_name, delivery.sender)
    return format_name


def send_table(
    documents: DataFrame, ledger: indexer_format.Ledger, delivery: Delivery
) -> dict[str, int]:
    """Send any table in a single ``indexer`` format write; return the processed, indexed and failed document counts."""
    writer = documents.write.format(
        _resolve_payload_format(documents.sparkSession, delivery)
    )
    writer.options(**indexer_format.to_write_options(delivery)).mode("append").save(
        ledger.folder
    )
    return {
        counter: count
        for counter, count in ledger.writes()[-1].items()
        if counter.startswith("docs_")
    }


def send_stream(
    documents: DataFrame,
    ledger: indexer_format.Ledger,
    delivery: Delivery,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming write, checkpointed in the ledger folder.

    Without a ``trigger_interval``, the query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = documents.writeStream.format(
        _resolve_payload_format(documents.sparkSession, delivery)
    ).trigger(**trigger)
    path_options = {
        "ledger": ledger.folder,
        "checkpointLocation": ledger.spark_path("checkpoint"),
    }
    return writer.options(
        **indexer_format.to_write_options(delivery), **path_options
    ).start()


def read_received_documents(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Return the ``id`` and ``fields`` of the latest document per id received by a ``folder_endpoint``."""
    payload_schema = StructType.fromDDL(
        build_ddl_schema(["id", *fields]).replace("timestamp_ntz", "string")
    )
    lines = spark.read.json(
        folder,
        StructType().add("document", payload_schema).add("arrived", "string"),
        lineSep="\n",
    )
    versions = lines.where(F.isnotnull("arrived")).select("document.*", "arrived")
    timestamp_columns = {
        name: parse_iso_timestamp(F.col(name))
        for name in fields
        if name.endswith(TIMESTAMP_SUFFIX)
    }
    return (
        latest_per_key(versions, ["id"], ["arrived"])
        .withColumns(timestamp_columns)
        .drop("arrived")
    )
