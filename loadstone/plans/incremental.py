"""Incremental loads into a collection: merges of new files and resumable loads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.ordering import add_row_number
from loadstone.common.rows import latest_per_key
from loadstone.common.scratch import materialize, scratch_scope
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.delivery import LEDGER_COLUMNS, deliver_documents
from loadstone.operators.documents import extract_line_id, parse_documents
from loadstone.operators.stages import stamp_ingest_time
from loadstone.plans import maintenance
from loadstone.plans.loads import (
    missing_id_reason,
    record_requests,
    store_rejected_lines,
)
from loadstone.schema import DOCUMENT_FIELDS, LINE_KEY
from loadstone.sources.collection import Collection
from loadstone.sources.table import MicroBatch, Table

DEFAULT_STEPS = 8


def _documents(lines: DataFrame) -> DataFrame:
    return parse_documents(lines.where(extract_line_id().isNotNull())).select(
        "id", *DOCUMENT_FIELDS, *LINE_KEY
    )


def merge_lines(lines: DataFrame, collection: Collection) -> DataFrame:
    """Merge document files into a collection in a single commit, keeping the last line per id.

    Existing documents are fully replaced in their current shard; new ones are inserted. Lines without an id go to
    the collection's ``rejects`` table. Returns each merged ``id`` and its ``action``: ``inserted``
    or ``replaced``.
    """
    store_rejected_lines(lines, collection, missing_id_reason())
    latest = latest_per_key(_documents(lines), ["id"], LINE_KEY).drop(*LINE_KEY)
    return maintenance.merge(collection, stamp_ingest_time(latest))


def index_lines(
    lines: DataFrame,
    collection: Collection,
    delivery: Delivery,
    batch: MicroBatch | None = None,
) -> DataFrame:
    """Deliver and upsert lines, returning one ledger entry per line for the caller to record.

    The entries have ``file_name``, ``line_no``, ``id``, ``outcome`` (``delivered``, ``rejected`` for a missing id,
    or ``failed`` or ``timed_out`` at an endpoint) and a null ``run_no``. Safe to retry.
    """
    sent = materialize(
        deliver_documents(_documents(lines), delivery, fields=["id", *DOCUMENT_FIELDS])
    )
    if delivery.sender:
        record_requests(sent, collection)
    is_indexed = F.col("outcome") == "indexed"
    maintenance.upsert(collection, sent.where(is_indexed).drop(*LEDGER_COLUMNS), batch)
    entries = sent.select(
        *LINE_KEY,
        "id",
        F.when(is_indexed, "delivered").otherwise(F.col("outcome")).alias("outcome")
    )
    rejected = lines.where(extract_line_id().isNull()).select(
        *LINE_KEY, extract_line_id(), F.lit("rejected")
    )
    return entries.union(rejected).withColumn("run_no", F.lit(None).cast("int"))


def _find_unprocessed_lines(lines: DataFrame, ledger: Table) -> tuple[DataFrame, int]:
    """Return the lines past each file's high-water mark in the ledger, and this run's number."""
    if not ledger.exists():
        return lines, 1
    entries_by_file = ledger.read().groupBy("file_name")
    progress = materialize(
        entries_by_file.agg(
            F.max("line_no").alias("done"), F.max("run_no").alias("run_no")
        )
    )
    last_run_no = progress.agg(F.max("run_no")).first()[0] or 0
    with_progress = lookup(lines, progress.drop("run_no"), ["file_name"])
    return (
        with_progress.where(
            F.col("done").isNull() | (F.col("line_no") > F.col("done"))
        ).drop("done"),
        last_run_no + 1,
    )


def _split_file_ranges(lines: DataFrame, steps: int) -> list[Column]:
    """Return at most ``steps`` file name range predicates, which let a scan skip files outside the range."""
    file_names = add_row_number(
        lines.select("file_name").distinct(), ["file_name"], "position", start=0
    )
    step_index = F.floor(F.col("position") * steps / max(file_names.count(), 1))
    ranges = (
        file_names.groupBy(step_index)
        .agg(F.min("file_name"), F.max("file_name"))
        .collect()
    )
    return [
        F.col("file_name").between(first, last) for _, first, last in sorted(ranges)
    ]


def load_resumably(
    lines: DataFrame,
    collection: Collection,
    delivery: Delivery = Delivery(),
    steps: int = DEFAULT_STEPS,
    on_delivered: Callable[[int, int], None] | None = None,
) -> None:
    """Load the lines not yet recorded in the collection's ledger, in steps of whole files.

    Each step is delivered in one commit and then recorded in another, so rerunning after any
    interruption resumes the load and resends at most one step. ``on_delivered`` is called with the
    step number and the total step count, just before the delivered step is recorded.
    """
    ledger = collection.ledger
    pending, run_no = _find_unprocessed_lines(lines, ledger)
    range_filters = _split_file_ranges(pending, steps)
    if not range_filters and not ledger.exists():
        # Run one empty step so that empty input still creates a readable collection and ledger.
        range_filters = [F.lit(False)]
    for step_no, range_filter in enumerate(range_filters, 1):
        with scratch_scope():
            entries = index_lines(pending.where(range_filter), collection, delivery)
            if on_delivered:
                on_delivered(step_no, len(range_filters))
            ledger.append(entries.withColumn("run_no", F.lit(run_no)))


def audit_ledger(collection: Collection) -> DataFrame:
    """Return the collection's ledger with an ``is_current`` flag marking lines whose version is currently stored."""
    current = collection.read().select(*LINE_KEY, F.lit(True).alias("is_current"))
    return (
        collection.ledger.read()
        .join(current, list(LINE_KEY), "left")
        .fillna({"is_current": False})
    )
