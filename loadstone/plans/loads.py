"""Bulk loads from document files into a collection.

Every load truncates the collection, writes invalid lines to its ``rejects`` table, delivers the
rest in batches and publishes them in a single final commit. If the batches are also sent to an endpoint,
the ``deliveries`` table records each line's outcome, ``requests`` records every request for the
delivery reports, and only successfully indexed documents are stored.
"""

import dataclasses
import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import latest_per_key, get_shuffle_partitions
from loadstone.common.scratch import materialize, scratch_scope
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.delivery import (
    LEDGER_COLUMNS,
    deliver_documents,
    build_request_records,
)
from loadstone.operators.documents import (
    extract_line_id,
    name_value_documents,
    parse_documents,
)
from loadstone.operators.measurements import throughput
from loadstone.operators.signals import roll_up_signals
from loadstone.operators.stages import (
    Stage,
    enforce_schema,
    run_stages,
    tag_with_source,
)
from loadstone.schema import (
    DEFAULT_SEED,
    DOCUMENT_KEY,
    DOCUMENT_TIME_FIELD,
    INGEST_TIME_FIELD,
    LINE_KEY,
    LOAD_FIELDS,
)
from loadstone.sources.collection import Collection, Periods

log = logging.getLogger(__name__)

DEFAULT_WRITERS = 12
LARGE_BATCHES = Delivery(batch_size=3000)
SIGNAL_SHARDS = 9
AGGREGATE_SUFFIX = "_aggr"
BENCHMARK_VARIANTS = ("plain", "scripted", "direct", "partitioned")


@dataclasses.dataclass(frozen=True)
class LoadReport:
    """Line and document counts for a load. ``failed`` counts documents that an endpoint did not accept."""

    lines_read: int
    rejected: int
    processed: int
    indexed: int
    failed: int


def store_rejected_lines(
    lines: DataFrame, collection: Collection, reason: Column
) -> tuple[int, int]:
    """Write lines with a non-null ``reason`` to ``rejects`` and return the total and rejected line counts."""
    observation = Observation()
    with_reason = lines.select(*LINE_KEY, reason.alias("reason"), "line")
    observed = with_reason.observe(
        observation, F.count("*").alias("read"), F.count("reason").alias("rejected")
    )
    collection.side_table("rejects").replace(
        observed.where(F.col("reason").isNotNull())
    )
    return observation.get["read"], observation.get["rejected"]


def missing_id_reason() -> Column:
    """Return the rejection reason shared by all loads: ``no_id`` if the line has no id, otherwise null."""
    return F.when(extract_line_id().isNull(), "no_id")


def _identity(documents: DataFrame) -> DataFrame:
    return documents


def _parse_load_fields(lines: DataFrame) -> DataFrame:
    return parse_documents(lines, ["id", *LOAD_FIELDS]).select(
        "id", *LOAD_FIELDS, *LINE_KEY
    )


def in_load_order(
    documents: DataFrame, writers: int | None, time: str = DOCUMENT_TIME_FIELD
) -> DataFrame:
    """Range-partition and sort by time, with one partition per writer (default: the shuffle partition count).

    File name and line number break ties, so frequent timestamps don't cause skew.
    """
    sort_columns = [time, *LINE_KEY]
    return documents.repartitionByRange(
        writers or get_shuffle_partitions(documents), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def record_requests(ledger: DataFrame, collection: Collection) -> None:
    """Append the requests in a materialized ledger to the collection's ``requests`` table as a new run."""
    requests = collection.side_table("requests")
    requests.append(build_request_records(ledger, run_id=requests.head().number + 1))


def _deduplicate_delivered(
    delivered: DataFrame, versions: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    """Deduplicate documents by ``key``, keeping the last in load order.

    ``versions`` holds the same documents in a form whose keys are cheap to read. Only the keys are shuffled to find
    duplicates; the documents themselves are not shuffled as long as there are few duplicate keys.
    """
    sort_key = F.struct(time, *LINE_KEY)
    key_stats = versions.groupBy(*key).agg(
        F.max(sort_key).alias("_last"), F.count("*").alias("_versions")
    )
    duplicate_keys = materialize(
        key_stats.where(F.col("_versions") > 1).drop("_versions")
    )
    latest = lookup(delivered, duplicate_keys, key).where(
        F.isnull("_last") | (F.col("_last") == sort_key)
    )
    return latest.select(delivered.drop(*LINE_KEY).columns)


@scratch_scope()
def _run_load(
    lines: DataFrame,
    collection: Collection,
    delivery: Delivery,
    reason: Column,
    settle: Callable[[DataFrame, DataFrame], DataFrame],
    parse: Stage = _parse_load_fields,
    stages: Sequence[Stage] = (),
    arrange: Stage = _identity,
    sent_fields: Sequence[str] | None = None,
) -> LoadReport:
    """Parse, transform, partition, deliver and store the lines that have no rejection ``reason``.

    ``arrange`` partitions the documents across writers. ``settle`` selects the delivered documents to store; its
    second argument is the same documents, either before the shuffle or materialized.
    """
    collection.clear()
    lines_read, rejected_count = store_rejected_lines(lines, collection, reason)
    documents = parse(lines.where(reason.isNull()))
    if stages:
        documents = materialize(enforce_schema(run_stages(documents, stages)))
    processed_count = documents.count() if stages else lines_read - rejected_count
    delivered = deliver_documents(
        arrange(documents), delivery, sent_fields or documents.drop(*LINE_KEY).columns
    )
    if delivery.sender:
        delivered = materialize(delivered)
        collection.side_table("deliveries").replace(
            delivered.select(*LINE_KEY, "id", *LEDGER_COLUMNS)
        )
        record_requests(delivered, collection)
        accepted = delivered.where(F.col("outcome") == "indexed").drop(*LEDGER_COLUMNS)
        collection.store(settle(accepted, accepted))
        indexed_count = accepted.count()
    else:
        observation = Observation()
        accepted = delivered.drop(*LEDGER_COLUMNS).observe(
            observation, F.count("*").alias("indexed")
        )
        collection.store(settle(accepted, documents))
        indexed_count = observation.get["indexed"] if processed_count else 0
    report = LoadReport(
        lines_read,
        rejected_count,
        processed_count,
        indexed_count,
        failed=processed_count - indexed_count,
    )
    log.info("Loaded %s: %s", collection.path, report)
    return report


def load_sorted(
    lines: DataFrame,
    collection: Collection,
    delivery: Delivery = Delivery(),
    writers: int | None = DEFAULT_WRITERS,
    stages: Sequence[Stage] = (),
) -> LoadReport:
    """Deliver typed documents in time order and store the last delivered version of each id.

    ``stages`` are applied once, before delivery. They may drop documents and add fields, but must preserve
    ``file_name``, ``line_no`` and the document time, and assign distinct ids to documents from the same line.
    """
    sort_by_time = partial(in_load_order, writers=writers)
    deduplicate = partial(_deduplicate_delivered, key=["id"], time=DOCUMENT_TIME_FIELD)
    return _run_load(
        lines,
        collection,
        delivery,
        missing_id_reason(),
        deduplicate,
        stages=stages,
        arrange=sort_by_time,
    )


def load_direct(
    lines: DataFrame,
    collection: Collection,
    delivery: Delivery = Delivery(),
    seed: int = DEFAULT_SEED,
) -> LoadReport:
    """Deliver each line as a name/value document with a unique id, without sorting or shuffling.

    The collection stores the usual typed fields plus a ``fields`` map of the raw cell values.
    """
    parse = partial(name_value_documents, fields=LOAD_FIELDS, seed=seed)
    sent_fields = ["source_id", "id", "fields"]
    return _run_load(
        lines,
        collection,
        delivery,
        missing_id_reason(),
        lambda delivered, _: delivered,
        parse,
        sent_fields=sent_fields,
    )


def load_by_period(
    lines: DataFrame,
    collection: Collection,
    delivery: Delivery = LARGE_BATCHES,
    writers: int | None = None,
) -> LoadReport:
    """Load a time-partitioned collection, then apply its retention policy.

    Lines without the collection's time field are rejected. Ids are deduplicated within each period only,
    keeping the latest version. Documents only need sorting when they are sent to an endpoint.
    """
    partitioning = collection.require_periods()
    lines_with_time = parse_documents(lines, [partitioning.field])
    reason = missing_id_reason().when(F.col(partitioning.field).isNull(), "no_time")
    sort_stage = (
        partial(in_load_order, writers=writers, time=partitioning.field)
        if delivery.sender
        else _identity
    )

    def deduplicate_per_period(delivered: DataFrame, versions: DataFrame) -> DataFrame:
        with_period = (
            documents.withColumn("period_start", partitioning.start())
            for documents in (delivered, versions)
        )
        return _deduplicate_delivered(*with_period, DOCUMENT_KEY, partitioning.field)

    report = _run_load(
        lines_with_time,
        collection,
        delivery,
        reason,
        deduplicate_per_period,
        arrange=sort_stage,
    )
    collection.expire()
    return report


def _deduplicate_signals(delivered: DataFrame, _: DataFrame) -> DataFrame:
    """Keep the latest signal per id.

    Signals aren't sorted, so this is their only shuffle, and it avoids a second scan of the input lines.
    """
    return latest_per_key(delivered, ["id"], [DOCUMENT_TIME_FIELD, *LINE_KEY]).drop(
        *LINE_KEY
    )


def load_signals(
    lines: DataFrame,
    path: str,
    delivery: Delivery = LARGE_BATCHES,
    shards: int = SIGNAL_SHARDS,
) -> Collection:
    """Truncate the signals collection at ``path`` and its aggregate collection, then reload and return the former."""
    spark = lines.sparkSession
    Collection.create(spark, path.rstrip("/") + AGGREGATE_SUFFIX, shards)
    signals = Collection.create(spark, path, shards)
    _run_load(lines, signals, delivery, missing_id_reason(), _deduplicate_signals)
    log.info(
        "Loaded signals at %.0f documents per second",
        throughput(signals.read()).first().docs_per_sec,
    )
    return signals


def aggregate_signals(signals: Collection) -> Collection:
    """Overwrite the aggregate collection with a rollup of ``signals`` and return it."""
    aggregate = Collection.open_or_create(
        signals.spark, signals.path + AGGREGATE_SUFFIX, len(signals.shards)
    )
    aggregate.store(roll_up_signals(signals.read()))
    return aggregate


def run_index_benchmark(
    lines: DataFrame,
    folder: str,
    variants: Sequence[str] = BENCHMARK_VARIANTS,
    delivery: Delivery = LARGE_BATCHES,
    writers: int | None = None,
) -> DataFrame:
    """Run the load variants sequentially on the same lines, each into its own collection under ``folder``.

    Returns one row per ``variant`` with its line counts, stored document count and throughput. Failed
    loads are logged and omitted; an error is raised only if all of them fail.
    """
    loaders: dict[str, Callable[[Collection], LoadReport]] = {
        "plain": lambda target: load_sorted(lines, target, delivery, writers),
        "scripted": lambda target: load_sorted(
            lines, target, delivery, writers, [tag_with_source]
        ),
        "direct": lambda target: load_direct(lines, target, delivery),
        "partitioned": lambda target: load_by_period(lines, target, delivery, writers),
    }
    if not variants or not set(variants) <= set(loaders):
        raise ValueError(f"variants must be some of {list(loaders)}")
    results, errors = [], []
    for variant in variants:
        partitioning = Periods() if variant == "partitioned" else None
        collection = Collection.create(
            lines.sparkSession, f"{folder}/{variant}", periods=partitioning
        )
        try:
            report = loaders[variant](collection)
        except Exception as error:
            log.exception("The %s load didn't complete", variant)
            errors.append(error)
            continue
        results.append(
            throughput(collection.read().select(INGEST_TIME_FIELD)).select(
                F.lit(variant).alias("variant"),
                F.lit(report.lines_read).cast("bigint").alias("lines_read"),
                F.lit(report.rejected).cast("bigint").alias("rejected"),
                "documents",
                "docs_per_sec",
            )
        )
    if not results:
        raise ExceptionGroup("no load of the benchmark completed", errors)
    return reduce(DataFrame.union, results)
