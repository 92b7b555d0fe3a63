"""Reports on the requests sent to indexing endpoints during load runs.

A request either sends a whole batch (``doc_id`` is null) or resends one of its documents. Duplicate
records of the same request are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.ordering import top_n_per_group
from loadstone.functions.text import squeeze
from loadstone.functions.urls import url_path, url_origin
from loadstone.operators.delivery import SLOW_BATCH_MS, build_batch_counters
from loadstone.operators.latency import compute_timer_stats

MAX_LISTED_LOST_IDS = 9

_BATCH_KEY = ("run_id", "task_no", "batch_no")


def _requests(attempts: DataFrame, *columns: str) -> DataFrame:
    return attempts.select(*_BATCH_KEY, "attempt_no", *columns).distinct()


def _is_ok() -> Column:
    return F.col("reply") == "ok"


def compute_load_counters(
    attempts: DataFrame, slow_threshold_ms: int = SLOW_BATCH_MS
) -> DataFrame:
    """Count each run's documents by outcome and its batches by delivery status."""
    is_batch_request = F.col("doc_id").isNull()
    batches = (
        _requests(attempts, "doc_id", "n_docs", "reply", "elapsed_ms")
        .groupBy(*_BATCH_KEY)
        .agg(
            F.max(F.when(is_batch_request, F.col("n_docs"))).alias("size"),
            F.bool_or(is_batch_request & _is_ok()).alias("delivered"),
            F.bool_or(is_batch_request & (F.col("reply") == "timeout")).alias(
                "timed_out"
            ),
            F.sum(F.when(is_batch_request, F.col("elapsed_ms"))).alias("batch_ms"),
            F.count_distinct(F.when(_is_ok(), F.col("doc_id"))).alias("salvaged"),
        )
        .where(F.col("size").isNotNull())
    )
    docs_indexed = F.sum(
        F.when(F.col("delivered"), F.col("size")).otherwise(F.col("salvaged"))
    )
    return batches.groupBy("run_id").agg(
        F.count("*").alias("batches"),
        F.sum("size").alias("docs_processed"),
        docs_indexed.alias("docs_indexed"),
        (F.sum("size") - docs_indexed).alias("docs_failed"),
        *build_batch_counters(slow_threshold_ms),
    )


def compute_batch_latency_stats(attempts: DataFrame) -> DataFrame:
    """Return batch latency statistics per run, where a batch's latency is the sum over all its requests."""
    batch_latencies = (
        _requests(attempts, "elapsed_ms")
        .groupBy(*_BATCH_KEY)
        .agg(F.sum("elapsed_ms").cast("double").alias("ms"))
    )
    return compute_timer_stats(batch_latencies, ["run_id"])


def summarize_resent_batches(
    attempts: DataFrame, max_lost_ids: int = MAX_LISTED_LOST_IDS
) -> DataFrame:
    """Count recovered and lost documents for each batch with individual resends, and list the first lost IDs."""
    resent_docs = (
        attempts.where(F.col("doc_id").isNotNull())
        .groupBy(*_BATCH_KEY, "doc_id")
        .agg(
            F.bool_or(_is_ok()).alias("recovered"),
            F.min("attempt_no").alias("first_attempt"),
        )
    )
    counts = resent_docs.groupBy(*_BATCH_KEY).agg(
        F.count("*").alias("resent"),
        F.count_if("recovered").alias("recovered"),
        F.count_if(~F.col("recovered")).alias("lost"),
    )
    first_lost_docs = top_n_per_group(
        resent_docs.where(~F.col("recovered")),
        _BATCH_KEY,
        ["first_attempt"],
        max_lost_ids,
        "rank",
    )
    lost_ids = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id")))["doc_id"], ","
    )
    lost_ids_by_batch = first_lost_docs.groupBy(*_BATCH_KEY).agg(
        lost_ids.alias("first_lost_ids")
    )
    return counts.join(lost_ids_by_batch, list(_BATCH_KEY), "left").fillna(
        {"first_lost_ids": ""}
    )


def summarize_traffic_by_endpoint(attempts: DataFrame) -> DataFrame:
    """Count requests, failures and delivered documents per origin and path. Malformed URLs are labeled ``invalid``."""
    counts_by_url = (
        _requests(attempts, "endpoint_url", "reply", "n_docs")
        .groupBy("endpoint_url")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~_is_ok()).alias("failures"),
            F.sum(F.when(_is_ok(), F.col("n_docs")).otherwise(0)).alias("docs_sent"),
        )
    )
    url = F.col("endpoint_url")
    endpoint = F.coalesce(url_origin(url), F.lit("invalid")).alias("endpoint")
    totals = (F.sum(name).alias(name) for name in ("requests", "failures", "docs_sent"))
    return counts_by_url.groupBy(endpoint, url_path(url).alias("url_path")).agg(*totals)


def group_errors_by_message(attempts: DataFrame) -> DataFrame:
    """Group failed requests by reply status and error text, normalizing case and whitespace."""
    message, cause = (
        squeeze(F.lower(F.coalesce(name, F.lit("null"))))
        for name in ("error_message", "root_cause")
    )
    error_text = F.concat_ws(" ", message, F.when(cause != message, cause))
    failures = _requests(
        attempts.where(~_is_ok()), "reply", "started_at", "error_message", "root_cause"
    )
    return failures.groupBy("reply", error_text.alias("error_text")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("run_id").alias("runs"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )
