"""Search jobs on stored data: time-range search and workload execution."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.scratch import scratch_scope
from loadstone.operators.search import floor_to_hour, in_hour_range
from loadstone.operators.workload import Workload
from loadstone.plans.indexing import InvertedIndex
from loadstone.schema import get_key_columns
from loadstone.sources.collection import Collection
from loadstone.sources.table import Table


def search_time_partitions(
    collection: Collection, start: datetime, end: datetime
) -> DataFrame:
    """Return the documents in a time range floored to the hour, reading only the matching time partitions."""
    candidates = collection.read_periods(floor_to_hour(start), floor_to_hour(end))
    return candidates.where(
        in_hour_range(collection.require_periods().field, start, end)
    )


@scratch_scope()
def run_workload(
    requests: DataFrame,
    documents: DataFrame,
    folder: str,
    page_fields: Sequence[str] | None = None,
    index: InvertedIndex | None = None,
    facets: bool = True,
) -> DataFrame:
    """Execute every request, using the documents' ``index`` if provided, and return the result pages.

    Each hit includes ``num_found``, ``score`` and the requested subset of ``page_fields`` (default: all).
    Overwrites the ``pages``, ``hit_counts`` and, if enabled, ``facets`` tables in ``folder``, and appends
    requests with no hits to ``zero_results``.
    """
    pages_table, hit_counts_table, facets_table, zero_results_table = (
        Table(requests.sparkSession, f"{folder}/{name}")
        for name in ("pages", "hit_counts", "facets", "zero_results")
    )
    workload = (
        index.prepare(requests, documents) if index else Workload(requests, documents)
    )
    hit_counts_table.replace(workload.hit_counts())
    if facets:
        facets_table.replace(workload.facet_counts())
    hit_counts = hit_counts_table.read()
    zero_results_table.append(
        requests.join(hit_counts.where(F.col("num_found") == 0), "query_id", "semi")
    )

    if page_fields is None:
        page_fields = documents.drop(
            *get_key_columns(documents.columns), "shard"
        ).columns
    hits = workload.page_hits().join(hit_counts, "query_id")
    pages_table.replace(
        workload.with_listed_fields(
            hits.select(*hits.drop("score").columns, "score"), page_fields
        )
    )
    return pages_table.read()
