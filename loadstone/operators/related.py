"""Find related documents: those that share a field value and fall within a time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.scratch import materialize
from loadstone.functions.times import HOUR, iso_text, add_seconds
from loadstone.operators.workload import Workload
from loadstone.schema import DOCUMENT_TIME_FIELD


def related_documents(
    documents: DataFrame,
    field: str = "string1_s",
    time: str = DOCUMENT_TIME_FIELD,
    hours: int = 24,
    limit: int = 3,
) -> DataFrame:
    """Return ``id``, ``num_found`` and ``newest_ids`` for each document with a non-null ``field`` and ``time``.

    Related documents have the same ``field`` value and lie within ``hours`` on either side of the document's timestamp,
    truncated to the hour. The document itself is included, and ``newest_ids`` lists the latest ``limit`` matches.
    Each document becomes one workload request. The workload joins ranges by cell, so even a hot key shared by a third
    of the documents doesn't cause an all-pairs join.
    """
    if hours < 1 or limit < 1:
        raise ValueError("the hours and the number of documents shown must be positive")

    def build_struct_array(**struct_fields) -> Column:
        return F.array(
            F.struct(
                *(F.lit(value).alias(name) for name, value in struct_fields.items())
            )
        )

    lo, hi = (
        iso_text(add_seconds(F.col(time), sign * hours * HOUR)) for sign in (-1, 1)
    )
    requests = documents.dropna(subset=[field, time]).select(
        F.col("id").alias("asking_id"),
        F.monotonically_increasing_id().alias("query_id"),
        build_struct_array(
            field=field, term=F.col(field).cast("string"), required=True, boost=1.0
        ).alias("clauses"),
        build_struct_array(field=time, op="hours", lo=lo, hi=hi).alias("filters"),
        build_struct_array(field=time, descending=True).alias("sort_keys"),
        F.lit(limit).alias("page_rows"),
    )
    requests = materialize(requests)
    workload = Workload(requests, documents, [field])
    newest_ids = F.sort_array(F.collect_list(F.struct("hit_rank", "id")))["id"].alias(
        "newest_ids"
    )
    results = workload.hit_counts().join(
        workload.page_hits().groupBy("query_id").agg(newest_ids), "query_id"
    )
    return requests.join(results, "query_id").select(
        F.col("asking_id").alias("id"), "num_found", "newest_ids"
    )
