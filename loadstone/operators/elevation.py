"""Query elevation: apply editorial rules that pin documents to the top of search results or exclude them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.ordering import top_n_per_group
from loadstone.common.scratch import materialize
from loadstone.functions.text import tokens
from loadstone.operators.relevance import order_by_relevance
from loadstone.operators.search import DEFAULT_PAGE_ROWS
from loadstone.operators.workload import Workload


def _build_any_token_requests(rules: DataFrame, field: str) -> DataFrame:
    """Build one request per query text, with the text as ``query_id`` and an optional clause per distinct token."""
    clauses = F.transform(
        F.array_distinct(tokens("query_text")),
        lambda token: F.struct(
            F.lit(field).alias("field"),
            token.alias("term"),
            F.lit(False).alias("required"),
            F.lit(1.0).alias("boost"),
        ),
    ).alias("clauses")
    requests = (
        rules.select("query_text")
        .distinct()
        .select(F.col("query_text").alias("query_id"), clauses)
    )
    return requests.where(F.size("clauses") > 0)


def search_with_elevation(
    rules: DataFrame, documents: DataFrame, field: str, limit: int = DEFAULT_PAGE_ROWS
) -> DataFrame:
    """Search ``field`` for every query text from ``config.read_elevation_rules`` and apply its rules.

    Pinned documents rank first, in order of first mention, whether they match or not; the other
    matches follow by relevance. Exclusion overrides pinning, and unknown ids are ignored. Returns
    ``query_text``, ``hit_rank``, ``id``, ``pinned`` and ``num_found``.
    """
    rules = materialize(rules)
    scored = Workload(
        _build_any_token_requests(rules, field), documents, [field]
    ).matches()
    matches = scored.select(F.col("query_id").alias("query_text"), "id", "score")
    organic_matches = lookup(
        matches, rules.select("query_text", "id"), ["query_text", "id"], "anti"
    )
    pin_rules = rules.where(~F.col("excluded")).select("query_text", "id", "mention")
    pinned_docs = lookup(documents.select("id"), pin_rules, ["id"], "inner")
    results = pinned_docs.unionByName(organic_matches, allowMissingColumns=True)

    order_by = [F.asc_nulls_last("mention"), order_by_relevance(), "id"]
    top_hits = top_n_per_group(results, ["query_text"], order_by, limit, "hit_rank")
    counts = results.groupBy("query_text").agg(F.count("*").alias("num_found"))
    return top_hits.join(counts, "query_text").select(
        "query_text",
        "hit_rank",
        "id",
        F.col("mention").isNotNull().alias("pinned"),
        "num_found",
    )
