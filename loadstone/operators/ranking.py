"""The result pages of very many searches, without ranking all the matches of each.

A document that has only a search's commonest choice can be on its page only if it is among the best for that
choice alone: whatever precedes it there precedes it in the whole search too. So that choice is ranked once for
all searches that share it, and only the matches of the rarer choices are ranked for each. Of the parts that
still reach very many documents, ``pruning`` scores only those that have a chance, and ``sorted_pages`` ranks only
those at the leading end of the sort field.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.ordering import top_n_per_group
from loadstone.common.scratch import materialize_observing
from loadstone.operators import matching, pruning, sorted_pages
from loadstone.operators.keying import compute_keyed_score
from loadstone.operators.relevance import order_by_relevance
from loadstone.schema import FLOAT_SUFFIXES, get_key_columns


class Paging(NamedTuple):
    """What all searches together ask for: the fields to sort by, the most sort keys, and the ``depths`` to rank to.

    Each search is ranked to the first depth that reaches the end of its page. Parts that are ranked by relevance are
    pruned if they reach ``prune_from`` documents. Sorted parts are narrowed if, among the collection's ``size``
    documents, they expect ``narrow_from`` matches in all.
    """

    sort_fields: Sequence[str]
    sort_keys: int
    depths: Sequence[int]
    size: int
    prune_from: int | None = None
    narrow_from: int | None = None


def _match_count_upper_bound() -> Column:
    """Return the most documents that a part can match: those with its rarest required key, or else with any choice."""
    anchors = F.when(F.size("all_of") > 0, F.slice("all_of", 1, 1)).otherwise(
        F.col("any_of")
    )
    counts = F.filter("weights", lambda entry: F.array_contains(anchors, entry["key"]))[
        "doc_freq"
    ]
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )


def _build_sort_values(key: Column, fields: Sequence[str]) -> list[Column]:
    """Return values that sort ascending as a search's ``key`` asks, whichever of ``fields`` it names."""
    real = {
        field: F.col(field).cast("double")
        for field in fields
        if field.endswith(FLOAT_SUFFIXES)
    }
    # NaN is the greatest number and stays so when negated, so it is ranked separately.
    is_nan = {
        field: F.when(value.isNotNull(), F.isnan(value).cast("bigint"))
        for field, value in real.items()
    }
    # The bitwise complement reverses the order of whole numbers and, unlike negation, can't overflow.
    flip = F.when(key["descending"], -1).otherwise(0).cast("bigint")
    values = [
        matching.get_value_by_name(
            key["field"], matching.build_comparable_values(fields) | is_nan
        ).bitwiseXOR(flip)
    ]
    if real:
        values.append(matching.get_value_by_name(key["field"], real) * (2 * flip + 1))
    return values


def _split_search_parts(searches: DataFrame) -> DataFrame:
    """Split off the commonest choice, scored alone, where no other clause can lower a score. The parts may overlap."""
    harmless = F.forall(
        "weights", lambda entry: entry["weight"].between(0, float("inf"))
    )
    can_split = (F.size("all_of") == 0) & (F.size("any_of") > 0) & harmless
    alone = F.filter("weights", lambda entry: F.array_contains("all_of", entry["key"]))
    split = matching.split_most_common_choice(searches.where(can_split))
    split = split.withColumn(
        "weights", F.when(F.col("part") == "lead", alone).otherwise(F.col("weights"))
    )
    parts = split.select(searches.columns).union(searches.where(~can_split))
    return parts.withColumn("none_of", F.slice("all_of", 1, 0))


def page_hits(
    searches: DataFrame, documents: DataFrame, bounded: Sequence[str], paging: Paging
) -> DataFrame:
    """Return ``query_id``, ``hit_rank``, the document's identity and ``score`` for the hits on each search's page.

    Searches are translated and have ``sort_keys``, ``page_start`` and ``page_end``. Matches are ordered by the sort
    keys, nulls last, or by relevance without any, and then by id.
    """
    identity = get_key_columns(documents.columns)
    same = [*matching.CONDITION, "weights", "sort_keys"]
    keys = (F.get("sort_keys", slot) for slot in range(paging.sort_keys))
    values = [
        value for key in keys for value in _build_sort_values(key, paging.sort_fields)
    ]
    named = {f"_sort{number}": value for number, value in enumerate(values)} | {
        "_sorted": F.size("sort_keys") > 0
    }
    order = [
        *map(F.asc_nulls_last, named),
        order_by_relevance(F.when(~F.col("_sorted"), F.col("score"))),
        *identity,
    ]

    def contenders(conditions: DataFrame, depth: int) -> DataFrame:
        if paging.prune_from is None:
            return matching.match_conditions(conditions, documents, bounded)
        is_broad = (F.size("sort_keys") == 0) & (
            _match_count_upper_bound() >= max(paging.prune_from, 1)
        )
        conditions, most_weights = materialize_observing(
            conditions, F.max(F.when(is_broad, F.size("weights")))
        )
        matches = matching.match_conditions(
            conditions.where(~is_broad), documents, bounded
        )
        if not most_weights:
            return matches
        return matches.union(
            pruning.find_top_k_candidates(
                conditions.where(is_broad), documents, bounded, depth, most_weights
            )
        )

    def best_matches(conditions: DataFrame, depth: int) -> DataFrame:
        def best_of(matches: DataFrame) -> DataFrame:
            scored = matches.withColumns(named).select(
                "condition_id", *identity, *named, compute_keyed_score().alias("score")
            )
            return top_n_per_group(scored, ["condition_id"], order, depth, "part_rank")

        found = []
        fields = sorted({*bounded, *paging.sort_fields})
        if paging.narrow_from is not None:
            sizes = {
                "depth": depth,
                "size": paging.size,
                "worthwhile": paging.narrow_from,
            }
            found, conditions = sorted_pages.fill_pages(
                conditions, documents, fields, best_of, **sizes
            )
        return reduce(
            DataFrame.unionByName, found, best_of(contenders(conditions, depth))
        )

    def ranked(shallower: int, depth: int) -> DataFrame:
        parts = matching.with_condition_id(
            _split_search_parts(
                searches.where(F.col("page_end").between(shallower + 1, depth))
            ),
            same,
        )
        candidates = parts.join(
            best_matches(parts.select("condition_id", *same).distinct(), depth),
            "condition_id",
        )
        if depth <= limits.get_window_group_limit_threshold(searches.sparkSession):
            # Each search has few candidates, and one shuffle of them serves both of the next steps.
            candidates = candidates.repartition("query_id")
        hits = candidates.groupBy(
            "query_id", "page_start", "page_end", *identity, *named
        )
        return top_n_per_group(
            hits.agg(F.max("score").alias("score")),
            ["query_id"],
            order,
            depth,
            "hit_rank",
        )

    rank = F.col("hit_rank").cast("bigint")
    hits = reduce(DataFrame.union, map(ranked, [0, *paging.depths], paging.depths))
    on_page = hits.where((rank > F.col("page_start")) & (rank <= F.col("page_end")))
    return on_page.select("query_id", rank.alias("hit_rank"), *identity, "score")
