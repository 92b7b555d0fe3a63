"""Count hits and facets for a large set of searches without enumerating every match.

Most matches come from a few frequent terms that recur in different combinations and with different ranges.
Searches are therefore split into disjoint parts, each distinct part is matched once, and only its counts are
joined back to the searches. Range counts for a frequently used part come from a running total of its documents.

When even the distinct parts have many times more matches than there are documents and searches, the join is skipped.
Searches and documents are instead partitioned into tiles of bounded size, which ``bit_counting`` counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.ordering import running_total
from loadstone.common.rows import compute_once, explode_variants, get_shuffle_partitions
from loadstone.common.scratch import materialize, materialize_observing
from loadstone.operators import matching
from loadstone.operators.bit_counting import count_in_tile
from loadstone.operators.keying import EVERY_DOCUMENT
from loadstone.operators.matching import CONDITION, HIGHEST, LOWEST
from loadstone.operators.search import rank_facets
from loadstone.schema import get_key_columns

# Sorting a part's matches once costs about as much as matching it this many times.
MIN_RANGES_FOR_SORT = 16


def _extract_shared_ranges(parts: DataFrame) -> DataFrame:
    """Move a part's first range to ``ranged_field``, ``lo`` and ``hi`` when enough parts are otherwise identical."""
    first_range = F.get(F.filter("bounds", matching.has_limits), 0)
    other_bounds = F.array_append(
        F.array_remove("bounds", first_range), matching.bound(first_range["field"])
    )
    with_range = parts.withColumns({"range": first_range, "other_bounds": other_bounds})
    group_cols = ["all_of", "any_of", "none_of", "other_bounds"]
    large_groups = (
        with_range.dropna(subset="range")
        .groupBy(*group_cols)
        .count()
        .where(F.col("count") >= MIN_RANGES_FOR_SORT)
    )
    extracted_range = F.when(F.col("count").isNotNull(), F.col("range"))
    return with_range.join(large_groups, group_cols, "left").select(
        "query_id",
        *group_cols[:-1],
        F.when(extracted_range.isNull(), F.col("bounds"))
        .otherwise(F.col("other_bounds"))
        .alias("bounds"),
        F.coalesce(extracted_range["field"], F.lit("")).alias("ranged_field"),
        F.coalesce(extracted_range["lo"], F.lit(LOWEST)).alias("lo"),
        F.coalesce(extracted_range["hi"], F.lit(HIGHEST)).alias("hi"),
    )


def _count_in_ranges(parts: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Return two signed ``count`` rows per part that sum to the number of documents with a value in its range."""
    # On ties, the sign sorts lower bounds before the documents and upper bounds after them.
    endpoints = {
        "lower": {"value": F.col("lo"), "sign": F.lit(-1)},
        "upper": {"value": F.col("hi"), "sign": F.lit(1)},
    }
    endpoint_rows = parts.where(F.col("lo") <= F.col("hi")).select(
        "condition_id", "query_id", explode_variants("end", endpoints)
    )
    combined = value_counts.unionByName(
        endpoint_rows.drop("end"), allowMissingColumns=True
    ).fillna(0, ["count", "sign"])
    cumulative_counts = running_total(
        combined, ["condition_id"], ["value", "sign", "query_id"], "count", "so_far"
    )
    return cumulative_counts.where(F.col("sign") != 0).select(
        "query_id", (F.col("sign") * F.col("so_far")).alias("count")
    )


def _exceeds_join_pair_limit(searches: DataFrame, documents: DataFrame) -> bool:
    """Return whether a join could compare too many pairs relative to the number of searches and documents."""
    num_docs = documents.count()

    def get_doc_freqs(keys_col: str) -> Column:
        return F.filter(
            "weights", lambda entry: F.array_contains(keys_col, entry["key"])
        )["doc_freq"]

    any_of_freq_sum = F.when(
        F.size("any_of") > 0,
        F.aggregate(get_doc_freqs("any_of"), F.lit(0.0), lambda acc, x: acc + x),
    )
    max_matches = F.least(
        F.array_min(get_doc_freqs("all_of")), any_of_freq_sum, F.lit(num_docs)
    )
    other_bounds = F.array_except(
        "bounds", F.slice(F.filter("bounds", matching.has_limits), 1, 1)
    )
    estimates = searches.select(
        F.xxhash64("all_of", F.size("all_of"), "any_of", other_bounds), max_matches
    ).toDF("id", "reach")
    max_pairs = F.max("reach") * F.least(F.count("*"), F.lit(MIN_RANGES_FOR_SORT))
    group_estimates = estimates.groupBy("id").agg(
        max_pairs.alias("pairs"), F.count("*").alias("searches")
    )
    num_pairs, num_searches = (
        group_estimates.agg(F.sum("pairs"), F.sum("searches")).fillna(0).first()
    )
    return num_pairs > max(
        MIN_RANGES_FOR_SORT * (num_docs + num_searches),
        limits.rows_per_task(documents.sparkSession),
    )


def count_hits_tiled(
    searches: DataFrame, documents: DataFrame, range_fields: Sequence[str]
) -> DataFrame:
    """Like ``count_hits``, for searches with ``bounds`` and ``needs``: key lists that each require at least one match.

    Each tile pairs one group of distinct searches with one block of documents, and counts are summed across tiles.
    For best performance, put the most selective key list first.
    """
    spark = documents.sparkSession
    condition_cols = ["needs", "bounds"]
    ranges = matching.bounds_to_ranges(range_fields)
    searches_with_id = matching.with_condition_id(searches, condition_cols)
    ranges_sql = ", ".join(
        f"struct({i}, {lo}, {hi})" for i, (_, lo, hi) in enumerate(ranges)
    )
    range_array = F.expr(f"array({ranges_sql})").cast(
        "array<struct<value_no: int, lo: bigint, hi: bigint>>"
    )
    bounded_ranges = F.filter(
        range_array, lambda item: (item["lo"] > LOWEST) | (item["hi"] < HIGHEST)
    )
    conditions = compute_once(
        searches_with_id.select("condition_id", *condition_cols).distinct(),
        limited=bounded_ranges,
    ).select(
        "condition_id",
        F.when(F.size("needs") > 0, F.col("needs"))
        .otherwise(F.array(F.lit([EVERY_DOCUMENT])))
        .alias("needs"),
        *(
            F.col("limited")[name].alias(f"{name}s")
            for name in ("value_no", "lo", "hi")
        ),
    )
    conditions, num_conditions = materialize_observing(conditions, F.count("*"))

    # A condition uses about as much memory as two plain rows, and a document key or value about a quarter of a row.
    rows_per_task = limits.rows_per_task(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_entries = documents.agg(F.sum(F.size("keys") + len(ranges))).first()[0] or 0
    num_groups = 2 * num_conditions // rows_per_task + 1
    num_blocks = max(
        num_entries // (4 * rows_per_task) + 1, -(-num_cores // num_groups)
    )

    def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
        num_partitions = min(
            num_groups * num_blocks, max(get_shuffle_partitions(df), num_cores)
        )
        return (
            df.withColumn("tile", F.explode(tile_ids))
            .repartitionById(num_partitions, "tile")
            .groupBy("tile")
        )

    group_id = F.pmod(F.hash("condition_id"), F.lit(num_groups))
    block_id = F.pmod(
        F.hash(*get_key_columns(documents.columns)), F.lit(num_blocks)
    ).alias("block")
    values = (
        F.array(*(value for value, _, _ in ranges))
        .cast("array<bigint>")
        .alias("values")
    )
    tiled_conditions = group_by_tile(
        conditions, F.sequence(group_id * num_blocks, (group_id + 1) * num_blocks - 1)
    )
    document_tile_ids = F.sequence(
        "block", F.lit(num_groups * num_blocks - 1), F.lit(num_blocks)
    )
    tiled_documents = group_by_tile(
        documents.select(block_id, "keys", values), document_tile_ids
    )
    counts = tiled_conditions.cogroup(tiled_documents).applyInArrow(
        count_in_tile, "condition_id binary, count bigint"
    )
    totals = counts.groupBy("condition_id").agg(F.sum("count").alias("num_found"))
    return searches_with_id.join(totals, "condition_id").select("query_id", "num_found")


def count_hits(
    searches: DataFrame, documents: DataFrame, range_fields: Sequence[str]
) -> DataFrame:
    """Return each translated search's ``query_id`` and exact ``num_found``; searches with no hits may be omitted."""
    if _exceeds_join_pair_limit(searches, documents):
        any_of_lists = F.filter(F.array("any_of"), lambda keys: F.size(keys) > 0)
        required_key_lists = F.concat(
            F.transform("all_of", lambda key: F.array(key)), any_of_lists
        )
        return count_hits_tiled(
            searches.withColumn("needs", required_key_lists), documents, range_fields
        )
    condition_cols = [*CONDITION, "ranged_field"]
    parts = matching.with_condition_id(
        _extract_shared_ranges(matching.split_most_common_choice(searches)),
        condition_cols,
    )
    parts, has_ranges = materialize_observing(parts, F.max(F.col("ranged_field") != ""))
    conditions = parts.select("condition_id", *condition_cols).distinct()

    value = F.coalesce(
        matching.get_value_by_name(
            F.col("ranged_field"), matching.build_comparable_values(range_fields)
        ),
        F.lit(0),
    )
    matches = matching.match_conditions(conditions, documents, range_fields)
    value_counts = matches.groupBy("condition_id", value.alias("value")).count()
    counts = (
        _count_in_ranges(parts, value_counts)
        if has_ranges
        else parts.join(value_counts, "condition_id")
    )
    return counts.groupBy("query_id").agg(F.sum("count").alias("num_found"))


def count_facets(
    searches: DataFrame,
    documents: DataFrame,
    range_fields: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Return ``query_id``, ``field``, ``facet_value``, ``documents`` and ``facet_rank`` for translated searches.

    Their ``facet_fields`` must be a subset of ``fields``. A search's top values must be top values of its ``lead``
    part or occur in its ``rest`` part, so only those candidates are joined back to each search.
    """
    parts = matching.with_condition_id(
        matching.split_most_common_choice(searches.where(F.size("facet_fields") > 0)),
        CONDITION,
    )
    requested_fields = F.array_distinct(F.flatten(F.collect_set("facet_fields"))).alias(
        "asked"
    )
    conditions = parts.groupBy("condition_id", *CONDITION).agg(requested_fields)
    value = matching.get_value_by_name(
        F.col("field"), {field: F.col(field).cast("string") for field in fields}
    ).cast("string")
    matches = matching.match_conditions(conditions, documents, range_fields).withColumn(
        "field", F.explode("asked")
    )
    facet_values = matches.select(
        "condition_id", "field", value.alias("facet_value")
    ).dropna()
    counts = materialize(
        facet_values.groupBy(facet_values.columns).agg(F.count("*").alias("documents"))
    )

    facet_keys = ["query_id", "field", "mincount"]
    count_keys = ["condition_id", "field"]
    parts = parts.withColumn("field", F.explode("facet_fields"))
    lead_parts, rest_parts = (
        parts.where(F.col("part") == name).select(*facet_keys, "condition_id")
        for name in ("lead", "rest")
    )
    rest_counts = rest_parts.join(counts, count_keys).select(
        *facet_keys, "facet_value", F.col("documents").alias("in_rest")
    )
    joined_counts = rest_counts.join(lead_parts, facet_keys).join(
        counts, [*count_keys, "facet_value"], "left"
    )
    total = F.col("in_rest") + F.zeroifnull("documents")
    candidates = joined_counts.select(
        *facet_keys, "facet_value", total.alias("documents")
    )
    candidates = candidates.union(
        lead_parts.join(rank_facets(counts, count_keys), count_keys).select(
            candidates.columns
        )
    )
    totals = candidates.groupBy(*facet_keys, "facet_value").agg(
        F.max("documents").alias("documents")
    )
    return rank_facets(
        totals.where(F.col("documents") >= F.col("mincount")).drop("mincount"),
        ["query_id", "field"],
    )
