"""Prune whole blocks of documents before scoring (based on Ding and Suel, "Block-Max Indexes", 2011).

Keyed documents are grouped into small blocks. Each block is summarized as a synthetic document with all of the block's
keys, each at its maximum impact, and the block's minimum id. No document in the block can outrank that summary for any
condition. A first pass scores each condition's blocks with the highest upper bounds. Its k-th hit sets a threshold, and
only blocks whose bound meets it can contain a better hit. Ties are pruned by id, so results equal exhaustive scoring.

Sums of several common terms have loose bounds. Such a condition is still matched against all blocks, but its threshold
is pushed into the join, so only the matches that meet it are emitted and ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.ordering import top_n_per_group
from loadstone.common.scratch import materialize
from loadstone.functions.numbers import is_finite
from loadstone.operators import matching
from loadstone.operators.keying import BLOCK, compute_keyed_score
from loadstone.operators.relevance import SCORE_DECIMALS, order_by_relevance
from loadstone.schema import get_key_columns

# Blocks scored in the first pass per requested hit, since filters may reject a block's best document.
_BLOCKS_PER_HIT = 3
# A condition is replicated per unpruned block if at most this fraction of its blocks remains after pruning.
_SPARSE_SHARE = 0.3


def build_block_summaries(documents: DataFrame, query_keys: DataFrame) -> DataFrame:
    """Summarize each block as one keyed document: its minimum id and its maximum impact per key in ``query_keys``."""
    postings = documents.select(
        BLOCK, F.inline(F.arrays_zip("keys", "impacts")).alias("key", "impact")
    )
    max_impacts = (
        lookup(postings, query_keys, ["key"], "semi")
        .groupBy(BLOCK, "key")
        .agg(F.max("impact").alias("impact"))
    )
    block_impacts = max_impacts.groupBy(BLOCK).agg(
        F.collect_list(F.struct("key", "impact")).alias("best")
    )
    min_ids = documents.groupBy(BLOCK).agg(
        F.min(F.struct(*get_key_columns(documents.columns))).alias("first")
    )
    summary_columns = F.col("best.key").alias("keys"), F.col("best.impact").alias(
        "impacts"
    )
    return min_ids.join(block_impacts, BLOCK).select(BLOCK, "first.*", *summary_columns)


def _score_upper_bound(entry: Column) -> Column:
    """Clamp negative weights to zero. Non-finite weights become NaN, as they may sum to NaN, which ranks first."""
    weight = entry["weight"]
    return entry.withField(
        "weight",
        F.when(is_finite(weight), F.greatest(weight, F.lit(0.0))).otherwise(
            float("nan")
        ),
    )


def find_top_k_candidates(
    conditions: DataFrame,
    documents: DataFrame,
    range_fields: Sequence[str],
    depth: int,
    max_weights: int,
) -> DataFrame:
    """Like ``matching.match_conditions``, but prune matches that can't be in a condition's top ``depth``.

    ``conditions`` must be materialized, with a ``condition_id``, 1 to ``max_weights`` ``weights``, and no ``none_of``.
    """
    key_columns = get_key_columns(documents.columns)
    score = compute_keyed_score(max_weights)
    order = [order_by_relevance(), *key_columns]
    rounded_score = F.round("score", SCORE_DECIMALS)

    def score_matches(matches: DataFrame) -> DataFrame:
        return matches.select("condition_id", BLOCK, *key_columns, score.alias("score"))

    bound_conditions = conditions.withColumn(
        "weights", F.transform("weights", _score_upper_bound)
    )
    query_keys = materialize_with_size(
        conditions.select(F.explode("weights.key").alias("key")).distinct()
    )
    bounds = materialize(
        score_matches(
            matching.match_conditions(
                bound_conditions,
                materialize(build_block_summaries(documents, query_keys)),
                [],
            )
        )
    )
    top_blocks = top_n_per_group(
        bounds, ["condition_id"], order, _BLOCKS_PER_HIT * depth, "rank"
    )
    first_pass_conditions = conditions.join(
        top_blocks.select("condition_id", BLOCK), "condition_id"
    )
    first_pass = score_matches(
        matching.match_conditions(first_pass_conditions, documents, range_fields)
    )
    top_hits = top_n_per_group(first_pass, ["condition_id"], order, depth, "rank")

    kth_hit = F.struct(
        rounded_score.alias("score"), F.struct(*key_columns).alias("identity")
    ).alias("last")
    thresholds = materialize_with_size(
        top_hits.where(F.col("rank") == depth).select("condition_id", kth_hit)
    )
    wins_tie = (rounded_score == F.col("last.score")) & (
        F.struct(*key_columns) <= F.col("last.identity")
    )
    is_competitive = (rounded_score > F.col("last.score")) | wins_tie
    is_sparse = (F.avg(is_competitive.cast("int")) <= _SPARSE_SHARE).alias("sparse")
    sparsity_flags = (
        lookup(bounds, thresholds, ["condition_id"], "inner")
        .groupBy(thresholds.columns)
        .agg(is_sparse)
    )
    # Conditions with fewer than ``depth`` first-pass hits have no threshold.
    classified = materialize_with_size(
        conditions.join(sparsity_flags, "condition_id", "left").fillna(
            {"sparse": False}
        )
    )

    competitive_blocks = lookup(bounds, classified, ["condition_id"], "inner").where(
        F.col("sparse") & is_competitive
    )
    sparse_matches = matching.match_conditions(
        competitive_blocks.select(*conditions.columns, BLOCK), documents, range_fields
    )
    dense_matches = matching.match_conditions(
        classified.where(~F.col("sparse")), documents, range_fields
    )
    meets_threshold = F.isnull("last") | (
        score >= F.col("last.score") - 10**-SCORE_DECIMALS
    )
    return sparse_matches.union(
        dense_matches.where(meets_threshold).select(sparse_matches.columns)
    )
