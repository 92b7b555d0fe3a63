"""BM25 relevance (Robertson and Zaragoza, 2009), with a boost per clause."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.operators.search import Clause
from loadstone.schema import get_key_columns

BM25_K1 = 1.2
B = 0.75
# Scores are rounded before comparison so that floating-point summation order can't break ties.
SCORE_DECIMALS = 6


def order_by_relevance(score: Column | str = "score") -> Column:
    """Return a descending sort expression on the rounded score."""
    return F.round(score, SCORE_DECIMALS).desc()


def compute_term_weight(doc_count: Column, doc_freq: Column) -> Column:
    """Return a term's maximum score: its IDF over the field's ``doc_count`` documents, scaled by ``BM25_K1 + 1``."""
    return (BM25_K1 + 1) * F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def compute_tf_saturation(tf: Column, relative_length: Column) -> Column:
    """Return the term frequency saturation factor, given the field's length relative to the mean."""
    return tf / (tf + BM25_K1 * (1 - B + B * relative_length))


def compute_posting_score() -> Column:
    """Score a posting enriched with its term's ``doc_freq`` and its field's ``documents`` and ``mean_length``."""
    weight = compute_term_weight(F.col("documents"), F.col("doc_freq"))
    return weight * compute_tf_saturation(
        F.col("tf"), F.col("field_len") / F.col("mean_length")
    )


def score_postings(postings: DataFrame, clauses: Sequence[Clause]) -> DataFrame:
    """Return ``id`` and ``score`` for one request's matches. ``postings`` must contain only the request's terms."""
    boost = sum(
        F.when(clause.is_own_term(), clause.boost).otherwise(0.0) for clause in clauses
    )
    required = [
        F.bool_or(clause.is_own_term()) for clause in clauses if clause.required
    ]
    score = F.sum(boost * compute_posting_score())
    has_all_required = reduce(operator.and_, required, F.lit(True))
    scored = postings.groupBy(get_key_columns(postings.columns)).agg(
        score.alias("score"), has_all_required.alias("complete")
    )
    return scored.where("complete").drop("complete")
