"""Run a single search request using native Spark predicates that can be pushed down to the Parquet scan.

``operators.workload`` runs entire tables of requests with the same semantics.
"""

import dataclasses
import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.ordering import top_n_per_group, top_n_rows
from loadstone.functions.text import terms, tokens
from loadstone.functions.times import to_naive_utc, timestamp_literal
from loadstone.operators.term_index import compute_document_frequencies
from loadstone.schema import ARRAY_SUFFIX, is_text_field

DEFAULT_PAGE_ROWS = 10
FACET_LIMIT = 100


def has_term(field: str, term: str) -> Column:
    """Match ``term`` as a case-insensitive token in text fields, an element in array fields, or otherwise exactly."""
    if is_text_field(field):
        # The substring check is far cheaper than tokenizing, and filters out most documents.
        return F.lower(field).contains(F.lower(F.lit(term))) & F.array_contains(
            tokens(field), F.lower(F.lit(term))
        )
    if field.endswith(ARRAY_SUFFIX):
        return F.array_contains(terms(field), term)
    return F.col(field).cast("string") == term


def in_range(field: str, lo: float, hi: float | None = None) -> Column:
    """Test whether the field is between ``lo`` and ``hi``, inclusive. Omit ``hi`` for no upper bound."""
    return F.col(field) >= lo if hi is None else F.col(field).between(lo, hi)


def floor_to_hour(timestamp: datetime) -> datetime:
    """Truncate a timestamp to the UTC hour."""
    return to_naive_utc(timestamp).replace(minute=0, second=0, microsecond=0)


def in_hour_range(field: str, start: datetime, end: datetime) -> Column:
    """Test whether the field is between ``start`` and ``end``, inclusive, after truncating both to the hour."""
    return F.col(field).between(
        timestamp_literal(floor_to_hour(start)), timestamp_literal(floor_to_hour(end))
    )


def exists(field: str) -> Column:
    """Test whether the field is non-null."""
    return F.col(field).isNotNull()


def missing(field: str) -> Column:
    """Test whether the field is null."""
    return F.col(field).isNull()


@dataclasses.dataclass(frozen=True)
class Clause:
    """A term query on one field. ``boost`` multiplies its contribution to a document's relevance score."""

    field: str
    term: str
    required: bool = False
    boost: float = 1.0

    def is_own_term(self) -> Column:
        """Test whether an index row's ``field`` and ``term`` match this clause."""
        term = F.lower(F.lit(self.term)) if is_text_field(self.field) else self.term
        return (F.col("field") == self.field) & (F.col("term") == term)


def matches(clauses: Sequence[Clause]) -> Column:
    """Match all required clauses, or any clause if none is required. An empty clause list matches every document."""
    required = [
        has_term(clause.field, clause.term) for clause in clauses if clause.required
    ]
    if required or not clauses:
        return reduce(operator.and_, required, F.lit(True))
    return reduce(
        operator.or_, (has_term(clause.field, clause.term) for clause in clauses)
    )


def clauses_met(clauses: Sequence[Clause]) -> Column:
    """Count the clauses that a document matches."""
    return sum(
        (
            F.when(has_term(clause.field, clause.term), 1).otherwise(0)
            for clause in clauses
        ),
        F.lit(0),
    )


def search(
    documents: DataFrame, clauses: Sequence[Clause] = (), filters: Sequence[Column] = ()
) -> DataFrame:
    """Return the documents that pass all ``filters`` and match ``clauses``."""
    return documents.where(reduce(operator.and_, [*filters, matches(clauses)]))


def paginate_hits(
    hits: DataFrame,
    order_by: Sequence[Column],
    start: int = 0,
    rows: int = DEFAULT_PAGE_ROWS,
) -> DataFrame:
    """Sort by ``order_by`` and id, skip ``start`` hits and return the next ``rows``, with ``hit_rank`` and ``num_found``."""
    ranked = top_n_rows(hits, [*order_by, "id"], start + rows, "hit_rank").where(
        F.col("hit_rank") > start
    )
    num_found = hits.agg(F.count("*")).scalar()
    return ranked.withColumns(
        {"hit_rank": F.col("hit_rank").cast("bigint"), "num_found": num_found}
    )


def rank_facets(
    counts: DataFrame, group_keys: Sequence[str], limit: int = FACET_LIMIT
) -> DataFrame:
    """Return the ``limit`` most frequent values per group with their ``facet_rank``, breaking ties lexicographically."""
    return top_n_per_group(
        counts, group_keys, [F.desc("documents"), "facet_value"], limit, "facet_rank"
    )


def facets(
    hits: DataFrame, fields: Sequence[str], mincount: int = 1, limit: int = FACET_LIMIT
) -> DataFrame:
    """Count the ``documents`` per ``field`` and ``facet_value``, for all fields in one pass."""
    counts = compute_document_frequencies(hits, fields).toDF(
        "field", "facet_value", "documents"
    )
    return rank_facets(counts.where(F.col("documents") >= mincount), ["field"], limit)
