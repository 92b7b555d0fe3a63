"""Batch execution of a table of search requests (``schema.REQUEST_SCHEMA``) against a collection.

A document matches a request if it satisfies all required clauses or, if none is required, at least one clause.
A request without clauses matches every document. The document must also pass every filter:

* ``range``: an integer field is within ``lo..hi``, or is at least ``lo`` if the two are equal;
* ``hours``: a timestamp field is within ``lo..hi``, with both bounds truncated to the hour;
* ``exists`` and ``missing``: a field of any type is present or absent, respectively.

A clause or filter with an unsupported field, an unsupported operation or unparseable bounds never matches.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.common import limits
from loadstone.common.scratch import materialize, materialize_observing
from loadstone.functions.cells import parse_cell
from loadstone.functions.times import (
    HOUR,
    bucket_start,
    epoch_micros,
    parse_iso_timestamp,
)
from loadstone.operators import hit_counting, ranking
from loadstone.operators.keying import (
    KeyedDocuments,
    build_term_clause,
    key_by_scan,
    compute_keyed_score,
    assign_clause_keys,
)
from loadstone.operators.matching import (
    all_names,
    bound,
    match_conditions,
    is_field_of_type,
)
from loadstone.operators.search import DEFAULT_PAGE_ROWS
from loadstone.schema import (
    FACET_FIELDS,
    FLOAT_SUFFIXES,
    REQUEST_SCHEMA,
    SEARCH_FIELDS,
    TIMESTAMP_SUFFIX,
    INTEGER_SUFFIXES,
    get_key_columns,
)

# Assigns the keys of numbered clauses to documents and keeps the given columns, like ``keying.key_by_scan``.
DocumentKeyer = Callable[[DataFrame, DataFrame, Sequence[str]], KeyedDocuments]

# Pruning takes several extra passes over the keyed documents, which isn't worth it for a few hundred thousand matches.
MIN_MATCHES_FOR_PRUNING = 10_000_000
# Narrowing sorted requests rescans all documents, which breaks even at this many matches per document.
_MATCHES_PER_PASS = 256

_SORTABLE_SUFFIXES = (*INTEGER_SUFFIXES, *FLOAT_SUFFIXES, TIMESTAMP_SUFFIX)


def _array_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array())


def _filter_to_bound(filter_spec: Column, columns: Sequence[str]) -> Column:
    """Convert a filter to a bound, or to null if the filter can never match."""
    field = filter_spec["field"]
    op = filter_spec["op"]
    lo, hi = (parse_cell(filter_spec[endpoint], "bigint") for endpoint in ("lo", "hi"))
    lo_micros, hi_micros = (
        epoch_micros(bucket_start(parse_iso_timestamp(filter_spec[endpoint]), HOUR))
        for endpoint in ("lo", "hi")
    )
    is_range = (
        (op == "range")
        & is_field_of_type(field, INTEGER_SUFFIXES, columns)
        & lo.isNotNull()
        & hi.isNotNull()
    )
    is_hours = (
        (op == "hours")
        & is_field_of_type(field, TIMESTAMP_SUFFIX, columns)
        & lo_micros.isNotNull()
        & hi_micros.isNotNull()
    )
    return (
        F.when(is_range, bound(field, lo=lo, hi=F.when(hi != lo, hi)))
        .when(is_hours, bound(field, lo=lo_micros, hi=hi_micros))
        .when(
            op.isin("exists", "missing") & field.isin(columns),
            bound(field, present=op == "exists"),
        )
    )


def _searches(
    requests: DataFrame, columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Apply defaults and normalize requests into clauses and bounds, dropping requests with an invalid filter."""
    missing_fields = (
        field
        for field in StructType.fromDDL(REQUEST_SCHEMA)
        if field.name not in requests.columns
    )
    requests = requests.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )

    def normalize_clause(clause: Column) -> Column:
        return F.struct(
            build_term_clause(clause["field"], F.array(clause["term"]), fields).alias(
                "clause"
            ),
            clause["required"].eqNullSafe(True).alias("required"),
            F.coalesce(clause["boost"], F.lit(1.0)).alias("boost"),
        )

    sort_keys = F.filter(
        _array_or_empty("sort_keys"),
        lambda key: is_field_of_type(key["field"], _SORTABLE_SUFFIXES, columns),
    )
    facet_fields = F.filter(
        _array_or_empty("facet_fields"),
        lambda name: name.isin([f for f in FACET_FIELDS if f in columns]),
    )
    page_start = F.zeroifnull("page_start").cast("bigint")
    searches = requests.select(
        "query_id",
        F.transform(_array_or_empty("clauses"), normalize_clause).alias("clauses"),
        F.sort_array(
            F.transform(
                _array_or_empty("filters"),
                lambda filter_spec: _filter_to_bound(filter_spec, columns),
            )
        ).alias("bounds"),
        F.array_distinct(sort_keys).alias("sort_keys"),
        page_start.alias("page_start"),
        (page_start + F.coalesce("page_rows", F.lit(DEFAULT_PAGE_ROWS))).alias(
            "page_end"
        ),
        F.sort_array(F.array_distinct(facet_fields)).alias("facet_fields"),
        F.coalesce("mincount", F.lit(1)).alias("mincount"),
    )
    return searches.where(F.forall("bounds", F.isnotnull))


class Workload:
    """A table of search requests prepared for one collection. Missing request columns are treated as null.

    The searchable ``fields`` are tokenised once, at construction, unless a ``keyer`` reads their terms from a stored
    index. Each result evaluates identical conditions only once, however many requests share them.
    """

    def __init__(
        self,
        requests: DataFrame,
        documents: DataFrame,
        fields: Sequence[str] = SEARCH_FIELDS,
        keyer: DocumentKeyer | None = None,
    ):
        self._requests = requests
        self._documents = documents
        searches = _searches(requests, documents.columns, fields)
        field_name_metrics = map(
            all_names, ("bounds.field", "sort_keys.field", "facet_fields")
        )
        # Rank deep-paging requests separately so that they don't force the others to retain more hits.
        shallow_page_end = F.when(
            F.col("page_end")
            <= limits.get_window_group_limit_threshold(requests.sparkSession),
            F.col("page_end"),
        )
        max_metrics = map(F.max, (F.size("sort_keys"), shallow_page_end, "page_end"))
        observed = materialize_observing(
            searches, *field_name_metrics, F.count(F.get("sort_keys", 0)), *max_metrics
        )
        (
            searches,
            self._bounded,
            sort_fields,
            self._facet_fields,
            self._sorted_searches,
            max_sort_keys,
            *page_ends,
        ) = observed
        depths = sorted({end for end in page_ends if end and end > 0}) or [0]

        keyer = keyer or partial(key_by_scan, fields=fields)
        keyed = keyer(
            assign_clause_keys(searches),
            documents,
            [*self._bounded, *sort_fields, *self._facet_fields],
        )
        # If any clause is required, optional clauses only contribute to the score.
        effective_any_of = F.when(F.size("all_of") == 0, F.col("any_of")).otherwise(
            F.array()
        )
        self._keyed = keyed.documents
        self._searches = keyed.translate(searches).withColumn(
            "any_of", effective_any_of
        )
        self._paging = ranking.Paging(
            sort_fields, max_sort_keys or 0, depths, keyed.size
        )

    def hit_counts(self) -> DataFrame:
        """Return ``query_id`` and ``num_found`` for every request, including those with no hits."""
        counts = hit_counting.count_hits(self._searches, self._keyed, self._bounded)
        return (
            self._requests.select("query_id")
            .join(counts, "query_id", "left")
            .fillna({"num_found": 0})
        )

    def facet_counts(self) -> DataFrame:
        """Return ``query_id``, ``field``, ``facet_value``, ``documents`` and ``facet_rank``, over all matches."""
        return hit_counting.count_facets(
            self._searches, self._keyed, self._bounded, self._facet_fields
        )

    def page_hits(
        self, prune_from: int = MIN_MATCHES_FOR_PRUNING, narrow_from: int | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``hit_rank``, ``id`` and BM25 ``score`` for the hits on each request's page.

        Hits are ordered by the numeric and timestamp sort keys, or by relevance if there are none, and then by id.
        If a request may have at least ``prune_from`` matches, only competitive ones are scored. If the sorted requests
        have at least ``narrow_from`` estimated matches in total (by default, the break-even point), only their leading
        matches are ranked. Neither optimization changes the results.
        """
        num_documents = self._paging.size
        if narrow_from is None:
            narrow_from = max(
                MIN_MATCHES_FOR_PRUNING, _MATCHES_PER_PASS * num_documents
            )
        paging = self._paging._replace(
            prune_from=prune_from if prune_from <= num_documents else None,
            narrow_from=(
                narrow_from
                if narrow_from <= num_documents * self._sorted_searches
                else None
            ),
        )
        return ranking.page_hits(self._searches, self._keyed, self._bounded, paging)

    def matches(self) -> DataFrame:
        """Return ``query_id``, ``id`` and ``score`` for all matches. Only suitable for a small number of requests."""
        conditions = self._searches.withColumn("none_of", F.slice("all_of", 1, 0))
        matches = match_conditions(conditions, self._keyed, self._bounded)
        return matches.select(
            "query_id",
            *get_key_columns(self._keyed.columns),
            compute_keyed_score().alias("score"),
        )

    def with_listed_fields(self, hits: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Join document ``fields`` onto hits; a field is null if a non-empty ``fl`` lists neither it nor ``*``.

        Fetching fields last keeps long text out of the ranking. Materializing the hits first gives Spark
        their actual size, so it can avoid shuffling the documents.
        """
        key_columns = get_key_columns(self._documents.columns)
        hits_with_field_list = materialize(
            hits.join(
                self._requests.select("query_id", _array_or_empty("fl").alias("fl")),
                "query_id",
            )
        )
        enriched_hits = self._documents.select(*key_columns, *fields).join(
            hits_with_field_list, key_columns
        )
        selects_all_fields = (F.size("fl") == 0) | F.array_contains("fl", "*")
        field_columns = (
            F.when(
                selects_all_fields | F.array_contains("fl", field), F.col(field)
            ).alias(field)
            for field in fields
        )
        return enriched_hits.select(*hits.columns, *field_columns)
