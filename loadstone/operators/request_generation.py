"""Generate random search requests in the benchmark's query mix, sampled from a collection's terms and values."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadstone.common.scratch import materialize
from loadstone.functions.draws import RandomDraws
from loadstone.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    iso_text,
)
from loadstone.operators.term_index import TOP_TERMS, get_top_terms
from loadstone.schema import DEFAULT_SEED, DOCUMENT_TIME_FIELD, TERM_FIELDS

# The benchmark's query mix: the independent probability of each request component.
CLAUSE_PROBABILITY = 0.5
REQUIRED_PROBABILITY = 0.6
BOOST_PROBABILITY = 0.5
FILTER_PROBABILITY = 0.5
RANGE_PROBABILITIES = {
    "integer1_i": 0.4,
    "integer2_i": 0.2,
    "long1_l": 0.1,
    "long2_l": 0.05,
}
HOUR_RANGE_PROBABILITIES = {"timestamp1_tdt": 3 / 7, "timestamp2_tdt": 0.1}
EXISTS_PROBABILITIES = {"double1_d": 0.1, "double2_d": 0.08}
MISSING_PROBABILITIES = {"id": 0.01}
FIELD_LIST_PROBABILITY = 0.3
FACET_PROBABILITIES = {"string1_s": 0.6, "string2_s": 0.3, "integer1_i": 0.15}
LONG_PAGE_PROBABILITY = 0.2
SECOND_PAGE_PROBABILITY = 0.2
SORT_PROBABILITY = 0.4

BOOSTS = range(2, 102)
FIELD_LIST = ["id", "text3_txt_en"]
# Sort field -> whether it is sorted descending.
SORT_KEYS = {"timestamp1_tdt": True, "integer1_i": False}


def _build_clause(field: str, term: Column, required: Column, boost: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field"),
        term.alias("term"),
        required.alias("required"),
        boost.cast("double").alias("boost"),
    )


def _generate_clauses(draws: RandomDraws, fields: list[str]) -> Column:
    """Generate random clauses. Each of ``fields`` names a column holding the request's term for that field."""
    clauses = {}
    for field in fields:
        factor = BOOSTS.start + draws.below(len(BOOSTS), f"boost {field}")
        boost = F.when(draws.chance(BOOST_PROBABILITY, f"boosted {field}"), factor)
        clauses[field] = _build_clause(
            field,
            F.col(field),
            draws.chance(REQUIRED_PROBABILITY, f"required {field}"),
            boost,
        )
    clauses["boolean1_b"] = _build_clause(
        "boolean1_b", F.lit("true"), F.lit(False), F.lit(None)
    )
    return _sample_options(
        draws,
        "clause",
        {field: (CLAUSE_PROBABILITY, clause) for field, clause in clauses.items()},
    )


def _sample_options(
    draws: RandomDraws, label: str, options: dict[str, tuple[float, Column]]
) -> Column:
    """Return an array that includes each option independently with its given probability."""
    sampled = (
        F.when(draws.chance(probability, f"{label} {name}"), value)
        for name, (probability, value) in options.items()
    )
    return F.array_compact(F.array(*sampled))


def _generate_filters(draws: RandomDraws, field_stats: Row) -> Column:
    def build_filter(
        field: str, op: str, lo: Column | None = None, hi: Column | None = None
    ) -> Column:
        bounds = (
            F.lit(lo).cast("string").alias("lo"),
            F.lit(hi).cast("string").alias("hi"),
        )
        return F.struct(F.lit(field).alias("field"), F.lit(op).alias("op"), *bounds)

    def sample_bounds(exclusive_max: int, field: str) -> tuple[Column, Column]:
        endpoints = draws.below(exclusive_max, f"one end {field}"), draws.below(
            exclusive_max, f"other end {field}"
        )
        return F.least(*endpoints), F.greatest(*endpoints)

    options = {}
    for field, probability in RANGE_PROBABILITIES.items():
        if (field_stats[field] or 0) > 0:
            options[field] = (
                probability,
                build_filter(field, "range", *sample_bounds(field_stats[field], field)),
            )
    if field_stats.earliest is not None:
        seconds = range(
            -(-field_stats.earliest // MICROS_PER_SECOND),
            field_stats.latest // MICROS_PER_SECOND + 1,
        )
        for field, probability in HOUR_RANGE_PROBABILITIES.items() if seconds else ():
            offsets = sample_bounds(len(seconds), field)
            timestamps = (
                from_epoch_micros((seconds.start + offset) * MICROS_PER_SECOND)
                for offset in offsets
            )
            options[field] = (
                probability,
                build_filter(
                    field, "hours", *(iso_text(ts, millis=False) for ts in timestamps)
                ),
            )
    options |= {
        field: (probability, build_filter(field, "exists"))
        for field, probability in EXISTS_PROBABILITIES.items()
    }
    options |= {
        field: (probability, build_filter(field, "missing"))
        for field, probability in MISSING_PROBABILITIES.items()
    }
    return F.when(
        draws.chance(FILTER_PROBABILITY, "filtered"),
        _sample_options(draws, "filter", options),
    ).otherwise(F.array())


def generate_requests(
    documents: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    terms_per_field: int = TOP_TERMS,
) -> DataFrame:
    """Generate ``count`` requests conforming to ``schema.REQUEST_SCHEMA``, with ``query_id`` starting at 1.

    Terms are sampled uniformly from each field's top terms. Numeric ranges lie below the field's maximum and
    time ranges within the documents' time span. Components with no values to sample from are omitted.
    """
    terms = materialize(get_top_terms(documents, TERM_FIELDS, terms_per_field))
    term_counts = dict(terms.groupBy("field").count().collect())
    field_stats = documents.agg(
        *(F.max(field).alias(field) for field in RANGE_PROBABILITIES),
        epoch_micros(F.min(DOCUMENT_TIME_FIELD)).alias("earliest"),
        epoch_micros(F.max(DOCUMENT_TIME_FIELD)).alias("latest"),
    ).first()

    draws = RandomDraws(seed, "query_id")
    requests = documents.sparkSession.range(1, count + 1).toDF("query_id")
    fields = [field for field in TERM_FIELDS if field in term_counts]
    for field in fields:
        ranked_terms = terms.where(F.col("field") == field).select(
            "term_rank", F.col("term").alias(field)
        )
        rank = draws.below(term_counts[field], f"term {field}").cast("int") + 1
        requests = (
            requests.withColumn("term_rank", rank)
            .join(ranked_terms, "term_rank", "left")
            .drop("term_rank")
        )

    sort_keys = {
        field: (
            SORT_PROBABILITY,
            F.struct(
                F.lit(field).alias("field"), F.lit(descending).alias("descending")
            ),
        )
        for field, descending in SORT_KEYS.items()
    }
    facets = {
        field: (probability, F.lit(field))
        for field, probability in FACET_PROBABILITIES.items()
    }
    return requests.select(
        "query_id",
        _generate_clauses(draws, fields).alias("clauses"),
        _generate_filters(draws, field_stats).alias("filters"),
        F.when(draws.chance(FIELD_LIST_PROBABILITY, "field list"), F.lit(FIELD_LIST))
        .otherwise(F.array())
        .alias("fl"),
        _sample_options(draws, "facet", facets).alias("facet_fields"),
        F.lit(1).alias("mincount"),
        F.when(draws.chance(LONG_PAGE_PROBABILITY, "long page"), 20)
        .otherwise(10)
        .alias("page_rows"),
        F.when(draws.chance(SECOND_PAGE_PROBABILITY, "second page"), 10)
        .otherwise(0)
        .alias("page_start"),
        _sample_options(draws, "sort", sort_keys).alias("sort_keys"),
    )
