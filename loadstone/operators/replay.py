"""Replay mined queries: build a plan for live servers, or compute hit counts from a stored collection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.ordering import add_row_number
from loadstone.common.rows import compute_once, spread
from loadstone.common.scratch import materialize
from loadstone.functions.cells import parse_cell
from loadstone.functions.draws import RandomDraws
from loadstone.functions.text import strip
from loadstone.functions.times import (
    HOUR,
    bucket_start,
    epoch_micros,
    parse_iso_timestamp,
)
from loadstone.operators.hit_counting import count_hits_tiled
from loadstone.operators.keying import (
    EVERYTHING,
    build_term_clause,
    key_by_scan,
    assign_clause_keys,
)
from loadstone.operators.matching import all_names, bound, is_field_of_type
from loadstone.operators.phrases import is_phrase, match_phrases, extract_phrase_text
from loadstone.operators.query_mining import (
    DEFAULT_COLLECTION,
    parse_query_parameters,
    parse_sort_clauses,
)
from loadstone.schema import (
    DEFAULT_SEED,
    ARRAY_SUFFIX,
    SEARCH_FIELDS,
    TEXT_SUFFIXES,
    TIMESTAMP_SUFFIX,
    INTEGER_SUFFIXES,
)

SEARCH_PORT = 8984
# A term without a field can match any of these fields.
DEFAULT_FIELDS = [field for field in SEARCH_FIELDS if field.endswith(TEXT_SUFFIXES)]

_UNSUPPORTED = "unsupported"
_TERM_SUFFIXES = ("_s", ARRAY_SUFFIX, *TEXT_SUFFIXES, "_b")

_TERM_PATTERN = r"(?:\\.|[^\s\\^\"()~\[\]{}:])++"
_QUOTED_PATTERN = r'"(?:\\.|[^"\\])*+"(?:~[0-9]{1,9})?'
_OR_PATTERN = r"\s++(?:(?:OR|\|\|)\s++)?"
# One clause of a logged query and its trailing separator: ``[+-][field:]``, then ``[lo TO hi]``, ``term``,
# ``"a phrase"~slop`` or ``(term OR term ...)``, then an optional ``^boost``.
_CLAUSE_PATTERN = (
    rf"([+-]?)(?:(\w++|\*):)?(?:\[(\S+) TO (\S+)\]|({_TERM_PATTERN}|{_QUOTED_PATTERN}|\({_TERM_PATTERN}(?:{_OR_PATTERN}{_TERM_PATTERN})*+\)))"
    rf"(?:\^[0-9.]++)?(?:{_OR_PATTERN}|\z)"
)
_CLAUSE_PARTS = ("sign", "field", "lo", "hi", "term")
# Wildcards, and operators within a group.
_SPECIAL_SYNTAX_PATTERN = r"(?<!\\)(?:[*?]|[(\s](?:[-+!]|(?:AND|NOT|&&)\s))"
_OPERATOR_PATTERN = r"\A(?:[-+!]|(?:AND|OR|NOT|&&|\|\|)\z)"
# Local params that prefix a filter, such as ``{!cache=false}``, and their unclosed form in a truncated log line.
_LOCAL_PARAMS_PATTERN = r"^\{![^}]*\}"
_UNCLOSED_LOCAL_PARAMS_PATTERN = r"^\{![^}]*\z"


def plan_replay(
    queries: DataFrame,
    instances: DataFrame,
    collection: str = DEFAULT_COLLECTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign distinct queries a random 1-based ``send_order``, a random running ``host`` and a ``url``."""
    running = instances.where(
        (F.col("instance_state") == "running") & F.col("host").isNotNull()
    )
    servers = add_row_number(
        running.select("host").distinct(), ["host"], "server_no", start=0
    )
    draws = RandomDraws(seed, "query_text")
    shuffled = add_row_number(
        queries, [draws.bits("order"), "query_text"], "send_order"
    )
    assigned = shuffled.withColumn(
        "server_no", draws.below(max(servers.count(), 1), "server")
    )
    url = F.concat(
        F.lit("http://"),
        "host",
        F.lit(f":{SEARCH_PORT}/search/{collection}/select?"),
        "query_text",
    )
    return lookup(assigned, servers, ["server_no"]).select(
        "query_text", "send_order", "host", url.alias("url")
    )


def _parse_range_bound(text: Column, field: Column, columns: Sequence[str]) -> Column:
    """Parse a range endpoint for ``matching.bound``. Return null for ``*`` or unparseable text."""
    timestamp = parse_iso_timestamp(F.substring_index(text, "/HOUR", 1))
    micros = epoch_micros(
        F.when(text.endswith("/HOUR"), bucket_start(timestamp, HOUR)).when(
            text.endswith("Z"), timestamp
        )
    )
    is_timestamp = is_field_of_type(field, TIMESTAMP_SUFFIX, columns)
    is_integer = is_field_of_type(field, INTEGER_SUFFIXES, columns)
    return F.when(is_timestamp, micros).when(is_integer, parse_cell(text, "bigint"))


def _parse_logged_clauses(
    parameters: DataFrame, columns: Sequence[str], term_fields: Sequence[str]
) -> DataFrame:
    """Return one row per clause of each ``q`` and ``fq``, with its ``terms``, ``bound`` or ``problem``."""
    text = strip(F.regexp_replace("param_value", _LOCAL_PARAMS_PATTERN, ""))
    search_params = parameters.where(F.col("param_name").isin("q", "fq") & (text != ""))
    is_flat = F.regexp_replace(text, _CLAUSE_PATTERN, "") == ""
    clause_text = F.explode_outer(
        F.when(is_flat, F.regexp_extract_all(text, F.lit(_CLAUSE_PATTERN), 0))
    ).alias("clause")
    parts = {
        name: F.regexp_extract("clause", _CLAUSE_PATTERN, group)
        for group, name in enumerate(_CLAUSE_PARTS, 1)
    }
    sign, field, lo, hi, term, lower_bound, upper_bound = map(
        F.col, (*_CLAUSE_PARTS, "first", "last")
    )
    clauses = (
        search_params.select(
            "query_id",
            "param_no",
            text.rlike(_UNCLOSED_LOCAL_PARAMS_PATTERN).alias("unclosed"),
            clause_text,
        )
        .transform(compute_once, **parts)
        .transform(
            compute_once,
            first=_parse_range_bound(lo, field, columns),
            last=_parse_range_bound(hi, field, columns),
        )
    )

    is_match_all = (field == "*") & (term == "*")
    is_exists_query = (term == "*") | ((lo == "*") & (hi == "*"))
    is_range = ((lo == "*") | lower_bound.isNotNull()) & (
        (hi == "*") | upper_bound.isNotNull()
    )
    is_unfielded = field == ""
    is_searchable = F.when(is_unfielded, ~term.rlike(_OPERATOR_PATTERN)).otherwise(
        field.isin(list(term_fields))
    )
    is_term = (
        (term != "")
        & (is_phrase(term) | ~term.rlike(_SPECIAL_SYNTAX_PATTERN))
        & is_searchable
    )
    problem = (
        F.when(F.col("unclosed"), "unclosed_settings")
        .when(F.col("clause").isNull() | (is_unfielded & ~is_term), _UNSUPPORTED)
        .when(~(is_match_all | is_unfielded | field.isin(columns)), "unknown_field")
        .when(
            ~(is_exists_query | is_range | is_term)
            | ((sign == "-") & (is_match_all | ~is_exists_query)),
            _UNSUPPORTED,
        )
    )
    # In an exact-match field, quotes only delimit the value and don't make it a phrase query.
    quoted_term = F.when(
        is_unfielded | is_field_of_type(field, TEXT_SUFFIXES, columns), term
    ).otherwise(extract_phrase_text(term))
    unquoted_terms = F.regexp_extract_all(
        term, F.lit(f"({_TERM_PATTERN})(?:{_OR_PATTERN})?"), 1
    )
    escaped_values = F.when(is_phrase(term), F.array(quoted_term)).otherwise(
        unquoted_terms
    )
    values = F.transform(
        escaped_values, lambda value: F.regexp_replace(value, r"\\(.)", "$1")
    )
    fields = F.when(is_unfielded, F.lit(DEFAULT_FIELDS)).otherwise(F.array(field))
    terms = F.flatten(
        F.transform(
            fields,
            lambda name: build_term_clause(name, values, [*term_fields, EVERYTHING]),
        )
    )
    return clauses.select(
        "query_id",
        "param_no",
        "sign",
        F.when(is_match_all | is_term, terms).alias("terms"),
        F.when(
            ~is_match_all & (is_exists_query | is_range),
            bound(field, sign != "-", lower_bound, upper_bound),
        ).alias("bound"),
        problem.alias("problem"),
    )


def _translate_to_searches(
    parameters: DataFrame, columns: Sequence[str], term_fields: Sequence[str]
) -> DataFrame:
    """Translate the parameters of each ``query_id`` into ``clauses`` and ``bounds``, or report its ``problem``."""
    is_optional = F.col("sign") == ""
    per_parameter = (
        _parse_logged_clauses(parameters, columns, term_fields)
        .groupBy("query_id", "param_no")
        .agg(
            F.collect_list(F.struct("sign", "terms", "bound")).alias("clauses"),
            F.when(F.count_if(F.col("sign") == "+") == 0, F.count_if(is_optional))
            .otherwise(0)
            .alias("choices"),
            F.min("problem").alias("problem"),
        )
    )
    invalid_sorts = (
        parse_sort_clauses(parameters)
        .where(~F.col("valid"))
        .select("query_id", F.lit("bad_sort").alias("problem"))
    )

    def build_entries(clauses: Column, required: bool) -> Column:
        attributes = F.lit(required).alias("required"), F.lit(1.0).alias("boost")
        return F.transform(
            F.array_compact(clauses),
            lambda clause: F.struct(clause.alias("clause"), *attributes),
        )

    # Optional (unsigned) clauses affect matching only if no clause is required; a single one is then effectively required.
    required_clauses = F.filter(
        "clauses", lambda clause: (clause["sign"] != "") | (F.col("choices") == 1)
    )
    or_group = F.when(
        F.col("choices") > 1,
        F.filter("clauses", lambda clause: clause["sign"] == "")["terms"],
    )
    mixed_types_problem = F.when(F.bool_or(F.exists(or_group, F.isnull)), _UNSUPPORTED)
    per_query = (
        per_parameter.unionByName(invalid_sorts, allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            F.flatten(F.collect_list(required_clauses)).alias("binding"),
            F.collect_list(or_group).alias("lists"),
            F.coalesce(F.min("problem"), mixed_types_problem).alias("problem"),
        )
    )
    # The first OR group stays a list of optional clauses. Each other group becomes one required clause of all its terms.
    first_group = F.flatten(F.slice("lists", 1, 1))
    other_groups = F.transform(F.slice("lists", 2, F.size("lists")), F.flatten)
    clauses = F.concat(
        build_entries(F.concat("binding.terms", other_groups), True),
        build_entries(first_group, False),
    )
    bounds = F.sort_array(F.array_distinct(F.array_compact("binding.bound")))
    return per_query.select(
        "query_id", "problem", clauses.alias("clauses"), bounds.alias("bounds")
    )


def _with_required_keys(searches: DataFrame, terms: DataFrame) -> DataFrame:
    """Materialize each search's required key sets as ``needs``, sorted by ascending total document frequency.

    There is one key set per required clause and one for all optional clauses combined.
    ``terms`` holds single-term clauses with their ``key`` and ``doc_freq``.
    """
    entries = searches.select(
        "query_id", "bounds", F.posexplode_outer("clauses").alias("clause_no", "entry")
    )
    key_set_no = (
        F.when(F.col("entry.required"), F.col("clause_no"))
        .when(~F.col("entry.required"), -1)
        .alias("need_no")
    )
    query_terms = entries.select(
        "query_id", "bounds", key_set_no, F.explode_outer("entry.clause").alias("term")
    )
    keyed = lookup(
        query_terms.withColumn("clause", F.array("term")),
        materialize_with_size(terms),
        ["clause"],
    )
    key_set = F.struct(
        F.sum("doc_freq"), F.sort_array(F.collect_set("key")).alias("keys")
    ).alias("need")
    per_key_set = keyed.groupBy("query_id", "bounds", "need_no").agg(key_set)
    sorted_key_sets = F.sort_array(
        F.collect_list(F.when(F.isnotnull("need_no"), F.col("need")))
    )["keys"]
    return materialize(
        per_key_set.groupBy("query_id", "bounds").agg(sorted_key_sets.alias("needs"))
    )


def _count_hits(
    searches: DataFrame, documents: DataFrame, term_fields: Sequence[str]
) -> DataFrame:
    """Count hits per search, reading only the referenced fields."""
    terms = F.flatten("clauses.clause")
    phrases = F.filter(
        terms,
        lambda term: is_phrase(term["term"])
        & is_field_of_type(term["field"], TEXT_SUFFIXES, term_fields),
    )
    referenced_fields = searches.agg(
        all_names("bounds.field"),
        all_names(terms["field"]),
        all_names(phrases["field"]),
    )
    range_fields, searched_fields, phrase_fields = referenced_fields.first()
    # Assign one key per term. Keying by term list would give a common term one key for every list it appears in.
    single_term_clauses = F.transform(
        terms, lambda term: F.struct(F.array(term).alias("clause"))
    )
    clauses = assign_clause_keys(searches.select(single_term_clauses.alias("clauses")))
    keyed = key_by_scan(
        clauses,
        documents,
        range_fields,
        [field for field in term_fields if field in searched_fields] or ["id"],
    )
    if phrase_fields:
        keyed = keyed.with_matches(
            match_phrases(
                clauses.select("key", F.inline("clause")), documents, phrase_fields
            )
        )
    return count_hits_tiled(
        _with_required_keys(searches, keyed.clauses), keyed.documents, range_fields
    )


def replay_queries(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Run distinct mined queries against documents and return ``status``, ``num_found``, ``zero_results`` and ``error``.

    Supports the flat syntax logged by load tests: lists of ``field:term``, ``field:(term OR term)``,
    ``field:"a phrase"~slop`` and ``field:[lo TO hi]``. Terms without a field search ``DEFAULT_FIELDS``. The status
    is ``ok`` on success, ``error`` if a server would reject the query (``bad_sort``, ``unknown_field`` or
    ``unclosed_settings``), or ``unanswered`` for unsupported syntax such as wildcards and ``AND``.
    """
    term_fields = [
        "id",
        *(name for name in documents.columns if name.endswith(_TERM_SUFFIXES)),
    ]
    queries_with_id = materialize(
        queries.withColumn("query_id", F.monotonically_increasing_id())
    )
    parameters = parse_query_parameters(spread(queries_with_id)).drop("query_text")
    parsed = materialize(
        queries_with_id.join(
            _translate_to_searches(parameters, documents.columns, term_fields),
            "query_id",
            "left",
        )
    )

    problem = F.col("problem")
    bounds = F.coalesce("bounds", F.array()).alias("bounds")
    searches = parsed.where(problem.isNull()).select("query_id", "clauses", bounds)
    results = parsed.join(
        _count_hits(searches, documents, term_fields), "query_id", "left"
    )

    hit_count = F.when(problem.isNull(), F.zeroifnull("num_found"))
    return results.select(
        "query_text",
        F.when(problem.isNull(), "ok")
        .when(problem == _UNSUPPORTED, "unanswered")
        .otherwise("error")
        .alias("status"),
        hit_count.alias("num_found"),
        hit_count.eqNullSafe(0).alias("zero_results"),
        F.nullif(problem, F.lit(_UNSUPPORTED)).alias("error"),
    )
