"""Mine server logs for the queries that users sent to a collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import compute_once
from loadstone.common.scratch import materialize
from loadstone.functions.text import substring_after, squeeze, strip
from loadstone.functions.urls import decode_leniently, escape_unsafe
from loadstone.operators.latency import compute_exact_quantiles

DEFAULT_COLLECTION = "perf"
# File name pattern of the query logs, for readers that select by glob.
QUERY_LOG_GLOB = "search.{log,log.gz,*.log,*.log.gz}"
# Transport-level parameters added by clients; they don't describe the search.
TRANSPORT_PARAMETERS = ("_stateVer_", "version", "wt")

_SEARCH_PATH_MARKER = "path=/select"
_SHARD_REQUEST_MARKER = "distrib=false"
_PARAMETERS_START = "params={"
# Matches the end of a successful search's log line, capturing core, parameters, hit count and query time in ms.
_SUCCESSFUL_SEARCH_PATTERN = r"(?s) \[([^ ]*)\] webapp=[^ ]* path=/select params=\{(.*)\} hits=([0-9]{1,9}) status=0 QTime=([0-9]{1,9})\z"
_FIELD_PATTERN = r"(?<!\w)([A-Za-z]\w*+):"


def _is_query_log() -> Column:
    name = F.col("file_name")
    return name.startswith("search.") & (
        name.endswith(".log") | name.endswith(".log.gz")
    )


def _with_parameters(lines: DataFrame) -> DataFrame:
    """Normalise candidate search lines and extract ``parameters``, from the first ``params={`` to the last ``}``."""
    line = F.col("line")
    is_candidate = line.contains(_SEARCH_PATH_MARKER)
    normalized = compute_once(
        lines, line=strip(F.when(is_candidate, squeeze(line)).otherwise(line))
    )
    return compute_once(
        normalized,
        parameters=F.when(
            is_candidate, F.regexp_extract(line, r"(?s)params=\{(.*)\}", 1)
        ),
    )


def _classify_line(collection: str) -> Column:
    line = F.col("line")
    parameters = F.col("parameters")
    return (
        F.when(line == "", "blank")
        .when(~line.contains(f" {_SEARCH_PATH_MARKER} "), "not_select")
        .when(line.contains(_SHARD_REQUEST_MARKER), "shard_request")
        .when(~line.contains(f" [{collection}_"), "other_collection")
        .when(line.contains(" hits=0 "), "no_hits")
        .when(~line.contains(_PARAMETERS_START), "no_params")
        .when((parameters == "") & ~line.contains(_PARAMETERS_START + "}"), "unclosed")
        .when(
            parameters.contains("*:*") | parameters.contains("attr_collection_:*"),
            "match_all",
        )
        .when(F.trim(parameters) == "", "empty")
        .otherwise("kept")
    )


def compute_mining_funnel(
    lines: DataFrame, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Count each host's lines by the first filter rule that rejects them, or as ``kept`` if none does."""
    category = F.when(_is_query_log(), _classify_line(collection)).otherwise(
        "other_file"
    )
    return (
        _with_parameters(lines)
        .groupBy("host", category.alias("verdict"))
        .agg(F.count("*").alias("n_lines"))
    )


def extract_queries(
    lines: DataFrame, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Replace ``line`` with its escaped ``query_text``, dropping lines without a query.

    Keeps only client searches of ``collection``, excluding inter-shard requests, zero-hit searches
    and match-all queries. Also supports streaming DataFrames.
    """
    line = F.col("line")
    # Prefilter with whitespace-independent checks so that most lines skip the regular expressions.
    is_candidate = (
        line.contains(_SEARCH_PATH_MARKER)
        & line.contains(f"[{collection}_")
        & ~line.contains(_SHARD_REQUEST_MARKER)
    )
    query_lines = _with_parameters(lines.where(is_candidate)).where(
        _classify_line(collection) == "kept"
    )
    return query_lines.withColumn(
        "query_text", escape_unsafe(F.trim("parameters"))
    ).drop("line", "parameters")


def extract_logged_queries(
    lines: DataFrame, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Apply ``extract_queries`` to lines from the current and rotated search logs."""
    return extract_queries(lines.where(_is_query_log()), collection)


def extract_distinct_queries(
    lines: DataFrame, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Return the distinct ``query_text`` values in the search logs."""
    return extract_logged_queries(lines, collection).select("query_text").distinct()


def format_corpus_line(collection: str) -> Column:
    """Format ``query_no`` and ``query_text`` as the minimal log line that ``extract_queries`` accepts."""
    prefix = F.lit(f" [{collection}_ path=/select {_PARAMETERS_START}")
    return F.concat(F.col("query_no").cast("string"), prefix, "query_text", F.lit("}"))


def parse_query_parameters(queries: DataFrame) -> DataFrame:
    """Split each ``query_text`` into decoded ``param_name`` and ``param_value``, numbered by ``param_no``.

    Repeated parameters are preserved. Transport parameters are dropped, leaving gaps in ``param_no``.
    """
    non_empty_pairs = F.array_remove(F.split("query_text", "&"), "")
    exploded = queries.select("*", F.posexplode(non_empty_pairs).alias("pos", "piece"))
    decoded = compute_once(
        exploded,
        param_name=decode_leniently(F.substring_index("piece", "=", 1)),
        param_value=decode_leniently(substring_after(F.col("piece"), "=")),
    )
    search_parameters = decoded.where(~F.col("param_name").isin(*TRANSPORT_PARAMETERS))
    return search_parameters.select(
        *queries.columns,
        (F.col("pos") + 1).alias("param_no"),
        "param_name",
        "param_value",
    )


def parse_sort_clauses(parameters: DataFrame) -> DataFrame:
    """Split the ``sort`` parameters on commas; a clause is valid if its second token is ``asc`` or ``desc``."""
    sort_parameters = parameters.where(F.col("param_name") == "sort")
    clauses = sort_parameters.select(
        "*", F.posexplode(F.split("param_value", ",")).alias("pos", "piece")
    )
    tokens = F.split(F.trim("piece"), " ")
    is_valid = F.get(tokens, 1).isin("asc", "desc").eqNullSafe(True)
    return clauses.select(
        *parameters.drop("param_name", "param_value").columns,
        (F.col("pos") + 1).alias("clause_no"),
        F.trim("piece").alias("clause_text"),
        is_valid.alias("valid"),
        F.when(is_valid, F.get(tokens, 0)).alias("sort_field"),
        F.when(is_valid, F.get(tokens, 1)).alias("direction"),
    )


def _extract_field_names(parameters: Column, name: str) -> Column:
    """Return the distinct fields in the decoded values of parameter ``name``, as a sorted, comma-separated string."""
    matching_pairs = F.filter(
        F.split(parameters, "&"),
        lambda pair: decode_leniently(F.substring_index(pair, "=", 1)) == name,
    )
    values = F.array_join(
        F.transform(
            matching_pairs, lambda pair: decode_leniently(substring_after(pair, "="))
        ),
        " ",
    )
    return F.array_join(
        F.sort_array(
            F.array_distinct(F.regexp_extract_all(values, F.lit(_FIELD_PATTERN), 1))
        ),
        ",",
    )


def summarize_search_costs(lines: DataFrame) -> DataFrame:
    """Aggregate successful client searches by collection, query fields and filter fields.

    Returns the request count, the zero-result count, and the total, maximum and exact p95 server-side query time.
    """
    line = F.col("line")
    group_keys = ["collection_name", "query_fields", "filter_fields"]
    candidates = lines.where(
        _is_query_log()
        & line.contains(_SEARCH_PATH_MARKER)
        & ~line.contains(_SHARD_REQUEST_MARKER)
    )
    requests = compute_once(
        candidates,
        request=F.regexp_extract(strip(squeeze(line)), _SUCCESSFUL_SEARCH_PATTERN, 0),
    )
    core, parameters, hits, qtime = (
        F.regexp_extract("request", _SUCCESSFUL_SEARCH_PATTERN, group)
        for group in range(1, 5)
    )
    parsed = compute_once(
        requests.where(F.col("request") != ""), parameters=parameters
    ).select(
        F.regexp_replace(core, r"(?s)\A(.*)_shard.*", "$1").alias("collection_name"),
        _extract_field_names(F.col("parameters"), "q").alias("query_fields"),
        _extract_field_names(F.col("parameters"), "fq").alias("filter_fields"),
        hits.cast("bigint").alias("hits"),
        qtime.cast("bigint").alias("qtime"),
    )
    parsed = materialize(parsed)
    totals = parsed.groupBy(group_keys).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("hits") == 0).alias("zero_results"),
        F.sum("qtime").alias("total_qtime_ms"),
        F.max("qtime").alias("max_qtime_ms"),
    )
    return totals.join(
        compute_exact_quantiles(parsed, group_keys, "qtime", {"p95_qtime_ms": 0.95}),
        group_keys,
    )
