"""Search, parse and mine ``server_logs``. The SQL omits randomly ordered or randomly assigned columns."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.common.rows import spread
from loadstone.common.scratch import create_scratch_folder
from loadstone.operators import log_events, query_mining
from loadstone.operators.replay import replay_queries
from loadstone.plans.query_runs import write_replay_corpus, write_replay_plan
from loadstone.queries import sql_fragments as sql
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table

# Matches exceptions and requests that took one second or longer.
ERROR_OR_SLOW_PATTERN = "Exception|QTime=[0-9]{4}"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "server_logs"))


def grep_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exceptions and slow requests in the current log of every node."""
    return log_events.grep(
        read_table(spark, data_dir, "server_logs"), ERROR_OR_SLOW_PATTERN
    )


GREP_LOGS_SQL = f"""
SELECT host, port, line_no, line FROM server_logs
WHERE file_name = 'search.log' AND regexp_matches(line, '{ERROR_OR_SLOW_PATTERN}')
"""


def parse_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all logs into events and count each event's continuation lines, such as stack traces."""
    return log_events.parse_events(_lines(spark, data_dir))


PARSE_LOG_EVENTS_SQL = f"""
WITH {sql.LOG_LINES_CTE}
SELECT host, port, file_name, line_no, logged_at, thread_name, log_level, logger, message,
       coalesce(lead(place) OVER (PARTITION BY host, port, file_name ORDER BY line_no), file_lines + 1) - place - 1
           AS extra_lines
FROM (
    SELECT *, row_number() OVER (PARTITION BY host, port, file_name ORDER BY line_no) AS place,
           count(*) OVER (PARTITION BY host, port, file_name) AS file_lines
    FROM log_lines
)
WHERE logged_at IS NOT NULL
"""


def log_line_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each mining rule and the lines retained, per host."""
    return query_mining.compute_mining_funnel(_lines(spark, data_dir))


LOG_LINE_FUNNEL_SQL = f"WITH {sql.MINED_QUERIES_CTE} SELECT host, verdict, count(*) AS n_lines FROM judged GROUP BY ALL"


def replay_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct queries that clients sent to ``perf`` as a replay corpus and read it back."""
    return write_replay_corpus(
        _lines(spark, data_dir), f"{create_scratch_folder(spark)}/corpus"
    )


REPLAY_CORPUS_BUILD_SQL = f"""
WITH {sql.MINED_QUERIES_CTE}
SELECT query_text, row_number() OVER (ORDER BY query_text) - 1 AS query_no FROM mined GROUP BY query_text
"""


def replay_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize the order of the mined queries and assign each a running server and URL."""
    instances_df = read_table(spark, data_dir, "cloud_instances")
    return write_replay_plan(
        _lines(spark, data_dir),
        instances_df,
        Table(spark, create_scratch_folder(spark)),
    )


REPLAY_REQUEST_PLAN_SQL = (
    f"WITH {sql.MINED_QUERIES_CTE} SELECT DISTINCT query_text FROM mined"
)


def logged_query_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mined queries against ``indexed_docs`` and return the hits or error for each."""
    documents_df = spread(read_table(spark, data_dir, "indexed_docs"))
    return replay_queries(
        query_mining.extract_distinct_queries(_lines(spark, data_dir)), documents_df
    )


def logged_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mined queries into URL-decoded parameters."""
    return query_mining.parse_query_parameters(
        query_mining.extract_distinct_queries(_lines(spark, data_dir))
    )


_PARAMETERS_CTE = f"""{sql.MINED_QUERIES_CTE},
pieces AS (
    SELECT query_text, generate_subscripts(found, 1)::INT AS param_no, replace(unnest(found), '+', ' ') AS piece
    FROM (SELECT DISTINCT query_text, regexp_extract_all(query_text, '[^&]+') AS found FROM mined)
),
parameters AS (
    SELECT query_text, param_no, url_decode(split_part(piece, '=', 1)) AS param_name,
           if(contains(piece, '='), url_decode(piece[strpos(piece, '=') + 1:]), NULL) AS param_value
    FROM pieces WHERE param_name NOT IN ('_stateVer_', 'version', 'wt')
)"""
LOGGED_QUERY_PARAMS_SQL = f"WITH {_PARAMETERS_CTE} SELECT * FROM parameters"


def logged_sort_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sort clauses of the mined queries and flag those that are invalid for replay."""
    return query_mining.parse_sort_clauses(logged_query_params(spark, data_dir))


LOGGED_SORT_CLAUSES_SQL = f"""
WITH {_PARAMETERS_CTE},
clauses AS (
    SELECT query_text, param_no, generate_subscripts(found, 1)::INT AS clause_no,
           trim(unnest(found), ' ') AS clause_text
    FROM (SELECT *, string_split(param_value, ',') AS found FROM parameters WHERE param_name = 'sort')
)
SELECT *, split_part(clause_text, ' ', 2) IN ('asc', 'desc') AS valid,
       if(valid, split_part(clause_text, ' ', 1), NULL) AS sort_field,
       if(valid, split_part(clause_text, ' ', 2), NULL) AS direction
FROM clauses
"""


def logged_query_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate server-side search cost by collection, query fields and filter fields."""
    return query_mining.summarize_search_costs(_lines(spark, data_dir))


def _param_fields_sql(param_name: str) -> str:
    return rf"""array_to_string(list_sort(list_distinct(flatten([
        [run[:-2] FOR run IN regexp_extract_all(url_decode(piece[strpos(piece, '=') + 1:]), '\w+:')
         IF regexp_matches(run, '^[A-Za-z]')]
        FOR piece IN pieces IF contains(piece, '=') AND url_decode(split_part(piece, '=', 1)) = '{param_name}'
    ]))), ',')"""


LOGGED_QUERY_COSTS_SQL = rf"""
WITH {sql.MINED_QUERIES_CTE},
requests AS (
    SELECT unnest(regexp_extract(
        text,
        ' \[([^ ]*)\] webapp=[^ ]* path=/select params=\{{(.*)\}} hits=(\d{{1,9}}) status=0 QTime=(\d{{1,9}})$',
        ['core', 'params', 'hits', 'qtime']
    ))
    FROM judged WHERE verdict <> 'other_file' AND NOT contains(text, 'distrib=false')
)
SELECT regexp_replace(core, '^(.*)_shard.*', '\1') AS collection_name,
       coalesce({_param_fields_sql("q")}, '') AS query_fields, coalesce({_param_fields_sql("fq")}, '') AS filter_fields,
       count(*) AS requests, count(*) FILTER (hits::INT = 0) AS zero_results, sum(qtime::INT) AS total_qtime_ms,
       max(qtime::INT) AS max_qtime_ms, quantile_cont(qtime::DOUBLE, 0.95) AS p95_qtime_ms
FROM (SELECT *, string_split(replace(params, '+', ' '), '&') AS pieces FROM requests WHERE qtime <> '')
GROUP BY 1, 2, 3
"""
