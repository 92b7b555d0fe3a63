"""DuckDB SQL fragments shared by the query modules."""

from loadstone.operators.latency import QUANTILES
from loadstone.schema import LINE_FIELDS, get_field_type

WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"

_CELL_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "float": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "timestamp_ntz": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z",
}


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def tokens(text: str) -> str:
    """Return SQL that splits text into lowercase tokens; null input yields an empty list."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def bucket(time: str, seconds: int | str) -> str:
    """Return SQL that floors a timestamp to a multiple of ``seconds`` since the Unix epoch."""
    return f"time_bucket(to_seconds({seconds}), {time}, TIMESTAMP '1970-01-01')"


def rate_per_second(count: str, first: str, last: str) -> str:
    """Return SQL for ``count`` per second between two timestamps, or 0 if the duration is not positive."""
    return f"CASE WHEN {last} > {first} THEN {count} * 1e6 / (epoch_us({last}) - epoch_us({first})) ELSE 0 END"


def parse_cell(text: str, data_type: str) -> str:
    """Return SQL that strictly parses a cell as ``data_type``; empty or invalid values yield null."""
    if data_type == "string":
        return f"nullif({text}, '')"
    cast_expr = f"try_cast({text} AS {data_type.removesuffix('_ntz')})"
    finite_check = (
        f" AND isfinite({cast_expr})" if data_type in ("float", "double") else ""
    )
    return f"CASE WHEN regexp_full_match({text}, '{_CELL_PATTERNS[data_type]}'){finite_check} THEN {cast_expr} END"


_TYPED_CELLS = ", ".join(
    f"{parse_cell(f'cells[{position}]', get_field_type(name))} AS {name}"
    for position, name in enumerate(LINE_FIELDS, 1)
)
TYPED_LINES_CTE = f"typed AS (SELECT *, {_TYPED_CELLS} FROM (SELECT *, string_split(line, chr(9)) AS cells FROM doc_lines))"

TERM_OCCURRENCES_CTE = f"""occurrences AS (
    SELECT id, 'string1_s' AS field, string1_s AS term FROM indexed_docs WHERE string1_s IS NOT NULL
    UNION ALL SELECT id, 'string2_s', string2_s FROM indexed_docs WHERE string2_s IS NOT NULL
    UNION ALL SELECT id, 'boolean1_b', boolean1_b::VARCHAR FROM indexed_docs WHERE boolean1_b IS NOT NULL
    UNION ALL SELECT id, 'text1_txt_en', unnest({tokens("text1_txt_en")}) FROM indexed_docs
    UNION ALL SELECT id, 'text3_txt_en', unnest({tokens("text3_txt_en")}) FROM indexed_docs
)"""

POSTINGS_CTE = f"""{TERM_OCCURRENCES_CTE},
postings AS (
    SELECT field, term, id, count(*)::INT AS tf,
           (sum(count(*)) OVER (PARTITION BY field, id))::INT AS field_len,
           count(*) OVER (PARTITION BY field, term) AS doc_freq
    FROM occurrences GROUP BY field, term, id
)"""


def select_xml_file(file_name: str) -> str:
    """Return SQL that selects a config file's contents as ``xml``, with XML comments stripped."""
    return f"""SELECT regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '(?s)<!--.*?-->', '', 'g') AS xml
    FROM conf_lines WHERE file_name = '{file_name}'"""


WORD_LISTS_CTE = rf"""entries AS (
    SELECT file_name, line_no, regexp_extract(file_name, '_(.*)\.txt$', 1) AS lang,
           lower({trim_whitespace("line")}) AS entry
    FROM conf_lines WHERE entry <> '' AND NOT starts_with(entry, '#')
),
articles AS (SELECT lang, entry AS token FROM entries WHERE starts_with(file_name, 'contractions_')),
stop_words AS (
    SELECT lang, unnest(string_split_regex(split_part(entry, '|', 1), '{WHITESPACE_PATTERN}+')) AS token
    FROM entries WHERE regexp_matches(file_name, '^(stopwords|hyphenations)_')
),
synonym_sides AS (
    SELECT unnest(regexp_extract_all(split_part(entry, '=>', 1), '[^,\s]+')) AS token,
           regexp_replace(entry, '^.*?=>', '') AS targets
    FROM entries WHERE file_name = 'synonyms.txt'
),
synonyms AS (SELECT DISTINCT token, unnest(regexp_extract_all(targets, '[^,\s]+')) AS synonym FROM synonym_sides),
protected AS (SELECT DISTINCT entry AS token, true AS is_protected FROM entries WHERE file_name = 'protwords.txt'),
stems AS (
    SELECT lang, split_part(entry, chr(9), 1) AS token, arg_min(split_part(entry, chr(9), 2), line_no) AS listed_stem
    FROM entries WHERE starts_with(file_name, 'stemdict_') AND len(string_split(entry, chr(9))) = 2 GROUP BY ALL
)"""

LOG_LINES_CTE = r"""laid_out AS (
    SELECT *, unnest(regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}) '
            || '\[([^\]]*)\] ([A-Z]+) +([^ ]+)(?: .*?)?? - (.*)',
        ['time_text', 'thread_name', 'log_level', 'logger', 'message']
    ))
    FROM server_logs
),
log_lines AS (SELECT *, try_cast(replace(time_text, ',', '.') AS TIMESTAMP) AS logged_at FROM laid_out)"""

MINED_QUERIES_CTE = rf"""judged AS (
    SELECT host, trim(regexp_replace(line, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS text,
           regexp_extract(text, 'params=\{{(.*)\}}', 1) AS params,
           CASE WHEN NOT (starts_with(file_name, 'search.') AND regexp_matches(file_name, '\.log(\.gz)?$'))
               THEN 'other_file'
                WHEN text = '' THEN 'blank'
                WHEN NOT contains(text, ' path=/select ') THEN 'not_select'
                WHEN contains(text, 'distrib=false') THEN 'shard_request'
                WHEN NOT contains(text, ' [perf_') THEN 'other_collection'
                WHEN contains(text, ' hits=0 ') THEN 'no_hits'
                WHEN NOT contains(text, 'params={{') THEN 'no_params'
                WHEN NOT regexp_matches(text, 'params=\{{.*\}}') THEN 'unclosed'
                WHEN contains(params, '*:*') OR contains(params, 'attr_collection_:*') THEN 'match_all'
                WHEN trim(params, ' ') = '' THEN 'empty' ELSE 'kept' END AS verdict
    FROM server_logs
),
mined AS (
    SELECT host, array_to_string(list_transform(
        regexp_extract_all(trim(params, ' '), '.'), lambda c: if(contains('<>"{{}}\^~#|', c), '%' || hex(c), c)
    ), '') AS query_text
    FROM judged WHERE verdict = 'kept'
)"""

LOAD_READINGS_CTE = """readings AS (
    SELECT DISTINCT event_id, host, event_timestamp, midterm FROM monitor_events
    WHERE collectd_type = 'load' AND host IS NOT NULL AND event_timestamp IS NOT NULL AND isfinite(midterm)
)"""

PANEL_READINGS_CTE = f"""panel_readings AS (
    SELECT DISTINCT event_id, event_timestamp, collectd_type AS panel, host,
           CASE panel WHEN 'load' THEN midterm WHEN 'memory' THEN metric_value
                      WHEN 'disk_time' THEN disk_write END AS reading,
           {bucket("event_timestamp", "CASE panel WHEN 'load' THEN 5 WHEN 'memory' THEN 10 ELSE 1 END")} AS bucket_start
    FROM monitor_events WHERE host IS NOT NULL AND event_timestamp IS NOT NULL AND isfinite(reading)
)"""

TIMER_STATISTICS = f"""count(*) AS samples, min(ms) AS min_ms, max(ms) AS max_ms, avg(ms) AS mean_ms,
    coalesce(stddev_samp(ms), 0) AS stddev_ms,
    {", ".join(f"quantile_cont(ms, {quantile}) AS {name}_ms" for name, quantile in QUANTILES.items())}"""

IS_SLOW = """(NOT isnan(round_trip_ms)
    AND if(run_mode = 'replay', floor(round_trip_ms) > 1500 AND NOT failed, floor(round_trip_ms) > 150))"""
