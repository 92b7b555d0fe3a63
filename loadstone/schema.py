"""Field names and schemas of the data that the jobs read and write.

A document field's type is determined by its name suffix. All timestamps are ``timestamp_ntz`` values in UTC.
"""

from collections.abc import Iterable

DEFAULT_SEED = 5150

# Name suffix -> Spark type.
SUFFIX_TYPES = {
    "_i": "int",
    "_l": "bigint",
    "_f": "float",
    "_d": "double",
    "_tdt": "timestamp_ntz",
    "_s": "string",
    "_ss": "array<string>",
    "_b": "boolean",
    "_txt": "string",
    "_txt_en": "string",
}
TEXT_SUFFIXES = ("_txt", "_txt_en")
INTEGER_SUFFIXES = ("_i", "_l")
FLOAT_SUFFIXES = ("_f", "_d")
TIMESTAMP_SUFFIX = "_tdt"
ARRAY_SUFFIX = "_ss"

_UNSUFFIXED_TYPES = {"id": "string", "random_bucket": "float"}

# The fields of a benchmark document, in file order.
DOCUMENT_FIELDS = (
    "integer1_i",
    "integer2_i",
    "long1_l",
    "long2_l",
    "float1_f",
    "float2_f",
    "double1_d",
    "double2_d",
    "timestamp1_tdt",
    "timestamp2_tdt",
    "string1_s",
    "string2_s",
    "string3_s",
    "boolean1_b",
    "boolean2_b",
    "text1_txt_en",
    "text2_txt_en",
    "text3_txt_en",
)
# The fields in each line of a document file.
LINE_FIELDS = ("id", *DOCUMENT_FIELDS, "random_bucket")
# The fields that a bulk load keeps, besides the id.
LOAD_FIELDS = tuple(
    f for f in DOCUMENT_FIELDS if f not in ("string3_s", "boolean2_b", "text2_txt_en")
)
# Fields with a term dictionary, searchable fields, and facetable fields.
TERM_FIELDS = ("string1_s", "string2_s", "text1_txt_en", "text3_txt_en")
SEARCH_FIELDS = (*TERM_FIELDS, "boolean1_b")
FACET_FIELDS = ("string1_s", "string2_s", "integer1_i")

# The unique key of a stored document. Only time-partitioned collections have ``period_start``.
DOCUMENT_KEY = ("id", "period_start")
DOCUMENT_TIME_FIELD = "timestamp1_tdt"
INGEST_TIME_FIELD = "indexed_at_tdt"

# Keys that identify a line in a text file and a node's log file.
LINE_KEY = ("file_name", "line_no")
LOG_FILE_KEY = ("host", "port", "file_name")

LINE_SCHEMA = "file_name string, line_no bigint, line string"
LOG_LINE_SCHEMA = f"host string, port int, {LINE_SCHEMA}"
FILTERS_TYPE = "array<struct<field: string, op: string, lo: string, hi: string>>"
REQUEST_SCHEMA = f"""
    query_id bigint,
    clauses array<struct<field: string, term: string, required: boolean, boost: double>>,
    filters {FILTERS_TYPE},
    fl array<string>, facet_fields array<string>, mincount int, page_rows int, page_start int,
    sort_keys array<struct<field: string, descending: boolean>>
"""
SAMPLE_SCHEMA = """
    run_id bigint, run_mode string, thread_no int, sent_at timestamp_ntz, server_node string,
    query_id bigint, query_text string, round_trip_ms double, failed boolean,
    qtime_ms int, num_found bigint
"""
EVENT_SCHEMA = """
    event_id bigint, event_timestamp timestamp_ntz, host string,
    collectd_type string, type_instance string,
    shortterm double, midterm double, longterm double, metric_value double,
    disk_write double, rx double, tx double, log_level string, message string
"""


def get_type_suffix(field: str) -> str | None:
    """Return the type suffix of ``field``, if any."""
    return next((suffix for suffix in SUFFIX_TYPES if field.endswith(suffix)), None)


def get_field_type(field: str) -> str | None:
    """Return the Spark type inferred from the field name, if any."""
    return _UNSUFFIXED_TYPES.get(field) or SUFFIX_TYPES.get(get_type_suffix(field))


def get_key_columns(columns: Iterable[str]) -> list[str]:
    """Return the document key columns present in ``columns``."""
    return [name for name in DOCUMENT_KEY if name in columns]


def is_text_field(field: str) -> bool:
    """Return whether ``field`` is tokenized for search rather than matched exactly."""
    return field.endswith(TEXT_SUFFIXES)


def build_ddl_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema for ``fields``; fields of unknown type default to string."""
    return ", ".join(
        f"`{field}` {get_field_type(field) or 'string'}" for field in fields
    )
