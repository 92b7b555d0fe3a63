"""Parse, validate, transform, serialise and send documents. The reference SQL omits run-dependent columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.rows import spread
from loadstone.common.scratch import create_scratch_folder
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.documents import parse_documents_with_diagnostics
from loadstone.operators.payloads import unpack_csv, unpack_json
from loadstone.operators.stages import (
    enforce_schema,
    run_stages,
    stamp_ingest_time,
    tag_with_source,
)
from loadstone.plans import document_files
from loadstone.queries import sql_fragments as sql
from loadstone.schema import DOCUMENT_FIELDS, INGEST_TIME_FIELD, LINE_FIELDS, LINE_KEY
from loadstone.sources.datasets import read_table
from loadstone.sources.endpoints import rehearsal_endpoint
from loadstone.sources.table import Table

_INVALID_CELL_CASES = ", ".join(
    f"CASE WHEN cells[{position}] <> '' AND {name} IS NULL THEN '{name}' END"
    for position, name in enumerate(LINE_FIELDS, 1)
)
_ISO_FORMAT = "'%Y-%m-%dT%H:%M:%S.%gZ'"


def read_typed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each cell according to its field name suffix, and count total and invalid cells per line."""
    parsed = parse_documents_with_diagnostics(read_table(spark, data_dir, "doc_lines"))
    return parsed.select(
        *LINE_KEY, *LINE_FIELDS, "n_cells", F.size("bad_fields").alias("bad_cells")
    )


READ_TYPED_DOCUMENTS_SQL = f"""
WITH {sql.TYPED_LINES_CTE}
SELECT * EXCLUDE (line, cells), len(cells)::INT AS n_cells, list_count([{_INVALID_CELL_CASES}])::INT AS bad_cells FROM typed
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate the lines, write the valid ones, and return the quarantined ones with a rejection reason."""
    folder = create_scratch_folder(spark)
    accepted_table = Table(spark, f"{folder}/accepted")
    quarantine_table = Table(spark, f"{folder}/quarantine")
    document_files.quarantine_lines(
        read_table(spark, data_dir, "doc_lines"), accepted_table, quarantine_table
    )
    return quarantine_table.read()


QUARANTINE_BAD_LINES_SQL = f"""
WITH {sql.TYPED_LINES_CTE},
checked AS (SELECT *, coalesce({_INVALID_CELL_CASES}) AS first_invalid FROM typed)
SELECT file_name, line_no,
       CASE WHEN len(cells) <> 20 THEN 'cell_count' WHEN id IS NULL THEN 'no_id'
            WHEN first_invalid IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN first_invalid END AS bad_field, len(cells)::INT AS n_cells, line
FROM checked WHERE reason IS NOT NULL
"""


def export_documents_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as TSV files that the load jobs can read, and return selected cells from each line."""
    lines = document_files.export_documents(
        read_table(spark, data_dir, "indexed_docs"),
        f"{create_scratch_folder(spark)}/export",
    )
    cells = F.split("line", "\t")
    field_cols = {
        name: F.get(cells, position).alias(name)
        for position, name in enumerate(LINE_FIELDS)
    }
    return lines.select(
        field_cols["id"],
        F.size(cells).alias("n_cells"),
        *(
            field_cols[name]
            for name in (
                "long1_l",
                "timestamp2_tdt",
                "string3_s",
                "boolean2_b",
                "text1_txt_en",
            )
        ),
        field_cols["double1_d"].try_cast("double").alias("double1_d"),
    )


EXPORT_DOCUMENTS_TSV_SQL = rf"""
SELECT regexp_replace(id, '[\t\r\n]', ' ', 'g') AS id, 20 AS n_cells, concat(long1_l) AS long1_l,
       concat(strftime(timestamp2_tdt, {_ISO_FORMAT})) AS timestamp2_tdt,
       regexp_replace(concat(string3_s), '[\t\r\n]', ' ', 'g') AS string3_s, concat(boolean2_b) AS boolean2_b,
       regexp_replace(concat(text1_txt_en), '[\t\r\n]', ' ', 'g') AS text1_txt_en,
       CASE WHEN isfinite(double1_d) THEN double1_d END AS double1_d
FROM indexed_docs
"""


def bulk_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all lines into 12 evenly sized files and return each line with its output file."""
    copied = document_files.copy_lines(
        read_table(spark, data_dir, "doc_lines"), f"{create_scratch_folder(spark)}/copy"
    )
    return copied.select("line", F.col("file_name").alias("out_file"))


BULK_COPY_SQL = "SELECT line FROM doc_lines"


def document_stage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection through three stages: source tagging, schema enforcement and ingest timestamping."""
    documents = read_table(spark, data_dir, "indexed_docs").withColumn(
        "source_id", F.col("id")
    )
    transformed = run_stages(
        documents, [tag_with_source, enforce_schema, stamp_ingest_time]
    )
    return transformed.select(
        "source_id", "id", "foo_s", "integer1_i", "tags_ss", INGEST_TIME_FIELD
    )


DOCUMENT_STAGE_CHAIN_SQL = """
SELECT id AS source_id, id || '_' || source AS id, source AS foo_s, integer1_i, tags_ss
FROM (SELECT *, coalesce(nullif(data_source_s, ''), 'perf') AS source FROM indexed_docs)
"""


def json_batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the collection as JSON arrays of 100 objects and return each object's keys and selected fields."""
    documents = spread(read_table(spark, data_dir, "indexed_docs")).drop("shard")
    payloads = document_files.store_payloads(
        documents, Table(spark, create_scratch_folder(spark)), "json"
    )
    record_schema = "id string, long1_l bigint, timestamp1_tdt string, text1_txt_en string, tags_ss array<string>"
    records = unpack_json(payloads).select(
        "batch_id",
        F.array_join(F.sort_array(F.json_object_keys("record")), ",").alias(
            "field_names"
        ),
        F.inline(F.array(F.from_json("record", record_schema))),
    )
    return records.select(
        "id",
        "batch_id",
        "field_names",
        "long1_l",
        "timestamp1_tdt",
        "text1_txt_en",
        "tags_ss",
    )


JSON_BATCH_PAYLOADS_SQL = f"""
WITH members AS (
    UNPIVOT (SELECT id AS owner, COLUMNS(* EXCLUDE shard)::VARCHAR FROM indexed_docs) ON COLUMNS(* EXCLUDE owner)
),
names AS (
    SELECT owner AS id, string_agg(name, ',' ORDER BY name) AS field_names FROM members
    WHERE NOT (regexp_matches(name, '_[fd]$') AND regexp_matches(value, 'nan|inf')) GROUP BY owner
)
SELECT id, field_names, long1_l, strftime(timestamp1_tdt, {_ISO_FORMAT}) AS timestamp1_tdt, text1_txt_en, tags_ss
FROM indexed_docs JOIN names USING (id)
"""

_CSV_FIELDS = ("id", *DOCUMENT_FIELDS, INGEST_TIME_FIELD)


def csv_batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the collection as 100-record CSV payloads and return each record's cell counts and selected fields."""
    documents = spread(read_table(spark, data_dir, "indexed_docs")).select(*_CSV_FIELDS)
    payloads = document_files.store_payloads(
        documents, Table(spark, create_scratch_folder(spark)), "csv"
    )
    field_cols = {
        name: F.get("cells", position).alias(name)
        for position, name in enumerate(_CSV_FIELDS)
    }
    return unpack_csv(payloads).select(
        field_cols["id"],
        "batch_id",
        F.size("cells").alias("n_cells"),
        (F.size("cells") - F.size(F.array_remove("cells", ""))).alias("blank_cells"),
        *(
            field_cols[name]
            for name in ("integer2_i", "timestamp2_tdt", "string1_s", "text1_txt_en")
        ),
    )


CSV_BATCH_PAYLOADS_SQL = f"""
SELECT id, 20 AS n_cells, {" + ".join(f"(concat({name}) = '')::INT" for name in _CSV_FIELDS)} AS blank_cells,
       concat(integer2_i) AS integer2_i, concat(strftime(timestamp2_tdt, {_ISO_FORMAT})) AS timestamp2_tdt,
       concat(string1_s) AS string1_s, concat(text1_txt_en) AS text1_txt_en
FROM indexed_docs
"""


def deliver_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the lines to a mock endpoint that simulates failures, and return each line's outcome from the ledger."""
    ledger_table = Table(spark, create_scratch_folder(spark))
    config = Delivery(
        batch_size=100,
        sender=rehearsal_endpoint,
        endpoints=("first", "second"),
        retry_wait=0,
    )
    document_files.send_lines(
        spread(read_table(spark, data_dir, "doc_lines")), ledger_table, config
    )
    return ledger_table.read().select(*LINE_KEY, "outcome", "attempts")


DELIVER_WITH_RETRIES_SQL = f"""
WITH {sql.TYPED_LINES_CTE}
SELECT file_name, line_no,
       CASE WHEN len(cells) <> 20 THEN 'schema_mismatch'
            WHEN id IS NULL OR (cells[10] <> '' AND timestamp1_tdt IS NULL)
                 OR (cells[11] <> '' AND timestamp2_tdt IS NULL) THEN 'failed'
            WHEN length(line) > 5000 THEN 'timed_out' ELSE 'indexed' END AS outcome
FROM typed
"""


def recorded_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each file to the mock endpoint, configured with three URLs, and return the request log."""
    urls = tuple(f"http://n{node_no}.hub.example:8765/index" for node_no in range(3))
    config = Delivery(
        100,
        rehearsal_endpoint,
        urls,
        payload_format="lines",
        retry_wait=0,
        retry_alone=False,
    )
    request_log = document_files.send_recorded(
        read_table(spark, data_dir, "doc_lines"), create_scratch_folder(spark), config
    )
    deterministic_cols = [
        "task_no",
        "batch_no",
        "attempt_no",
        "doc_id",
        "n_docs",
        "reply",
    ]
    return request_log.select(
        *deterministic_cols, "endpoint_url", "started_at", "elapsed_ms"
    )


RECORDED_LOAD_RUN_SQL = f"""
WITH {sql.TYPED_LINES_CTE},
sendable AS (
    SELECT task_no, row_number() OVER (PARTITION BY task_no ORDER BY line_no) - 1 AS number, number // 100 AS batch_no,
           cells[1] || '#' || line_no AS doc_id, cells[20] = '0' AS resets,
           CASE WHEN id IS NULL OR (cells[10] <> '' AND timestamp1_tdt IS NULL)
                     OR (cells[11] <> '' AND timestamp2_tdt IS NULL) THEN 'refused'
                WHEN length(line) > 5000 THEN 'timeout' END AS failure
    FROM (SELECT *, dense_rank() OVER (ORDER BY file_name) - 1 AS task_no FROM typed) WHERE len(cells) = 20
),
batches AS (
    SELECT task_no, batch_no, count(*) AS size, min(failure) AS batch_failure,
           if(bool_or(resets), ['comm_error'], [])
               || if(batch_failure = 'timeout', ['timeout', 'timeout'], [coalesce(batch_failure, 'ok')]) AS replies
    FROM sendable GROUP BY task_no, batch_no
)
SELECT task_no, batch_no, generate_subscripts(replies, 1) AS attempt_no, NULL AS doc_id, size AS n_docs,
       unnest(replies) AS reply
FROM batches
UNION ALL SELECT task_no, batch_no, len(replies) + number % 100 + 1, doc_id, 1, coalesce(failure, 'ok')
FROM sendable JOIN batches USING (task_no, batch_no) WHERE batch_failure IS NOT NULL
"""
