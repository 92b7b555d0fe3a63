"""Load ``doc_lines`` into collections. The reference SQL omits ingest times and other run-dependent columns."""

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.scratch import create_scratch_folder
from loadstone.operators.stages import tag_with_source
from loadstone.plans import incremental, loads
from loadstone.queries import sql_fragments as sql
from loadstone.schema import INGEST_TIME_FIELD, LINE_FIELDS, LINE_KEY, LOAD_FIELDS
from loadstone.sources.collection import Collection, Periods, shard_index
from loadstone.sources.datasets import read_table

_LOAD_FIELDS_SQL = ", ".join(LOAD_FIELDS)
_PERIOD_START_SQL = sql.bucket("timestamp1_tdt", 30 * 86400)
_LATEST_FIRST_ORDER = "timestamp1_tdt DESC NULLS LAST, file_name DESC, line_no DESC"
_LOADED_CTE = f"""{sql.TYPED_LINES_CTE},
loaded AS (
    SELECT * FROM typed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST_ORDER}) = 1
)"""


def sorted_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines in timestamp order, keeping 16 fields and the latest version of each id."""
    collection = Collection.create(spark, create_scratch_folder(spark))
    loads.load_sorted(read_table(spark, data_dir, "doc_lines"), collection)
    return collection.read().select("id", *LOAD_FIELDS, INGEST_TIME_FIELD)


SORTED_BULK_LOAD_SQL = f"WITH {_LOADED_CTE} SELECT id, {_LOAD_FIELDS_SQL} FROM loaded"


def scripted_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines in timestamp order through a stage that tags each document and its id with its source."""
    lines = read_table(spark, data_dir, "doc_lines")
    collection = Collection.create(spark, create_scratch_folder(spark))
    loads.load_sorted(
        lines, collection, loads.LARGE_BATCHES, writers=None, stages=[tag_with_source]
    )
    return collection.read().select("id", "foo_s", *LOAD_FIELDS, INGEST_TIME_FIELD)


SCRIPTED_BULK_LOAD_SQL = f"WITH {_LOADED_CTE} SELECT id || '_perf' AS id, 'perf' AS foo_s, {_LOAD_FIELDS_SQL} FROM loaded"


def direct_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each line as a separate document and return the stored field name/value pairs."""
    collection = Collection.create(spark, create_scratch_folder(spark))
    loads.load_direct(read_table(spark, data_dir, "doc_lines"), collection)
    exploded_fields = collection.read().select(
        "*", F.explode("fields").alias("field", "field_value")
    )
    return exploded_fields.select(*LINE_KEY, "field", "source_id", "id", "field_value")


DIRECT_BULK_LOAD_SQL = f"WITH {sql.TYPED_LINES_CTE} " + " UNION ALL ".join(
    f"""SELECT file_name, line_no, '{field}' AS field, id AS source_id,
           cells[{LINE_FIELDS.index(field) + 1}] AS field_value
    FROM typed WHERE id IS NOT NULL AND {field} IS NOT NULL""" for field in LOAD_FIELDS
)


def time_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines into a collection with 30-day partitions and flag the documents in active partitions."""
    collection = Collection.create(
        spark, create_scratch_folder(spark), periods=Periods()
    )
    loads.load_by_period(read_table(spark, data_dir, "doc_lines"), collection)
    fields = ["period_start", "id", "timestamp1_tdt", "integer1_i", "string1_s"]
    return collection.read().select(*fields, collection.is_active().alias("active"))


TIME_PARTITIONED_LOAD_SQL = f"""
WITH {sql.TYPED_LINES_CTE}
SELECT {_PERIOD_START_SQL} AS period_start, id, timestamp1_tdt, integer1_i, string1_s,
       dense_rank() OVER (ORDER BY period_start DESC) <= 1000 AS active
FROM typed WHERE id IS NOT NULL AND timestamp1_tdt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period_start, id ORDER BY {_LATEST_FIRST_ORDER}) = 1
"""


def _load_signals_collection(spark: SparkSession, data_dir: str) -> Collection:
    return loads.load_signals(
        read_table(spark, data_dir, "doc_lines"),
        f"{create_scratch_folder(spark)}/signals",
    )


def signals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the lines into a signals collection with nine shards."""
    signals = _load_signals_collection(spark, data_dir).read()
    return signals.select(
        "id",
        shard_index("shard").alias("shard"),
        "timestamp1_tdt",
        "string1_s",
        INGEST_TIME_FIELD,
    )


SIGNALS_LOAD_SQL = (
    f"WITH {_LOADED_CTE} SELECT id, timestamp1_tdt, string1_s FROM loaded"
)


def signals_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signals and aggregate them by their two key fields, decaying weights with a 30-day half-life."""
    return (
        loads.aggregate_signals(_load_signals_collection(spark, data_dir))
        .read()
        .drop("id", "shard")
    )


SIGNALS_AGGREGATION_SQL = f"""
WITH {_LOADED_CTE},
aged AS (SELECT *, epoch_us(max(timestamp1_tdt) OVER ()) - epoch_us(timestamp1_tdt) AS age FROM loaded)
SELECT string1_s, string2_s, count(*) AS signals, min(timestamp1_tdt) AS first_at, max(timestamp1_tdt) AS last_at,
       coalesce(sum(pow(0.5, age / (30 * 86400e6))), 0) AS weight
FROM aged GROUP BY ALL
"""


def index_benchmark_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four load variants and report the document count and throughput of each."""
    return loads.run_index_benchmark(
        read_table(spark, data_dir, "doc_lines"), create_scratch_folder(spark)
    )


INDEX_BENCHMARK_RUN_SQL = f"""
WITH {sql.TYPED_LINES_CTE},
identified AS (
    SELECT unnest(['plain', 'scripted']) AS variant, id AS identity FROM typed
    UNION ALL SELECT 'direct', id || chr(9) || file_name || chr(9) || line_no FROM typed
    UNION ALL SELECT 'partitioned', id || chr(9) || {_PERIOD_START_SQL} FROM typed
)
SELECT variant, count(identified.variant) AS lines_read, lines_read - count(identity) AS rejected,
       count(DISTINCT identity) AS documents
FROM (SELECT unnest(['plain', 'scripted', 'direct', 'partitioned']) AS variant) LEFT JOIN identified USING (variant)
GROUP BY variant
"""


def _interrupt_halfway(step_no: int, steps: int) -> None:
    if step_no > steps // 2:
        raise InterruptedError("stopped between delivering a step and recording it")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between delivering a step and recording it, then resume the load and audit its ledger."""
    lines = read_table(spark, data_dir, "doc_lines")
    collection = Collection.create(spark, create_scratch_folder(spark))
    with contextlib.suppress(InterruptedError):
        incremental.load_resumably(
            lines, collection, steps=2, on_delivered=_interrupt_halfway
        )
    incremental.load_resumably(lines, collection, steps=2)
    return incremental.audit_ledger(collection).select(
        *LINE_KEY, "id", "outcome", "is_current", "run_no"
    )


RESUME_INTERRUPTED_LOAD_SQL = """
SELECT file_name, line_no, nullif(split_part(line, chr(9), 1), '') AS id,
       if(id IS NULL, 'rejected', 'delivered') AS outcome,
       id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1 AS is_current
FROM doc_lines
"""

_MERGED_FIELDS = (
    "integer1_i",
    "long1_l",
    "timestamp1_tdt",
    "string1_s",
    "boolean1_b",
    "text1_txt_en",
)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lines into a stored copy of ``indexed_docs`` and return each document with its merge action."""
    collection = Collection.from_documents(
        read_table(spark, data_dir, "indexed_docs"), create_scratch_folder(spark)
    )
    changes = incremental.merge_lines(
        read_table(spark, data_dir, "doc_lines"), collection
    )
    merged = collection.read().join(changes, "id", "left").fillna({"action": "kept"})
    return merged.select("id", "action", *_MERGED_FIELDS, "price_d")


UPSERT_DOCUMENTS_SQL = f"""
WITH {sql.TYPED_LINES_CTE},
incoming AS (
    SELECT * FROM typed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT id, 'kept' AS action, {", ".join(_MERGED_FIELDS)}, price_d FROM indexed_docs ANTI JOIN incoming USING (id)
UNION ALL
SELECT id, if(id IN (SELECT id FROM indexed_docs), 'replaced', 'inserted'), {", ".join(_MERGED_FIELDS)}, NULL
FROM incoming
"""
