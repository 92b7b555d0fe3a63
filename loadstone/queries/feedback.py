"""Ranking boosts derived from user interactions with search results."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators.signals import compute_document_boosts
from loadstone.queries.clusters import REPORT_TIME
from loadstone.sources.datasets import read_table


def signal_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 indexed documents per query, ranked by the sum of their time-decayed signal weights."""
    signals, documents = (
        read_table(spark, data_dir, name) for name in ("signals", "indexed_docs")
    )
    return compute_document_boosts(signals, documents, REPORT_TIME)


SIGNAL_BOOSTS_SQL = rf"""
WITH weights(kind, weight) AS (VALUES ('view', 0.25), ('click', 1), ('download', 2), ('bookmark', 3)),
once AS (
    SELECT DISTINCT signal_id, doc_id, lower(signal_type) AS kind,
           trim(regexp_replace(lower(query_text), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS query_text,
           epoch_us(TIMESTAMP '{REPORT_TIME}') - epoch_us(signal_at) AS age
    FROM signals
),
totals AS (
    SELECT query_text, doc_id, count(*) AS signals, sum(weight::DOUBLE * pow(0.5, age / (30 * 86400e6))) AS boost
    FROM once JOIN weights USING (kind)
    WHERE age >= 0 AND query_text <> '' AND doc_id IN (SELECT id FROM indexed_docs) GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY query_text ORDER BY round(boost, 9) DESC, doc_id))::INT AS boost_rank
FROM totals QUALIFY boost_rank <= 10
"""
