"""Data profiling queries for the fields of ``indexed_docs``."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.common.rows import spread
from loadstone.operators import profiling
from loadstone.queries import sql_fragments as sql
from loadstone.schema import (
    DOCUMENT_FIELDS,
    FLOAT_SUFFIXES,
    TIMESTAMP_SUFFIX,
    INTEGER_SUFFIXES,
    is_text_field,
)
from loadstone.sources.datasets import read_table
from loadstone.sources.field_specs import read_field_specs

_NUMERIC_FIELDS = [
    field
    for field in DOCUMENT_FIELDS
    if field.endswith(INTEGER_SUFFIXES + FLOAT_SUFFIXES)
]
_TIMESTAMP_FIELDS = [
    field for field in DOCUMENT_FIELDS if field.endswith(TIMESTAMP_SUFFIX)
]
_TEXT_FIELDS = [field for field in DOCUMENT_FIELDS if is_text_field(field)]


def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and non-null counts and min/max values for every numeric and timestamp field."""
    return profiling.field_stats(
        read_table(spark, data_dir, "indexed_docs"), _NUMERIC_FIELDS + _TIMESTAMP_FIELDS
    )


FIELD_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count(*) AS documents, count({field}) AS present, documents - present AS missing,
           min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number,
           min(moment) AS min_time, max(moment) AS max_time
    FROM (SELECT {field}, {field if field in _NUMERIC_FIELDS else "NULL"}::DOUBLE AS number,
                 {field if field in _TIMESTAMP_FIELDS else "NULL"}::TIMESTAMP AS moment FROM indexed_docs)"""
    for field in _NUMERIC_FIELDS + _TIMESTAMP_FIELDS
)


def dataset_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each field's null rate and cardinality against ``fields.spec``."""
    specs = read_field_specs(
        read_table(spark, data_dir, "conf_lines"), skip_malformed=True
    )
    documents_df = spread(read_table(spark, data_dir, "indexed_docs"))
    return profiling.check_against_specs(
        documents_df, [spec for spec in specs if spec.name in DOCUMENT_FIELDS]
    )


_FIELD_METRICS_SUBQUERY = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, greatest(count(*), 1) AS n, count(*) - count({field}) AS n_null,
           (SELECT count(DISTINCT v) FROM (
               SELECT {f"unnest({sql.tokens(field)})" if is_text_field(field) else field} AS v FROM indexed_docs
           )) AS distinct_values
    FROM indexed_docs"""
    for field in DOCUMENT_FIELDS
)
DATASET_SPEC_CHECK_SQL = rf"""
WITH specs AS (
    SELECT unnest(regexp_extract(line, '^\s*(\S+) [ilfds]:\d+:(\d+):[uz]:(100|\d\d?)\b', ['field', 'card', 'pct'])),
           line_no
    FROM conf_lines WHERE file_name = 'fields.spec'
)
SELECT field, 100 * n_null / n AS null_pct, distinct_values,
       CASE WHEN regexp_matches(field, '_(l|tdt)$') THEN 2 * card::BIGINT - 1 WHEN ends_with(field, '_b') THEN 2
            WHEN ends_with(field, '_txt_en') THEN 30000 ELSE card::BIGINT END AS allowed_values,
       abs(100 * n_null - pct::BIGINT * n) <= 2 * n AS nulls_ok, distinct_values <= allowed_values AS values_ok
FROM ({_FIELD_METRICS_SUBQUERY}) JOIN specs USING (field) QUALIFY row_number() OVER (PARTITION BY field ORDER BY line_no) = 1
"""


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of ``id`` and every document field, per shard and for the whole collection."""
    return profiling.estimate_cardinalities(
        read_table(spark, data_dir, "indexed_docs"), ["id", *DOCUMENT_FIELDS]
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms in each text field whose frequency exceeds approximately 0.2%."""
    return profiling.find_frequent_terms(
        spread(read_table(spark, data_dir, "indexed_docs")), _TEXT_FIELDS
    )


def zipf_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to the term rank-frequency distribution of each text field."""
    return profiling.fit_zipf(
        spread(read_table(spark, data_dir, "indexed_docs")), _TEXT_FIELDS
    )


_TEXT_TOKENS_SUBQUERY = " UNION ALL ".join(
    f"SELECT '{field}' AS field, unnest({sql.tokens(field)}) AS token FROM indexed_docs"
    for field in _TEXT_FIELDS
)
ZIPF_EXPONENT_FIT_SQL = f"""
WITH points AS (
    SELECT field, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC)) AS x
    FROM ({_TEXT_TOKENS_SUBQUERY}) GROUP BY field, token HAVING count(*) >= 5
)
SELECT field, count(y) AS terms, if(min(y) < max(y), -regr_slope(y, x), NULL) AS exponent,
       if(min(y) < max(y), regr_intercept(y, x), NULL) AS intercept,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT unnest({_TEXT_FIELDS}) AS field) LEFT JOIN points USING (field) GROUP BY field
"""
