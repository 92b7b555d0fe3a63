"""Run a query's reference SQL in DuckDB."""

import zlib

import duckdb

from tests.llm.corpora import sort_rows


def collect_sql_rows(statement: str, data_dir) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sort_rows(connection.sql(statement).fetchall())
