"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _normalize_value(value):
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(
        f"{value:.6e}" for value in row if isinstance(value, float)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples."""
    return [_normalize_value(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame)
                else map(_normalize_value, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"got {left_row}\nexpected {right_row}"
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}: {max(left, right, key=len)[-1]}"


def assert_proportion(successes: int, trials: int, p: float) -> None:
    """Assert that the observed success rate is within five standard errors of the probability ``p``."""
    assert abs(successes - trials * p) <= 5 * math.sqrt(trials * p * (1 - p)), (
        successes / trials,
        p,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb_query(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{table}/*.parquet" if table.is_dir() else str(table)
            ).create_view(table.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` matches a DuckDB query on all columns that the query returns."""
    columns, expected = run_duckdb_query(query, data_dir)
    assert [name for name in result.columns if name in columns] == columns
    assert_same_rows(result.select(*columns), expected)
