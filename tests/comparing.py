"""Helpers for comparing a job's output with the result of its SQL definition."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lendmart.definitions import build_definition_query
from lendmart.sources.extracts import SCHEMAS

# Excluded from comparisons because their exact text depends on the JSON parser.
_FREE_FORM_COLUMNS = {"raw_value"}


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the extracts in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> int:
    return assert_matches_sql(result_df, build_definition_query(name), data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame has the same columns and rows as the query result, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns
    column_indices = [
        i for i, column in enumerate(columns) if column not in _FREE_FORM_COLUMNS
    ]
    assert_same_rows(
        *(
            [[row[i] for i in column_indices] for row in rows]
            for rows in (result_df.collect(), expected)
        )
    )
    return len(expected)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row) -> list:
    exact_key = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_key + [(True, value) for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
