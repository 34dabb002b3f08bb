"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from spinledger.plans.catalog import unchecked_columns

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def open_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(selected_df.collect())


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first so that floating-point error can't change the order."""

    def sort_key(row):
        doubles = [value for value in row if isinstance(value, float)]
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [(math.isnan(value), value) for value in doubles]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        # Totals are rounded to six decimals, so a different summation order can change the last digit.
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1.1e-6)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two lists contain the same rows, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df, sql: str, data_dir, may_be_empty: bool = False
) -> None:
    """Assert that a result's schema and rows match the reference SQL, excluding unchecked columns."""
    with open_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        columns = relation.columns
        expected = relation.fetchall()
    assert expected or may_be_empty, "the tables give this job nothing to find"
    assert set(unchecked_columns(sql)) <= set(result_df.columns)
    checked_df = result_df.drop(*unchecked_columns(sql))
    assert checked_df.dtypes == list(zip(columns, types, strict=True)), (
        checked_df.dtypes,
        columns,
        types,
    )
    assert_same_rows(checked_df.collect(), expected)
