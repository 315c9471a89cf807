"""Helpers for comparing results row by row, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query, registering the tables it references in ``data_dir`` as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], step: float = 0.0
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits.

    When values are rounded to multiples of ``step``, summation order can make a tie round either
    way, so one row in a thousand may differ by one step.
    """
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    inexact_pairs = [
        pair for pair in zip(actual, expected) if not _rows_approx_equal(*pair, 1e-12)
    ]
    mismatches = [
        pair for pair in inexact_pairs if not _rows_approx_equal(*pair, step * 1.001)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
    assert len(actual) == len(expected)
    assert len(inexact_pairs) <= math.ceil(
        len(expected) / 1000
    ), f"too many tipped, as {inexact_pairs[0]}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, step: float = 0.0
) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert_same_rows(map(tuple, df.collect()), expected.fetchall(), step)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _rows_approx_equal(left: tuple, right: tuple, tolerance: float) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
