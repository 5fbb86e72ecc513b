"""Helpers for comparing tables regardless of row order and running SQL over a data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return a table's rows as tuples, in a sort order that is robust to floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables hold the same multiset of rows, with floats within ``tolerance``."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert actual_table.column_names == expected_table.column_names
    assert [_normalize_type_name(t) for t in actual_table.schema.types] == [
        _normalize_type_name(t) for t in expected_table.schema.types
    ]
    assert_same_rows(actual_table, expected_table)


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sort_key(row: tuple) -> tuple:
    """Sort by rounded floats first, adding a small offset to avoid rounding boundaries."""
    rounded = [round(v + 1.234e-8, 6) if isinstance(v, float) else v for v in row]
    return repr(rounded), [v for v in row if isinstance(v, float)]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
