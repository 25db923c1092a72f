"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlake.plain_sql import build_statement
from loanlake.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    connection = duckdb.connect()
    try:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()
    finally:
        connection.close()


def _normalize_value(value):
    """Strip the time zone (always UTC) so that Spark and DuckDB timestamps compare equal."""
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, comparing floats last to tolerate rounding error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas[0]} != {schemas[1]}"
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, query_name: str
) -> None:
    assert_frames_equal(actual, run_sql(data_dir, build_statement(query_name)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of a unique key to its column value, or to a tuple for multiple columns."""
    rows = rows_of(df.select(key, *columns))
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
