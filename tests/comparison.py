"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "live_states",
    "feed_snapshots",
    "flight_log",
    "airports",
    "airfields",
    "watch_boxes",
    "airspace_sectors",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return list(zip(*run_sql(query, data_dir).to_pydict().values(), strict=True))


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame is non-empty and matches the query's schema and rows."""
    expected = run_sql(query, data_dir)
    assert expected.num_rows > 0
    assert_same_table(actual_df.toArrow(), expected)


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, tolerating floating-point error from summation order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing double columns last because they may differ slightly."""
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    column_order = sorted(
        range(table.num_columns), key=lambda i: "double" in str(table.field(i).type)
    )
    return sorted(
        zip(*columns), key=lambda row: [_sort_key(row[i]) for i in column_order]
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
