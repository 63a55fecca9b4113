"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each table in a data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then rounded floats, so floating-point error does not misalign rows."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        np.round(column.to_numpy(), 5) + 0.0
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate([*exact_columns, *rounded_columns])
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null())
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        return is_close & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    return pc.coalesce(pc.equal(actual, expected), both_null).to_numpy()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    timestamp_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(timestamp_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not actual.num_rows:
        return
    with np.errstate(over="ignore"):
        actual, expected = _sort_rows(actual), _sort_rows(expected)
    row_matches = np.all(
        [_compare_values(*pair) for pair in zip(actual.columns, expected.columns)],
        axis=0,
    )
    first_mismatch = int(row_matches.argmin())
    assert (
        row_matches.all()
    ), f"{actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as sorted tuples, with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
