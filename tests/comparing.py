"""Helpers for comparing Spark results with DuckDB reference results computed from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.schemas import INPUT_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-memory DuckDB database with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order, types and rows match, ignoring row order and floating-point error."""
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _approx_equal(a, b)
    ]
    assert not mismatches[
        :3
    ], f"{len(mismatches)} of {len(actual_rows)} / {len(expected_rows)} rows differ, such as {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float scalar columns first, so floating-point error cannot change the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    float_indices = [
        i for i, column in enumerate(columns) if pa.types.is_floating(column.type)
    ]
    exact_indices = [
        i
        for i, column in enumerate(columns)
        if i not in float_indices and not pa.types.is_nested(column.type)
    ]

    def sort_key(row: tuple) -> tuple:
        return [str(row[i]) for i in exact_indices], [
            -math.inf if row[i] is None else row[i] for i in float_indices
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_approx_equal, one, other))
    return one == other
