"""Comparing results with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from innclime.plans.catalog import get_reference_sql, with_shared_ctes
from innclime.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the input tables as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """The rows of a statement that may use the shared terms."""
    return connect(data_dir).execute(with_shared_ctes(sql)).fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows as tuples, with timestamps in microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """The same rows in any order. Numbers may differ by what the order of adding does to them."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_reference_sql(result: DataFrame, job: str, data_dir: str) -> None:
    """The result has the names, types and rows that the job's SQL gives."""
    connection = connect(data_dir)
    expected = connection.sql(get_reference_sql(job)).to_arrow_table()
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple[str, str]:
    exact = [None if isinstance(value, float) else value for value in row]
    rounded = [
        round(value, 6) + 0.0 if isinstance(value, float) else None for value in row
    ]
    return repr(exact), repr(rounded)
