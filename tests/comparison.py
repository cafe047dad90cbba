"""Compare Spark results with expected rows or with DuckDB query results over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with a null-safe key. Floats are compared last so that rounding errors do not affect the order."""

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_keys + [
            (False, f"{value:.6f}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got!r}, expected {wanted!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def query_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual = result.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"got {_normalized_schema(actual)}, expected {_normalized_schema(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(_normalize_type(field.type))) for field in table.schema]


def _normalize_type(arrow_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(arrow_type) else arrow_type


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
