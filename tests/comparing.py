"""Helpers for comparing Spark results with DuckDB queries and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(data_dir: str, statement: str, **dataframes: DataFrame) -> list[tuple]:
    """Run ``statement`` in DuckDB against the tables in ``data_dir`` and the named DataFrames."""
    with duckdb.connect() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.execute(statement).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for got, wanted in zip(left, right):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the column names, types and rows returned by ``statement``."""
    expected_schema = [
        tuple(row[:2]) for row in run_sql(data_dir, f"DESCRIBE {statement}")
    ]
    actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(df, run_sql(data_dir, statement))


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
