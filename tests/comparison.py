"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def query(dataset_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a dataset directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def assert_matches_sql(frame: DataFrame, dataset_dir: str, sql: str) -> None:
    columns, expected = query(dataset_dir, sql)
    assert frame.columns == columns
    assert_same_rows(frame, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (2, round(value, 6))
        return (2, value)

    return [value_sort_key(value) for value in row]
