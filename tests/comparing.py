"""Helpers for comparing results against expected rows and DuckDB queries."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[dict]:
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (tuple(row.values()) for row in collect_rows(df, *columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(sql: str, folder: str | Path) -> list[dict]:
    """Run SQL in DuckDB, registering each `<table>.parquet` in `folder` as a view."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: Sequence[dict]
) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: dict) -> list[str]:
    def normalize_value(value) -> str:
        if isinstance(value, float):
            return ""
        return (
            str(Decimal(value).normalize())
            if isinstance(value, int | Decimal)
            else repr(value)
        )

    return [normalize_value(row[name]) for name in sorted(row)]
