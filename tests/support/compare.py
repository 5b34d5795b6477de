"""Holding results against DuckDB, regardless of row order and floating-point noise."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb


def query_duckdb(folder: str, sql: str) -> list[dict]:
    """The rows of a query over an input folder's tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows(df) -> list[dict]:
    """A DataFrame's rows, with timestamps as plain UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.asDict().items()}
        for row in df.collect()
    ]


def collect_tuples(df, *columns: str) -> list[tuple]:
    """The given columns, or all of them, as sorted tuples with nulls last."""
    return sorted(
        (tuple(row.values()) for row in rows(df.select(*columns) if columns else df)),
        key=_sort_key,
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Both have the same columns in the same order and the same rows in any order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        *(
            sorted(side, key=lambda row: _sort_key(row.values()))
            for side in (actual, expected)
        )
    ):
        assert list(got) == list(wanted)
        differing = {
            name: (got[name], value)
            for name, value in wanted.items()
            if not _values_equal(got[name], value)
        }
        assert not differing, f"{differing} in {wanted}"


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(values) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)
