"""Comparing results with DuckDB, or with rows that a test has worked out."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.sources.schemas import EXPORTED_TABLES


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in EXPORTED_TABLES:
            path = Path(folder) / f"{name}.parquet"
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return database.sql(sql).to_arrow_table()


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, in a fixed order."""
    return sorted(
        (tuple(row) for row in (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Equal in any order, with doubles compared to nine digits."""
    for left, right in zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row.values()))
            for rows in (actual, expected)
        )
    ):
        differing = {
            name: (left[name], right[name])
            for name in right
            if not _values_equal(left[name], right[name])
        }
        assert not differing, f"{differing} in {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(rows: DataFrame, folder: Path | str, sql: str) -> None:
    """The same columns, types and rows."""
    expected = run_sql(folder, sql)
    assert (
        rows.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(collect_dicts(rows), expected.to_pylist())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(values) -> list:
    """Exact values decide first, so that noise in a double cannot pair up the wrong rows."""
    values = [repr(value) if isinstance(value, list) else value for value in values]
    exact = [
        (0, "") if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]
    return [exact, [value for value in values if isinstance(value, float)]]
