"""Assertions for comparing Spark results with independently computed rows."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_BIN_LABEL = re.compile(r"\((-?\d+\.\d{3}), (-?\d+\.\d{3})\]")


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    if actual != expected and isinstance(actual, str) and isinstance(expected, str):
        # Engines break ties differently when rounding a bin edge to three decimal places.
        matches = [_BIN_LABEL.fullmatch(text) for text in (actual, expected)]
        edges = zip(*(map(float, match.groups()) for match in matches if match))
        return all(matches) and all(
            math.isclose(*pair, abs_tol=0.0011) for pair in edges
        )
    return actual == expected


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in value_pairs
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query on the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        expected = conn.sql(query).to_arrow_table()
    actual = df.toArrow()

    def get_dtypes(table) -> list[tuple[str, str]]:
        types = (
            str(getattr(dtype, "value_type", dtype)) for dtype in table.schema.types
        )
        return list(zip(table.schema.names, types))

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} instead of {get_dtypes(expected)}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
