"""Helpers for comparing Spark and DuckDB results on the same tables."""

import math
from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow as pa

from foldsafe.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value: Any) -> Any:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change the order."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        cells = list(zip(row, float_mask, strict=True))
        exact_values = [repr(value) for value, is_float in cells if not is_float]
        return exact_values, [
            (v is None, round(v or 0.0, 10)) for v, is_float in cells if is_float
        ]

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        # Scores are rounded to 9 decimals, and the engines may round a tie differently.
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.5e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema, strict=True):
        assert (
            actual_item.type.id == expected_item.type.id
        ), f"{actual_item} differs from {expected_item}"
    assert actual.num_rows == expected.num_rows
    for actual_item, expected_item in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_item, expected_item)
        ), f"{actual_item} differs from {expected_item}"
