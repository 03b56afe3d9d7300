"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.sources.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame and the query result have the same columns, types and rows, ignoring row order."""
    assert_same_rows(actual_df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in expected.schema if not _is_float_or_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    sort_keys += [
        (field.name, "ascending")
        for field in expected.schema
        if pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in expected.schema:
        tolerance = 2e-7 if field.type == pa.float32() else 1e-10
        pairs = zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value, tolerance), (
                field.name,
                actual_value,
                expected.slice(index, 1).to_pylist(),
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_float_or_nested(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_nested(data_type)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-10
        )
    return actual == expected
