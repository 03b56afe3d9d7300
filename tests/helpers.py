"""Shared test utilities."""

from __future__ import annotations

import json
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.local import local_frame
from scoreloom.sources.schemas import TABLE_SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return local_frame(spark, [dict(zip(column_names, row)) for row in rows], schema)


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return local_frame(spark, rows, TABLE_SCHEMAS[table_name])


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate an expression over a column ``x`` containing ``values`` and return the results."""
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


@contextmanager
def setting(spark: SparkSession, values: dict[str, str]):
    """Temporarily set Spark session configs. On exit they are reset to their defaults, not their previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every data file, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def read_json_lines(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(get_file_mtimes(directory))
        for line in Path(path).read_text().splitlines()
    ]
